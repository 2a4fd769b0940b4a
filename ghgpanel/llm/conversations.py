"""Repair of conversations whose turns are damaged or out of order.

A conversation is sound if an optional system turn is followed by pairs of a user
and an assistant turn. The cheapest edits that make it so are found by dynamic
programming over its turns. Each state's edits so far, its audit, are a node
linked to the one before, so audits share their beginnings; of two equally cheap
ones the least is kept, found by a search for their longest common beginning.

Long conversations are cut into sections that are solved apart, for every state in
which a section may begin, and then joined, so no task has to walk through one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgpanel.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Turns of one section at most, as a power of two.
SECTION_BITS = 12

# Where a repaired conversation stands: before its first turn, or after a turn of
# the system, the user or the assistant. Turns that follow are named by initials.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEEDED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Turns to put in behind the last one.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


class Repair(NamedTuple):
    """``reports`` has a row for each conversation, ``turns`` its repaired turns."""

    reports: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repair:
    """Find each conversation's faults and make it sound with the cheapest edits.

    Turns are taken by ``turn``, nulls first, then by role and text. A turn's
    first fault counts: blank (white space alone), duplicate (role and text seen
    earlier in the conversation) or truncated (doesn't end in ``.``, ``!`` or
    ``?``). Keeping a turn costs nothing, another role 3, deleting it 4 (required
    for blank and duplicate turns), a new empty turn 3, and a truncated turn that
    stays 3 more.

    Reports: ``conv_id, gaps`` (numbers missing between the first and the last
    turn), ``blank, duplicate, truncated, illegal`` (neighbours whose roles don't
    follow each other), ``cost, audit``: the edits' initials (Keep, Rerole,
    Delete, Insert) in order, the ASCII-least of equally cheap ones. Turns:
    ``conv_id, place, step, role, text``, in order of place and step.

    Rows without ``conv_id`` take no part; a null role or text counts as empty,
    and an empty role can't be kept. Repeated rows are duplicates. Other columns
    are ignored.
    """
    rows = _ordered(turns)
    chosen = stored(_sections(rows).groupBy("conv_id").agg(F.array_sort(F.collect_list("section")).alias("sections")).mapInArrow(_reports, _REPORT), "repairs")
    edits = chosen.select("conv_id", F.explode("pieces").alias("piece")).select("piece.*").mapInArrow(_edits, "place long, step int, new_role string, inserted boolean")
    text = F.when(F.col("inserted"), "").otherwise(F.col("text")).alias("text")
    repaired = edits.join(rows.select("place", "conv_id", "role", "text"), "place").select("conv_id", "place", "step", F.coalesce("new_role", "role").alias("role"), text)
    return Repair(chosen.drop("pieces"), repaired)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Rows ``conv_id, sha256`` of each conversation's ``role:text`` lines, read as
    a stream: no conversation is held whole."""
    lines = turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return lines.select("conv_id", "line").mapInArrow(_digests, "conv_id long, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for rows in batches:
        done = []
        for conv, line in zip(rows["conv_id"].to_pylist(), rows["line"].to_pylist(), strict=True):
            if digest is None or conv != last:
                if digest is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield _digest_rows(done)
    if digest is not None:
        yield _digest_rows([(last, digest.hexdigest())])


def _digest_rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.record_batch({"conv_id": pa.array([c for c, _ in done], pa.int64()), "sha256": pa.array([d for _, d in done], pa.string())})


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with their first fault and their ``place`` in the order of the
    whole table, dealt out by ranges so that a long conversation is split."""
    empty = F.lit("")
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    rows = rows.withColumn("copy", F.row_number().over(copies))
    fault = F.when(last == "", "b").when(F.col("copy") > 1, "d").when(~last.isin(".", "!", "?"), "t").otherwise("-")
    initial = F.substring("role", 1, 1)
    rows = rows.withColumn("fault", fault).withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("?")).withColumn("begin", F.substring("text", 1, 32))
    order = ["conv_id", "turn", "role", "begin"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text", "copy")
    return stored(rows.select("conv_id", "turn", "role", "text", "fault", "initial", F.monotonically_increasing_id().alias("place")), "turns")


def _sections(rows: DataFrame) -> DataFrame:
    """Sections of conversations with their cheapest edits from each state in
    which they may begin to each in which they may end."""
    turns = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
    rows = rows.groupBy("conv_id", F.shiftright("place", SECTION_BITS).alias("number")).agg(turns.alias("turns"), F.min("turn").alias("least"), F.max("turn").alias("greatest"), F.size(F.collect_set("turn")).cast("long").alias("kinds"))
    strings = (F.array_join(F.col(f"turns.{c}"), "").alias(f"{c}s") for c in ("initial", "fault"))
    first = F.row_number().over(Window.partitionBy("conv_id").orderBy("number")) == 1
    rows = rows.select("conv_id", "number", F.col("turns")[0]["place"].alias("place"), "least", "greatest", "kinds", *strings, first.alias("first"))
    schema = "conv_id long, section struct<number:long,place:long,least:long,greatest:long,kinds:long,initials:string,faults:string,paths:array<struct<begin:int,end:int,cost:long,edits:string>>>"
    return rows.mapInArrow(_solve, schema)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        sections = []
        for row in rows.drop_columns(["conv_id"]).to_pylist():
            begins = [START] if row.pop("first") else [START, SYSTEM, USER, ASSISTANT]
            paths = [{"begin": begin, "end": end, "cost": cost, "edits": edits} for begin in begins for end, (cost, edits) in cheapest_edits(row["initials"], row["faults"], begin).items()]
            sections.append(row | {"paths": paths})
        path = pa.struct({"begin": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "edits": pa.string()})
        longs = dict.fromkeys(("number", "place", "least", "greatest", "kinds"), pa.int64())
        kind = pa.struct(longs | {"initials": pa.string(), "faults": pa.string(), "paths": pa.list_(path)})
        yield pa.record_batch({"conv_id": rows["conv_id"], "section": pa.array(sections, kind)})


class Audits:
    """Sequences of edits as linked nodes. A node has its last edit, a hash of the
    whole sequence, and its ancestors 1, 2, 4 and so on edits back. Node 0 is the
    empty sequence."""

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus = modulus
        self.edit, self.length, self.hash, self.back = [""], [0], [0], [()]

    def add(self, node: int, edit: str) -> int:
        back = [node]
        while len(back) <= len(self.back[back[-1]]):
            back.append(self.back[back[-1]][len(back) - 1])
        self.edit.append(edit)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * 257 + ord(edit)) % self.modulus)
        self.back.append(tuple(back))
        return len(self.edit) - 1

    def text(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.back[node][0]
        return "".join(reversed(edits))

    def _cut(self, node: int, length: int) -> int:
        while self.length[node] > length:
            node = self.back[node][(self.length[node] - length).bit_length() - 1]
        return node

    def _equal(self, one: int, other: int) -> bool:
        """Whether two sequences of one length are equal. Equal hashes are verified
        edit by edit, as far back as the node where they meet."""
        if self.hash[one] != self.hash[other]:
            return False
        while one != other:
            if self.edit[one] != self.edit[other]:
                return False
            one, other = self.back[one][0], self.back[other][0]
        return True

    def less(self, one: int, other: int) -> bool:
        """Whether one sequence comes before another in ASCII order."""
        length = min(self.length[one], self.length[other])
        a, b = self._cut(one, length), self._cut(other, length)
        if self._equal(a, b):
            return self.length[one] < self.length[other]
        for step in reversed(range(len(self.back[a]))):
            if step < len(self.back[a]) and self.hash[self.back[a][step]] != self.hash[self.back[b][step]]:
                a, b = self.back[a][step], self.back[b][step]
        if self.hash[a] != self.hash[b] and self._equal(self.back[a][0], self.back[b][0]):
            return self.edit[a] < self.edit[b]
        return self.text(one) < self.text(other)  # hashes that are equal by chance hid where they part


def cheapest_edits(initials: str, faults: str, begin: int = START, modulus: int = (1 << 61) - 1) -> dict[int, tuple[int, str]]:
    """Cost and audit of the cheapest edits of turns (an initial of the role and a
    fault each) that lead from state ``begin`` to each state that can be reached.
    Turns are put in before other turns only, so audits end with a given turn."""
    audits = Audits(modulus)
    best = {begin: (0, 0)}

    def offer(to: dict[int, tuple[int, int]], state: int, cost: int, node: int, edit: str) -> None:
        held = to.get(state)
        if held is None or cost <= held[0]:
            new = audits.add(node, edit)
            if held is None or cost < held[0] or audits.less(new, held[1]):
                to[state] = cost, new

    for initial, fault in zip(initials, faults, strict=True):
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in best:
                offer(best, FOLLOWS[state, NEEDED[state]], best[state][0] + INSERT, best[state][1], "I")
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE, node, "D")
            if fault in "bd":
                continue
            kept = cost + TRUNCATED * (fault == "t")
            if (state, initial) in FOLLOWS:
                offer(after, FOLLOWS[state, initial], kept, node, "K")
            offer(after, FOLLOWS[state, NEEDED[state]], kept + REROLE, node, "R")
        best = after
    return {state: (cost, audits.text(node)) for state, (cost, node) in best.items()}


_PIECE = {"place": pa.int64(), "state": pa.int32(), "initials": pa.string(), "edits": pa.string()}
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, pieces array<struct<place:long,state:int,initials:string,edits:string>>"


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        found = [report(sections) for sections in rows["sections"].to_pylist()]
        columns = {c: pa.array([r[c] for r in found], pa.int64()) for c in _COUNTS}
        yield pa.record_batch({"conv_id": rows["conv_id"], **columns, "audit": pa.array([r["audit"] for r in found], pa.string()), "pieces": pa.array([r["pieces"] for r in found], pa.list_(pa.struct(_PIECE)))})


def report(sections: list[dict]) -> dict:
    """Join a conversation's sections, in order, to its report and its edits.

    From the last section to the first: the cheapest way on from each state. Edits
    of one section never begin one another, so the first section in which two ways
    differ decides between equally cheap ones.
    """
    ahead = {state: INSERT * n for state, n in MISSING.items()}
    ways = []
    for section in reversed(sections):
        options: dict[int, list] = {}
        for path in section["paths"]:
            options.setdefault(path["begin"], []).append((path["cost"] + ahead[path["end"]], path["edits"], path["end"]))
        ways.append({begin: min(some) for begin, some in options.items()})
        ahead = {begin: way[0] for begin, way in ways[-1].items()}
    state, pieces = START, []
    for section, way in zip(sections, reversed(ways), strict=True):
        _, edits, end = way[state]
        pieces.append({"place": section["place"], "state": state, "initials": section["initials"], "edits": edits})
        state = end
    pieces[-1]["edits"] += "I" * MISSING[state]

    initials, faults = ("".join(s[c] for s in sections) for c in ("initials", "faults"))
    numbered = [s for s in sections if s["kinds"]]
    kinds = sum(s["kinds"] for s in numbered) - sum(a["greatest"] == b["least"] for a, b in zip(numbered, numbered[1:], strict=False))
    return {
        "gaps": numbered[-1]["greatest"] - numbered[0]["least"] + 1 - kinds if numbered else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": ahead[START],
        "audit": "".join(p["edits"] for p in pieces),
        "pieces": pieces,
    }


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        kept = [turn for piece in rows.to_pylist() for turn in applied(**piece)]
        place, step, role, inserted = zip(*kept, strict=True) if kept else ((),) * 4
        yield pa.record_batch({"place": pa.array(place, pa.int64()), "step": pa.array(step, pa.int32()), "new_role": pa.array(role, pa.string()), "inserted": pa.array(inserted, pa.bool_())})


def applied(place: int, state: int, initials: str, edits: str) -> Iterator[tuple[int, int, str | None, bool]]:
    """The turns that a section's edits leave: place, step within it, new role if
    it has one, and whether the turn is put in. Turns at the end are put in behind
    the last place."""
    at, step = 0, 0
    for edit in edits:
        step += 1
        if edit != "D":
            initial = initials[at] if edit == "K" else NEEDED[state]
            yield place + min(at, len(initials) - 1), step, None if edit == "K" else ROLES[initial], edit == "I"
            state = FOLLOWS[state, initial]
        at += edit != "I"

"""SimHash groups, ranked search and conversation repair against plain-Python
versions of the same rules. All texts and chat turns are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from ghgpanel.llm import conversations, ranked_search, simhash

SCHEMA = "doc_id long, text string, rank string, term string, tile int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "Of", "é!", "it's", "42", "x\x0by", "中文", "A-b"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, rng.choices(range(1, 69), k=68), k=rng.randint(1, 120))) for _ in range(60)]
    near = [" ".join(t.split()[:-1]) for t in texts[:20]]
    return [None, "", " \n", "one", "One\ttwo", "one two", *texts, *near, *texts[:5], "w1 " * 4000]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", None, i) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _fingerprint(text: str | None) -> int:
    words = _lower(text).split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("parts", [4, 8, 16])
def test_groups_of_near_fingerprints(docs, parts):
    prints = [_fingerprint(t) for t in TEXTS]
    group = list(range(len(prints)))
    for a, one in enumerate(prints):
        for b, other in enumerate(prints[:a]):
            if (one ^ other).bit_count() <= 2:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    expected = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))]
    assert sorted(map(tuple, simhash.near_fingerprints(docs, parts=parts).collect())) == expected


def test_near_fingerprints_of_large_and_odd_tables(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)  # tiles of several blocks
    whole = sorted(map(tuple, simhash.near_fingerprints(docs).collect()))
    assert sorted(map(tuple, simhash.near_fingerprints(docs, parts=8).collect())) == whole
    assert simhash.near_fingerprints(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "x")], "doc_id long, text string")
    assert Counter((r[0], r[2]) for r in simhash.near_fingerprints(rows).collect()) == {(None, 7): 1, (7, 7): 2, (None, None): 1}


def _ranked(items: list[tuple], texts: list[str | None], k: int) -> list[tuple]:
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [Counter(terms.findall(_lower(t))) for t in texts]
    n, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    df = Counter(t for c in counts for t in c)
    found = []
    for item, text in items:
        scores = Counter()
        for term in terms.findall(_lower(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for i, c in enumerate(counts):
                if c[term]:
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (25 + 75 * c.total() * n // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("bounds", [(1 << 20, 256), (60, 2)])
def test_best_documents(spark, docs, monkeypatch, bounds):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", bounds[0])
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", bounds[1])
    items = [(1, "w1 w2 w2 THE unknown"), (2, "the of"), (3, None), (4, "42!w50-w51"), (5, TEXTS[9]), (6, "nowhere")]
    table = spark.createDataFrame([(i, t, 0) for i, t in items] + [(None, "the", 0)], "item_id long, text string, doc_id int")
    found = sorted(map(tuple, ranked_search.best_documents(table, docs, k=4).collect()))
    assert found == _ranked(items, TEXTS, 4)
    assert ranked_search.best_documents(table, docs.limit(0)).count() == 0
    assert ranked_search.best_documents(table.limit(0), docs).count() == 0


def _least_audit(initials: str, faults: str) -> tuple[int, str]:
    """From the end to the start the least cost from each state, then the least
    letter that keeps to it."""
    after, needed, n = conversations.FOLLOWS, conversations.NEEDED, len(initials)

    def moves(at, state):
        to = after[state, needed[state]]
        yield "I", 3, at, to
        if at < n:
            yield "D", 4, at + 1, state
            if faults[at] not in "bd":
                worse = 3 * (faults[at] == "t")
                yield "R", 3 + worse, at + 1, to
                if (state, initials[at]) in after:
                    yield "K", worse, at + 1, after[state, initials[at]]

    costs = {(n, 0): 0, (n, 1): 6, (n, 2): 3, (n, 3): 0}
    for at in reversed(range(n)):
        for state in [0, 1, 2, 3] * 3:
            costs[at, state] = min(c + costs.get((i, s), 99**9) for _, c, i, s in moves(at, state))
    at, state, audit = 0, 0, ""
    while at < n or state not in (0, 3):
        edit, _, at, state = min(m for m in moves(at, state) if m[1] + costs[m[2:]] == costs[at, state])
        audit += edit
    return costs[0, 0], audit


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 7])
def test_cheapest_edits_in_sections(modulus):
    """Audits are least however a conversation is cut, hash collisions included."""
    rng = random.Random(2)
    for _ in range(1500):
        n = rng.randint(1, 14)
        initials, faults = "".join(rng.choices("suuaa?", k=n)), "".join(rng.choices("bdt---", k=n))
        cuts = sorted({0, n, *rng.choices(range(1, n + 1), k=rng.randint(0, 3))})
        sections = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            paths = [{"begin": s, "end": end, "cost": cost, "edits": edits} for s in (range(4) if a else [0]) for end, (cost, edits) in conversations.cheapest_edits(initials[a:b], faults[a:b], s, modulus).items()]
            sections.append({"place": a, "least": None, "greatest": None, "kinds": 0, "initials": initials[a:b], "faults": faults[a:b], "paths": paths})
        found = conversations.report(sections)
        assert (found["cost"], found["audit"]) == _least_audit(initials, faults)


@pytest.mark.parametrize("bits", [12, 1])
def test_repair(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "SECTION_BITS", bits)
    made_up = {
        1: ([(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Yes."), (2, "assistant", "Yes."), (5, "user", "And then")], (2, 0, 1, 1, 1, 8, "KKKDD"), ["system:Be kind.", "user:Hello?", "assistant:Yes."]),
        2: ([(None, "assistant", "Well."), (3, "assistant", "So!")], (0, 0, 0, 0, 1, 3, "RK"), ["user:Well.", "assistant:So!"]),
        3: ([(None, None, None), (None, "user", " \n")], (0, 2, 0, 0, 1, 8, "DD"), []),
        4: ([(7, "user", "Why?")], (0, 0, 0, 0, 0, 3, "KI"), ["user:Why?", "assistant:"]),
    }
    rows = [(c, *turn, "clash") for c, (turns, *_) in made_up.items() for turn in turns] + [(None, 1, "user", "x", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = conversations.repair(turns)
    assert {r[0]: tuple(r[1:]) for r in found.reports.collect()} == {c: report for c, (_, report, _) in made_up.items()}
    repaired = {c: [] for c in made_up}
    for r in found.turns.orderBy("place", "step").collect():
        repaired[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert repaired == {c: kept for c, (*_, kept) in made_up.items()}
    assert conversations.transcript_digests(found.turns).count() == 3
    assert conversations.repair(turns.limit(0)).reports.count() == 0

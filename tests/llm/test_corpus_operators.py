"""The corpus operators against plain-Python versions of the same rules, on
small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ghgpanel.llm import byte_bpe, fingerprints, hash_search, licences, line_runs, near_duplicates, packing, quality, repeats, token_table
from ghgpanel.llm.components import components
from ghgpanel.llm.storage import new_folder

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, source string, start long, row string"


def _made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = [rng.choice(["the", "Of", "é!", "it's", "42", "a***", "中文", "x\x0by"]) + str(i % 37) for i in range(90)]
    passage = " ".join(words[:60])
    texts = [None, "", " ", "a", "\n\n", passage, passage, passage + " end", "start " + passage, " ".join(words[20:])]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(12)]
    return [*texts, "one\ntwo\nthree", "zero\none\ntwo\nfour", "one\ntwo\none\ntwo", "q " * 3000]


TEXTS = _made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, -i, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: r[0])


def _expected_ids(end: int) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_BPE)
    tokenizer.encode_special_tokens = True
    return [x.ids + [end] for x in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_token_table_round_trip(spark, docs, no_docs):
    path = new_folder(spark, "tokens")
    token_table.write_token_table(docs, path, WORD_BPE, end_id=1)
    expected, start = [], 0
    for i, ids in enumerate(_expected_ids(1)):
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    assert _rows(token_table.read_token_table(spark, path), "doc_id", "start", "n_tokens", "ids") == expected
    assert _rows(token_table.read_token_table(spark, path, F.col("doc_id") == 7), "doc_id", "start", "n_tokens", "ids") == expected[7:8]
    empty = new_folder(spark, "tokens")
    token_table.write_token_table(no_docs, empty, WORD_BPE, end_id=1)


def test_byte_bpe_pieces_equal_whole_texts(docs, no_docs):
    coder = byte_bpe._coder(RANKS)[0]
    expected = [(i, coder.encode_ordinary(t or "")) for i, t in enumerate(TEXTS)]
    assert _rows(byte_bpe.encode_documents(docs, RANKS), "doc_id", "ids") == expected
    short_chunks = byte_bpe.encode_documents(docs, RANKS, chunk=40, overlap=16)
    assert _rows(short_chunks, "doc_id", "ids") == expected
    decoded = short_chunks.select("doc_id", byte_bpe.decode("ids", RANKS).alias("bytes"))
    assert [bytes(b).decode() for _, b in _rows(decoded, "doc_id", "bytes")] == [t or "" for t in TEXTS]
    assert byte_bpe.encode_documents(no_docs, RANKS).count() == 0


def test_packing_places_every_id_once(docs, no_docs):
    pieces = packing.pack(docs, WORD_BPE, end_id=2, window=64).collect()
    for i, ids in enumerate(_expected_ids(2)):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p["offset"], p["length"]) for p in pieces if p["sequence_id"] == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        size = sum(n for _, n in own)
        assert size <= 64 and size & (size - 1) == 0
    assert packing.pack(no_docs, WORD_BPE, end_id=2).count() == 0


def test_packing_counts_each_id_once_a_document():
    texts = [[5, 5, 7], [], [7, 9, 7, 5, 5, 5, 5, 5], [9], [49_000, 5]]
    rows = pa.record_batch({"ids": pa.array([np.array(t, "<u2").tobytes() for t in texts], pa.binary())})
    (found,) = packing._document_counts(iter([rows]), WORD_BPE)
    assert found.to_pydict() == {"id": [5, 7, 9, 49_000], "n": [3, 2, 2, 1]}


def test_packing_brings_copies_together(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(3000)]
    common = " ".join(map(str, range(100, 250)))
    texts = [f"{common} " + " ".join(rng.choices(words, k=12)) for _ in range(700)]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string"), WORD_BPE, end_id=2, window=512).collect()
    sequences = [set() for _ in range(1400)]
    for p in pieces:
        sequences[p["doc_id"]].add(p["sequence_id"])
    assert sum(bool(a & b) for a, b in zip(sequences[:700], sequences[700:], strict=True)) > 600


def _without_repeats(units: list[list[str]], window: int) -> list[list[str]]:
    seen, kept = set(), []
    for own in units:
        gone = [False] * len(own)
        for s in range(len(own) - window + 1):
            key = tuple(own[s : s + window])
            if key in seen:
                gone[s : s + window] = [True] * window
            seen.add(key)
        kept.append([u for u, g in zip(own, gone, strict=True) if not g])
    return kept


def test_repeated_passages(docs, no_docs):
    texts = [(t or "").split() for t in TEXTS]
    kept = _without_repeats(texts, 20)
    expected = [(i, None if TEXTS[i] is None else " ".join(k), len(w) - len(k)) for i, (w, k) in enumerate(zip(texts, kept, strict=True))]
    found = repeats.remove_repeats(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert _rows(found, "doc_id", "text", "n_removed") == expected
    as_is = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs, respace=False).collect()}
    assert all(as_is[i] == TEXTS[i] for i, _, removed in expected if not removed)
    assert repeats.remove_repeats(no_docs).count() == 0


def _without_repeated_lines(texts: list[str | None]) -> list[tuple]:
    seen, kept = set(), []
    for i, text in enumerate(texts):
        own = [] if text is None else text.split("\n")
        gone = [False] * len(own)
        for s, line in enumerate(own):
            counts = len(line.strip(" ").encode()) >= (1 if len(own) == 1 else line_runs.LONE_BYTES)
            for key in [(line,)] * counts + [tuple(own[s : s + 2])] * (s + 2 <= len(own)):
                if key in seen:
                    gone[s : s + len(key)] = [True] * len(key)
                seen.add(key)
        kept.append((i, None if text is None else "\n".join(u for u, g in zip(own, gone, strict=True) if not g), len(own), sum(gone)))
    return kept


def test_repeated_lines(docs, no_docs):
    assert _rows(line_runs.remove_line_runs(docs), "doc_id", "text", "n_lines", "n_removed") == _without_repeated_lines(TEXTS)
    assert line_runs.remove_line_runs(no_docs).count() == 0


def test_shared_footer_below_differing_texts(spark):
    footer = "All rights reserved by the made-up press."
    texts = [f"first\n{footer}", f"second\n{footer}\nYes.", f"third\nYes.\n{footer}\n{footer}", footer, "Short.", "Short.", f"{footer}\nShort."]
    found = line_runs.remove_line_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert _rows(found, "doc_id", "text") == list(enumerate([texts[0], "second\nYes.", "third\nYes.", "", "Short.", "", "Short."]))


def test_near_duplicates(docs, no_docs):
    sets = []
    for text in TEXTS:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    expected = [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]
    assert _rows(near_duplicates.near_duplicates(docs), "doc_id", "n_shingles", "component_id") == expected
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_frequent_phrases_alone_bring_no_texts_together(spark):
    phrases = " ".join(f"common{i}" for i in range(12))
    texts = [" ".join([phrases, *(f"t{i}w{j}" for j in range(300))]) for i in range(60)]
    texts.append(f"{texts[0]} end")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = near_duplicates._members(rows, 5, 80)
    assert members.select("set").distinct().count() == 2
    assert members.groupBy("word").count().where("count <> 2").isEmpty()


def test_near_duplicates_among_many_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 3)
    rng = random.Random(5)
    texts = []
    for i in range(60):  # a made-up text with one to four words changed
        words = [f"w{k}" for k in range(90)]
        for k in range(rng.randint(1, 4)):
            words[rng.randrange(90)] = f"edit{i}-{k}"
        texts.append(" ".join(words[: rng.choice([90, 90, 85])]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if 100 * len(one & other) >= 80 * len(one | other):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 1 < len(set(group)) < 60 and [r[2] for r in _rows(found, "doc_id", "n_shingles", "component_id")] == group


def test_own_shingles_are_counted_from_a_dozen_edited_copies_on(spark):
    texts = spark.createDataFrame([(i, f"one two three four five six edit{i}") for i in range(12)], "doc_id long, text string")
    bits = ", ".join(f"{c} long" for c in near_duplicates.SKETCH)
    sets = texts.mapInArrow(partial(near_duplicates._sets, shingle=5), f"doc_id long, set long, n_shingles long, sketch binary, {bits}").cache()
    own = near_duplicates._own_shingles(sets.selectExpr("7L AS word", "set"), texts, sets.withColumnRenamed("doc_id", "least_id"), 5)
    assert [r["own"] for r in own.collect()] == [1] * 12


def test_sets_with_too_many_shingles_of_their_own_are_not_compared(spark):
    bits = [f"0L AS {c}" for c in near_duplicates.SKETCH]
    placed = spark.range(200).selectExpr("7L AS word", "id AS set", "id AS component", "100L AS n", "IF(id < 2, 100L, 80L) AS shared", *bits)
    assert [tuple(r) for r in near_duplicates._apart(placed, 85).collect()] == [(0, 1)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(70, 71), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 1) for i in range(1, 61)} | {(70, 70), (71, 70)}


def test_licence_statements(spark, no_docs):
    texts = ["Released under the MIT License. under the mit license", None, "cc by-nc", "apache license version 3", "licensed under the GNU General Public License, version 3."]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    expected = [(0, 2, 1, 5, "mit", "mit"), (1, 0, None, None, "", ""), (2, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (3, 0, None, None, "", ""), (4, 0, None, None, "", "gpl-3")]
    assert _rows(found, "doc_id", "n_base", "first_word", "last_word", "base_labels", "labels") == expected
    assert licences.scan_licences(no_docs).count() == 0


def test_licence_statements_with_one_edit(spark):
    rows = []
    for statement, label in licences.STATEMENTS.items():
        words = re.findall(r"\w+", statement)
        for i in range(1, len(words)):
            rows.append((" ".join(["so", *words[:i], "software", *words[i:], "so"]), label))
            if words[i].lower() not in licences.TELLING[label].split():
                rows += [(" ".join([*words[:i], *put, *words[i + 1 :]]), label) for put in ([], ["thing"])]
    # Made-up mentions of other licences, each one word from a known statement.
    rows += [(f"Licensed under {name}", "") for name in ("the Artistic License, Version 2.0", "the GNU General Public License, version 2", "the GNU Lesser General Public License, version 3", "a Creative Commons Attribution-ShareAlike 4.0 International License")]
    found = licences.scan_licences(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string"))
    wrong = [(rows[i], labels) for i, labels in _rows(found, "doc_id", "labels") if labels != rows[i][1]]
    assert not wrong


def test_fingerprints_follow_the_text(spark, docs, no_docs):
    rng = random.Random(8)
    text = " ".join(str(rng.random()) for _ in range(300))
    pair = spark.createDataFrame([(text, "inserted " + text, "x" * 500, None)], "a string, b string, c string, d string")
    compared = {"same": ("fa", "fa"), "shifted": ("fa", "fb"), "other": ("fa", "fc"), "none": ("fa", "fd")}
    found = fingerprints.add_fingerprints(pair, {"fa": "a", "fb": "b", "fc": "c", "fd": "d"}, compared).first()
    assert found["same"] == 1 and found["shifted"] > 0.9 and found["other"] == found["none"] == 0
    whole = fingerprints.add_fingerprints(docs, {"source": "text"})
    assert dict(_rows(whole, "doc_id", "source")) == dict(enumerate(fingerprints.fingerprint(pa.array(TEXTS))))
    assert fingerprints.add_fingerprints(no_docs, {"f": "text"}).count() == 0


def test_likeness_is_the_common_share_of_the_longer_set():
    chunks = [("0000000a", 16), ("0000000b", 40), ("0000000c", 24), ("0000000d", 60)]
    one, other = ("".join(f"{d}{n:04x}" for d, n in some) for some in (chunks[:3], chunks[1:]))
    assert fingerprints.likeness(one, other) == (40 + 24) / (40 + 24 + 60)
    assert fingerprints.likeness("", "") == 1 and fingerprints.likeness("", one) == 0


def test_quality_rules_on_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = quality.with_statistics(spark.read.parquet(f"{data}/documents.parquet")).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").persist()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit(rows.where(~held_out))
    scored = rows.where(held_out).select("quality", (model.score() >= 0.5).cast("int").alias("predicted"))
    assert scored.where("quality = predicted").count() >= 0.95 * scored.count()
    assert quality.fit(rows.limit(0)).rules == ()


def test_nearest_vectors(spark):
    rng = random.Random(4)
    vectors = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(400)]
    vectors[7] = vectors[0]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = hash_search.nearest(table, F.col("vec_id") % 100 == 0, k=5).collect()
    hits = 0
    for q in range(0, 400, 100):
        exact = sorted((sum((a - b) ** 2 for a, b in zip(vectors[q], v, strict=True)) ** 0.5, i) for i, v in enumerate(vectors) if i != q)[:5]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in exact} & {r["vec_id"] for r in own})
    assert hits >= 18
    assert hash_search.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_id_checksums(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [])], "doc_id long, ids array<int>")
    assert _rows(token_table.id_checksums(rows), "doc_id", "ids_crc32") == [(1, zlib.crc32(b"\1\0\0\0\2\0\0\0")), (2, 0)]

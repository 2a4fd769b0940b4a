"""Licence statements in texts, found by diagonal voting.

Every run of three words of every text is joined with the runs of known
statements. A match at word p of a text and word q of a statement is a vote
for the diagonal p - q. A statement that stands in a text word for word gets
all its votes on one diagonal; one with words put in or left out gets them on
neighbouring ones, which are merged into a span. One edit breaks up to three
runs, most of a short statement, so the words around a match are then compared
with the statement's. Words that tell a licence from others must all agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgpanel.llm.text import LOWER, find_words, gram_hashes, gram_starts, slices, text_bytes, word_hashes

GRAM_WORDS = 3

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Statements by which works are put under a licence.
STATEMENTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "you may not use this file except in compliance with the License": "apache-2",
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
    "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
}

# Words that tell a licence from others with nearly the same statement: none of
# them may be put in, left out or changed.
_VARIANTS = "noncommercial sharealike noderivatives noderivs nc sa nd"
TELLING = {"mit": "not", "apache-2": "apache 2", "gpl-3": "3 lesser library affero", "cc-by-nc": _VARIANTS, "cc-by": _VARIANTS, "bsd": "not"}

# A span counts with at most so many words put in, left out or changed, or with
# this share of the statement's word runs; how many words it may bridge.
MOST_EDITS = 1
LEAST_SHARE = 0.8
BRIDGED_WORDS = 3

# Digits, a-z (after lower-casing) and every byte of a non-ASCII character.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, statements: dict[str, str] = STATEMENTS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the places of ``phrases``
    (``n_base``, ``first_word`` and ``last_word`` of their starts,
    ``base_labels``), ``labels`` with those of ``statements`` added, and
    ``score``, the largest share of a phrase or statement found (0 if none).

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. A null text counts as empty; rows with a repeated id are judged
    each; other columns are ignored. Phrases and statements need at least three
    words.
    """
    spark = docs.sparkSession
    known = [(text, label, exact) for texts, exact in ((phrases, True), (statements, False)) for text, label in texts.items()]
    words = _words(pa.array([text for text, _, _ in known]))
    grams, starts = gram_hashes(word_hashes(words), GRAM_WORDS), np.flatnonzero(gram_starts(words.first, GRAM_WORDS))
    sizes = np.diff(words.first) - GRAM_WORDS + 1
    if (sizes < 1).any():
        raise ValueError(f"phrases and statements need at least {GRAM_WORDS} words")
    # One character for each known word, so that edits of words are edits of text.
    telling = {label: word_hashes(_words(pa.array([TELLING.get(label, "")]))) for _, label, _ in known}
    hashes = word_hashes(words)
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), hashes, *telling.values()]))
    coded = [_characters(_codes(hashes[a:b], vocabulary)).tobytes().decode() for a, b in zip(words.first, words.first[1:], strict=False)]
    others = {label: f"[^x{_characters(_codes(own, vocabulary)).tobytes().decode()}]" for label, own in telling.items()}
    reach = int(sizes.max(initial=0)) + GRAM_WORDS + 1
    places = [(int(grams[s].view(np.int64)), int(t), int(s - words.first[t]), int(sizes[t]), known[t][1], known[t][2], coded[t], others[known[t][1]]) for s, t in zip(starts, words.text_of_word()[starts], strict=True)]
    # The statements' words are in the caller's arguments, so this side is small.
    templates = F.broadcast(spark.createDataFrame(places, "gram long, template int, place int, size int, label string, exact boolean, statement string, others string"))

    rolled = docs.select("doc_id", "text").mapInArrow(partial(_grams, known=np.unique(grams[starts]), vocabulary=vocabulary, reach=reach), f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, word int, gram long, n_words long, around string")
    votes = rolled.join(templates, "gram", "left").where("template is not null or n_words is not null")
    keys = ["row", "template", "size", "label", "exact"]
    diagonals = votes.groupBy(*keys, "statement", "others", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count("template").alias("votes"), F.first(F.struct("word", "around")).alias("seen")
    )
    diagonals = diagonals.withColumn("edits", F.when(~F.col("exact"), _edits(reach)))
    # Phrases must stand word for word; diagonals of statements merge.
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > BRIDGED_WORDS), F.lit(True))
    spans = diagonals.withColumn("span", F.sum(apart.cast("int")).over(near)).groupBy(*keys, "span").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.min("diagonal").alias("start"), F.least(F.lit(1.0), F.sum("votes") / F.col("size")).alias("share"), F.min("edits").alias("edits")
    )
    base = F.col("exact") & (F.col("share") == 1)
    found = base | (~F.col("exact") & F.col("edits").isNotNull() & ((F.col("edits") <= MOST_EDITS) | (F.col("share") >= LEAST_SHARE)))

    def labels(where):
        return F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")

    return (
        spans.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            labels(base).alias("base_labels"),
            labels(found).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def _edits(reach: int) -> Column:
    """Least number of words to change for the statement to stand where the
    diagonal says, or a word beside; null if telling words differ there."""
    begin, length = reach + 1 + F.col("diagonal") - F.col("seen.word"), F.char_length("statement")

    def told(text: Column) -> Column:
        return F.regexp_replace(text, F.col("others"), F.lit(""))

    spans = [F.substring(F.col("seen.around"), begin + a, length + n) for a in (-1, 0, 1) for n in (-1, 0, 1)]
    return F.least(*(F.when(told(span) == told(F.col("statement")), F.levenshtein(span, F.col("statement"))) for span in spans))


def _codes(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Number of each word in the sorted vocabulary from 1, or 0."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def _characters(codes: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of one character for each code, from U+0800 on."""
    c = codes + 0x800
    return np.stack([0xE0 | c >> 12, 0x80 | c >> 6 & 63, 0x80 | c & 63], axis=-1).astype(np.uint8)


def _words(texts: pa.Array):
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    return find_words(data, bounds, _IN_WORD[data])


def _grams(batches: Iterator[pa.RecordBatch], known: np.ndarray, vocabulary: np.ndarray, reach: int) -> Iterator[pa.RecordBatch]:
    """Every word run of every text, those in ``known`` with the ``reach`` words
    before and after their start, and one row per text with its word count."""
    row = TaskContext.get().partitionId() << 36
    for rows in slices(batches):
        words = _words(rows["text"])
        starts = np.flatnonzero(gram_starts(words.first, GRAM_WORDS))
        text = words.text_of_word()[starts]
        n, own = len(starts), np.arange(rows.num_rows)
        all_texts = np.concatenate([text, own])
        hashes = word_hashes(words)
        grams = gram_hashes(hashes, GRAM_WORDS)[starts]
        hits = np.flatnonzero(_codes(grams, known)) if len(known) else starts[:0]
        at = starts[hits, None] + np.arange(-reach, reach)
        inside = (at >= words.first[text[hits], None]) & (at < words.first[text[hits] + 1, None])
        around = np.zeros(at.shape, np.int64)
        around[inside] = _codes(hashes[at[inside]], vocabulary)
        sizes = np.zeros(len(all_texts) + 1, np.int32)
        sizes[hits + 1] = 3 * 2 * reach
        yield pa.record_batch(
            {
                "row": row + all_texts,
                "doc_id": rows["doc_id"].take(pa.array(all_texts)),
                "word": pa.array(np.concatenate([starts - words.first[text], own]).astype(np.int32), mask=np.arange(n + len(own)) >= n),
                "gram": pa.array(np.concatenate([grams.view(np.int64), own]), mask=np.arange(n + len(own)) >= n),
                "n_words": pa.array(np.concatenate([starts, np.diff(words.first)]), mask=np.arange(n + len(own)) < n),
                "around": pa.StringArray.from_buffers(len(all_texts), pa.py_buffer(np.cumsum(sizes, dtype=np.int32)), pa.py_buffer(_characters(around).tobytes())),
            }
        )
        row += rows.num_rows

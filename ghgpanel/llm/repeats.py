"""Removal of word passages that stand earlier in the corpus (seed and extend).

Seeds: in every window of words the least hash of a short word run is its
anchor (winnowing), so equal windows have equal anchors. Only anchors that
occur more than once can lie in a repeat. Extension: the words around a seed
are compared with those around the other occurrences, first over the whole
block of windows that share the anchor, and where that differs, window by
window. Occurrences are compared by hash with the first of their kind, never
with one another, so a passage that a third of all documents share costs as
many rows as it has occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.llm.storage import stored
from ghgpanel.llm.text import Words, gram_hashes, gram_starts, joined_words, run_hashes, slices, split_words, word_hashes

WINDOW = 20
ANCHOR_WORDS = 6


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR_WORDS, respace: bool = True) -> DataFrame:
    """Remove each word that lies in a run of ``window`` words which also
    starts earlier: in a document of smaller ``doc_id``, or earlier in the same.

    Returns all columns of ``docs`` with ``text`` made of the kept words, one
    space between them, and adds ``n_words`` and ``n_removed``; without
    ``respace``, texts that lose nothing stay as they are. Words stand between
    white space. A null text has no words and stays null. Rows without
    ``doc_id`` stay whole and are not compared. Ids should be unique: where rows
    share one, what is repeated in one of them goes from the same place in all.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    blocks = texts.mapInArrow(partial(_blocks, window=window, anchor=anchor), "anchor long, block long, doc_id long, start long, windows int")
    # Stored, as are the first places below, so that both sides of a join are
    # shuffled for it alone and a frequent key's rows can be split over tasks.
    often = stored(blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor"), "repeat_anchors")
    seeds = stored(blocks.join(often, "anchor"), "repeat_seeds")

    first = stored(seeds.groupBy("anchor", "block").agg(F.min(_place()).alias("first")), "repeat_firsts")
    seeds = seeds.join(first, ["anchor", "block"])
    later = seeds.where(_place() > F.col("first")).select("doc_id", "start", "windows")

    # Blocks that are the first of their kind may still share some windows with
    # other blocks around the same anchor.
    varied = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    opened = seeds.where(_place() == F.col("first")).join(varied, "anchor").groupBy("doc_id").agg(_spans().alias("spans"))
    windows = texts.join(opened, "doc_id").mapInArrow(partial(_windows, window=window), "hash long, doc_id long, start long")
    windows = stored(windows, "repeat_windows")
    first = stored(windows.groupBy("hash").agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1"), "repeat_firsts")
    more = windows.join(first, "hash").where(_place() > F.col("first")).select("doc_id", "start", F.lit(1).alias("windows"))

    spans = later.union(more).groupBy("doc_id").agg(_spans().alias("_spans"))
    kept = docs.drop("n_words", "n_removed", "_spans").join(spans, "doc_id", "left")
    fields = [f for f in kept.schema if f.name != "_spans"]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return kept.mapInArrow(partial(_without, window=window, respace=respace), schema)


def _place() -> Column:
    """Order of a span in the corpus as one number, which hash aggregation can
    keep the least of: the document, then the word."""
    return F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 40).cast("decimal(13,0)") + F.col("start").cast("decimal(13,0)")


def _spans() -> Column:
    return F.collect_list(F.struct(F.col("start").cast("long").alias("start"), F.col("windows").cast("long").alias("windows")))


def _blocks(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        words = split_words(rows["text"])
        hashes = word_hashes(words)
        starts = np.flatnonzero(gram_starts(words.first, window))
        if not len(starts):
            continue
        grams = gram_hashes(hashes, anchor)
        least = _first_least(grams, window - anchor + 1)[starts]
        text = words.text_of_word()[starts]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(text) != 0)]))
        windows = np.diff(np.append(new, len(starts)))
        begin = starts[new]
        yield pa.record_batch(
            {
                "anchor": grams[least[new]].view(np.int64),
                "block": run_hashes(hashes, begin, begin + windows + window - 1).view(np.int64),
                "doc_id": rows["doc_id"].take(pa.array(text[new])),
                "start": begin - words.first[text[new]],
                "windows": windows.astype(np.int32),
            }
        )


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the least of the ``width`` values from there on
    stands (the first of equals). Built up by doubling the width."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = at[step:]
        now = at[: len(later)]
        at = np.where(values[later] < values[now], later, now)
        reach += step
    return at


def _span_words(words: Words, spans: pa.Array, extra: int) -> np.ndarray:
    """Flags the words from each span's start to ``extra`` beyond its windows."""
    spans = pa.concat_arrays([spans])
    parts = spans.flatten()
    text = np.repeat(np.arange(len(spans)), np.asarray(spans.value_lengths().fill_null(0)))
    start = np.minimum(words.first[text] + np.asarray(parts.field("start")), words.first[text + 1])
    end = np.minimum(start + np.asarray(parts.field("windows")) + extra, words.first[text + 1])
    depth = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth)[:-1] > 0


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        words = split_words(rows["text"])
        starts = np.flatnonzero(_span_words(words, rows["spans"], 0))
        text = words.text_of_word()[starts]
        inside = starts + window <= words.first[text + 1]
        starts, text = starts[inside], text[inside]
        hashes = run_hashes(word_hashes(words), starts, starts + window).view(np.int64)
        yield pa.record_batch({"hash": hashes, "doc_id": rows["doc_id"].take(pa.array(text)), "start": starts - words.first[text]})


def _without(batches: Iterator[pa.RecordBatch], window: int, respace: bool) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        words = split_words(rows["text"])
        gone = _span_words(words, rows["_spans"], window - 1)
        text = joined_words(words, ~gone).cast(rows["text"].type)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        changed = pc.and_(rows["text"].is_valid(), pa.array((removed > 0) | respace))
        text = pc.if_else(changed, text, rows["text"])
        names = [n for n in rows.schema.names if n != "_spans"]
        columns = [text if n == "text" else rows[n] for n in names]
        yield pa.record_batch([*columns, pa.array(np.diff(words.first)), pa.array(removed)], [*names, "n_words", "n_removed"])

"""Ranked lexical search by pipelined term partitioning.

Every term has one owner, and the owners answer one after the other: those of
rare terms first. A bundle of items visits them with its accumulators, the scores
so far of the documents that may still be among the best. Each owner adds what
its terms contribute and drops the documents that the terms still to come can't
lift into the items' best ones. Rare terms weigh most, so few documents are left
when the common terms' long lists are read.

Documents are dealt over blocks, and a bundle has accumulators of its own in each
block, so no task holds all that a common term or an item has to say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgpanel.llm.storage import stored
from ghgpanel.llm.text import LOWER, find_words, slices, text_bytes, word_hashes

# Letters and digits of ASCII, and all other characters.
TERM_BYTES = np.ones(256, bool)
TERM_BYTES[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False

# An owner's terms are in at most this share of the documents; the last owner has
# the rest.
OWNER_SHARES = (1 / 64, 1 / 8, 1 / 2)
BUNDLE_ITEMS = 256
BLOCK_POSTINGS = 1 << 18

_ASKED = "item_id long, term long, times long, weight long, most long, owner int"
_BUNDLE = f"bundle int, block int, asked array<struct<{_ASKED.replace(' ', ':').replace(',:', ',')}>>, items array<long>, docs array<long>, scores array<long>"


def index_terms(texts: DataFrame, key: str) -> DataFrame:
    """Rows ``key, n_terms, terms, times``, stored: each text's distinct terms
    (as 64-bit hashes, A-Z lower-cased) and how often it has them. Rows without a
    key are left out; a null text has no terms."""
    rows = texts.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _counted(batch, key)

    return stored(rows.mapInArrow(count, f"{key} long, n_terms long, terms array<long>, times array<long>"), "terms")


def _counted(rows: pa.RecordBatch, key: str) -> pa.RecordBatch:
    data, bounds = text_bytes(rows["text"])
    words = find_words(LOWER[data], bounds, TERM_BYTES[data])
    coded = pa.array(word_hashes(words)).dictionary_encode()
    kinds = max(1, len(coded.dictionary))
    pairs, times = np.unique(words.text_of_word() * kinds + np.asarray(coded.indices), return_counts=True)
    first = pa.array(np.searchsorted(pairs, np.arange(rows.num_rows + 1) * kinds).astype(np.int32))
    terms = np.asarray(coded.dictionary).view(np.int64)[pairs % kinds]
    lists = [pa.ListArray.from_arrays(first, pa.array(values)) for values in (terms, times)]
    return pa.record_batch([rows[key], pa.array(np.diff(words.first)), *lists], [key, "n_terms", "terms", "times"])


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """Rows ``item_id, rank, doc_id, score``: each item's ``k`` documents of
    highest score above 0, equal scores by ascending ``doc_id``.

    A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))), and it adds weight
    * (10^9 tf div (1000 tf + 8 m)) for each time that the item has it, where m is
    25 + 75 n N div L: N documents with a term, L terms in all, n in the document.

    Items and documents without an id take no part, nor do those without terms.
    Items that share an id are one item with the terms of all; documents that
    share one count one by one, and their scores are added. Other columns are
    ignored.
    """
    index = index_terms(docs, "doc_id")
    n_docs, n_terms = index.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = index_terms(items, "item_id").select("item_id", F.inline(F.arrays_zip("terms", "times")))
    asked = stored(asked.groupBy("item_id", F.col("terms").alias("term")).agg(F.sum("times").alias("times")), "item_terms")

    factor = F.expr(f"(1000000000 * times) div (1000 * times + 8 * (25 + (75 * n_terms * {n_docs}L) div {max(1, n_terms)}L))")
    postings = index.select("doc_id", "n_terms", F.inline(F.arrays_zip("terms", "times"))).withColumnRenamed("terms", "term")
    postings = stored(postings.join(asked.select("term").distinct(), "term").select("term", "doc_id", factor.alias("factor")), "postings")
    terms = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("factor").alias("most"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES)
    terms = stored(terms.select("term", "df", "most", weight.alias("weight"), owner.alias("owner")), "term_weights")

    bundles = -(-asked.select("item_id").distinct().count() // BUNDLE_ITEMS) or 1
    blocks = -(-(terms.agg(F.sum("df")).first()[0] or 0) // BLOCK_POSTINGS) or 1
    asked = asked.join(terms, "term").withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int"))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    nothing = F.array().cast("array<long>")
    state = asked.groupBy("bundle").agg(F.collect_list(F.struct(*(part.split()[0] for part in _ASKED.split(", ")))).alias("asked"))
    state = state.select("bundle", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "asked", *(nothing.alias(c) for c in ("items", "docs", "scores")))
    for stage in range(len(OWNER_SHARES) + 1):
        wanted = asked.where(F.col("owner") == stage).select("bundle", "term").distinct()
        owned = postings.join(wanted, "term").select(F.col("bundle").alias("bundle"), block, "term", "doc_id", "factor")
        state = state.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(_visit(stage, k), _BUNDLE)

    found = state.select(F.inline(F.arrays_zip("items", "docs", "scores"))).toDF("item_id", "doc_id", "score")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _visit(stage: int, k: int):
    """What the owner of this stage does with a bundle in one block."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundle.num_rows:
            return bundle
        asked = bundle["asked"].combine_chunks().flatten()
        asked = {f.name: np.asarray(asked.field(f.name)) for f in asked.type}
        held = [np.asarray(bundle[c].combine_chunks().flatten()) for c in ("items", "docs", "scores")]
        columns = [pa.array([list_], pa.list_(pa.int64())) for list_ in add_owned(asked, held, *(postings[c].to_numpy() for c in ("term", "doc_id", "factor")), stage, k)]
        terms = bundle["asked"].cast(pa.list_(bundle["asked"].type.value_type))  # as nullable as the schema says
        return pa.table([bundle["bundle"], bundle["block"], terms, *columns], ["bundle", "block", "asked", "items", "docs", "scores"])

    return add


def add_owned(asked: dict[str, np.ndarray], held: list[np.ndarray], term: np.ndarray, doc: np.ndarray, factor: np.ndarray, stage: int, k: int) -> list[np.ndarray]:
    """Accumulators (items, documents, scores) after the terms of ``stage``.

    ``asked`` has a row for each item and term, ``held`` the accumulators so far.
    A document stays while its score and the most that later terms can add reach
    the item's k-th best score. After the last stage the k best are left.
    """
    order = np.argsort(term, kind="stable")
    term, factor = term[order], factor[order]
    names, at = np.unique(np.concatenate([doc[order], held[1]]), return_inverse=True)
    at, held_at = at[: len(term)], at[len(term) :]
    last = stage == len(OWNER_SHARES)
    bound = asked["times"] * asked["weight"] * asked["most"]
    kept = []
    for item in np.unique(asked["item_id"]):
        own = asked["item_id"] == item
        score = np.zeros(len(names), np.int64)
        mine = held[0] == item
        score[held_at[mine]] = held[2][mine]
        best = np.sort(held[2][mine])[-k:]
        # Documents not held so far have only the terms from this stage on.
        closed = len(best) == k and bound[own & (asked["owner"] >= stage)].sum() < best[0]
        absent = score == 0
        for i in np.flatnonzero(own & (asked["owner"] == stage)):
            a, b = np.searchsorted(term, asked["term"][i], "left"), np.searchsorted(term, asked["term"][i], "right")
            np.add.at(score, at[a:b], factor[a:b] * (asked["times"][i] * asked["weight"][i]))
        if closed:
            score[absent] = 0
        found = np.flatnonzero(score)
        if len(found) > k:
            least = np.partition(score[found], len(found) - k)[len(found) - k]
            found = found[score[found] + bound[own & (asked["owner"] > stage)].sum() >= least]
        if last:
            found = found[np.lexsort((names[found], -score[found]))[:k]]
        kept.append((np.full(len(found), item), names[found], score[found]))
    return [np.concatenate(x) for x in zip(*kept, strict=True)]

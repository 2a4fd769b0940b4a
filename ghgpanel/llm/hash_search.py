"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned on a sample turns vectors into codes of up to 64 bits whose
Hamming distance follows the vectors' distance. Codes are cut into bytes, each
with a table of its own. Codes within a radius r of a query differ from it in
at most r / bytes bits of some byte (pigeonhole), so looking up the values
near the query's in every table finds all of them. These are ranked by their
true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors that the codes are learned on at most, chosen by a hash of their id.
SAMPLE_ROWS = 10_000
ROTATION_STEPS = 40
# Share of the sample's true neighbours that the radius must take in.
TARGET_RECALL = 0.98
SHARD_VECTORS = 8192
GROUP_QUERIES = 1024

_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class Codes(NamedTuple):
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds:
    ``query_id, rank, vec_id, score`` with the Euclidean distance as ``score``,
    ties to the smaller ``vec_id``; fewer only if there are fewer rows.

    Rows without id or vector take no part, nor do zero vectors, those with a
    null or non-finite component, and those of another length than most.
    ``vec_id`` is an integer; rows that share one are not each other's
    neighbours. Other columns are ignored.
    """
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select("vec_id", value.alias("vector"), is_query.alias("asked"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = sizes or (0, 0)
    rows = rows.where(F.size("vector") == size)
    codes = learn_codes(_matrix([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()], size), k)

    # Every group of queries visits every shard of vectors.
    shards = max(1, -(-total // SHARD_VECTORS))
    packed = "shard int, ids binary, vectors binary"
    indexed = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).repartition("shard").sortWithinPartitions("shard")
    indexed = indexed.select("shard", "vec_id", "vector").mapInArrow(partial(_packed, at_most=None), packed)
    asked = rows.where("asked").select(F.lit(0).alias("shard"), "vec_id", "vector").mapInArrow(partial(_packed, at_most=GROUP_QUERIES), packed)
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    found = asked.join(indexed, "shard").mapInArrow(partial(_search, codes=codes, size=size, k=k), "query_id long, vec_id long, score double")

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def learn_codes(sample: np.ndarray, k: int) -> Codes:
    """Principal axes, rotated so that their signs lose least (iterative
    quantisation), and the radius that holds the sample's ``k`` nearest."""
    n, size = sample.shape
    bits = 8 * -(-max(1, min(size, 64)) // 8)
    mean = sample.mean(0) if n else np.zeros(size)
    centred = sample - mean
    axes = np.zeros((size, bits))
    axes[:, : min(size, bits)] = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    flat = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(bits, bits)))[0]
    for _ in range(ROTATION_STEPS if n else 0):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    codes = Codes(mean, axes @ turn, bits)
    if n < 2:
        return codes
    own, gaps = codes.of(sample), []
    for i in range(0, n, max(1, n // 200)):
        distance = ((sample - sample[i]) ** 2).sum(1)
        distance[i] = np.inf
        near = np.argsort(distance)[: min(k, n - 1)]
        gaps.append(_ONES[own[near] ^ own[i]].sum(1))
    return codes._replace(radius=int(np.quantile(np.concatenate(gaps), TARGET_RECALL, method="higher")))


def _matrix(vectors: list, size: int) -> np.ndarray:
    return np.array(vectors, np.float64).reshape(len(vectors), size)


def _packed(batches: Iterator[pa.RecordBatch], at_most: int | None) -> Iterator[pa.RecordBatch]:
    """Pack rows that follow each other and share a shard into one row, or into
    rows of ``at_most`` vectors."""
    shard, ids, vectors, held = None, [], [], 0

    def row():
        return pa.record_batch({"shard": pa.array([shard], pa.int32()), "ids": [b"".join(ids)], "vectors": [b"".join(vectors)]})

    for rows in batches:
        of = np.asarray(rows["shard"])
        cuts = set((np.flatnonzero(np.diff(of)) + 1).tolist()) | set(range(0, len(of), at_most or len(of) or 1)) | {len(of)}
        cuts = sorted(cuts)
        size = len(rows["vector"].flatten()) // max(1, len(of))
        values = np.asarray(rows["vector"].flatten()).reshape(-1, size) if len(of) else None
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and (of[a] != shard or (at_most and held + b - a > at_most)):
                yield row()
                ids, vectors, held = [], [], 0
            shard = int(of[a])
            ids.append(np.asarray(rows["vec_id"])[a:b].astype("<i8").tobytes())
            vectors.append(values[a:b].tobytes())
            held += b - a
    if held:
        yield row()


def _search(batches: Iterator[pa.RecordBatch], codes: Codes, size: int, k: int) -> Iterator[pa.RecordBatch]:
    shard, index = None, None
    for rows in batches:
        for i in range(rows.num_rows):
            if index is None or rows["shard"][i].as_py() != shard:
                shard = rows["shard"][i].as_py()
                index = CodeIndex(np.frombuffer(rows["ids"][i].as_buffer(), "<i8"), np.frombuffer(rows["vectors"][i].as_buffer()).reshape(-1, size), codes)
            queries = np.frombuffer(rows["queries"][i].as_buffer()).reshape(-1, size)
            query_ids = np.frombuffer(rows["query_ids"][i].as_buffer(), "<i8")
            found = [index.nearest(q, v, c, k) for q, v, c in zip(query_ids, queries, codes.of(queries), strict=True)]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, [len(ids) for ids, _ in found]),
                    "vec_id": np.concatenate([ids for ids, _ in found]),
                    "score": np.concatenate([scores for _, scores in found]),
                }
            )


class CodeIndex:
    """A shard's vectors with one table per byte of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.vectors, self.codes, self.radius = ids, vectors, codes.of(vectors), codes.radius
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.first = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(self.codes.T, self.order.T, strict=True)]
        self.near = np.flatnonzero(_ONES <= self.radius // self.codes.shape[1])

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        hit = np.zeros(len(self.ids), bool)
        for byte, order, first in zip(code, self.order.T, self.first, strict=True):
            for value in self.near ^ byte:
                hit[order[first[value] : first[value + 1]]] = True
        at = np.flatnonzero(hit)
        at = at[_ONES[self.codes[at] ^ code].sum(1) <= self.radius]
        at = at[self.ids[at] != query_id]
        if len(at) < k:  # too few within the radius: the nearest codes at any distance
            at = np.flatnonzero(self.ids != query_id)
            gap = _ONES[self.codes[at] ^ code].sum(1)
            at = at[gap <= np.sort(gap)[min(k, len(at)) - 1]] if len(at) else at
        distance = np.sqrt(((self.vectors[at] - query) ** 2).sum(1))
        best = np.lexsort((self.ids[at], distance))[:k]
        return self.ids[at][best], distance[best]

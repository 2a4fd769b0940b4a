"""Token ids of a corpus as an ORC table.

Documents are encoded in the order of their ids and written as ORC: the ids
of a document are one array of integers, which ORC run-length encodes. Each
file covers a range of document ids, each stripe and row group within it keeps
the least and greatest id and a Bloom filter of them, so a reader of a few
documents skips the rest, and a reader of all takes stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.llm.text import slices
from ghgpanel.llm.tokens import with_end, word_encoder

STRIPE_BYTES = 32 << 20
ROWS_PER_INDEX_ENTRY = 1000


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of every document, append ``end_id`` and write the ids
    to ``path`` in ascending ``doc_id`` order (a null id first, rows with one
    id by their text). A null text counts as empty; other columns are ignored.
    ``tokenizer`` is the path of a tokenizers file on every worker.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
    encoded = ordered.mapInArrow(partial(_encode_part, tokenizer=tokenizer, end_id=end_id), schema)
    options = {
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": "0.01",
        "orc.stripe.size": STRIPE_BYTES,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "compression": "zstd",
    }
    encoded.write.options(**options).orc(path)


def _encode_part(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part, written = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
    for rows in slices(batches):
        ids, bounds = with_end(*encoder.encode(rows["text"]), end_id)
        yield pa.record_batch(
            {
                "part": pa.array(np.full(len(rows), part, np.int32)),
                "part_start": pa.array(written + bounds[:-1]),
                "doc_id": rows["doc_id"],
                "n_tokens": pa.array(np.diff(bounds)),
                "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
            }
        )
        written += len(ids)


def read_token_table(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Rows ``doc_id, start, n_tokens, ids`` of a token table; ``start`` counts
    the ids of all documents before this one. A condition ``where`` on
    ``doc_id`` is checked against the files' metadata before rows are read."""
    table = spark.read.orc(path)
    total = table.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each file, so this side is always small.
    starts = F.broadcast(total.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    rows = table if where is None else table.where(where)
    return rows.join(starts, "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian
    unsigned 32-bit integers."""
    kept = [f for f in tokens.schema if f.name != "ids"]
    return tokens.mapInArrow(_checksums, T.StructType([*kept, T.StructField("ids_crc32", T.LongType())]))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        ids, bounds = rows["ids"].flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(rows["ids"]))])
        data = memoryview(np.asarray(ids).astype("<u4")).cast("B")
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        yield rows.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

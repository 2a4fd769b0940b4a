"""Byte-level BPE of whole texts, long ones encoded in parallel pieces.

A long text is cut into overlapping chunks. Each chunk is split into
pre-tokens by itself; where two neighbours agree on a boundary in the part
they share, the text may be cut there without changing any pre-token. The
pieces between such cuts are encoded independently, and their ids in a row
are the ids of the whole text. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.llm.text import slices

# Contractions, letters, digits and other signs with one space before them,
# then white space: the split pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# A match is certain once this many characters after its end have been seen:
# the pattern looks at most two characters beyond the end of a match.
SEEN_BEYOND = 2


@lru_cache(1)
def _coder(ranks_path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), pieces


def encode_documents(docs: DataFrame, ranks_path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Rows ``doc_id, ids``: the ids of every whole text, without special
    tokens. A null text counts as empty and gives an empty array; rows with a
    repeated id stay apart; other columns are ignored. ``ranks_path`` is a
    tiktoken rank file on every worker.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.char_length("text") > chunk + overlap
    encode = partial(_encode, ranks_path=ranks_path)
    short = docs.where(~long).mapInArrow(encode, _schema(docs, ids=T.ArrayType(T.IntegerType())))

    pieces = stitched_pieces(docs.where(long), chunk, overlap)
    ids = pieces.mapInArrow(encode, _schema(docs, row=T.LongType(), start=T.LongType(), ids=T.ArrayType(T.IntegerType())))
    whole = ids.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("start", "ids"))), lambda x: x["ids"])).alias("ids"),
    )
    return short.unionByName(whole.select("doc_id", "ids"))


def stitched_pieces(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Rows ``doc_id, row, start, text``: each text cut only where pre-tokens
    end. ``row`` tells apart rows that share an id."""
    chunks = (
        docs.withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(partial(_chunks, chunk=chunk, overlap=overlap), _schema(docs, row=T.LongType(), start=T.LongType(), text=T.StringType()))
        .repartition("row", "start")
        .mapInArrow(partial(_split, chunk=chunk, overlap=overlap), _schema(docs, row=T.LongType(), start=T.LongType(), text=T.StringType(), head=T.ArrayType(T.LongType()), tail=T.ArrayType(T.LongType())))
    )
    in_order = Window.partitionBy("row").orderBy("start")
    agreed = F.array_max(F.array_intersect("head", F.lag("tail").over(in_order)))
    cut = F.when(F.col("start") == 0, 0).otherwise(agreed)
    chunks = chunks.select("row", "doc_id", "start", "text", cut.alias("cut"))
    # A chunk without an agreed boundary continues the piece before it.
    chunks = chunks.withColumn("piece", F.max("cut").over(in_order)).withColumn("next_cut", F.lead("cut").over(in_order))
    inner = F.expr(f"substring(text, 1, {chunk})")
    last = F.lead("start").over(in_order).isNull()
    chunks = chunks.withColumn("own", F.when(last | F.col("next_cut").isNotNull(), F.col("text")).otherwise(inner))
    begin = F.coalesce(F.col("cut") - F.col("start"), F.lit(0))
    end = F.coalesce(F.col("next_cut") - F.col("start"), F.char_length("own"))
    own = F.substring("own", begin + 1, end - begin)
    return (
        chunks.select("row", "doc_id", "piece", "start", own.alias("text"))
        .groupBy("row", "piece")
        .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("start", "text"))).alias("parts"))
        .select("doc_id", "row", F.col("piece").alias("start"), F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"))
    )


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes of an array of ids (null for null)."""

    @F.pandas_udf(T.BinaryType())
    def joined(values):
        pieces = _coder(ranks_path)[1]
        return values.map(lambda x: None if x is None else b"".join(map(pieces.__getitem__, x.tolist())))

    return joined(ids)


def _schema(docs: DataFrame, **columns: T.DataType) -> T.StructType:
    return T.StructType([docs.schema["doc_id"], *(T.StructField(name, kind) for name, kind in columns.items())])


def _encode(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    coder = _coder(ranks_path)[0]
    for rows in slices(batches):
        ids = [coder.encode_to_numpy(text, disallowed_special=()) for text in rows["text"].to_pylist()]
        bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids).astype(np.int32)))
        yield rows.drop_columns(["text"]).append_column("ids", lists)


def _chunks(batches: Iterator[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for i in range(rows.num_rows):
            one, text = rows.slice(i, 1), rows["text"][i].as_py()
            for start in range(0, max(1, len(text) - overlap), chunk):
                yield pa.record_batch({"doc_id": one["doc_id"], "row": one["row"], "start": pa.array([start]), "text": pa.array([text[start : start + chunk + overlap]])})


def _split(batches: Iterator[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Add the sure pre-token boundaries in the parts shared with the previous
    chunk (``head``) and with the next one (``tail``), as positions in the text.

    In ``head``, only boundaries behind the chunk's first word end count: every
    split has a boundary where white space follows another character, so from
    there on this chunk's boundaries are those of the whole text.
    """
    pattern, word_end = regex.compile(PATTERN), regex.compile(r"(?<=\S)(?=\s)")
    for rows in batches:
        heads, tails = [], []
        for start, text in zip(rows["start"].to_pylist(), rows["text"].to_pylist(), strict=True):
            sure = 0 if start == 0 else m.start() if (m := word_end.search(text)) else None
            ends = np.array([] if sure is None else [sure, *(m.end() for m in pattern.finditer(text, sure))], np.int64)
            ends = ends[ends + SEEN_BEYOND <= len(text)]
            heads.append(start + ends[ends <= overlap])
            tails.append(start + ends[ends >= chunk])
        add = {"head": pa.array(heads, pa.list_(pa.int64())), "tail": pa.array(tails, pa.list_(pa.int64()))}
        for name, values in add.items():
            rows = rows.append_column(name, values)
        yield rows

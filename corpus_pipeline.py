"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.llm import line_runs, near_duplicates, packing, quality, repeats
from ghgpanel.llm.storage import stored


def _columns(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` of the changed text."""
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return changed.select(*(n_chars if c == "n_chars" else F.col(c) for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rules learned from ``labels`` reject."""
    rows = stored(quality.with_statistics(docs), "statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = quality.fit(rows.select("doc_id", *quality.STATISTICS).join(labels, "doc_id"))
    return rows.where(model.score() >= 0.5).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete lines that stand earlier, and documents of nothing else."""
    kept = line_runs.remove_line_runs(docs)
    return _columns(docs, kept.where((F.col("n_removed") == 0) | (F.trim("text") != "")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-identical documents, keep the one with the least id."""
    groups = near_duplicates.near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages of 50 words or more that stand earlier, and documents of
    nothing else."""
    kept = repeats.remove_repeats(docs, window=50, anchor=12, respace=False)
    return _columns(docs, kept.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences, related ones together."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus_stage")
    return docs

"""Jobs over the corpus tables: each takes ``(spark, folder)``, where the
folder holds ``documents.parquet``, ``embeddings.parquet``, ``benchmark.parquet``
and ``labels.parquet``, and returns one row per document, piece or neighbour with
digests of the operators' full output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.llm import byte_bpe, hash_search, licences, line_runs, near_duplicates, packing, quality, ranked_search, repeats, simhash, token_table
from ghgpanel.llm.storage import new_folder, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents into an ORC token table and read it back: position
    in the corpus, length and checksum of each document's ids."""
    path = new_folder(spark, "token_ids")
    token_table.write_token_table(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_table.id_checksums(token_table.read_token_table(spark, path))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents with byte-level BPE and decode them again: number
    of ids and digests of the ids and of the decoded bytes."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 ids, related documents
    together: where each piece of a document lies, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from the documents every run of 20 words that stands earlier in
    the corpus: words before, words removed and a digest of what is kept."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose 4-word shingles agree to 85 percent or more:
    the size of each document's set and the least id of its group."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85, shingle=4)


def documents_without_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Delete from the documents the lines that stand earlier in the corpus,
    alone or in runs: the remaining text, with the lines before and the lines removed."""
    kept = line_runs.remove_line_runs(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and statements in the documents."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents' quality with rules learned from two thirds of the
    labelled ones; ``held_out`` marks the rest."""
    statistics = stored(quality.with_statistics(_table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = statistics.where(~held_out).join(_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    scored = statistics.select("doc_id", held_out.alias("held_out"), quality.fit(labelled).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    return hash_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in two bits at most:
    each document's fingerprint and the least id of its group."""
    return simhash.near_fingerprints(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return ranked_search.best_documents(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"))

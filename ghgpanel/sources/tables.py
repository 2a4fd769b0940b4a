"""Load the landing tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "countries",
    "indicator_codes",
    "indicator_responses",
    "emission_responses",
    "raw_lines",
    "raw_objects",
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``.

    The scan is lazy: filters and projections applied later reach the
    Parquet reader as pushed filters and a pruned read schema.
    """
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


"""Keyed tables and catalog registration.

A keyed table is a Parquet folder to which each merge appends its rows with the
number of the merge. Nothing stored is ever changed, so a stop loses nothing, and
reading picks each key's winning row.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.sinks.files import path_exists


def upsert_keyed(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str], order: Sequence[str] = ()) -> None:
    """Merge ``updates`` into the table at ``path`` keyed by ``keys``.

    Without ``order`` an update replaces the stored row of its key. With
    ``order`` (columns stored in the table) the row that is greater in that
    order wins, so applying updates in any order, or twice, gives the same
    table. NULL keys are equal. ``updates`` must hold at most one row per key.
    One merge may run at a time. A table grows by each merge's rows; writing what
    :func:`read_keyed` returns to a new path makes it small again.
    """
    last = spark.read.parquet(path).agg(F.max("_merge")).first()[0] if path_exists(spark, path) else None
    updates.withColumn("_merge", F.lit((last or 0) + 1)).write.mode("append").parquet(path)


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The keyed table at ``path``: one row per key. Takes the ``keys`` and
    ``order`` that it is merged with."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != "_merge"]
    newest = F.max_by(F.struct(*(c for c in columns if c not in keys)), F.struct(*order, "_merge")).alias("_row")
    return rows.groupBy(*keys).agg(newest).select(*keys, "_row.*").select(columns)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def replace_output(df: DataFrame, path: str, database: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``path``, then let the view
    ``database.name`` show it; returns what is stored.

    Until then the view shows the last output, so a job that stops in mid-write
    loses nothing. Folders of earlier runs stay, since queries may still read them.
    """
    folder = f"{path}/{uuid4().hex}"
    df.write.parquet(folder)
    spark = df.sparkSession
    ensure_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{folder}`")
    return spark.read.schema(df.schema).parquet(folder)


def register_table(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType) -> str:
    """Register the Parquet folder ``path``, partitioned by year, as external
    table ``database.name`` (replacing an earlier registration, never the data)
    and make its partitions visible. The folder may be empty. Returns the
    qualified name."""
    ensure_database(spark, database)
    qualified = f"`{database}`.`{name}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet PARTITIONED BY (year) LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{database}.{name}")
    return qualified


def register_year_views(spark: SparkSession, database: str, name: str, years: Sequence[int]) -> list[str]:
    """Per-year names ``<name>_<year>`` over table ``database.name``."""
    out = []
    for y in years:
        view = f"`{database}`.`{name}_{int(y)}`"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM `{database}`.`{name}` WHERE year = {int(y)}")
        out.append(view)
    return out

"""File outputs.

Year-partitioned outputs use dynamic partition overwrite, so a job replaces
exactly the years its input holds and leaves every other year alone; a rerun
rewrites the same partitions with the same rows. An empty input replaces
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# How raw CSV files are written and read. A text may hold line breaks, so a file
# is read as a whole; each holds one run and year of a panel, which is small.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# How partitions are written to a local or mounted folder; other file systems
# ignore this. The default class starts processes to set the permissions of each
# file and of a checksum file beside it, which takes longer than writing a small file.
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("year",), fmt: str = "parquet", **options: str) -> None:
    """Replace the partitions present in ``df`` under ``path``; keep others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**LOCAL_FILES, **options)
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_year_partitions(df: DataFrame, path: str) -> None:
    """Replace the ``year`` partitions present in ``df`` (Parquet)."""
    write_partitions(df, path, ("year",))


def publish_years(df: DataFrame, path: str) -> DataFrame:
    """Replace the ``year`` partitions present in ``df`` and return exactly
    these as stored; years that only earlier runs wrote stay stored but are
    not returned.

    The years are noted while they are written, so ``df`` is computed once. The
    hint brings a year's rows together and splits large years, so that files
    follow the size of the data and not the number of tasks.
    """
    noted = Observation()
    seen = df.observe(noted, F.collect_set("year").alias("years"), F.count_if(F.col("year").isNull()).alias("without"))
    write_year_partitions(seen.hint("rebalance", "year"), path)
    years = [*noted.get.get("years", []), *([None] if noted.get.get("without") else [])]
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.filter(is_one_of(F.col("year"), years)).select(df.columns)


def distinct_values(df: DataFrame, column: str) -> list:
    """The values of a partition column: few enough for the driver."""
    return [r[0] for r in df.select(column).distinct().collect()]


def is_one_of(column: Column, values: list) -> Column:
    """Whether ``column`` is among ``values``, which may hold NULL."""
    known = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return known | column.isNull() if None in values else known


def write_small_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet", **options: str) -> None:
    """Write many small partitions, such as those of extraction runs, as one
    file each.

    All partitions with one value of the first column are written by one task,
    so that their common folder is made and moved into place once. The explicit
    task count keeps the writes parallel: adaptive execution would otherwise
    merge a small shuffle into a single writing task.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    write_partitions(df.repartition(tasks, partition_by[0]), path, partition_by, fmt, **options)


def write_csv_partitions(df: DataFrame, path: str, partition_by: Sequence[str], header_names: dict[str, str] | None = None) -> None:
    """Write raw CSV files, one folder per partition value, with a header.

    ``header_names`` renames columns for the header (e.g. normalised names
    back to indicator codes). Each partition value holds one file; it is one
    run and year of a wide panel (one row per country), which is small.
    """
    out = df.withColumnsRenamed(header_names) if header_names else df
    write_small_partitions(out, path, partition_by, fmt="csv", **CSV_OPTIONS)


def write_clustered_years(df: DataFrame, path: str, cluster_by: Sequence[str]) -> None:
    """Year-partitioned Parquet whose files are sorted by ``cluster_by``
    within each year.

    Range partitioning on ``(year, *cluster_by)`` spreads a large year over
    several tasks (no single task holds a hot year) and sorts each task's
    rows, so each file covers a narrow key range and readers skip row groups
    by their min/max statistics.
    """
    keys = ["year", *cluster_by]
    clustered = df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    write_partitions(clustered, path, ("year",))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

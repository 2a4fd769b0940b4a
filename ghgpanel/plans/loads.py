"""Quarterly loads of the emission files into yearly totals.

A load takes the files that landed in one calendar quarter and moves the totals
of their years; other years stay as they were. Each load is stored as a partition
of its own, so what a year's total was after any load can be read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgpanel.config import EMISSION_FILE_PREFIX, output_root
from ghgpanel.functions import exact_sum, file_year, numeric_cell
from ghgpanel.sinks.files import path_exists, write_partitions
from ghgpanel.sources.raw_files import emission_cells
from ghgpanel.sources.tables import read_table

LOAD_SCHEMA = "year int, new_files bigint, total_before double, total_after double, quarter date"

# The partition of files that the listing of objects lacks: they count as landed
# before every load.
BEFORE_ALL_LOADS = dt.date(1900, 1, 1)


def landing_quarter(landed: Column) -> Column:
    """First day of the calendar quarter (UTC) of a timestamp."""
    return F.date_trunc("quarter", F.to_utc_timestamp(landed, F.current_timezone())).cast("date")


def load_emission_files(raw_lines: DataFrame, raw_objects: DataFrame, path: str, until: dt.date | None = None) -> DataFrame:
    """Load the quarters that the table at ``path`` lacks, up to the one that
    begins on ``until``, and return all loads stored there.

    The newest stored load is done again, since files may have landed in its
    quarter after it; without such files it stores the same rows. Only the lines of
    files that landed in the loaded quarters are read. The first run also takes the
    files that ``raw_objects`` doesn't list, as landed before all loads.

    One row per load and file year with new files: ``quarter, year, new_files,
    total_before, total_after``. A total sums the numeric ``total`` cells of the
    year's files, and is NULL while they have none.
    """
    spark = raw_lines.sparkSession
    stored = spark.read.schema(LOAD_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOAD_SCHEMA)
    newest = stored.agg(F.max("quarter")).first()[0]

    objects = raw_objects.filter(F.col("path").contains(EMISSION_FILE_PREFIX)).select("path", landing_quarter(F.col("updated_at")).alias("quarter"))
    lines = raw_lines.filter(F.col("path").contains(EMISSION_FILE_PREFIX))
    if until is not None:
        lines = lines.join(objects.filter(F.col("quarter") > F.lit(until)), "path", "left_anti")
        objects = objects.filter(F.col("quarter") <= F.lit(until))
    if newest is not None:
        objects = objects.filter(F.col("quarter") >= F.lit(newest))
        lines = lines.join(objects, "path", "left_semi")

    totals = emission_cells(lines, ["total"]).groupBy("path").agg(exact_sum(numeric_cell(F.col("total"))).alias("total"), F.lit(True).alias("has_lines"))
    files = objects.join(totals, "path", "full").filter(F.col("has_lines") | F.col("path").endswith(".csv"))
    loads = files.groupBy(F.coalesce("quarter", F.lit(BEFORE_ALL_LOADS)).alias("quarter"), file_year(F.col("path")).alias("year")).agg(
        F.count(F.lit(1)).alias("new_files"), exact_sum(F.col("total")).alias("total")
    )

    # Each year's stored total goes before its new loads; it has no quarter.
    kept = stored.filter((F.col("quarter") < F.lit(newest)) | (F.col("quarter") == F.lit(BEFORE_ALL_LOADS)))
    earlier = kept.groupBy("year").agg(F.max_by("total_after", "quarter").alias("total"))
    earlier = earlier.select(F.lit(None).cast("date").alias("quarter"), "year", F.lit(0).cast("bigint").alias("new_files"), "total")
    in_order = Window.partitionBy("year").orderBy(F.col("quarter").asc_nulls_first())
    running = loads.unionByName(earlier).withColumn("total_after", F.sum("total").over(in_order))
    running = running.withColumn("total_before", F.lag("total_after").over(in_order)).filter(F.col("quarter").isNotNull())
    write_partitions(running.select("year", "new_files", "total_before", "total_after", "quarter"), path, ["quarter"])

    loaded = spark.read.schema(LOAD_SCHEMA).parquet(path).filter(F.col("quarter") > F.lit(BEFORE_ALL_LOADS))
    return loaded.select("quarter", "year", "new_files", "total_before", "total_after")


def incremental_emission_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the emission files by the quarter they landed in and report, per load
    and year with new files, the year's total emissions before and after it."""
    path = f"{output_root(spark, source_dir)}/incremental_emission_loads"
    return load_emission_files(read_table(spark, source_dir, "raw_lines"), read_table(spark, source_dir, "raw_objects"), path)

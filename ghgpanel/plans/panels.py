"""Typed panels from the raw yearly CSV files.

- indicator rows: one typed row per data line of each indicator file;
- emission panel: emission files summed to one row per country and year,
  with the energy share of the total;
- per-file sums over every measure a file has, and the typed source-level
  rows of both feeds.

Each file is read by its own header (:mod:`ghgpanel.sources.raw_files`), so
drifting column order, case, spacing and dots never shift a value into the
wrong column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.config import (
    EMISSION_FILE_PREFIX,
    EMISSION_MEASURES,
    EMISSION_PANEL_COLUMNS,
    INDICATOR_MEASURES,
    INDICATOR_PANEL_COLUMNS,
    RAW_EMISSION_MEASURES,
    output_root,
)
from ghgpanel.functions import bigint_cell, exact_sum, integer_cell, numeric_cell, text_or_null
from ghgpanel.operators.reshape import energy_percent
from ghgpanel.sinks.files import publish_years
from ghgpanel.sources.raw_files import emission_cells, header_names_in_use, indicator_cells
from ghgpanel.sources.tables import read_table

RAW_EMISSION_ROW_COLUMNS = (
    "path", "line_no", "country", "year_cell", "file_year", "sector", "source_id", "source_name",
) + RAW_EMISSION_MEASURES

RAW_INDICATOR_ROW_COLUMNS = ("path", "line_no", "country", "year_cell", "file_year") + INDICATOR_MEASURES

ALL_MEASURES_COLUMNS = ("path", "country", "year") + RAW_EMISSION_MEASURES


# ---------------------------------------------------------------- row level

def raw_emission_rows_of(raw_lines: DataFrame) -> DataFrame:
    """One typed row per data line of every emission file."""
    cols = ("country", "year", "sector", "source_id", "source_name") + RAW_EMISSION_MEASURES
    c = emission_cells(raw_lines, cols)
    return c.select(
        "path",
        "line_no",
        text_or_null(F.col("country")).alias("country"),
        integer_cell(F.col("year")).alias("year_cell"),
        "file_year",
        text_or_null(F.col("sector")).alias("sector"),
        bigint_cell(F.col("source_id")).alias("source_id"),
        text_or_null(F.col("source_name")).alias("source_name"),
        *[numeric_cell(F.col(m)).alias(m) for m in RAW_EMISSION_MEASURES],
    )


def raw_indicator_rows_of(raw_lines: DataFrame) -> DataFrame:
    """One typed row per data line of every indicator file."""
    c = indicator_cells(raw_lines, ("country", "year") + INDICATOR_MEASURES)
    return c.select(
        "path",
        "line_no",
        text_or_null(F.col("country")).alias("country"),
        integer_cell(F.col("year")).alias("year_cell"),
        "file_year",
        *[numeric_cell(F.col(m)).alias(m) for m in INDICATOR_MEASURES],
    )


def indicator_rows(raw_lines: DataFrame, year_from: str = "path") -> DataFrame:
    """The indicator panel: one typed row per data line, repeats kept.

    ``year_from='path'`` takes the year from the file name and ignores a year
    column; ``'column'`` takes the file's year cell (as an integer, NULL when
    empty or not one) when the file has a year column, else the file name.
    ``total_emissions = sp_pop_totl * en_atm_co2e_pc``.
    """
    c = indicator_cells(raw_lines, ("country", "year") + INDICATOR_MEASURES)
    if year_from == "path":
        year = F.col("file_year")
    elif year_from == "column":
        year = F.when(F.col("has_year"), integer_cell(F.col("year"))).otherwise(F.col("file_year"))
    else:
        raise ValueError(f"year_from must be 'path' or 'column', not {year_from!r}")
    typed = c.select(
        text_or_null(F.col("country")).alias("country"),
        year.alias("year"),
        *[numeric_cell(F.col(m)).alias(m) for m in INDICATOR_MEASURES],
    )
    return typed.withColumn("total_emissions", F.col("sp_pop_totl") * F.col("en_atm_co2e_pc"))


def emission_panel(raw_lines: DataFrame) -> DataFrame:
    """The emission panel: one row per (country, year) over all emission
    files, year from the file name, NULL country a group of its own.

    Each measure is the sum of its numeric cells (repeated lines counted each
    time; NULL when there is none) and doesn't depend on the order of the lines;
    ``energy_percent = energy / total * 100``.
    The aggregation combines map-side before its shuffle, so a country with a
    large share of the lines costs one partial row per task.
    """
    c = emission_cells(raw_lines, ("country",) + EMISSION_MEASURES)
    typed = c.select(
        text_or_null(F.col("country")).alias("country"),
        F.col("file_year").alias("year"),
        *[numeric_cell(F.col(m)).alias(m) for m in EMISSION_MEASURES],
    )
    summed = typed.groupBy("country", "year").agg(*[exact_sum(F.col(m)).alias(m) for m in EMISSION_MEASURES])
    return summed.withColumn("energy_percent", energy_percent(F.col("energy"), F.col("total")))


def emission_measures_per_file(raw_lines: DataFrame) -> DataFrame:
    """Each emission file summed alone per (path, country, year).

    year is the year cell when the file has a year column, else the file
    name's year; lines lacking country or year are dropped. Every measure is
    the sum of its numeric cells, 0 when none, NULL when the file lacks the
    column.
    """
    c = emission_cells(raw_lines, ("country", "year") + RAW_EMISSION_MEASURES)
    typed = c.select(
        "path",
        text_or_null(F.col("country")).alias("country"),
        F.when(F.col("has_year"), integer_cell(F.col("year"))).otherwise(F.col("file_year")).alias("year"),
        *[numeric_cell(F.col(m)).alias(m) for m in RAW_EMISSION_MEASURES],
        *[F.col(f"has_{m}") for m in RAW_EMISSION_MEASURES],
    ).filter(F.col("country").isNotNull() & F.col("year").isNotNull())
    aggs = [
        F.when(F.max(f"has_{m}"), F.coalesce(exact_sum(F.col(m)), F.lit(0.0))).alias(m) for m in RAW_EMISSION_MEASURES
    ]
    return typed.groupBy("path", "country", "year").agg(*aggs)


def missing_emission_measures(raw_lines: DataFrame, measures=EMISSION_MEASURES) -> list[str]:
    """Measures that no emission file's header has (a small driver-side
    check over the distinct header names, not over the data)."""
    present = {r["name"] for r in header_names_in_use(raw_lines, EMISSION_FILE_PREFIX).collect()}
    return [m for m in measures if m not in present]


# ---------------------------------------------------------------- jobs

def _out(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{output_root(spark, source_dir)}/{name}"


def process_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the raw indicator files (year from the file name) and publish
    them as Parquet partitioned by year, replacing only the input's years."""
    rows = indicator_rows(read_table(spark, source_dir, "raw_lines"), year_from="path")
    path = _out(spark, source_dir, "process_indicators")
    return publish_years(rows.select(*INDICATOR_PANEL_COLUMNS), path)


def process_indicators_year_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like :func:`process_indicators`, but year is the file's year cell when
    the file has a year column."""
    rows = indicator_rows(read_table(spark, source_dir, "raw_lines"), year_from="column")
    path = _out(spark, source_dir, "process_indicators_year_column")
    return publish_years(rows.select(*INDICATOR_PANEL_COLUMNS), path)


def process_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the raw emission files per country and year and publish the panel
    as Parquet partitioned by year, replacing only the input's years. Fails,
    naming them, when a measure is in no file."""
    raw = read_table(spark, source_dir, "raw_lines")
    missing = missing_emission_measures(raw)
    if missing:
        raise ValueError(f"no emission file has the measure columns: {', '.join(missing)}")
    path = _out(spark, source_dir, "process_emissions")
    return publish_years(emission_panel(raw).select(*EMISSION_PANEL_COLUMNS), path)


def process_emissions_all_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each emission file alone over every measure it has and publish
    the result partitioned by year, replacing only the input's years."""
    per_file = emission_measures_per_file(read_table(spark, source_dir, "raw_lines"))
    path = _out(spark, source_dir, "process_emissions_all_measures")
    return publish_years(per_file.select(*ALL_MEASURES_COLUMNS), path)


def raw_emission_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every emission file read by its own header: one typed row per line."""
    return raw_emission_rows_of(read_table(spark, source_dir, "raw_lines"))


def raw_indicator_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every indicator file read by its own header: one typed row per line."""
    return raw_indicator_rows_of(read_table(spark, source_dir, "raw_lines"))

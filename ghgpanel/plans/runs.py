"""Whole runs over stored files: from landed calls to the combined panel, and
yearly outputs with differing columns stacked into one table."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.config import CORE_COLUMNS, CORE_INDICATORS, EMISSION_FILE_PREFIX, FEED_GASES, RAW_EMISSION_MEASURES, output_root
from ghgpanel.functions import file_year, integer_cell, numeric_cell, text_or_null
from ghgpanel.operators.clean import coerce_numeric, normalize_columns
from ghgpanel.operators.combine import join_panels
from ghgpanel.operators.reshape import with_total_emissions
from ghgpanel.plans.feeds import emission_panel_per_run, failed_calls, indicator_panel_per_run
from ghgpanel.sinks.files import CSV_OPTIONS, distinct_values, is_one_of, publish_years, write_csv_partitions, write_partitions, write_small_partitions
from ghgpanel.sources.raw_files import emission_cells, header_lines, restrict_to
from ghgpanel.sources.tables import read_table


def newest_run_rows(panel: DataFrame, calls: DataFrame) -> DataFrame:
    """Of each year, the rows of the run with the newest call for that year,
    failed calls included, among the runs that have rows for it."""
    reached = calls.groupBy("run_id", "year").agg(F.max("fetched_at").alias("fetched_at"))
    newest = (
        panel.select("run_id", "year").distinct().join(reached, ["run_id", "year"])
        .groupBy("year").agg(F.max(F.struct("fetched_at", "run_id")).alias("newest"))
        .select("year", "newest.run_id")
    )
    return panel.join(newest, ["run_id", "year"], "left_semi")


def _through_csv(panel: DataFrame, responses: DataFrame, endpoint: str, headers: dict[str, str], root: str) -> DataFrame:
    """Write one feed's newest rows as a raw CSV per year, set its failed calls
    aside, then type what the files hold and publish it by year."""
    write_small_partitions(failed_calls(responses, endpoint), f"{root}/rejects", ["run_id"])
    panel = panel.filter(F.col("year").isNotNull()).persist()
    rows = newest_run_rows(panel, responses.filter(F.col("endpoint") == endpoint)).select("country", *headers, "year")
    write_csv_partitions(rows, f"{root}/raw", ["year"], headers)
    years = distinct_values(panel, "year")
    panel.unpersist()
    schema = ", ".join(f"`{c}` string" for c in ("country", *headers.values())) + ", year int"
    raw = panel.sparkSession.read.schema(schema).options(**CSV_OPTIONS).csv(f"{root}/raw").filter(is_one_of(F.col("year"), years))
    # An empty country is read back as NULL; no row was written without one.
    typed = coerce_numeric(normalize_columns(raw)).fillna("", ["country"])
    return publish_years(with_total_emissions(typed), f"{root}/processed")


def panel_from_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract both feeds to raw CSV files, process those files, and combine
    the two panels where both have the country and year."""
    root = f"{output_root(spark, source_dir)}/panel_from_calls"
    calls = read_table(spark, source_dir, "indicator_responses")
    indicators = _through_csv(indicator_panel_per_run(calls), calls, "indicator", dict(zip(CORE_COLUMNS, CORE_INDICATORS)), f"{root}/indicators")
    calls = read_table(spark, source_dir, "emission_responses")
    emissions = _through_csv(emission_panel_per_run(calls), calls, "country/emissions", {g: g for g in FEED_GASES}, f"{root}/emissions")
    combined = join_panels(indicators, emissions)
    return publish_years(combined.select("country", "year", *CORE_COLUMNS, "total_emissions", *FEED_GASES), f"{root}/combined")


def measures_by_file_year(raw_lines: DataFrame) -> dict[int | None, tuple[str, ...]]:
    """The measures in the headers of each year's emission files: a few names
    for each year."""
    headers = header_lines(restrict_to(raw_lines, EMISSION_FILE_PREFIX))
    names = headers.select(file_year(F.col("path")).alias("file_year"), F.array_intersect("names", F.array(*map(F.lit, RAW_EMISSION_MEASURES))).alias("names"))
    found = names.groupBy("file_year").agg(F.array_distinct(F.flatten(F.collect_set("names"))).alias("names"))
    return {r["file_year"]: tuple(m for m in RAW_EMISSION_MEASURES if m in r["names"]) for r in found.collect()}


def stack_emission_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each year's emission files into a stored output with only the
    measures they have, then stack the stored years by column name."""
    raw = read_table(spark, source_dir, "raw_lines")
    path = f"{output_root(spark, source_dir)}/stack_emission_years"
    cells = emission_cells(raw, ("country", "year", *RAW_EMISSION_MEASURES))
    typed = cells.select(
        "file_year",
        text_or_null(F.col("country")).alias("country"),
        F.when(F.col("has_year"), integer_cell(F.col("year"))).otherwise(F.col("file_year")).alias("year"),
        *[numeric_cell(F.col(m)).alias(m) for m in RAW_EMISSION_MEASURES],
    ).dropna(subset=["country", "year"])
    summed = typed.groupBy("file_year", "country", "year").agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in RAW_EMISSION_MEASURES]).persist()

    alike = defaultdict(list)
    for year, measures in measures_by_file_year(raw).items():
        alike[measures].append(year)
    for measures, years in alike.items():
        write_partitions(summed.filter(is_one_of(F.col("file_year"), years)).select("file_year", "country", "year", *measures), path, ["file_year"])
    years = distinct_values(summed, "file_year")
    summed.unpersist()
    if not years:
        return spark.createDataFrame([], summed.schema)
    stored = spark.read.schema(summed.schema).parquet(path)
    return stored.filter(is_one_of(F.col("file_year"), years)).select(summed.columns)

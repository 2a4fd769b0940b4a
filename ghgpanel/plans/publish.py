"""Combining the panels, refreshing years and publishing catalog tables.

The processing jobs hand over through Parquet partitioned by year: each
refresh rewrites exactly the years it processes (dynamic partition
overwrite), so other years stay as they are and a rerun after a stop gives
the same tables. The catalog tables sit over those folders.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.config import (
    COMBINED_COLUMNS,
    EMISSION_FILE_PREFIX,
    EMISSION_PANEL_COLUMNS,
    INDICATOR_FILE_PREFIX,
    INDICATOR_PANEL_COLUMNS,
    output_root,
)
from ghgpanel.functions import file_year
from ghgpanel.operators.combine import add_region, join_available, join_panels
from ghgpanel.plans.files import REQUESTED_YEARS, requested_years, source_coverage_of
from ghgpanel.plans.panels import emission_panel, indicator_rows
from ghgpanel.sinks.files import (
    distinct_values,
    is_one_of,
    publish_years,
    write_clustered_years,
)
from ghgpanel.sinks.tables import register_table, register_year_views, replace_output
from ghgpanel.sources import responses as R
from ghgpanel.sources.raw_files import data_lines
from ghgpanel.sources.tables import read_table

# Requests of up to this many years let scans skip the files of other years.
MOST_SKIPPING_YEARS = 10

QUALITY_CHECKS = (
    "indicators_null_key",
    "indicators_duplicate_key",
    "indicators_unknown_country",
    "emissions_null_key",
    "emissions_unknown_country",
    "energy_percent_out_of_range",
)


def _out(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{output_root(spark, source_dir)}/{name}"


def _panels(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, source_dir, "raw_lines")
    return indicator_rows(raw, year_from="path"), emission_panel(raw)


def combined_panel(indicators: DataFrame, emissions: DataFrame) -> DataFrame:
    """Indicator rows inner-joined to the emission panel on country and year;
    repeated indicator rows give repeated output rows."""
    return join_panels(indicators, emissions, "inner").select(*COMBINED_COLUMNS)


def combine_matched(spark: SparkSession, source_dir: str, database: str = "ghgpanel_combined") -> DataFrame:
    """Join the indicator and emission panels on the keys both have and
    replace the combined output, table ``matched``, with the result."""
    ind, em = _panels(spark, source_dir)
    return replace_output(combined_panel(ind, em), _out(spark, source_dir, "combine_matched"), database, "matched")


def combine_all_years(spark: SparkSession, source_dir: str, database: str = "ghgpanel_combined") -> DataFrame:
    """Full outer join of the two panels over all years, keeping every key
    of either side (an empty side is ignored; both empty fails), replacing
    the combined output, table ``all_years``, whole."""
    ind, em = _panels(spark, source_dir)
    df = replace_output(join_available(ind, em), _out(spark, source_dir, "combine_all_years"), database, "all_years")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("double").alias(c) for c in COMBINED_COLUMNS])


# ------------------------------------------------------------ quality

def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the checks on the processed panels: NULL and repeated
    keys, countries no feed's country list gives, impossible energy shares.
    Always one row per check."""
    ind, em = _panels(spark, source_dir)
    listed = R.listed_codes(
        read_table(spark, source_dir, "indicator_responses"), read_table(spark, source_dir, "emission_responses")
    ).select(F.col("code").alias("country"), F.lit(True).alias("_listed"))
    i = ind.select("country", "year").join(listed, "country", "left")
    e = em.select("country", "energy_percent").join(listed, "country", "left")
    known = F.col("country").isNotNull()
    unlisted = known & F.col("_listed").isNull()
    both = known & F.col("year").isNotNull()
    i_stats = i.agg(
        F.count_if(~both).alias("indicators_null_key"),
        (F.count_if(both) - F.count_distinct("country", "year")).alias("indicators_duplicate_key"),
        F.count_if(unlisted).alias("indicators_unknown_country"),
    )
    e_stats = e.agg(
        F.count_if(~known).alias("emissions_null_key"),
        F.count_if(unlisted).alias("emissions_unknown_country"),
        F.count_if((F.col("energy_percent") < 0) | (F.col("energy_percent") > 100)).alias("energy_percent_out_of_range"),
    )

    def stacked(stats: DataFrame, names: tuple[str, ...]) -> DataFrame:
        pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
        return stats.select(F.expr(f"stack({len(names)}, {pairs}) AS (check, violations)"))

    return stacked(i_stats, QUALITY_CHECKS[:3]).unionByName(stacked(e_stats, QUALITY_CHECKS[3:]))


# ------------------------------------------------------------ refresh and publish

@dataclass
class RefreshResult:
    """Outcome of a refresh: the combined rows of the refreshed years, the
    per-year report and the qualified names of the registered tables."""

    combined: DataFrame
    report: DataFrame
    tables: dict[str, str]


def _years_with_data(raw_lines: DataFrame, marker: str) -> DataFrame:
    lines = data_lines(raw_lines.filter(F.col("path").contains(marker)))
    return lines.select(file_year(F.col("path")).alias("year")).filter(F.col("year").isNotNull()).distinct()


def lines_of_years(raw_lines: DataFrame, years: list[int]) -> DataFrame:
    """The lines of the files named for ``years``.

    A path of a year holds its digits. For a short list that condition reaches
    the Parquet scan, which skips row groups whose dictionary of paths has none of
    them. A long list would skip little and cost time on every line.
    """
    lines = raw_lines.filter(file_year(F.col("path")).isin(years))
    if 0 < len(years) <= MOST_SKIPPING_YEARS:
        lines = lines.filter(reduce(or_, (F.col("path").contains(str(abs(y))) for y in years)))
    return lines


def refresh_plan_of(raw_lines: DataFrame, raw_objects: DataFrame, years: DataFrame) -> DataFrame:
    """Per requested year (``years.year``): which feeds have raw files, which
    processed panels a refresh rewrites (files with data lines), whether it
    combines the year, and ``stale_*`` for feeds whose files exist but hold
    no data lines, so that a stored year would be left as it was."""
    coverage = source_coverage_of(raw_objects, years)
    data_ind = _years_with_data(raw_lines, INDICATOR_FILE_PREFIX).select("year", F.lit(True).alias("ind_data"))
    data_em = _years_with_data(raw_lines, EMISSION_FILE_PREFIX).select("year", F.lit(True).alias("em_data"))
    return (
        coverage.join(data_ind, "year", "left")
        .join(data_em, "year", "left")
        .select(
            "year", "has_indicators", "has_emissions", "coverage",
            (F.col("has_indicators") & F.col("ind_data").isNotNull()).alias("processed_indicators"),
            (F.col("has_emissions") & F.col("em_data").isNotNull()).alias("processed_emissions"),
        )
        .withColumn("combined", F.col("processed_indicators") & F.col("processed_emissions"))
        .withColumn("stale_indicators", F.col("has_indicators") & ~F.col("processed_indicators"))
        .withColumn("stale_emissions", F.col("has_emissions") & ~F.col("processed_emissions"))
    )


def refresh_plan(spark: SparkSession, source_dir: str, years: tuple[int, int] | list[int] = REQUESTED_YEARS) -> DataFrame:
    """What a refresh of the requested years would do, per year: feeds
    present, panels rewritten, year combined, stored years left stale."""
    return refresh_plan_of(
        read_table(spark, source_dir, "raw_lines"),
        read_table(spark, source_dir, "raw_objects"),
        requested_years(spark, years),
    )


def refresh(
    spark: SparkSession,
    source_dir: str,
    years: list[int] | tuple[int, int],
    root: str,
    database: str,
    year_views: bool = False,
) -> RefreshResult:
    """Reprocess the feeds present for ``years``, combine the years that have
    both and register the three tables.

    Per requested year the report gives which feeds exist, whether each
    processed panel was rewritten, whether the combined data was rewritten,
    and ``stale_*`` flags for feeds whose files exist but hold no data lines
    (their stored year, if any, is left as it was and is therefore stale).
    """
    wanted = requested_years(spark, years)
    raw = lines_of_years(read_table(spark, source_dir, "raw_lines"), [r["year"] for r in wanted.collect()])
    plan = refresh_plan_of(raw, read_table(spark, source_dir, "raw_objects"), wanted)
    # One row per requested year: a small report, safe to bring to the driver.
    rows = plan.collect()
    ind_years = [r["year"] for r in rows if r["processed_indicators"]]
    em_years = [r["year"] for r in rows if r["processed_emissions"]]
    both_years = [r["year"] for r in rows if r["combined"]]

    paths = {name: f"{root}/{name}" for name in ("indicators", "emissions", "combined")}
    ind = indicator_rows(raw).filter(F.col("year").isin(ind_years))
    em = emission_panel(raw).filter(F.col("year").isin(em_years))
    fresh_ind = publish_years(ind.select(*INDICATOR_PANEL_COLUMNS), paths["indicators"]).filter(F.col("year").isin(both_years))
    fresh_em = publish_years(em.select(*EMISSION_PANEL_COLUMNS), paths["emissions"]).filter(F.col("year").isin(both_years))
    combined = publish_years(combined_panel(fresh_ind, fresh_em).select(*COMBINED_COLUMNS), paths["combined"])

    report = spark.createDataFrame(rows, plan.schema)
    report.write.mode("overwrite").parquet(f"{root}/_reports/refresh")
    tables = {}
    for name, path in paths.items():
        if not spark.read.schema("year int").parquet(path).isEmpty():
            tables[name] = register_table(spark, database, name, path, {"indicators": fresh_ind, "emissions": fresh_em, "combined": combined}[name].schema)
            if year_views:
                register_year_views(spark, database, name, both_years)
    return RefreshResult(combined, report, tables)


def refresh_years(spark: SparkSession, source_dir: str, years: tuple[int, int] | list[int] = REQUESTED_YEARS, database: str = "ghgpanel_refresh") -> DataFrame:
    """Reprocess the feeds present for the requested years, combine the years
    with both feeds and publish the tables; returns the combined rows of
    those years (the report is kept under ``_reports/refresh``)."""
    return refresh(spark, source_dir, years, _out(spark, source_dir, "refresh_years"), database).combined


def wait_for_sources(spark: SparkSession, source_dir: str, year: int, timeout_s: float = 0.0, poll_s: float = 60.0) -> bool:
    """Whether both feeds have raw files for ``year``, polling the object
    listing until ``timeout_s`` has passed."""
    import time

    deadline = time.monotonic() + timeout_s
    while True:
        cov = source_coverage_of(read_table(spark, source_dir, "raw_objects"), requested_years(spark, [year]))
        row = cov.first()
        if row is not None and row["coverage"] == "both":
            return True
        if time.monotonic() >= deadline:
            return False
        time.sleep(poll_s)


def daily_year_refresh(spark: SparkSession, source_dir: str, year: int = 2019, wait_s: float = 0.0, database: str = "ghgpanel_daily") -> DataFrame:
    """Process, combine and publish one year once both feeds have it; other
    years stay as they are and a rerun changes nothing. Fails, writing
    nothing, when a feed lacks the year."""
    if not wait_for_sources(spark, source_dir, year, timeout_s=wait_s):
        raise RuntimeError(f"both feeds must have raw files for {year} before it is processed")
    root = _out(spark, source_dir, "daily_year_refresh")
    return refresh(spark, source_dir, [year], root, database, year_views=True).combined


def publish_year_tables(spark: SparkSession, source_dir: str, database: str = "ghgpanel") -> DataFrame:
    """Publish the processed panels and the combined data as catalog tables
    partitioned by year, the combined data clustered by country and region
    within each year, with per-year names; returns the combined table."""
    root = _out(spark, source_dir, "publish_year_tables")
    ind, em = _panels(spark, source_dir)
    ind_t = publish_years(ind.select(*INDICATOR_PANEL_COLUMNS), f"{root}/indicators")
    em_t = publish_years(em.select(*EMISSION_PANEL_COLUMNS), f"{root}/emissions")
    combined = add_region(combined_panel(ind_t, em_t), read_table(spark, source_dir, "countries"))
    write_clustered_years(combined, f"{root}/combined", ["country", "region"])
    for name, panel in {"indicators": ind_t, "emissions": em_t, "combined": combined}.items():
        register_table(spark, database, name, f"{root}/{name}", panel.schema)
        parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS `{database}`.`{name}`").collect()]
        years = [int(p.split("=", 1)[1]) for p in parts if p.split("=", 1)[1].lstrip("-").isdigit()]
        register_year_views(spark, database, name, years)
    table = spark.table(f"`{database}`.`combined`").filter(is_one_of(F.col("year"), distinct_values(combined, "year")))
    return table.select(*[F.col(c) for c in COMBINED_COLUMNS], "region").withColumn("year", F.col("year").cast("int"))

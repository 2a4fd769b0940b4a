"""Reports over the processed panels: rankings, shares, changes, regions,
sectors, coverage and reconciliation between the feed and the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgpanel.config import CORE_INDICATORS
from ghgpanel.functions import bigint_cell, numeric_cell, ordering, text_or_null
from ghgpanel.operators.combine import add_region
from ghgpanel.plans.feeds import latest_emission_rows
from ghgpanel.plans.panels import emission_panel, indicator_rows
from ghgpanel.sources import responses as R
from ghgpanel.sources.raw_files import emission_cells
from ghgpanel.sources.tables import read_table



def _order():
    """Arrival order of feed items."""
    return ordering("fetched_at", "fetch_id", "pos")


# Approximation settings. Distinct counts use HyperLogLog sketches with
# 2^14 buckets: relative standard error about 0.8% for large counts (so 5%
# is more than six standard errors) and exact coupon lists for small ones;
# sketches stay small for small groups, unlike a fixed dense register
# array. Percentiles use a rank accuracy of 1/10000 of the rows.
HLL_LG_CONFIG_K = 14
PERCENTILE_ACCURACY = 10000


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return emission_panel(read_table(spark, source_dir, "raw_lines"))


def first_population(indicator_responses: DataFrame) -> DataFrame:
    """Per (country, year), the earliest valid SP.POP.TOTL observation."""
    obs = R.valid_observations(indicator_responses, once=False).filter(F.col("indicator") == "SP.POP.TOTL")
    return obs.groupBy("country", "year").agg(F.min_by("value", _order()).alias("population"))


def emissions_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emissions per person: the emission panel divided by the first reported
    population of each country and year."""
    panel = _panel(spark, source_dir).filter(F.col("country").isNotNull())
    pop = first_population(read_table(spark, source_dir, "indicator_responses"))
    j = panel.join(pop, ["country", "year"], "inner")
    return j.select(
        "country", "year", "population",
        F.try_divide(F.col("co2"), F.col("population")).alias("co2_per_capita"),
        F.try_divide(F.col("total"), F.col("population")).alias("total_per_capita"),
    )


def emissions_per_person_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of each country's total emissions per person
    (emission panel over the first reported population), for years whose
    previous year also has a per-person value for that country."""
    per_person = emissions_per_capita(spark, source_dir).select(
        "country", "year", F.col("total_per_capita").alias("per_person")
    )
    prev = per_person.select("country", (F.col("year") + 1).alias("year"), F.col("per_person").alias("prev_per_person"))
    j = per_person.join(prev, ["country", "year"], "inner")
    change = F.col("per_person") - F.col("prev_per_person")
    return j.select(
        "country", "year", "per_person", "prev_per_person", change.alias("change"),
        (F.try_divide(change, F.col("prev_per_person")) * 100.0).alias("change_percent"),
    )


def top_emitters_by_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the largest total emissions in each year
    (ties by country code). The rank filter lets Spark keep only the top
    rows per year in each task before the shuffle."""
    panel = _panel(spark, source_dir).filter(F.col("country").isNotNull() & F.col("total").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("total").desc(), F.col("country").asc())
    ranked = panel.select("year", "country", "total", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select("year", F.col("rank").cast("int").alias("rank"), "country", "total")


def world_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's share of its year's summed total emissions. Year sums
    are aggregated separately and joined back, so no task holds a whole
    year."""
    panel = _panel(spark, source_dir).filter(F.col("country").isNotNull() & F.col("total").isNotNull())
    sums = panel.groupBy(F.col("year").alias("_year")).agg(F.sum("total").alias("_year_total"))
    j = panel.join(sums, panel["year"].eqNullSafe(sums["_year"]), "inner")
    return j.select(
        "country", "year", "total",
        (F.try_divide(F.col("total"), F.col("_year_total")) * 100.0).alias("share_percent"),
    )


def yoy_emission_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of each country's total emissions, for years
    whose previous year the country also has."""
    panel = _panel(spark, source_dir).filter(F.col("country").isNotNull()).select("country", "year", "total")
    prev = panel.select("country", (F.col("year") + 1).alias("year"), F.col("total").alias("prev_total"))
    j = panel.join(prev, ["country", "year"], "inner")
    change = F.col("total") - F.col("prev_total")
    return j.select(
        "country", "year", "prev_total", "total", change.alias("change"),
        (F.try_divide(change, F.col("prev_total")) * 100.0).alias("change_percent"),
    )


def region_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total emissions per region and year from the country reference list;
    aggregates are left out and unknown countries form the NULL region."""
    panel = _panel(spark, source_dir).filter(F.col("country").isNotNull())
    countries = read_table(spark, source_dir, "countries")
    aggregates = countries.filter(F.col("is_aggregate")).select(F.col("iso3").alias("country"))
    kept = panel.join(aggregates, "country", "left_anti")
    with_region = add_region(kept, countries.filter(~F.col("is_aggregate")))
    return with_region.groupBy("region", "year").agg(
        F.sum("total").alias("total"), F.count_distinct("country").alias("countries")
    )


def sector_rows(raw_lines: DataFrame) -> DataFrame:
    """Emission-file lines typed for sector reports."""
    c = emission_cells(raw_lines, ["country", "sector", "source_id", "total"])
    return c.select(
        text_or_null(F.col("country")).alias("country"),
        F.col("file_year").alias("year"),
        text_or_null(F.col("sector")).alias("sector"),
        bigint_cell(F.col("source_id")).alias("source_id"),
        numeric_cell(F.col("total")).alias("total"),
    )


def sector_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total emissions and distinct sources by country, year and sector."""
    rows = sector_rows(read_table(spark, source_dir, "raw_lines"))
    return rows.groupBy("country", "year", "sector").agg(
        F.sum("total").alias("total"), F.count_distinct("source_id").alias("sources")
    )


def sector_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sector's share of its country-year total emissions, from the
    source-level rows of the emission files.

    Sectors are summed first (combining map-side); the country-year total is
    then a window sum over that small aggregate, whose partitions hold one
    row per sector. NULL country and NULL sector are groups of their own;
    ``share_percent`` is NULL when the country-year total is NULL or 0.
    """
    rows = sector_rows(read_table(spark, source_dir, "raw_lines"))
    sectors = rows.groupBy("country", "year", "sector").agg(F.sum("total").alias("total"))
    per_key = Window.partitionBy("country", "year")
    with_total = sectors.withColumn("country_total", F.sum("total").over(per_key))
    return with_total.select(
        "country", "year", "sector", "total", "country_total",
        (F.try_divide(F.col("total"), F.col("country_total")) * 100.0).alias("share_percent"),
    )


def energy_share_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-years whose energy share is below 0 or above 100 percent."""
    panel = _panel(spark, source_dir)
    return panel.filter((F.col("energy_percent") < 0) | (F.col("energy_percent") > 100)).select(
        "country", "year", "energy", "total", "energy_percent"
    )


def country_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every non-aggregate reference country, the years with indicator
    data, with emission data and with both."""
    raw = read_table(spark, source_dir, "raw_lines")
    ind = indicator_rows(raw).select("country", "year", F.lit(True).alias("i"), F.lit(False).alias("e"))
    em = emission_panel(raw).select("country", "year", F.lit(False).alias("i"), F.lit(True).alias("e"))
    keys = ind.unionByName(em).filter(F.col("country").isNotNull() & F.col("year").isNotNull())
    per_key = keys.groupBy("country", "year").agg(F.bool_or("i").alias("i"), F.bool_or("e").alias("e"))
    per_country = per_key.groupBy("country").agg(
        F.count_if("i").alias("indicator_years"),
        F.count_if("e").alias("emission_years"),
        F.count_if(F.col("i") & F.col("e")).alias("both_years"),
    )
    ref = read_table(spark, source_dir, "countries").filter(~F.col("is_aggregate")).select(F.col("iso3").alias("country"))
    out = ref.join(per_country, "country", "left")
    return out.select(
        "country",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("indicator_years", "emission_years", "both_years")],
    )


def indicator_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the non-aggregate reference countries with a reported value,
    per core indicator and year."""
    obs = R.valid_observations(read_table(spark, source_dir, "indicator_responses"), once=False).filter(
        F.col("indicator").isin(list(CORE_INDICATORS))
    )
    ref = read_table(spark, source_dir, "countries").filter(~F.col("is_aggregate"))
    n_countries = ref.count()
    known = ref.select(F.col("iso3").alias("country"), F.lit(True).alias("_known"))
    per_key = obs.select("indicator", "year", "country").distinct()
    j = per_key.join(known, "country", "left")
    counted = j.groupBy("indicator", "year").agg(
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("countries_reported")
    )
    pct = F.try_divide(F.col("countries_reported").cast("double"), F.lit(float(n_countries))) * 100.0
    return counted.select("indicator", "year", "countries_reported", pct.alias("coverage_percent"))


def approx_sources_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct emitting sources per country and year
    (HyperLogLog sketches built per task and merged after the shuffle)."""
    c = emission_cells(read_table(spark, source_dir, "raw_lines"), ["country", "source_id"])
    rows = c.select(
        text_or_null(F.col("country")).alias("country"),
        F.col("file_year").alias("year"),
        bigint_cell(F.col("source_id")).alias("source_id"),
    )
    sketch = F.hll_sketch_agg(F.col("source_id"), HLL_LG_CONFIG_K)
    return rows.groupBy("country", "year").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("sources")
    )


def emission_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of source-level total
    emissions per year (mergeable quantile sketches)."""
    c = emission_cells(read_table(spark, source_dir, "raw_lines"), ["total"])
    vals = c.select(F.col("file_year").alias("year"), numeric_cell(F.col("total")).alias("v")).filter(
        F.col("v").isNotNull()
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = vals.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("year", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country-year's CO2 from the emissions feed (latest usable value)
    against the CO2 summed from the landed source-level files."""
    entries = R.emission_entries(read_table(spark, source_dir, "emission_responses"), once=False).filter(
        F.col("gas") == "co2"
    )
    feed = latest_emission_rows(entries).select("country", "year", F.col("value").alias("feed_co2"))
    files = _panel(spark, source_dir).select("country", "year", F.col("co2").alias("files_co2"))
    j = feed.join(files, ["country", "year"], "inner").filter(F.col("files_co2").isNotNull())
    return j.select(
        "country", "year", "feed_co2", "files_co2",
        F.try_divide(F.col("files_co2"), F.col("feed_co2")).alias("ratio"),
    )


def country_year_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each country and year both feeds report: population, CO2 per
    person, implied total emissions, and the panel's CO2, N2O and energy
    share."""
    obs = R.valid_observations(read_table(spark, source_dir, "indicator_responses"), once=False).filter(
        F.col("indicator").isin(list(CORE_INDICATORS))
    )
    usable = F.col("value").isNotNull()
    ind = obs.groupBy("country", "year").agg(
        F.min_by("value", F.when((F.col("indicator") == "SP.POP.TOTL") & usable, _order())).alias("sp_pop_totl"),
        F.min_by("value", F.when((F.col("indicator") == "EN.ATM.CO2E.PC") & usable, _order())).alias("en_atm_co2e_pc"),
    ).withColumn("total_emissions", F.col("sp_pop_totl") * F.col("en_atm_co2e_pc"))
    em = _panel(spark, source_dir).select("country", "year", "co2", "n2o", "energy_percent")
    return ind.join(em, ["country", "year"], "inner").select(
        "country", "year", "sp_pop_totl", "en_atm_co2e_pc", "total_emissions", "co2", "n2o", "energy_percent"
    )


def unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-year keys that only one processed panel has."""
    raw = read_table(spark, source_dir, "raw_lines")
    ind = indicator_rows(raw).select("country", "year", F.lit(True).alias("i"), F.lit(False).alias("e"))
    em = emission_panel(raw).select("country", "year", F.lit(False).alias("i"), F.lit(True).alias("e"))
    keys = ind.unionByName(em).filter(F.col("country").isNotNull() & F.col("year").isNotNull())
    flags = keys.groupBy("country", "year").agg(F.bool_or("i").alias("i"), F.bool_or("e").alias("e"))
    return flags.filter(F.col("i") != F.col("e")).select(
        "country", "year", F.when(F.col("i"), F.lit("indicators_only")).otherwise(F.lit("emissions_only")).alias("side")
    )


"""What moves emissions: the sources, factors and trends behind the totals, and
estimates for years and countries that the files lack."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgpanel.config import CORE_COLUMNS, output_root
from ghgpanel.functions import bigint_cell, exact_sum, numeric_cell, text_or_null
from ghgpanel.plans.analysis import analysis_rows
from ghgpanel.sinks.files import publish_years
from ghgpanel.sources.raw_files import emission_cells
from ghgpanel.sources.tables import read_table

# Sources are sorted within bins of similar size: this many per doubling.
BINS_PER_DOUBLING = 8
# Countries are split into this many groups; each group's estimates come from a
# model of the other groups.
COUNTRY_GROUPS = 3
RIDGE = 0.01


def _analysis_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis_rows(*(read_table(spark, source_dir, t) for t in ("raw_lines", "raw_objects", "countries")))


def change_by_factor(panel: DataFrame) -> DataFrame:
    """Each country's change in ``total`` since its last observed year, split into
    the effects of population, income per head and emissions per unit of income.

    The logarithmic mean of both totals weighs the factors' log changes, so that
    the effects add up to the change. Years without all three values above 0 are
    passed over, as are rows without a year.
    """
    seen = panel.filter("year is not null and total > 0 and sp_pop_totl > 0 and ny_gdp_pcap_cd > 0").select(
        "country", "year", "total",
        F.ln("sp_pop_totl").alias("population"),
        F.ln("ny_gdp_pcap_cd").alias("income"),
        (F.ln("total") - F.ln("sp_pop_totl") - F.ln("ny_gdp_pcap_cd")).alias("intensity"),
    )
    before = F.lag(F.struct(*seen.columns)).over(Window.partitionBy("country").orderBy("year"))
    pairs = seen.withColumn("before", before).filter(F.col("before").isNotNull())
    change, growth = F.col("total") - F.col("before.total"), F.ln(F.col("total") / F.col("before.total"))
    weight = F.when(growth == 0, F.col("before.total")).otherwise(F.try_divide(change, growth))
    effects = [(weight * (F.col(f) - F.col(f"before.{f}"))).alias(f"{f}_effect") for f in ("population", "income", "intensity")]
    return pairs.select("country", "year", F.col("before.year").alias("previous_year"), change.alias("change"), *effects)


def emission_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each country's change in emissions goes with population,
    income and emission intensity."""
    return change_by_factor(_analysis_rows(spark, source_dir))


def continued_co2(panel: DataFrame) -> DataFrame:
    """CO2 per person as reported and, where it is not, the last reported value
    moved on by the trend of ``co2 / sp_pop_totl`` since then (``link_year``).

    Only reported values are moved on. Rows with neither are left out.
    """
    reported, ratio = F.col("en_atm_co2e_pc"), F.when((F.col("co2") > 0) & (F.col("sp_pop_totl") > 0), F.col("co2") / F.col("sp_pop_totl"))
    rows = panel.withColumn("ratio", ratio)
    usable = reported.isNotNull() & F.col("ratio").isNotNull() & F.col("year").isNotNull()
    earlier = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("link", F.last(F.when(usable, F.struct("year", reported.alias("value"), "ratio")), ignorenulls=True).over(earlier))
    moved = F.col("link.value") * F.col("ratio") / F.col("link.ratio")
    return rows.select(
        "country", "year",
        F.coalesce(reported, moved).alias("co2_per_person"),
        F.when(reported.isNull(), F.col("link.year")).alias("link_year"),
        (F.col("sp_pop_totl") * F.coalesce(reported, moved)).alias("total_emissions"),
    ).filter(F.col("co2_per_person").isNotNull())


def extend_co2_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The discontinued CO2-per-person indicator, continued with the trend of the
    emission files, and the total emissions it implies."""
    return continued_co2(_analysis_rows(spark, source_dir))


def largest_sources(sources: DataFrame, share: float = 0.5) -> DataFrame:
    """Per year the fewest sources whose ``total`` makes up ``share`` of the year's.

    A year's sources are never sorted as a whole. They fall into bins of similar
    totals; sums over the bins tell in which one the share is reached, and only
    sources up to that bin are sorted, each bin by itself.
    """
    sources = sources.filter("total > 0").withColumn("bin", F.floor(F.log2("total") * BINS_PER_DOUBLING))
    bins = sources.groupBy("year", "bin").agg(F.sum("total").alias("bin_total"), F.count(F.lit(1)).alias("bin_sources"))
    of_year = Window.partitionBy("year")
    larger = of_year.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(
        F.col("year").alias("bin_year"), F.col("bin").alias("bin_no"),
        F.sum("bin_total").over(of_year).alias("year_total"),
        F.coalesce(F.sum("bin_total").over(larger), F.lit(0.0)).alias("total_before"),
        F.coalesce(F.sum("bin_sources").over(larger), F.lit(0)).alias("sources_before"),
    ).filter(F.col("total_before") / F.col("year_total") < share)
    found = sources.join(bins, F.col("year").eqNullSafe(F.col("bin_year")) & (F.col("bin") == F.col("bin_no")))
    in_bin = Window.partitionBy("year", "bin").orderBy(F.desc("total"), "source_id")

    def upto(row: int) -> Column:
        return (F.col("total_before") + F.coalesce(F.sum("total").over(in_bin.rowsBetween(Window.unboundedPreceding, row)), F.lit(0.0))) / F.col("year_total")

    ranked = found.select(
        "year", (F.col("sources_before") + F.row_number().over(in_bin)).cast("int").alias("rank"), "source_id",
        "country", "sector", "source_name", "total", upto(0).alias("cumulative_share"), upto(-1).alias("share_before"),
    )
    return ranked.filter(F.col("share_before") < share).drop("share_before")


def source_totals(raw_lines: DataFrame) -> DataFrame:
    """Each source's total per file year; a line repeated within a file counts once."""
    cells = emission_cells(raw_lines, ("country", "sector", "source_id", "source_name", "total"))
    lines = cells.select(
        "path", F.unhex(F.md5("line")).alias("line"), F.col("file_year").alias("year"), bigint_cell(F.col("source_id")).alias("source_id"),
        *[text_or_null(F.col(c)).alias(c) for c in ("country", "sector", "source_name")], numeric_cell(F.col("total")).alias("total"),
    ).filter(F.col("source_id").isNotNull())
    named = F.max(F.struct("country", "sector", "source_name")).alias("named")
    return lines.distinct().groupBy("year", "source_id").agg(exact_sum(F.col("total")).alias("total"), named).select("year", "source_id", "total", "named.*")


def major_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fewest sources that make up half of each year's emissions."""
    return largest_sources(source_totals(read_table(spark, source_dir, "raw_lines")))


def _features() -> Pipeline:
    """Region and income group as indicators, and each number with a mark for
    where it is missing."""
    groups = ["region", "income_group"]
    numbers = ["year", *CORE_COLUMNS]
    return Pipeline(stages=[
        StringIndexer(inputCols=[f"{c}_text" for c in groups], outputCols=[f"{c}_no" for c in groups], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_no" for c in groups], outputCols=[f"{c}_is" for c in groups], dropLast=False),
        VectorAssembler(inputCols=[*(f"{c}_is" for c in groups), *(f"{c}_size" for c in numbers), *(f"{c}_missing" for c in numbers)], outputCol="features"),
    ])


def _size(number: Column) -> Column:
    """A number on a scale that is logarithmic far from 0; 0 where it is missing."""
    return F.coalesce(F.asinh(F.greatest(F.lit(-1e300), F.least(F.lit(1e300), number.cast("double")))), F.lit(0.0))


def estimated_totals(panel: DataFrame) -> DataFrame:
    """``total`` of each row with people, and an ``estimate`` from its other columns.

    A country's estimates come from a ridge regression of ln(total) on the
    countries of the other groups, and stay within the totals seen there. Where
    no other group has a total, the estimate is one tonne a person. Without any
    total above 0 there are no rows. ``panel`` is read several times, so it should
    be stored.
    """
    rows = panel.filter("sp_pop_totl > 0").withColumn("group", F.pmod(F.xxhash64("country"), F.lit(COUNTRY_GROUPS)))
    rows = rows.withColumns({
        "label": F.when(F.col("total") > 0, F.ln("total")),
        **{f"{c}_text": F.coalesce(F.nullif(c, F.lit("")), F.lit("unknown")) for c in ("region", "income_group")},
        **{f"{c}_size": _size(F.col(c)) for c in ("year", *CORE_COLUMNS)},
        **{f"{c}_missing": F.col(c).isNull().cast("double") for c in ("year", *CORE_COLUMNS)},
    })
    known = rows.filter(F.col("label").isNotNull())
    ranges = {r["group"]: r for r in known.groupBy("group").agg(F.min("label").alias("least"), F.max("label").alias("most")).collect()}
    if not ranges:
        return rows.limit(0).select("country", "year", "total", F.col("total").alias("estimate"))
    rows = _features().fit(rows).transform(rows)
    known, parts = rows.filter(F.col("label").isNotNull()), []
    for group in range(COUNTRY_GROUPS):
        own, others = rows.filter(F.col("group") == group), [r for g, r in ranges.items() if g != group]
        estimate = F.col("sp_pop_totl")
        if others:
            model = LinearRegression(regParam=RIDGE, solver="normal").fit(known.filter(F.col("group") != group))
            own = model.transform(own)
            estimate = F.exp(F.greatest(F.lit(min(r["least"] for r in others)), F.least(F.lit(max(r["most"] for r in others)), "prediction")))
        parts.append(own.select("country", "year", "total", estimate.alias("estimate")))
    return reduce(DataFrame.unionByName, parts)


def estimate_missing_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total emissions as a model of the indicators gives them, for years with and
    without emission files. The error on countries that the model has not seen is
    written beside it: mean squared difference of the logarithms, and their variance."""
    root = f"{output_root(spark, source_dir)}/estimate_missing_emissions"
    estimates = publish_years(estimated_totals(publish_years(_analysis_rows(spark, source_dir), f"{root}/panel")), f"{root}/estimates")
    known = estimates.filter("total > 0")
    error = known.agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(F.pow(F.ln("estimate") - F.ln("total"), 2)).alias("squared_error"),
        F.var_pop(F.ln("total")).alias("variance"),
    )
    error.write.mode("overwrite").parquet(f"{root}/error")
    return estimates

"""The analysis-ready panel of real countries, and what it tells per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.config import CORE_COLUMNS, EMISSION_MEASURES, output_root
from ghgpanel.functions import numeric_cell
from ghgpanel.sinks.files import publish_years, write_partitions
from ghgpanel.sources.raw_files import emission_cells, indicator_cells
from ghgpanel.sources.tables import read_table

ANALYSIS_COLUMNS = ("country", "year", "name", "region", "income_group", *CORE_COLUMNS, *EMISSION_MEASURES)

# A region needs this many observations to be fitted.
MIN_OBSERVATIONS = 4
# The regressors count as collinear if the part of one's variance that the
# other leaves unexplained is below this, which is within rounding errors.
COLLINEAR = 1e-12


def _with_country(cells: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``iso3`` of the real country that the country cell means, whatever
    its case and outer spaces; NULL if there is none."""
    real = countries.filter(~F.col("is_aggregate")).select("iso3").distinct()
    return cells.join(real, F.upper(F.trim("country")) == real["iso3"], "left")


def _emissions(cells: DataFrame) -> DataFrame:
    """Sums per country and year; a line repeated within a file counts once."""
    # The digest stands for the line, so that its text isn't shuffled.
    lines = cells.select("path", F.unhex(F.md5("line")).alias("line"), "iso3", "file_year", *[numeric_cell(F.col(m)).alias(m) for m in EMISSION_MEASURES]).distinct()
    return lines.groupBy("iso3", "file_year").agg(*[F.sum(m).alias(m) for m in EMISSION_MEASURES])


def _indicators(cells: DataFrame, raw_objects: DataFrame) -> DataFrame:
    """The last number of each indicator per country and year, by the time its
    file landed."""
    landed = raw_objects.groupBy("path").agg(F.max("updated_at").alias("updated_at"))
    lines = cells.join(landed, "path", "left").select("iso3", "file_year", F.struct("updated_at", "path", "line_no").alias("place"), *[numeric_cell(F.col(c)).alias(c) for c in CORE_COLUMNS])
    return lines.groupBy("iso3", "file_year").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("place"))).alias(c) for c in CORE_COLUMNS])


def _cells(raw_lines: DataFrame, countries: DataFrame) -> tuple[DataFrame, DataFrame]:
    emissions = emission_cells(raw_lines, ("country", *EMISSION_MEASURES))
    indicators = indicator_cells(raw_lines, ("country", *CORE_COLUMNS))
    return _with_country(emissions, countries), _with_country(indicators, countries)


def analysis_rows(raw_lines: DataFrame, raw_objects: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per real country and year with a data line in either feed."""
    emissions, indicators = (c.filter(F.col("iso3").isNotNull()) for c in _cells(raw_lines, countries))
    both = _emissions(emissions).unionByName(_indicators(indicators, raw_objects), allowMissingColumns=True)
    # Each side has at most one row per key, so max picks the only value.
    panel = both.groupBy("iso3", "file_year").agg(*[F.max(c).alias(c) for c in (*CORE_COLUMNS, *EMISSION_MEASURES)])
    named = countries.filter(~F.col("is_aggregate")).select("iso3", "name", "region", "income_group").dropDuplicates(["iso3"])
    return panel.join(named, "iso3").withColumnsRenamed({"iso3": "country", "file_year": "year"}).select(*ANALYSIS_COLUMNS)


def lines_without_country(raw_lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Data lines of both feeds whose country cell names no real country."""
    emissions, indicators = (c.filter(F.col("iso3").isNull()).select("path", "line_no", "line", "file_year") for c in _cells(raw_lines, countries))
    return emissions.unionByName(indicators)


def analysis_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the analysis panel from all raw files and publish it by year; the
    lines that belong to no real country are written beside it."""
    raw, objects, countries = (read_table(spark, source_dir, t) for t in ("raw_lines", "raw_objects", "countries"))
    root = f"{output_root(spark, source_dir)}/analysis_panel"
    write_partitions(lines_without_country(raw, countries), f"{root}/set_aside", ["file_year"])
    return publish_years(analysis_rows(raw, objects, countries), f"{root}/panel")


def elasticities(panel: DataFrame) -> DataFrame:
    """Least-squares fit per region of ln(total) on ln(population) and
    ln(income per head), from variances and covariances: one aggregation that
    combines before its shuffle."""
    inputs = {"y": "total", "p": "sp_pop_totl", "g": "ny_gdp_pcap_cd"}
    usable = panel.filter(" and ".join(f"{c} > 0" for c in inputs.values()))
    logs = usable.select("region", *[F.ln(c).alias(n) for n, c in inputs.items()])
    pairs = ("yy", "pp", "gg", "yp", "yg", "pg")
    fit = logs.groupBy("region").agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.avg(n).alias(f"mean_{n}") for n in inputs],
        *[(F.var_pop(a) if a == b else F.covar_pop(a, b)).alias(a + b) for a, b in pairs],
    )
    yy, pp, gg, yp, yg, pg = (F.col(c) for c in pairs)
    unexplained = pp * gg - pg * pg
    fit = fit.filter((F.col("observations") >= MIN_OBSERVATIONS) & (unexplained > COLLINEAR * pp * gg))
    fit = fit.withColumns({"population_elasticity": (yp * gg - yg * pg) / unexplained, "income_elasticity": (yg * pp - yp * pg) / unexplained})
    by_population, by_income = F.col("population_elasticity"), F.col("income_elasticity")
    return fit.select(
        "region", "observations",
        (F.col("mean_y") - by_population * F.col("mean_p") - by_income * F.col("mean_g")).alias("intercept"),
        "population_elasticity", "income_elasticity",
        F.when(yy > 0, (by_population * yp + by_income * yg) / yy).alias("r_squared"),
    )


def emission_elasticities(spark: SparkSession, source_dir: str) -> DataFrame:
    """How total emissions go with population and income in each region."""
    return elasticities(analysis_rows(*(read_table(spark, source_dir, t) for t in ("raw_lines", "raw_objects", "countries"))))

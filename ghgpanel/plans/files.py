"""Reports on the landed raw files: what landed, when, with which header,
and which lines or cells would fall out of or distort the panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgpanel.config import (
    EMISSION_DIR,
    EMISSIONS_FEED,
    INDICATOR_DIR,
    INDICATOR_MEASURES,
    INDICATORS_FEED,
    RAW_EMISSION_MEASURES,
)
from ghgpanel.functions import NUMERAL_PATTERN, feed_of, file_year, integer_cell, normalized_name
from ghgpanel.sources.raw_files import cells, data_lines, header_lines
from ghgpanel.sources.tables import read_table

# Requested years of the coverage reports.
REQUESTED_YEARS = (1995, 2024)

# Yearly file names of the two feeds, with the year as group 1.
INDICATOR_FILE_RE = r"/world_bank/world_bank_indicators_([0-9]+)\.csv$"
EMISSION_FILE_RE = r"/climate_trace/global_emissions_([0-9]+)\.csv$"


def feed_csv_objects(raw_objects: DataFrame) -> DataFrame:
    """Landed ``.csv`` objects of either feed, with ``feed`` and ``year``
    (the file name's last ``_`` token)."""
    return raw_objects.filter(
        F.col("path").endswith(".csv") & (F.col("path").contains(INDICATOR_DIR) | F.col("path").contains(EMISSION_DIR))
    ).select("*", feed_of(F.col("path")).alias("feed"), file_year(F.col("path")).alias("year"))


def landed_file_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed raw CSV object: feed, year from its name, size, time,
    normalised header and number of data lines."""
    objects = feed_csv_objects(read_table(spark, source_dir, "raw_objects"))
    raw = read_table(spark, source_dir, "raw_lines")
    headers = header_lines(raw).select("path", F.col("names").alias("columns"))
    counts = data_lines(raw).groupBy("path").agg(F.count(F.lit(1)).alias("data_lines"))
    out = objects.join(headers, "path", "left").join(counts, "path", "left")
    return out.select(
        "path", "feed", F.col("year").alias("file_year"), "bytes", "updated_at",
        F.coalesce(F.col("columns"), F.array().cast("array<string>")).alias("columns"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
    )


def landing_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and data year: files landed, empty files, bytes, and the
    first and last landing times."""
    objects = feed_csv_objects(read_table(spark, source_dir, "raw_objects"))
    return objects.groupBy("feed", "year").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("bytes") == 0).alias("empty_files"),
        F.sum("bytes").alias("bytes"),
        F.min("updated_at").alias("first_landed"),
        F.max("updated_at").alias("last_landed"),
    )


def source_coverage_of(raw_objects: DataFrame, years: DataFrame) -> DataFrame:
    """Which feeds have each year of ``years`` (column ``year``)."""
    path = F.col("path")
    ind_year = integer_cell(F.regexp_extract(path, INDICATOR_FILE_RE, 1))
    em_year = integer_cell(F.regexp_extract(path, EMISSION_FILE_RE, 1))
    found = raw_objects.select(
        F.coalesce(ind_year, em_year).alias("year"),
        ind_year.isNotNull().alias("i"),
        em_year.isNotNull().alias("e"),
    ).filter(F.col("year").isNotNull())
    per_year = found.groupBy("year").agg(F.bool_or("i").alias("has_indicators"), F.bool_or("e").alias("has_emissions"))
    out = years.join(per_year, "year", "left").select(
        "year",
        F.coalesce(F.col("has_indicators"), F.lit(False)).alias("has_indicators"),
        F.coalesce(F.col("has_emissions"), F.lit(False)).alias("has_emissions"),
    )
    coverage = (
        F.when(F.col("has_indicators") & F.col("has_emissions"), F.lit("both"))
        .when(F.col("has_indicators"), F.lit("indicators_only"))
        .when(F.col("has_emissions"), F.lit("emissions_only"))
        .otherwise(F.lit("none"))
    )
    return out.withColumn("coverage", coverage)


def requested_years(spark: SparkSession, years: tuple[int, int] | list[int]) -> DataFrame:
    """The requested years as a one-column DataFrame (``year`` int)."""
    if isinstance(years, tuple) and len(years) == 2:
        return spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))
    return spark.createDataFrame([(int(y),) for y in years], "year int")


def source_coverage(spark: SparkSession, source_dir: str, years: tuple[int, int] = REQUESTED_YEARS) -> DataFrame:
    """For each requested year, whether the raw indicator and emission files
    exist: both, one or none."""
    return source_coverage_of(read_table(spark, source_dir, "raw_objects"), requested_years(spark, years))


def late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines whose year cell names another year than their file."""
    c = cells(read_table(spark, source_dir, "raw_lines"), ["year"]).filter(F.col("feed").isNotNull() & F.col("has_year"))
    return c.select(
        "path", "line_no", "feed", "file_year", integer_cell(F.col("year")).alias("year_cell")
    ).filter(F.col("year_cell") != F.col("file_year"))


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines repeated within one raw file, with their count."""
    raw = read_table(spark, source_dir, "raw_lines")
    lines = raw.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return lines.groupBy("path", "line").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each header field of each file, its normal form, and whether another
    field of the same header normalises to the same name."""
    h = header_lines(read_table(spark, source_dir, "raw_lines"))
    exploded = h.select("path", F.posexplode_outer("raw_names").alias("pos", "raw_name")).filter(F.col("pos").isNotNull())
    fields = exploded.select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), "raw_name", normalized_name(F.col("raw_name")).alias("name")
    )
    same = Window.partitionBy("path", "name")
    return fields.withColumn("collides", F.count(F.lit(1)).over(same) > 1)


def bad_numeric_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty measure cells of the raw files that are not numerals and so
    become NULL."""
    raw = read_table(spark, source_dir, "raw_lines")
    outs = []
    for marker, measures in ((EMISSION_DIR, RAW_EMISSION_MEASURES), (INDICATOR_DIR, INDICATOR_MEASURES)):
        c = cells(raw, measures, marker)
        pairs = F.array(*[F.struct(F.lit(m).alias("column"), F.col(m).alias("cell")) for m in measures])
        outs.append(
            c.select("path", "line_no", F.explode(pairs).alias("p"))
            .select("path", "line_no", "p.column", "p.cell")
            .filter(F.col("cell").isNotNull() & (F.col("cell") != "") & ~F.col("cell").rlike(NUMERAL_PATTERN))
        )
    return outs[0].unionByName(outs[1])


def null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines of either feed without a country, which keyed results
    cannot place."""
    c = cells(read_table(spark, source_dir, "raw_lines"), ["country"]).filter(F.col("feed").isNotNull())
    return c.filter(F.col("country").isNull() | (F.col("country") == "")).select("path", "line_no", "feed")


def unknown_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country codes in the raw files that the reference list lacks (exact
    text), with the number of data lines. Counts are combined before the
    anti-join with the reference list."""
    c = cells(read_table(spark, source_dir, "raw_lines"), ["country"]).filter(
        F.col("feed").isin(INDICATORS_FEED, EMISSIONS_FEED) & (F.col("country") != "")
    )
    counts = c.groupBy("feed", "country").agg(F.count(F.lit(1)).alias("rows"))
    ref = read_table(spark, source_dir, "countries").select(F.col("iso3").alias("country"))
    return counts.join(ref, "country", "left_anti").select("feed", "country", "rows")

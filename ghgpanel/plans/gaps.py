"""Gaps in what the feeds gave: requests to send again, and missing years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgpanel.config import EMISSIONS_FEED, INDICATORS_FEED
from ghgpanel.functions import integer_cell
from ghgpanel.plans.feeds import latest_indicator_rows
from ghgpanel.sources import responses as R
from ghgpanel.sources.tables import read_table

REFETCH_COLUMNS = {
    "feed": "string", "run_id": "bigint", "year": "int", "indicator": "string", "per_page": "int",
    "page": "int", "batch_no": "int", "countries": "string", "reason": "string",
}


def unanswered_pages(indicator_responses: DataFrame) -> DataFrame:
    """Pages of indicator requests without a successful call: those called,
    and those that an answer to the same request said there are.

    An answer has a header and an element of items, which may be null; a lone
    error message is none.
    """
    request = ["run_id", "indicator", "year", "per_page"]
    answered = F.col("status").eqNullSafe(200) & F.coalesce(F.json_array_length("body") >= 2, F.lit(False))
    pages = integer_cell(F.get_json_object("body", "$[0].pages"))
    calls = (
        indicator_responses.filter(F.col("endpoint") == "indicator")
        .select(*request, "page", answered.alias("answered"), F.when(answered, pages).alias("pages"))
        .groupBy(*request, "page")
        .agg(F.bool_or("answered").alias("answered"), F.max("pages").alias("pages"))
    )
    # Grouping, unlike a join, keeps requests with a NULL year together.
    reported = calls.groupBy(*request).agg(F.max("pages").alias("pages")).filter(F.col("pages") >= 1)
    reported = reported.select(*request, F.explode(F.sequence(F.lit(1), "pages")).alias("page"), F.lit(False).alias("answered"), F.lit(False).alias("called"))
    needed = calls.select(*request, "page", "answered", F.lit(True).alias("called")).unionByName(reported)
    needed = needed.groupBy(*request, "page").agg(F.bool_or("answered").alias("answered"), F.bool_or("called").alias("called"))
    reason = F.when(F.col("called"), "failed").otherwise("not_called")
    return needed.filter(~F.col("answered")).select(*request, "page", reason.alias("reason"))


def unanswered_batches(emission_responses: DataFrame) -> DataFrame:
    """Batches of the emissions feed that were called but never answered."""
    request = ["run_id", "year", "batch_no", "countries"]
    calls = emission_responses.filter(F.col("endpoint") == "country/emissions")
    calls = calls.select(*request, R.succeeded(calls).alias("answered")).groupBy(*request).agg(F.bool_or("answered").alias("answered"))
    return calls.filter(~F.col("answered")).select(*request, F.lit("failed").alias("reason"))


def refetch_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The requests each extraction run must send again: calls that never
    succeeded, and pages that the feed reported but the run never fetched."""
    pages = unanswered_pages(read_table(spark, source_dir, "indicator_responses")).withColumn("feed", F.lit(INDICATORS_FEED))
    batches = unanswered_batches(read_table(spark, source_dir, "emission_responses")).withColumn("feed", F.lit(EMISSIONS_FEED))
    both = pages.unionByName(batches, allowMissingColumns=True)
    return both.select(*[F.col(c).cast(t).alias(c) for c, t in REFETCH_COLUMNS.items()])


def filled_series(values: DataFrame) -> DataFrame:
    """A value for every year between the first and last of each (indicator,
    country) series; missing years lie on the line between their neighbours.

    ``values`` has one row per indicator, country and year, so a window holds
    one series: at most a row for each year.
    """
    series = Window.partitionBy("indicator", "country").orderBy("year")
    spans = values.filter(F.col("year").isNotNull()).select(
        "indicator", "country", F.col("year").alias("y0"), F.col("value").alias("v0"),
        F.lead("year").over(series).alias("y1"), F.lead("value").over(series).alias("v1"),
    )
    years = spans.withColumn("year", F.explode(F.sequence("y0", F.coalesce(F.col("y1") - 1, "y0"))))
    reported = F.col("year") == F.col("y0")
    on_line = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("year") - F.col("y0")) / (F.col("y1") - F.col("y0"))
    return years.select("indicator", "country", "year", F.when(reported, F.col("v0")).otherwise(on_line).alias("value"), reported.alias("is_reported"))


def fill_indicator_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every indicator series without gaps, from the current values over all
    runs; ``is_reported`` tells the feed's values from interpolated ones."""
    observations = R.valid_observations(read_table(spark, source_dir, "indicator_responses"), once=False)
    return filled_series(latest_indicator_rows(observations).select("indicator", "country", "year", "value"))

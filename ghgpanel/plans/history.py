"""Which value of each indicator and gas was current at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgpanel.config import EMISSIONS_FEED, INDICATORS_FEED
from ghgpanel.sources import responses as R
from ghgpanel.sources.tables import read_table

SERIES = ("feed", "metric", "country", "year")


def value_versions(observations: DataFrame) -> DataFrame:
    """One row per version of a series: its value from ``valid_from`` until
    ``valid_to``, NULL for the current one.

    A version starts where a fetch brings another value than the fetch before it.
    Of several observations at one ``fetched_at`` the last by ``fetch_id`` and
    ``pos`` counts. Repeated rows and their order don't matter.
    """
    last = F.max_by("value", F.struct("fetch_id", "pos")).alias("value")
    fetched = observations.groupBy(*SERIES, F.col("fetched_at").alias("valid_from")).agg(last)
    in_time = Window.partitionBy(*SERIES).orderBy("valid_from")
    starts = fetched.withColumn("before", F.lag("value").over(in_time)).filter(~F.col("value").eqNullSafe(F.col("before")))
    return starts.select(*SERIES, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "value")


def value_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every indicator and emission value, from all landed calls."""
    columns = ("country", "year", "fetched_at", "fetch_id", "pos", "value")
    indicators = R.valid_observations(read_table(spark, source_dir, "indicator_responses"), once=False)
    emissions = R.emission_entries(read_table(spark, source_dir, "emission_responses"), once=False).dropna(subset=["country", "value"])
    return value_versions(
        indicators.select(F.lit(INDICATORS_FEED).alias("feed"), F.col("indicator").alias("metric"), *columns)
        .unionByName(emissions.select(F.lit(EMISSIONS_FEED).alias("feed"), F.col("gas").alias("metric"), *columns))
    )

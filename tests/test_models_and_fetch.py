"""Per-year SQL models and executor-side fetching."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ghgpanel.plans.feeds import indicator_requests
from ghgpanel.plans.models import MODEL_COLUMNS, year_model
from ghgpanel.sources import responses as R
from ghgpanel.sources.fetch import fetch_responses

from .conftest import SF_SMALL


def test_year_model_replaces_only_its_year(spark):
    first = year_model(spark, SF_SMALL, year=2019)
    assert tuple(first.columns) == MODEL_COLUMNS
    n2019 = first.count()
    assert n2019 > 0
    assert first.filter(F.col("year") != 2019).count() == 0
    other = year_model(spark, SF_SMALL, year=2005)
    assert other.filter(~F.col("year").eqNullSafe(2005)).count() == 0
    assert year_model(spark, SF_SMALL, year=2019).count() == n2019


class RecordedTransport:
    """Answers from a fixed table of bodies; bodies are made up for the test."""

    def __init__(self, bodies):
        self.bodies = bodies

    def __call__(self, path, query):
        if path.endswith("SL.UEM.TOTL.ZS"):
            raise TimeoutError("read timed out")
        if path.endswith("SI.POV.GINI"):
            return 500, "<html>Service Unavailable</html>"
        return 200, self.bodies.get(query, '[{"page": 0}, null]')


def test_fetch_responses_with_recorded_transport(spark):
    requests = indicator_requests(spark, SF_SMALL, years=(2019, 2020))
    body = '[{"page": 1, "pages": 1}, [{"countryiso3code": "AAA", "value": 1.5}]]'
    transport = RecordedTransport({"date=2019&format=json&per_page=400": body})
    fetched = fetch_responses(requests, transport, partitions=4).cache()
    assert fetched.count() == requests.count()
    by_status = {r["status"]: r["count"] for r in fetched.groupBy("status").count().collect()}
    assert by_status[None] == 2 and by_status[500] == 2 and by_status[200] == 12
    calls = fetched.withColumnRenamed("indicator", "indicator").select(
        F.monotonically_increasing_id().alias("fetch_id"), F.lit(1).cast("bigint").alias("run_id"),
        F.lit("indicator").alias("endpoint"), "indicator", "year", "status", "error", "fetched_at", "body",
    )
    items = R.valid(R.indicator_items(calls, once=False))
    assert items.count() == 6
    with pytest.raises(ValueError):
        fetch_responses(requests.drop("query"), transport)


def test_fetch_land_and_extract_round_trip(spark, tmp_path):
    """Requests planned from the catalogue, answered by a recorded transport
    (bodies made up for the test), landed in the calls table shape and
    widened by the extraction job."""
    from ghgpanel.plans.feeds import emission_panel_per_run, indicator_panel_per_run
    from ghgpanel.sources.fetch import land_emission_calls, land_indicator_calls

    requests = indicator_requests(spark, SF_SMALL, years=(2019, 2019))
    pop = '[{"page": 1, "pages": 1}, [{"countryiso3code": "AAA", "value": 100}, {"countryiso3code": "AAA", "value": 110}]]'

    def transport(path, query):
        if path.endswith("SP.POP.TOTL"):
            return 200, pop
        return 200, '[{"page": 1, "pages": 1}, []]'

    landed = land_indicator_calls(requests, transport, run_id=42, partitions=2)
    landed.write.parquet(str(tmp_path / "indicator_responses.parquet"))
    stored = spark.read.parquet(str(tmp_path / "indicator_responses.parquet"))
    assert stored.select("fetch_id").distinct().count() == 8
    wide = indicator_panel_per_run(stored, "first").collect()
    assert [(r["run_id"], r["country"], r["year"], r["sp_pop_totl"]) for r in wide] == [(42, "AAA", 2019, 100.0)]
    again = land_indicator_calls(requests, transport, run_id=42).select("fetch_id").collect()
    assert sorted(r[0] for r in again) == sorted(r[0] for r in stored.select("fetch_id").collect())

    batches = spark.createDataFrame([(2020, 0, "AAA,BBB", 2020, 2021)], "year int, batch_no int, countries string, since_year int, to_year int")
    body = '[{"country": "AAA", "emissions": {"co2": 5, "ch4": "N/A"}}, {"country": "BBB", "emissions": {}}]'
    em = land_emission_calls(batches, lambda p, q: (200, body) if "countries=AAA,BBB" in q else (404, ""), run_id=7)
    got = {r["country"]: (r["co2"], r["ch4"]) for r in emission_panel_per_run(em, "first").collect()}
    assert got == {"AAA": (5.0, None)}

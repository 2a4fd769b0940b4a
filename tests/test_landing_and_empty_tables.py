"""Texts with line breaks through raw CSV files, and jobs on tables without rows.
The country names are made up for these tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from ghgpanel.plans import feeds, publish, runs
from ghgpanel.sources.tables import read_table
from tests.conftest import SF_SMALL

NAMES = ["A\nB", "C\rD", "E\r\nF", 'G"H', '"', " I ", "J,K", "\\", "L\\\"M", "''", "#N"]


def _calls(spark, folder: str, table: str, body: str, **values) -> None:
    like = read_table(spark, SF_SMALL, table)
    row = {"fetch_id": 1, "run_id": 1, "status": 200, "fetched_at": datetime(2024, 5, 1), "year": 2020, "body": body, **values}
    spark.createDataFrame([tuple(row.get(c) for c in like.columns)], like.schema).write.parquet(f"{folder}/{table}.parquet")


def test_countries_with_line_breaks_come_back_unchanged(spark, scratch):
    records = [{"country": c, "emissions": {"co2": i}, "rank": i} for i, c in enumerate(NAMES)]
    _calls(spark, scratch, "emission_responses", json.dumps(records), endpoint="country/emissions")
    items = [{"countryiso3code": c, "date": "2020", "value": i, "indicator": {"id": "SP.POP.TOTL"}, "country": {"id": "x"}} for i, c in enumerate(NAMES)]
    _calls(spark, scratch, "indicator_responses", json.dumps([{"page": 1, "pages": 1}, items]), endpoint="indicator", indicator="SP.POP.TOTL", page=1, per_page=50)
    for job, measure in ((feeds.extract_emissions, "co2"), (feeds.extract_indicators, "sp_pop_totl")):
        found = {r["country"]: r[measure] for r in job(spark, scratch).collect()}
        assert found == {c: float(i) for i, c in enumerate(NAMES)}
    assert {r["country"] for r in runs.panel_from_calls(spark, scratch).collect()} == set(NAMES)


@pytest.fixture()
def empty_tables(spark, scratch):
    for table in ("countries", "raw_lines", "raw_objects", "indicator_responses", "emission_responses"):
        read_table(spark, SF_SMALL, table).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


@pytest.mark.parametrize("job", [runs.stack_emission_years, runs.panel_from_calls, publish.publish_year_tables, publish.combine_matched])
def test_jobs_without_input_return_no_rows(spark, empty_tables, job):
    found = job(spark, empty_tables)
    assert found.columns and found.count() == 0

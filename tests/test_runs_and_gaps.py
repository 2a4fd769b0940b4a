"""Whole runs, analysis panel and gap reports on hand-sized tables. All rows
here, calls and files included, are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from ghgpanel.plans import analysis, gaps, runs

INDICATOR_CALLS = "fetch_id bigint, run_id bigint, endpoint string, indicator string, year int, page int, per_page int, status int, fetched_at timestamp, body string"
EMISSION_CALLS = "fetch_id bigint, run_id bigint, endpoint string, year int, batch_no int, countries string, status int, fetched_at timestamp, body string"
EMISSION_FILE = "raw/b1/climate_trace/global_emissions_%d.csv"
INDICATOR_FILE = "raw/%s/world_bank/world_bank_indicators_%d.csv"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour)


def answer(values: dict[str, float | None] | None, pages: int = 1) -> str:
    items = None if values is None else [{"countryiso3code": c, "date": "2020", "value": v} for c, v in values.items()]
    return json.dumps([{"page": 1, "pages": pages}, items])


def gases(values: dict[str, float]) -> str:
    return json.dumps([{"country": c, "emissions": {"co2": v}} for c, v in values.items()])


def save(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def save_files(spark, folder: str, files: dict[str, list[str]]) -> None:
    lines = [(path, i, line) for path, text in files.items() for i, line in enumerate(text, 1)]
    save(spark, folder, "raw_lines", lines, "path string, line_no int, line string")


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_requests_to_send_again(spark, scratch):
    calls = [
        (1, 1, "indicator", "A", 2020, 1, 50, 200, at(1), answer({"AAA": 1.0}, pages=3)),
        (2, 1, "indicator", "A", 2020, 2, 50, 500, at(2), "<html>"),
        (3, 1, "indicator", "B", None, 1, 50, None, at(1), None),
        (4, 1, "indicator", "B", None, 1, 50, 200, at(2), answer(None)),
        (5, 1, "indicator", "C", None, 1, 50, 200, at(1), '[{"message": []}]'),
        (5, 1, "indicator", "C", None, 1, 50, 200, at(1), '[{"message": []}]'),
    ]
    save(spark, scratch, "indicator_responses", calls, INDICATOR_CALLS)
    batches = [(1, 1, "country/emissions", 2020, 0, "AAA", 200, at(1), "[]"), (2, 1, "country/emissions", 2020, 1, "BBB", 429, at(1), None)]
    save(spark, scratch, "emission_responses", batches, EMISSION_CALLS)
    got = rows(gaps.refetch_requests(spark, scratch), "feed", "indicator", "year", "page", "batch_no", "reason")
    assert got == [
        ("emissions", None, 2020, None, 1, "failed"),
        ("indicators", "A", 2020, 2, None, "failed"),
        ("indicators", "A", 2020, 3, None, "not_called"),
        ("indicators", "C", None, 1, None, "failed"),
    ]


def test_missing_years_lie_on_the_line(spark):
    values = spark.createDataFrame(
        [("A", "X", 2000, 1.0), ("A", "X", 2003, 4.0), ("A", "X", 2004, 0.0), (None, "X", 2010, 5.0), ("A", "Y", None, 7.0)],
        "indicator string, country string, year int, value double",
    )
    filled = gaps.filled_series(values)
    columns = ("indicator", "country", "year", "value", "is_reported")
    assert rows(filled, *columns) == sorted([
        ("A", "X", 2000, 1.0, True), ("A", "X", 2001, 2.0, False), ("A", "X", 2002, 3.0, False),
        ("A", "X", 2003, 4.0, True), ("A", "X", 2004, 0.0, True), (None, "X", 2010, 5.0, True),
    ], key=repr)
    assert rows(gaps.filled_series(filled), *columns[:4]) == rows(filled, *columns[:4])


def test_panel_from_calls_takes_each_years_newest_run(spark, scratch):
    calls = [
        (1, 1, "indicator", "SP.POP.TOTL", 2020, 1, 50, 200, at(1), answer({"AAA": 10.0, " BBB": 20.0, "CCC": 5.0})),
        (2, 1, "indicator", "EN.ATM.CO2E.PC", 2020, 1, 50, 200, at(1), answer({"AAA": 0.5})),
        # The run of 2021 that has rows counts, not the later one that failed.
        (3, 1, "indicator", "SP.POP.TOTL", 2021, 1, 50, 200, at(1), answer({"AAA": 11.0})),
        (4, 2, "indicator", "SP.POP.TOTL", 2021, 1, 50, 500, at(9), None),
        (5, 2, "indicator", "SP.POP.TOTL", None, 1, 50, 200, at(9), answer({"AAA": 99.0})),
    ]
    save(spark, scratch, "indicator_responses", calls, INDICATOR_CALLS)
    batches = [
        # Run 1 reaches the later time through a failed call.
        (1, 1, "country/emissions", 2020, 0, "AAA", 200, at(1), gases({"AAA": 1.5, " BBB": 2.5, "DDD": 3.5})),
        (2, 1, "country/emissions", 2020, 1, "EEE", 502, at(8), None),
        (3, 2, "country/emissions", 2020, 0, "AAA", 200, at(5), gases({"AAA": 7.0})),
        (4, 2, "country/emissions", 2021, 0, "AAA", 200, at(5), gases({"AAA": 8.0})),
    ]
    save(spark, scratch, "emission_responses", batches, EMISSION_CALLS)
    expected = sorted([("AAA", 2020, 10.0, 5.0, 1.5), (" BBB", 2020, 20.0, None, 2.5), ("AAA", 2021, 11.0, None, 8.0)], key=repr)
    for _ in range(2):
        assert rows(runs.panel_from_calls(spark, scratch), "country", "year", "sp_pop_totl", "total_emissions", "co2") == expected


def test_stacked_years_keep_every_column(spark, scratch):
    save_files(spark, scratch, {
        EMISSION_FILE % 2019: ["country,CO2", "AAA,1", "AAA,1", "BBB,n/a", ",5"],
        EMISSION_FILE.replace("b1", "b2") % 2019: ["country,pm25"],
        EMISSION_FILE % 2020: ["country,year,co2e.100yr", "AAA,2019,4", "AAA,,9"],
    })
    got = runs.stack_emission_years(spark, scratch)
    assert got.columns == ["file_year", "country", "year", "co2", "ch4", "n2o", "co2e_100yr", "co2e_20yr", "total", "energy", "pm25"]
    assert rows(got, "file_year", "country", "year", "co2", "co2e_100yr", "pm25", "total") == [
        (2019, "AAA", 2019, 2.0, None, 0.0, None),
        (2019, "BBB", 2019, 0.0, None, 0.0, None),
        (2020, "AAA", 2019, None, 4.0, None, None),
    ]


def test_analysis_panel_repairs_codes_and_repeats(spark, scratch):
    countries = [("AAA", "Aland", "North", None, False), ("BBB", "Bland", None, "High", False), ("WLD", "World", None, None, True)]
    save(spark, scratch, "countries", countries, "iso3 string, name string, region string, income_group string, is_aggregate boolean")
    old, new = INDICATOR_FILE % ("z", 2020), INDICATOR_FILE % ("a", 2020)
    save(spark, scratch, "raw_objects", [(old, at(1)), (new, at(2))], "path string, updated_at timestamp")
    save_files(spark, scratch, {
        EMISSION_FILE % 2020: ["country,total", " aaa,1", " aaa,1", "AAA,1", "WLD,50", ",7"],
        old: ["country,SP.POP.TOTL,SI.POV.GINI", "AAA,10,30"],
        new: ["country,SP.POP.TOTL,SI.POV.GINI", "aaa ,11,n/a", "BBB,x,"],
    })
    got = analysis.analysis_panel(spark, scratch)
    assert rows(got, "country", "year", "name", "region", "income_group", "total", "sp_pop_totl", "si_pov_gini") == [
        ("AAA", 2020, "Aland", "North", None, 2.0, 11.0, 30.0),
        ("BBB", 2020, "Bland", None, "High", None, None, None),
    ]
    tables = [spark.read.parquet(f"{scratch}/{t}.parquet") for t in ("raw_lines", "countries")]
    assert rows(analysis.lines_without_country(*tables), "line") == [(",7",), ("WLD,50",)]


def test_elasticities_recover_the_law_behind_the_data(spark):
    law = lambda p, g: math.exp(2.0) * p**0.9 * g**-0.3
    points = [(10.0, 3.0), (20.0, 5.0), (35.0, 2.0), (50.0, 9.0), (80.0, 4.0)]
    data = [(None, law(p, g), p, g) for p, g in points] + [(None, 0.0, 1.0, 1.0)]
    data += [("few", 1.0, p, g) for p, g in points[:3]] + [("line", p, p, 2 * p) for p, _ in points] + [("flat", 4.0, p, g) for p, g in points]
    panel = spark.createDataFrame(data, "region string, total double, sp_pop_totl double, ny_gdp_pcap_cd double")
    got = {r["region"]: r for r in analysis.elasticities(panel).collect()}
    assert set(got) == {None, "flat"}
    assert list(got[None])[1:] == pytest.approx([5, 2.0, 0.9, -0.3, 1.0])
    assert got["flat"]["r_squared"] is None

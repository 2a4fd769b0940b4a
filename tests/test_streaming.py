"""Streaming jobs end with the same result as their batch counterparts, and
a rerun (a restart from the checkpoint) changes nothing."""

from __future__ import annotations

import datetime as dt

from ghgpanel.plans import feeds, panels
from ghgpanel.streaming import ingest
from ghgpanel.sources.tables import read_table
from ghgpanel.plans.panels import emission_panel

from .conftest import SF_SMALL


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def same(a, b):
    return rows(a) == rows(b.select(*a.columns))


def test_stream_indicator_observations(spark):
    got = rows(ingest.stream_indicator_observations(spark, SF_SMALL))
    assert got == rows(feeds.valid_observations(spark, SF_SMALL))
    assert rows(ingest.stream_indicator_observations(spark, SF_SMALL)) == got


def test_stream_emission_files(spark):
    got = ingest.stream_emission_files(spark, SF_SMALL)
    exp = emission_panel(read_table(spark, SF_SMALL, "raw_lines"))
    assert got.count() == exp.count()
    joined = got.alias("g").join(exp.alias("e"), got["country"].eqNullSafe(exp["country"]) & (got["year"] == exp["year"]))
    assert joined.count() == exp.count()
    for r in joined.select("g.total", "e.total", "g.co2", "e.co2").collect():
        for a, b in ((r[0], r[1]), (r[2], r[3])):
            assert (a is None and b is None) or abs(a - b) <= 1e-6 * max(1.0, abs(b))
    assert ingest.stream_emission_files(spark, SF_SMALL).count() == exp.count()


def test_stream_latest_indicator_upsert(spark):
    got = ingest.stream_latest_indicator_upsert(spark, SF_SMALL)
    assert same(got, feeds.latest_indicator_values(spark, SF_SMALL))


def test_stream_response_status_counts(spark):
    got = ingest.stream_response_status_counts(spark, SF_SMALL)
    calls = feeds.response_status_summary(spark, SF_SMALL).groupBy("feed").sum("calls").collect()
    totals = {r["feed"]: r[1] for r in calls}
    per_feed = {r["feed"]: r[1] for r in got.groupBy("feed").sum("calls").collect()}
    assert per_feed == totals


def test_stream_emission_files_header_after_data(spark, tmp_path):
    """Lines of one file split over two landings, data first: the waiting
    lines are read once the header lands (file contents made up for the
    test)."""
    from ghgpanel.streaming.ingest import stream_emission_files

    landing = tmp_path / "landing"
    table = landing / "raw_lines.parquet"
    path = "raw/b1/climate_trace/global_emissions_2020.csv"
    schema = "path string, line_no int, line string"
    spark.createDataFrame([(path, 2, "AAA,1,10,5"), (path, 3, "BBB,2,20,5")], schema).coalesce(1).write.mode("append").parquet(str(table))
    first = rows(stream_emission_files(spark, str(landing)))
    assert first == []
    spark.createDataFrame([(path, 1, "country,co2,total,energy")], schema).coalesce(1).write.mode("append").parquet(str(table))
    got = {r[0]: r for r in rows(stream_emission_files(spark, str(landing)))}
    assert got["AAA"][2] == 1.0 and got["AAA"][7] == 10.0 and got["AAA"][9] == 50.0
    assert got["BBB"][2] == 2.0
    again = {r[0]: r for r in rows(stream_emission_files(spark, str(landing)))}
    assert again == got


def test_stream_combined_panel_in_any_order(spark, tmp_path):
    """Calls landed in steps, late and repeated ones among them (bodies made up
    for the test), end in the same panel as all calls at once."""
    ind = "fetch_id string, run_id long, endpoint string, indicator string, year int, status int, body string, fetched_at timestamp"
    em = "fetch_id string, run_id long, endpoint string, year int, status int, body string, fetched_at timestamp"

    def item(i, day, code, value):
        body = '[{}, [{"countryiso3code": "AAA", "value": %s}]]' % value
        return ("indicator_responses", ind, (f"i{i}", 1, "indicator", code, 2020, 200, body, dt.datetime(2025, 1, day)))

    def record(i, day, country, gases):
        body = '[{"country": "%s", "emissions": %s}]' % (country, gases)
        return ("emission_responses", em, (f"e{i}", 1, "country/emissions", 2020, 200, body, dt.datetime(2025, 1, day)))

    calls = [
        item(1, 5, "SP.POP.TOTL", 10),
        record(1, 5, "AAA", '{"co2": 7, "ch4": 1}'),
        item(2, 3, "SP.POP.TOTL", 99),
        item(3, 6, "EN.ATM.CO2E.PC", 2),
        item(1, 5, "SP.POP.TOTL", 10),
        record(2, 6, "AAA", '{"co2": 8, "ch4": null}'),
        record(3, 4, "BBB", '{"n2o": 3, "other": 5}'),
        record(4, 4, "AAA", '{"co2": 1}'),
    ]
    expected = {"AAA": (10.0, 2.0, 20.0, 8.0, 1.0, None), "BBB": (None, None, None, None, None, 3.0)}
    for name, steps in {"forward": [calls[:2], calls[2:5], calls[5:]], "backward": [calls[4:], calls[:4]]}.items():
        folder = str(tmp_path / name)
        for schema, table in ((ind, "indicator_responses"), (em, "emission_responses")):
            spark.createDataFrame([], schema).write.parquet(f"{folder}/{table}.parquet")
        for step in steps:
            for table, schema, row in step:
                spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
            panel = ingest.stream_combined_panel(spark, folder)
        found = panel.select("country", "sp_pop_totl", "en_atm_co2e_pc", "total_emissions", "co2", "ch4", "n2o").collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected

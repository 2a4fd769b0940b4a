"""Quarterly loads of emission files: one load at a time, all at once and again."""

from __future__ import annotations

import datetime as dt

from ghgpanel.plans.loads import load_emission_files

LINES = "path string, line_no int, line string"
OBJECTS = "path string, bytes long, updated_at timestamp"
Q1, Q2, Q3 = (dt.date(2025, m, 1) for m in (1, 4, 7))


def _file(batch, year):
    return f"raw/{batch}/climate_trace/global_emissions_{year}.csv"


def _tables(spark, files):
    """Made-up files: (path, landing time or None if not listed, lines)."""
    lines = [(path, n, line) for path, _, text in files for n, line in enumerate(text, 1)]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame([(p, 0, at) for p, at, _ in files if at], OBJECTS)


FILES = [
    (_file("a", 2019), None, ["country,total", "AAA,1"]),
    (_file("b", 2019), dt.datetime(2025, 1, 5), ["Total,country", "10,AAA", "10,AAA", "n/a,", "5,"]),
    (_file("b", 2020), dt.datetime(2025, 3, 31, 23, 59), ["country,co2", "AAA,3"]),
    (_file("c", 2020), dt.datetime(2025, 4, 1), ["country,total", "BBB,7"]),
    (_file("c", 2021), dt.datetime(2025, 5, 1), []),
    (_file("d", 2019), dt.datetime(2025, 8, 1), ["country,total", "AAA,-6"]),
    ("raw/d/climate_trace/_SUCCESS", dt.datetime(2025, 8, 1), []),
]
LOADS = [
    (Q1, 2019, 1, 1.0, 26.0),
    (Q1, 2020, 1, None, None),
    (Q2, 2020, 1, None, 7.0),
    (Q2, 2021, 1, None, None),
    (Q3, 2019, 1, 26.0, 20.0),
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


def test_all_quarters_at_once_and_again(spark, scratch):
    tables = _tables(spark, FILES)
    assert _rows(load_emission_files(*tables, f"{scratch}/loads")) == LOADS
    assert _rows(load_emission_files(*tables, f"{scratch}/loads")) == LOADS


def test_one_quarter_at_a_time(spark, scratch):
    tables = _tables(spark, FILES)
    for quarter in (Q1, Q2, Q3):
        found = _rows(load_emission_files(*tables, f"{scratch}/loads", until=quarter))
        assert found == [r for r in LOADS if r[0] <= quarter]


def test_a_load_reads_new_files_only(spark, scratch):
    load_emission_files(*_tables(spark, FILES[:5]), f"{scratch}/loads")
    # Lines of files that an earlier quarter loaded are gone; their totals stay.
    late = (_file("e", 2020), dt.datetime(2025, 6, 30), ["country,total", "CCC,2"])
    found = _rows(load_emission_files(*_tables(spark, [*FILES[3:], late]), f"{scratch}/loads"))
    assert found == [*LOADS[:2], (Q2, 2020, 2, None, 9.0), *LOADS[3:]]


def test_files_without_a_landing_time_come_first(spark, scratch):
    assert load_emission_files(*_tables(spark, FILES[:1]), f"{scratch}/loads").count() == 0
    assert _rows(load_emission_files(*_tables(spark, FILES), f"{scratch}/loads")) == LOADS


def test_no_files(spark, scratch):
    assert load_emission_files(*_tables(spark, []), f"{scratch}/loads").count() == 0

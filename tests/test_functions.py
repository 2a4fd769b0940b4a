"""Column expressions: CSV splitting, names, numerals, years, JSON shape."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ghgpanel.functions import (
    call_failure_reason,
    csv_fields,
    file_year,
    integer_cell,
    is_json_array,
    normalized_name,
    numeric_cell,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_csv_fields_quoting_and_empty_fields(spark):
    lines = [
        'a,,"x, ""y""",b',
        ",1997,x",
        "a,",
        ",",
        "single",
        '"' + "z" * 20000 + '",q',
        '"Name, with comma",12',
    ]
    got = [r["f"] for r in spark.createDataFrame([(l,) for l in lines], "line string").select(csv_fields(F.col("line")).alias("f")).collect()]
    expected = [next(csv.reader([l])) for l in lines]
    assert got == expected


cell_text = st.text(alphabet=st.sampled_from(list('ab ,"éx1.-')), max_size=8)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(cell_text, min_size=1, max_size=6), min_size=1, max_size=10))
def test_csv_fields_round_trip_python_writer(spark, rows):
    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = [r["f"] for r in df.orderBy("i").select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [next(csv.reader([l])) if l else [""] for l in lines]


def test_normalized_name_and_idempotence(spark):
    names = [" co2", "ch4 ", "CO2e.100yr", "co2e 100yr", "Source Name", "SP.POP.TOTL", " Extra Metric"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = df.select(normalized_name(F.col("n")).alias("a"))
    twice = once.select("a", normalized_name(F.col("a")).alias("b")).collect()
    assert [r["a"] for r in twice] == ["co2", "ch4", "co2e_100yr", "co2e_100yr", "source_name", "sp_pop_totl", "extra_metric"]
    assert all(r["a"] == r["b"] for r in twice)


def test_numeric_cell(spark):
    cases = {"12": 12.0, "-0.5": -0.5, ".5": 0.5, "3.": 3.0, "4.660750E+01": 46.6075, "+7": 7.0,
             "n/a": None, "NaN": None, "-": None, "..": None, "NULL": None, "": None, "bad": None,
             "1d": None, "0x1p3": None, " 12": None}
    df = spark.createDataFrame([(k,) for k in cases], "c string").select("c", numeric_cell(F.col("c")).alias("v"))
    assert {r["c"]: r["v"] for r in df.collect()} == cases


def test_integer_cell_and_file_year(spark):
    assert _one(spark, integer_cell, "2019") == 2019
    assert _one(spark, integer_cell, "2020.0") is None
    assert _one(spark, integer_cell, "") is None
    assert _one(spark, file_year, "raw/b1/world_bank/world_bank_indicators_2019.csv") == 2019
    assert _one(spark, file_year, "raw/b1/climate_trace/global_emissions_1997.csv") == 1997
    assert _one(spark, file_year, "raw/b1/climate_trace/_SUCCESS") is None


def test_json_array_and_failure_reason(spark):
    rows = [
        (200, "[1, 2]", None),
        (200, '[{"page": 0}, null]', None),
        (200, '{"detail": "x"}', "bad_body"),
        (200, None, "bad_body"),
        (200, "<html></html>", "bad_body"),
        (404, "[]", "http_status"),
        (None, None, "no_response"),
        (None, "[]", "no_response"),
    ]
    df = spark.createDataFrame(rows, "status int, body string, expected string")
    got = df.select(call_failure_reason(F.col("status"), F.col("body")).alias("r"), "expected").collect()
    assert all(r["r"] == r["expected"] for r in got)
    assert _one(spark, is_json_array, None) is False

"""Raw files with awkward shapes, read by Spark and by the plain-Python
reader. All file contents are made up for the test."""

from __future__ import annotations

import math

import pytest

from ghgpanel.plans.panels import emission_panel, indicator_rows, raw_emission_rows_of

from . import bruteforce as bf

E = "raw/b9/climate_trace/global_emissions_"
W = "raw/b9/world_bank/world_bank_indicators_"

FILES = {
    E + "2001.csv": [
        "country,sector,source_id,source_name,co2,CO2,total,energy,ch4,n2o,co2e_100yr,co2e_20yr",
        'AAA,power,1,"Plant, ""North""",1.5,99,10,2,1,1,1,1',
        '"BB,B",power,2,x,2.5e1,0,20,,1,1,1,1',
        "AAA,power,3,short,4",
        "AAA,power,4,long,1,1,1,1,1,1,1,1,extra,fields",
        "   ",
        "",
        " AAA,power,5,padded,+3,,-1,.5,NaN,-,..,1.",
        "aaa,power,x,lower,0x1p3,1d,1e400,2,1,1,1,1",
    ],
    E + "2002.csv": ["country,co2,total,energy,ch4,n2o,co2e_100yr,co2e_20yr"],
    W + "2001.csv": [
        "Country , YEAR ,SP.POP.TOTL,sp_pop_totl,EN.ATM.CO2E.PC, Extra Metric",
        "AAA,2000,100,7,2,3",
        ",2001,5,,1,",
        '"C,C",,n/a,,x,',
    ],
    "raw/b9/other/notes_2001.csv": ["a,b", "1,2"],
}


@pytest.fixture()
def folder(spark, tmp_path):
    rows = [(p, i + 1, line) for p, lines in FILES.items() for i, line in enumerate(lines)]
    out = tmp_path / "landing"
    spark.createDataFrame(rows, "path string, line_no int, line string").write.parquet(str(out / "raw_lines.parquet"))
    return str(out)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_emission_panel_edge_cases(spark, folder):
    exp = bf.emission_panel(folder)
    got = {(r["country"], r["year"]): r.asDict() for r in emission_panel(spark.read.parquet(f"{folder}/raw_lines.parquet")).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        for m, v in e.items():
            assert close(got[k][m], v), (k, m, got[k][m], v)
    assert got[("AAA", 2001)]["co2"] == 1.5 + 4 + 1
    assert got[(" AAA", 2001)]["co2"] == 3.0 and got[(" AAA", 2001)]["ch4"] is None
    assert ("BB,B", 2001) in got and got[("BB,B", 2001)]["co2"] == 25.0
    assert got[("aaa", 2001)]["co2"] is None and got[("aaa", 2001)]["total"] == float("inf")


def test_source_rows_edge_cases(spark, folder):
    got = {r["line_no"]: r for r in raw_emission_rows_of(spark.read.parquet(f"{folder}/raw_lines.parquet")).collect()}
    assert sorted(got) == [2, 3, 4, 5, 8, 9]
    assert got[2]["source_name"] == 'Plant, "North"'
    assert got[4]["total"] is None and got[4]["co2"] == 4.0
    assert got[9]["source_id"] is None and got[8]["country"] == " AAA"


def test_indicator_rows_edge_cases(spark, folder):
    exp = bf.indicator_rows(folder)
    got = [r.asDict() for r in indicator_rows(spark.read.parquet(f"{folder}/raw_lines.parquet")).collect()]
    key = lambda r: tuple(sorted((k, repr(v)) for k, v in r.items()))
    assert sorted(map(key, got)) == sorted(map(key, exp))
    by_country = {r["country"]: r for r in got}
    assert by_country["AAA"]["sp_pop_totl"] == 100.0 and by_country["AAA"]["extra_metric"] == 3.0
    assert by_country[None]["year"] == 2001 and by_country["C,C"]["sp_pop_totl"] is None
    by_column = {r["country"]: r["year"] for r in indicator_rows(spark.read.parquet(f"{folder}/raw_lines.parquet"), year_from="column").collect()}
    assert by_column == {"AAA": 2000, None: 2001, "C,C": None}

"""Hand-sized cases: one indicator response, one emissions response, a
country list, and three small raw CSV files. All inputs are made up for the
tests (invented codes and values)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ghgpanel.operators.clean import coerce_numeric, default_year, normalize_columns, stamp_year
from ghgpanel.operators.combine import join_available, join_panels, union_years
from ghgpanel.operators.reshape import sum_all_measures, sum_measures, with_energy_percent, with_total_emissions
from ghgpanel.plans.feeds import emission_panel_per_run, indicator_panel_per_run
from ghgpanel.plans.files import source_coverage_of, requested_years
from ghgpanel.plans.panels import emission_panel, indicator_rows
from ghgpanel.sources import responses as R
from ghgpanel.sources.csv_files import raw_lines_from_files

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)

INDICATOR_BODY = (
    '[{"page": 1, "pages": 1}, ['
    '{"countryiso3code": "AAA", "value": null},'
    '{"countryiso3code": "AAA", "value": 100},'
    '{"countryiso3code": "AAA", "value": 110},'
    '{"countryiso3code": "BBB", "value": 0},'
    '{"countryiso3code": "CCC", "value": null},'
    '{"countryiso3code": "", "value": 7}]]'
)

EMISSION_BODY = (
    '[{"country": "AAA", "emissions": {"co2": 10, "ch4": null, "n2o": null}},'
    ' {"country": "AAA", "emissions": {"co2": 30, "ch4": 4}},'
    ' {"country": "BBB", "emissions": {"co2": null}},'
    ' {"country": "CCC", "emissions": null},'
    ' {"emissions": {"co2": 99}}]'
)

INDICATOR_SCHEMA = "fetch_id bigint, run_id bigint, endpoint string, indicator string, year int, page int, per_page int, status int, error string, fetched_at timestamp, body string"
EMISSION_SCHEMA = "fetch_id bigint, run_id bigint, endpoint string, year int, since_year int, to_year int, batch_no int, countries string, status int, error string, fetched_at timestamp, body string"


@pytest.fixture()
def indicator_calls(spark):
    rows = [
        (1, 7, "indicator", "SP.POP.TOTL", 2020, 1, 400, 200, None, T0, INDICATOR_BODY),
        (2, 7, "indicator", "SP.POP.TOTL", 2020, 1, 400, 200, None, T0, '[{"page": 0}, null]'),
        (3, 7, "indicator", "SP.POP.TOTL", 2020, 1, 400, 404, None, T0, "<html>"),
        (4, 7, "indicator", "SP.POP.TOTL", 2020, 1, 400, 200, None, T0, "<html>"),
    ]
    return spark.createDataFrame(rows, INDICATOR_SCHEMA)


@pytest.fixture()
def emission_calls(spark):
    rows = [(10, 8, "country/emissions", 2020, 2020, 2021, 0, "AAA,BBB,CCC", 200, None, T0, EMISSION_BODY)]
    return spark.createDataFrame(rows, EMISSION_SCHEMA)


def test_indicator_response_records_first_last(spark, indicator_calls):
    items = R.indicator_items(indicator_calls)
    assert items.count() == 6
    assert R.valid(items).count() == 3
    first = {r["country"]: r["sp_pop_totl"] for r in indicator_panel_per_run(indicator_calls, "first").collect()}
    last = {r["country"]: r["sp_pop_totl"] for r in indicator_panel_per_run(indicator_calls, "last").collect()}
    assert first == {"AAA": 100.0, "BBB": 0.0}
    assert last == {"AAA": 110.0, "BBB": 0.0}
    reasons = {r["fetch_id"]: r["reason"] for r in R.with_failure_reason(indicator_calls).collect()}
    assert reasons == {1: None, 2: None, 3: "http_status", 4: "bad_body"}


def test_emission_response_first_and_mean(spark, emission_calls):
    entries = R.emission_entries(emission_calls)
    assert entries.count() == 7
    assert entries.filter(F.col("country").isNull()).count() == 1
    first = {r["country"]: r.asDict() for r in emission_panel_per_run(emission_calls, "first").collect()}
    assert first["AAA"]["co2"] == 10.0 and first["AAA"]["ch4"] == 4.0 and first["AAA"]["n2o"] is None
    assert all(first["BBB"][g] is None for g in ("co2", "ch4", "n2o"))
    assert "CCC" not in first
    mean = {r["country"]: r.asDict() for r in emission_panel_per_run(emission_calls, "mean").collect()}
    assert set(mean) == {"AAA"}
    assert mean["AAA"]["co2"] == 20.0 and mean["AAA"]["ch4"] == 4.0 and mean["AAA"]["n2o"] is None


def test_country_list_batches(spark, tmp_path):
    from ghgpanel.plans.feeds import emission_requests

    body = '[{"alpha3": "CCC"}, {"alpha3": "AAA"}, {"alpha3": null}, {"alpha3": "BBB"}]'
    rows = [(1, 5, "definitions/countries", None, None, None, None, None, 200, None, T0, body)]
    folder = tmp_path / "landing"
    folder.mkdir()
    spark.createDataFrame(rows, EMISSION_SCHEMA).write.parquet(str(folder / "emission_responses.parquet"))
    got = emission_requests(spark, str(folder), batch_size=2, years=(2020, 2021)).collect()
    assert sorted((r["year"], r["batch_no"], r["countries"], r["since_year"], r["to_year"]) for r in got) == [
        (2020, 0, "CCC,AAA", 2020, 2021), (2020, 1, "BBB", 2020, 2021),
        (2021, 0, "CCC,AAA", 2021, 2022), (2021, 1, "BBB", 2021, 2022),
    ]


FIXTURE_4 = "country,year,SP.POP.TOTL,EN.ATM.CO2E.PC, Extra Metric\nAAA,2019,100,2.5,1\nBBB,2020,n/a,3,x\nDDD,2020,50,,2\n"
FIXTURE_5 = (
    "country,co2,ch4,n2o,co2e_100yr,co2e_20yr,total,energy,pm25\n"
    "AAA,10,1,,40,90,100,20,1\nAAA,30,bad,,30,30,100,30,2\nBBB,5,2,1,65,165,0,5,\n"
    "CCC,1,1,1,31,81,10,,4\n,9,9,9,9,9,9,9,9\n"
)
FIXTURE_6 = "country,ch4,co2\nAAA,7,70\n"


@pytest.fixture()
def raw_folder(tmp_path):
    wb = tmp_path / "raw" / "b1" / "world_bank"
    ct = tmp_path / "raw" / "b1" / "climate_trace"
    wb.mkdir(parents=True)
    ct.mkdir(parents=True)
    (wb / "world_bank_indicators_2020.csv").write_text(FIXTURE_4)
    (ct / "global_emissions_2020.csv").write_text(FIXTURE_5)
    (ct / "global_emissions_2021.csv").write_text(FIXTURE_6)
    return tmp_path


def test_raw_files_read_by_their_own_header(spark, raw_folder):
    lines = raw_lines_from_files(spark, str(raw_folder / "raw"))
    panel = {(r["country"], r["year"]): r.asDict() for r in emission_panel(lines).collect()}
    assert panel[("AAA", 2021)]["co2"] == 70.0 and panel[("AAA", 2021)]["ch4"] == 7.0
    aaa = panel[("AAA", 2020)]
    assert (aaa["co2"], aaa["ch4"], aaa["n2o"], aaa["co2e_100yr"], aaa["total"], aaa["energy"], aaa["energy_percent"]) == (40.0, 1.0, None, 70.0, 200.0, 50.0, 25.0)
    assert panel[("BBB", 2020)]["energy_percent"] is None
    assert panel[("CCC", 2020)]["energy"] is None
    assert panel[(None, 2020)]["energy_percent"] == 100.0
    ind = {r["country"]: r.asDict() for r in indicator_rows(lines).collect()}
    assert ind["AAA"]["year"] == 2020 and ind["AAA"]["total_emissions"] == 250.0 and ind["AAA"]["extra_metric"] == 1.0
    assert ind["BBB"]["sp_pop_totl"] is None and ind["BBB"]["total_emissions"] is None
    assert ind["DDD"]["total_emissions"] is None
    by_column = {r["country"]: r["year"] for r in indicator_rows(lines, year_from="column").collect()}
    assert by_column["AAA"] == 2019


def test_dataframe_operators_on_csv(spark, raw_folder):
    base = str(raw_folder / "raw" / "b1")
    wb = spark.read.option("header", "true").csv(f"{base}/world_bank/world_bank_indicators_2020.csv")
    wb = normalize_columns(wb)
    assert wb.columns == ["country", "year", "sp_pop_totl", "en_atm_co2e_pc", "extra_metric"]
    typed = coerce_numeric(wb, keep=("country", "year"))
    assert stamp_year(typed, 2020).filter("country = 'AAA'").first()["year"] == 2020
    assert default_year(typed, 2020).filter("country = 'AAA'").first()["year"] == 2019
    totals = {r["country"]: r["total_emissions"] for r in with_total_emissions(typed).collect()}
    assert totals == {"AAA": 250.0, "BBB": None, "DDD": None}
    ct = coerce_numeric(normalize_columns(spark.read.option("header", "true").csv(f"{base}/climate_trace/global_emissions_2020.csv")), keep=("country",))
    summed = with_energy_percent(sum_measures(stamp_year(ct, 2020)))
    assert "pm25" not in summed.columns
    all_m = {r["country"]: r.asDict() for r in sum_all_measures(stamp_year(ct, 2020)).collect()}
    assert None not in all_m
    assert all_m["AAA"]["n2o"] == 0.0 and all_m["CCC"]["energy"] == 0.0
    assert (all_m["AAA"]["pm25"], all_m["BBB"]["pm25"], all_m["CCC"]["pm25"]) == (3.0, 0.0, 4.0)
    only_two = coerce_numeric(normalize_columns(spark.read.option("header", "true").csv(f"{base}/climate_trace/global_emissions_2021.csv")), keep=("country",))
    with pytest.raises(ValueError, match="total"):
        sum_measures(stamp_year(only_two, 2021))
    stacked = union_years([sum_all_measures(stamp_year(ct, 2020)), sum_all_measures(stamp_year(only_two, 2021))])
    assert stacked.filter("year = 2021").first()["co2"] == 70.0


def test_joins_suffixes_and_empty_sides(spark):
    ind = spark.createDataFrame([("AAA", 2020, 1.0, 5.0), (None, 2020, 2.0, 6.0)], "country string, year int, sp_pop_totl double, co2 double")
    em = spark.createDataFrame([("AAA", 2020, 3.0), (None, 2020, 4.0)], "country string, year int, co2 double")
    inner = join_panels(ind, em, "inner").collect()
    assert len(inner) == 1 and inner[0]["co2_wb"] == 5.0 and inner[0]["co2_ct"] == 3.0
    assert join_panels(ind, em, "full").count() == 3
    empty = em.limit(0)
    assert join_available(ind, empty).columns == ind.columns
    with pytest.raises(ValueError):
        join_available(ind.limit(0), empty)


def test_source_coverage_both_one_none(spark):
    objects = spark.createDataFrame(
        [("raw/b/world_bank/world_bank_indicators_2020.csv",), ("raw/b/climate_trace/global_emissions_2020.csv",),
         ("raw/b/climate_trace/global_emissions_2021.csv",), ("raw/b/climate_trace/_SUCCESS",)],
        "path string",
    )
    got = {r["year"]: r["coverage"] for r in source_coverage_of(objects, requested_years(spark, (2020, 2022))).collect()}
    assert got == {2020: "both", 2021: "emissions_only", 2022: "none"}

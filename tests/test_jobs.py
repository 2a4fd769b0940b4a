"""Publishing semantics: year replacement, keyed upserts, refresh reports,
catalog tables, failure modes."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ghgpanel.config import output_root
from ghgpanel.operators.combine import join_panels
from ghgpanel.plans import feeds, panels, publish
from ghgpanel.sinks.files import write_year_partitions
from ghgpanel.sinks import tables
from ghgpanel.sinks.tables import read_keyed, upsert_keyed

from .conftest import SF_SMALL


def test_year_partitions_replace_only_input_years(spark, scratch):
    path = f"{scratch}/panel"
    first = spark.createDataFrame([("AAA", 2019, 1.0), ("AAA", 2020, 2.0)], "country string, year int, v double")
    write_year_partitions(first, path)
    second = spark.createDataFrame([("BBB", 2020, 3.0)], "country string, year int, v double")
    write_year_partitions(second, path)
    write_year_partitions(second, path)
    got = sorted((r["country"], r["year"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("AAA", 2019, 1.0), ("BBB", 2020, 3.0)]
    write_year_partitions(second.limit(0), path)
    assert spark.read.parquet(path).count() == 2


def test_upsert_keyed_newer_wins_in_any_order(spark, scratch):
    t = lambda h: dt.datetime(2025, 1, 1, h)
    schema = "k string, value double, fetched_at timestamp, fetch_id bigint, pos int"
    old = spark.createDataFrame([("a", 1.0, t(1), 1, 0), ("b", 2.0, t(5), 2, 0)], schema)
    new = spark.createDataFrame([("a", 9.0, t(3), 3, 0), ("b", 8.0, t(2), 4, 0)], schema)
    order = ("fetched_at", "fetch_id", "pos")
    one, two = f"{scratch}/one", f"{scratch}/two"
    upsert_keyed(spark, old, one, ["k"], order)
    upsert_keyed(spark, new, one, ["k"], order)
    upsert_keyed(spark, new, two, ["k"], order)
    upsert_keyed(spark, old, two, ["k"], order)
    upsert_keyed(spark, old, two, ["k"], order)
    a = sorted(tuple(r) for r in read_keyed(spark, one, ["k"], order).select("k", "value").collect())
    b = sorted(tuple(r) for r in read_keyed(spark, two, ["k"], order).select("k", "value").collect())
    assert a == b == [("a", 9.0), ("b", 2.0)]


def test_process_jobs_write_partitioned_output(spark):
    df = panels.process_emissions(spark, SF_SMALL)
    assert df.columns[:2] == ["country", "year"]
    rows = sorted(map(tuple, df.collect()), key=repr)
    path = f"{output_root(spark, SF_SMALL)}/process_emissions"
    assert spark.read.parquet(path).count() == len(rows)
    again = panels.process_emissions(spark, SF_SMALL)
    assert sorted(map(tuple, again.collect()), key=repr) == rows


def test_process_emissions_names_missing_measures(spark, scratch):
    rows = [("raw/b/climate_trace/global_emissions_2020.csv", 1, "country,co2,ch4"),
            ("raw/b/climate_trace/global_emissions_2020.csv", 2, "AAA,1,2")]
    folder = f"{scratch}/landing"
    spark.createDataFrame(rows, "path string, line_no int, line string").write.parquet(f"{folder}/raw_lines.parquet")
    with pytest.raises(ValueError, match="n2o, co2e_100yr, co2e_20yr, total, energy"):
        panels.process_emissions(spark, folder)


def test_combine_jobs_agree(spark):
    matched = publish.combine_matched(spark, SF_SMALL)
    full = publish.combine_all_years(spark, SF_SMALL)
    assert matched.columns == full.columns
    assert 0 < matched.count() <= full.count()
    assert matched.join(full.select("country", "year").distinct(), ["country", "year"], "left_anti").count() == 0


def test_refresh_reports_and_tables(spark):
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    combined = rows(publish.refresh_years(spark, SF_SMALL))
    report = spark.read.parquet(f"{output_root(spark, SF_SMALL)}/refresh_years/_reports/refresh").collect()
    both = [r["year"] for r in report if r["combined"]]
    assert all(r["coverage"] == "both" for r in report if r["combined"])
    assert rows(publish.combine_matched(spark, SF_SMALL).filter(F.col("year").isin(both))) == combined
    assert spark.table("ghgpanel_refresh.combined").count() == len(combined)
    assert rows(publish.refresh_years(spark, SF_SMALL)) == combined


def test_daily_refresh_fails_for_missing_year(spark):
    with pytest.raises(RuntimeError):
        publish.daily_year_refresh(spark, SF_SMALL, year=1900)


def test_daily_refresh_leaves_other_years(spark):
    publish.refresh_years(spark, SF_SMALL)
    before = spark.table("ghgpanel_refresh.combined").filter("year <> 2019").count()
    day = publish.daily_year_refresh(spark, SF_SMALL, year=2019)
    assert set(r["year"] for r in day.select("year").distinct().collect()) <= {2019}
    assert spark.table("ghgpanel_daily.combined_2019").count() == day.count()
    assert spark.table("ghgpanel_refresh.combined").filter("year <> 2019").count() == before


def test_publish_year_tables(spark):
    out = publish.publish_year_tables(spark, SF_SMALL)
    matched = publish.combine_matched(spark, SF_SMALL)
    assert out.count() == matched.count()
    assert out.drop("region").exceptAll(matched).count() == 0
    years = [r["year"] for r in out.select("year").distinct().collect()]
    y = years[0]
    assert spark.table(f"ghgpanel.combined_{y}").count() == out.filter(F.col("year") == y).count()
    assert spark.table(f"ghgpanel.indicators_{y}").count() > 0


def test_quality_checks_have_all_six(spark):
    got = {r["check"]: r["violations"] for r in publish.quality_checks(spark, SF_SMALL).collect()}
    assert set(got) == set(publish.QUALITY_CHECKS)
    assert all(v >= 0 for v in got.values())


def test_extract_lands_csv_per_run_and_year(spark):
    df = feeds.extract_indicators(spark, SF_SMALL)
    root = f"{output_root(spark, SF_SMALL)}/extract_indicators"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/raw")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    assert runs and all(r.startswith("run_id=") for r in runs)
    header = spark.read.text(f"{root}/raw").filter(F.col("value").startswith("country,")).first()["value"]
    assert "SP.POP.TOTL" in header
    rows = df.count()
    assert feeds.extract_indicators(spark, SF_SMALL).count() == rows


def test_merges_add_rows_and_survive_a_stop(spark, scratch):
    path = f"{scratch}/keyed"
    schema = "k string, v double"
    upsert_keyed(spark, spark.createDataFrame([("a", 0.0), ("b", 0.0), (None, 0.0)], schema), path, ["k"])
    first = {p.name for p in Path(path).iterdir()}
    for i in range(1, 5):
        # A merge that stops half-way: one of its tasks writes rows, the other fails.
        half = spark.createDataFrame([("a", -1.0), ("stop", -1.0)], schema).repartition(2, "k")
        with pytest.raises(Exception, match="stopped"):
            upsert_keyed(spark, half.withColumn("v", F.when(F.col("k") == "stop", F.raise_error(F.lit("stopped"))).otherwise(F.col("v"))), path, ["k"])
        upsert_keyed(spark, spark.createDataFrame([("a", float(i)), (None, float(i))], schema), path, ["k"])
        got = sorted(map(tuple, read_keyed(spark, path, ["k"]).collect()), key=repr)
        assert got == sorted([("a", float(i)), ("b", 0.0), (None, float(i))], key=repr)
    assert first - {"_SUCCESS", "._SUCCESS.crc"} <= {p.name for p in Path(path).iterdir()}


def test_rows_without_a_key_are_spread_and_kept_by_the_full_join(spark):
    left = spark.createDataFrame([(None, 2020, 1.0), (None, 2020, 2.0), ("AAA", 2020, 3.0)], "country string, year int, x double")
    right = spark.createDataFrame([(None, 2020, 5.0), ("AAA", 2020, 6.0), ("BBB", 2020, 7.0)], "country string, year int, y double")
    got = sorted(map(tuple, join_panels(left, right, "full").collect()), key=repr)
    expected = [(None, 2020, 1.0, None), (None, 2020, 2.0, None), (None, 2020, None, 5.0), ("AAA", 2020, 3.0, 6.0), ("BBB", 2020, None, 7.0)]
    assert got == sorted(expected, key=repr)


def test_extraction_can_abort_on_failed_calls(spark):
    with pytest.raises(RuntimeError, match="failed calls"):
        feeds.extract_emissions(spark, SF_SMALL, on_error="raise")

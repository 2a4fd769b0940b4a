"""Trends, estimates, value history and safe outputs on hand-sized tables. All
rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ghgpanel.config import CORE_COLUMNS
from ghgpanel.functions import exact_sum
from ghgpanel.plans import history, publish, trends
from ghgpanel.sinks.tables import replace_output


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_effects_add_up_to_the_change(spark):
    panel = spark.createDataFrame(
        [("A", 2000, 10.0, 5.0, 2.0), ("A", 2001, 0.0, 5.0, 2.0), ("A", 2003, 30.0, 5.0, 4.0), ("A", 2004, 30.0, 10.0, 4.0),
         ("A", None, 9.0, 9.0, 9.0), ("B", 2000, 1.0, 1.0, 1.0), ("B", 2001, 1.0, None, 1.0)],
        "country string, year int, total double, sp_pop_totl double, ny_gdp_pcap_cd double",
    )
    first, second = sorted(trends.change_by_factor(panel).collect(), key=lambda r: r["year"])
    assert tuple(first)[:5] == ("A", 2003, 2000, 20.0, 0.0)
    weight = 20.0 / math.log(3)
    assert tuple(first)[5:] == pytest.approx((weight * math.log(2), weight * math.log(1.5)))
    assert tuple(second)[:4] == ("A", 2004, 2003, 0.0)
    assert tuple(second)[4:] == pytest.approx((30 * math.log(2), 0.0, -30 * math.log(2)))


def test_series_goes_on_from_the_last_reported_value(spark):
    panel = spark.createDataFrame(
        [("A", 1999, None, 1.0, 10.0), ("A", 2000, 4.0, 20.0, 10.0), ("A", 2001, 0.5, None, 10.0), ("A", 2002, None, 30.0, 10.0),
         ("A", 2003, None, 40.0, None), ("A", 2004, None, 10.0, 5.0), ("A", None, 7.0, 1.0, 1.0), ("B", 2000, 0.0, None, None)],
        "country string, year int, en_atm_co2e_pc double, co2 double, sp_pop_totl double",
    )
    assert rows(trends.continued_co2(panel)) == sorted([
        ("A", 2000, 4.0, None, 40.0), ("A", 2001, 0.5, None, 5.0), ("A", 2002, 6.0, 2000, 60.0), ("A", 2004, 4.0, 2000, 20.0),
        ("A", None, 7.0, None, 7.0), ("B", 2000, 0.0, None, None),
    ], key=repr)


def test_largest_sources_equal_a_plain_sort(spark):
    rng = random.Random(1)
    totals = {(y, i): rng.choice([0.0, 1.0, 2.0, 2.1, 1000 * rng.random()]) for y in (2000, 2001) for i in range(200)}
    totals |= {(None, 1): 3.0, (None, 2): 3.0, (None, 3): -1.0}
    sources = spark.createDataFrame([(y, i, "A", None, "site", t) for (y, i), t in totals.items()], "year int, source_id long, country string, sector string, source_name string, total double")
    expected = []
    for year in (2000, 2001, None):
        order = sorted((-t, i) for (y, i), t in totals.items() if y == year and t > 0)
        whole, upto = -sum(t for t, _ in order), 0.0
        for rank, (t, i) in enumerate(order, 1):
            if upto >= whole / 2:
                break
            upto -= t
            expected.append((year, rank, i))
    assert rows(trends.largest_sources(sources), "year", "rank", "source_id") == sorted(expected, key=repr)


def test_estimates_do_not_know_their_own_country(spark):
    def panel(odd_total):
        data = []
        for i in range(40):
            for year in (2000, 2001):
                people = 1000.0 * (i + 1)
                total = odd_total if i == 0 else None if i % 5 == 1 else 3 * people
                data.append((f"C{i:02}", year, None if i % 7 else "North", None, total, people, *[None] * 7))
        data.append(("C99", 2000, None, None, 5.0, None, *[None] * 7))
        columns = ", ".join(f"{c} double" for c in ("total", *CORE_COLUMNS))
        return spark.createDataFrame(data, f"country string, year int, region string, income_group string, {columns}")

    found = {(r["country"], r["year"]): r["estimate"] for r in trends.estimated_totals(panel(7.0)).collect()}
    other = {(r["country"], r["year"]): r["estimate"] for r in trends.estimated_totals(panel(7e9)).collect()}
    assert len(found) == 80
    assert found["C00", 2000] == other["C00", 2000]
    assert all(estimate > 0 for estimate in found.values())
    assert trends.estimated_totals(panel(7.0).withColumn("total", F.lit(None).cast("double"))).count() == 0


def test_versions_follow_fetch_time(spark):
    at = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    seen = [(at[0], 1, 0, 1.0), (at[1], 2, 0, 1.0), (at[2], 3, 0, 9.0), (at[2], 3, 1, 2.0), (at[3], 4, 0, 1.0), (at[3], 4, 0, 1.0)]
    data = [("emissions", "co2", "A", None, *s) for s in reversed(seen)]
    observations = spark.createDataFrame(data, "feed string, metric string, country string, year int, fetched_at timestamp, fetch_id long, pos int, value double")
    assert rows(history.value_versions(observations), "valid_from", "valid_to", "value") == [(at[0], at[2], 1.0), (at[2], at[3], 2.0), (at[3], None, 1.0)]


def test_sums_do_not_depend_on_partitions(spark):
    rng = random.Random(2)
    cells = [(i % 3, round(rng.uniform(-1e6, 1e6), 3)) for i in range(3000)] + [(0, 1e11), (3, None), (4, 1e13), (4, 0.5)]
    table = spark.createDataFrame(cells, "k int, x double")
    sums = [rows(table.repartition(n).groupBy("k").agg(exact_sum(F.col("x")).alias("x"))) for n in (1, 7, 16)]
    assert sums[0] == sums[1] == sums[2]
    assert sums[0] == [(k, math.fsum(x for j, x in cells if j == k) if k != 3 else None) for k in range(5)]


def test_scans_of_few_years_skip_files_of_others(spark, scratch):
    names = ["raw/b/x_2019.csv", "raw/b/x_2020.csv", "raw/2019/x_2021.csv", "raw/b/x.csv"]
    spark.createDataFrame([(n, 1, "a") for n in names], "path string, line_no int, line string").write.parquet(scratch + "/lines")
    table = spark.read.parquet(scratch + "/lines")
    chosen = publish.lines_of_years(table, [2019])
    assert rows(chosen, "path") == [(names[0],)]
    assert "StringContains(path,2019)" in chosen._jdf.queryExecution().toString()
    assert rows(publish.lines_of_years(table, list(range(1990, 2021))), "path") == [(n,) for n in names[:2]]
    assert publish.lines_of_years(table, []).count() == 0


def test_a_stopped_write_keeps_the_last_output(spark, scratch):
    replace_output(spark.range(3), scratch, "kept_outputs", "numbers")
    with pytest.raises(Exception, match="stopped"):
        replace_output(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")), scratch, "kept_outputs", "numbers")
    assert spark.table("kept_outputs.numbers").count() == 3
    replace_output(spark.range(2).withColumn("more", F.lit(1)), scratch, "kept_outputs", "numbers")
    assert rows(spark.table("kept_outputs.numbers")) == [(0, 1), (1, 1)]

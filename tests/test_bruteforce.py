"""Spark jobs against plain-Python versions of the same rules, on the
smallest landing folder and on the folder of odd rows (nulls, repeated rows,
repeated keys)."""

from __future__ import annotations

import math

import pytest

from ghgpanel.config import CORE_INDICATORS, CORE_COLUMNS, FEED_GASES
from ghgpanel.plans import analytics, feeds
from ghgpanel.plans.panels import emission_panel, indicator_rows
from ghgpanel.sources import responses as R
from ghgpanel.sources.tables import read_table

from . import bruteforce as bf
from .conftest import ODD, SF_SMALL

FOLDERS = [SF_SMALL, ODD]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_emission_panel(spark, folder):
    exp = bf.emission_panel(folder)
    got = {(r["country"], r["year"]): r.asDict() for r in emission_panel(read_table(spark, folder, "raw_lines")).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        for m, v in e.items():
            assert close(got[k][m], v), (k, m, got[k][m], v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_indicator_rows(spark, folder):
    exp = bf.indicator_rows(folder)
    got = [r.asDict() for r in indicator_rows(read_table(spark, folder, "raw_lines")).collect()]
    as_key = lambda r: tuple(sorted((k, repr(v)) for k, v in r.items()))
    assert sorted(map(as_key, got)) == sorted(map(as_key, exp))


@pytest.mark.parametrize("folder", FOLDERS)
def test_valid_observations(spark, folder):
    exp = {(o["fetch_id"], o["pos"]): (o["country"], o["value"], o["indicator"], o["year"]) for o in bf.valid_observations(folder)}
    rows = feeds.valid_observations(spark, folder).collect()
    got = {(r["fetch_id"], r["pos"]): (r["country"], r["value"], r["indicator"], r["year"]) for r in rows}
    assert len(rows) == len(got)
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_emission_records(spark, folder):
    exp = {(e["fetch_id"], e["pos"], e["gas"]): (e["country"], e["value"]) for e in bf.emission_entries(folder)}
    rows = feeds.emission_records(spark, folder).collect()
    got = {(r["fetch_id"], r["pos"], r["gas"]): (r["country"], r["value"]) for r in rows}
    assert len(rows) == len(got)
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("pick", ["first", "last"])
def test_indicator_panel_per_run(spark, folder, pick):
    obs = [o for o in bf.valid_observations(folder) if o["indicator"] in CORE_INDICATORS]
    exp = bf.pick_per_key(obs, ("run_id", "country", "year"), "indicator", pick)
    rows = feeds.indicator_panel_per_run(read_table(spark, folder, "indicator_responses"), pick).collect()
    got = {(r["run_id"], r["country"], r["year"]): {code: r[col] for code, col in zip(CORE_INDICATORS, CORE_COLUMNS) if r[col] is not None} for r in rows}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_emission_panel_per_run_first_and_mean(spark, folder):
    entries = [e for e in bf.emission_entries(folder) if e["country"] is not None]
    first = bf.pick_per_key(entries, ("run_id", "country", "year"), "gas", "first")
    keys = {(e["run_id"], e["country"], e["year"]) for e in entries}
    rows = feeds.emission_panel_per_run(read_table(spark, folder, "emission_responses"), "first").collect()
    got = {(r["run_id"], r["country"], r["year"]): {g: r[g] for g in FEED_GASES if r[g] is not None} for r in rows}
    assert set(got) == keys
    assert got == {k: {g: v for g, v in first.get(k, {}).items() if g in FEED_GASES} for k in keys}
    sums = {}
    for e in entries:
        if e["value"] is not None and e["gas"] in FEED_GASES:
            s = sums.setdefault((e["run_id"], e["country"], e["year"]), {}).setdefault(e["gas"], [0.0, 0])
            s[0] += e["value"]
            s[1] += 1
    rows = feeds.emission_panel_per_run(read_table(spark, folder, "emission_responses"), "mean").collect()
    got = {(r["run_id"], r["country"], r["year"]): {g: r[g] for g in FEED_GASES if r[g] is not None} for r in rows}
    assert set(got) == set(sums)
    for k, per_gas in sums.items():
        for g, (s, n) in per_gas.items():
            assert close(got[k][g], s / n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_indicator_rows(spark, folder):
    obs = bf.valid_observations(folder)
    exp = bf.pick_per_key(obs, ("country", "year"), "indicator", "last")
    rows = feeds.latest_indicator_rows(R.valid_observations(read_table(spark, folder, "indicator_responses"), once=False)).collect()
    got = {}
    for r in rows:
        got.setdefault((r["country"], r["year"]), {})[r["indicator"]] = r["value"]
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_sector_emissions(spark, folder):
    exp = bf.sector_emissions(folder)
    got = {(r["country"], r["year"], r["sector"]): (r["total"], r["sources"]) for r in analytics.sector_emissions(spark, folder).collect()}
    assert set(got) == set(exp)
    for k, (t, n) in exp.items():
        assert close(got[k][0], t) and got[k][1] == n


def test_top_emitters_and_shares(spark):
    panel = {k: v for k, v in bf.emission_panel(SF_SMALL).items() if k[0] is not None and v["total"] is not None}
    by_year = {}
    for (c, y), v in panel.items():
        by_year.setdefault(y, []).append((c, v["total"]))
    exp = set()
    for y, items in by_year.items():
        items.sort(key=lambda cv: (-cv[1], cv[0].encode()))
        for i, (c, t) in enumerate(items[:10]):
            exp.add((y, i + 1, c))
    got = {(r["year"], r["rank"], r["country"]) for r in analytics.top_emitters_by_year(spark, SF_SMALL).collect()}
    assert got == exp
    shares = analytics.world_share_by_year(spark, SF_SMALL).collect()
    per_year = {}
    for r in shares:
        if r["share_percent"] is not None:
            per_year[r["year"]] = per_year.get(r["year"], 0.0) + r["share_percent"]
    assert all(abs(s - 100.0) < 1e-6 for s in per_year.values())


def test_approximate_reports_within_bounds(spark):
    exact = {}
    for path, f in bf.raw_files(SF_SMALL).items():
        if "/climate_trace/" not in path:
            continue
        y = bf.file_year(path)
        for _, cells in f["lines"]:
            c = cells.get("country")
            s = exact.setdefault((c if c not in (None, "") else None, y), set())
            sid = bf.integer(cells.get("source_id"))
            if sid is not None:
                s.add(sid)
    got = {(r["country"], r["year"]): r["sources"] for r in analytics.approx_sources_per_country(spark, SF_SMALL).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    values = {}
    for path, f in bf.raw_files(SF_SMALL).items():
        if "/climate_trace/" in path:
            for _, cells in f["lines"]:
                v = bf.num(cells.get("total"))
                if v is not None:
                    values.setdefault(bf.file_year(path), []).append(v)
    for r in analytics.emission_quantiles(spark, SF_SMALL).collect():
        vals = sorted(values[r["year"]])
        n = len(vals)
        assert r["rows"] == n
        for q, got_v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = vals.index(got_v) + 1
            last = n - vals[::-1].index(got_v)
            target = q * n
            assert min(abs(rank - target), abs(last - target)) <= max(0.01 * n, 1) + (last - rank)

"""Shape of the physical plans: where work runs and what reaches the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from ghgpanel.plans import analytics, feeds, files, panels, publish
from ghgpanel.sources import raw_files
from ghgpanel.sources.tables import read_table

from .conftest import SF_SMALL


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def subtrees(text: str, marker: str) -> list[str]:
    """Text of every subtree whose root line contains ``marker``."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if marker in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            body = [line]
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                body.append(nxt)
            out.append("\n".join(body))
    return out


LAZY_QUERIES = [
    analytics.top_emitters_by_year, analytics.world_share_by_year, analytics.sector_emissions,
    analytics.country_year_slice, analytics.approx_sources_per_country, analytics.emission_quantiles,
    feeds.valid_observations, feeds.emission_records, feeds.conflicting_duplicates, feeds.partial_emission_years,
    files.bad_numeric_cells, files.normalize_headers, files.landed_file_catalog,
    panels.raw_emission_rows, panels.raw_indicator_rows,
    analytics.sector_share_by_country, analytics.emissions_per_person_trend, publish.refresh_plan,
]


@pytest.mark.parametrize("job", LAZY_QUERIES, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, SF_SMALL))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text, op


def test_header_table_is_the_broadcast_side(spark):
    text = plan_text(panels.emission_panel(read_table(spark, SF_SMALL, "raw_lines")))
    broadcasts = subtrees(text, "BroadcastExchange")
    assert broadcasts
    for b in broadcasts:
        assert "(line_no#" in b and "= 1)" in b
        assert "> 1)" not in b


def test_shuffled_hash_join_beyond_the_bound(spark, monkeypatch):
    monkeypatch.setattr(raw_files, "MAX_BROADCAST_FILES", 0)
    text = plan_text(panels.emission_panel(read_table(spark, SF_SMALL, "raw_lines")))
    assert "ShuffledHashJoin" in text or "SortMergeJoin" in text
    assert "BroadcastExchange" not in text


def test_filters_and_columns_reach_the_scan(spark):
    text = formatted_plan(panels.emission_panel(read_table(spark, SF_SMALL, "raw_lines")))
    assert "EqualTo(line_no,1)" in text and "GreaterThan(line_no,1)" in text
    assert "StringContains(path,/climate_trace/global_emissions_)" in text
    obs = formatted_plan(feeds.indicator_revisions(spark, SF_SMALL))
    assert "EqualTo(endpoint,indicator)" in obs and "EqualNullSafe(status,200)" in obs
    assert "ReadSchema: struct<fetch_id:bigint,run_id:bigint,endpoint:string,indicator:string,year:int,status:int,fetched_at:timestamp,body:string>" in obs


def test_top_k_is_limited_before_the_shuffle(spark):
    text = plan_text(analytics.top_emitters_by_year(spark, SF_SMALL))
    assert "WindowGroupLimit" in text

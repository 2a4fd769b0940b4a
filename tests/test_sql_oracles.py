"""Each Spark job against the DuckDB SQL that states its result, on the
sf0.01 landing folder and on the folder of odd rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from ghgpanel.plans import analytics, feeds, files, history, loads, panels, publish, trends
from ghgpanel.plans.oracle import oracle_queries
from ghgpanel.sources.tables import LANDING_TABLES
from ghgpanel.streaming import ingest

from .conftest import ODD, SF_MEDIUM

MODULES = (analytics, feeds, files, history, ingest, loads, panels, publish, trends)
SQL = oracle_queries()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=[SF_MEDIUM, ODD], ids=["sf0.01", "odd"])
def duck(request):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(request.param, t + '.parquet')}')")
    yield con, request.param
    con.close()


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple(repr(f"{v:.5g}") if isinstance(v, float) else repr(v) for v in row)


def as_rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=sort_key)


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, exp):
    return len(got) == len(exp) and all(
        len(g) == len(e) and all(same_value(x, y) for x, y in zip(g, e)) for g, e in zip(got, exp)
    )


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, duck, name):
    con, folder = duck
    df = job(name)(spark, folder)
    got = as_rows(df.collect())
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    exp = as_rows(cur.fetchall())
    assert same_rows(got, exp), next(((g, e) for g, e in zip(got, exp) if g != e), (len(got), len(exp)))

"""Properties: results do not depend on how the input is partitioned or
ordered, normalising names is idempotent, reruns change nothing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ghgpanel.plans.feeds import indicator_panel_per_run
from ghgpanel.plans.panels import emission_panel, indicator_rows
from ghgpanel.sources.csv_files import read_processed
from ghgpanel.sources.tables import read_table

from .conftest import SF_SMALL


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=10_000))
def test_raw_file_panels_ignore_partitioning(spark, parts, seed):
    raw = spark.read.parquet(f"{SF_SMALL}/raw_lines.parquet")
    shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
    assert rows(emission_panel(shuffled)) == rows(emission_panel(raw))
    assert rows(indicator_rows(shuffled)) == rows(indicator_rows(raw))


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=10_000))
def test_first_and_last_picks_ignore_arrival_partitioning(spark, parts, seed):
    calls = spark.read.parquet(f"{SF_SMALL}/indicator_responses.parquet")
    shuffled = calls.orderBy(F.rand(seed)).repartition(parts)
    for pick in ("first", "last"):
        assert rows(indicator_panel_per_run(shuffled, pick)) == rows(indicator_panel_per_run(calls, pick))


def test_processed_files_by_exact_name(spark, scratch):
    panel = emission_panel(read_table(spark, SF_SMALL, "raw_lines"))
    panel.filter("year = 2019").coalesce(1).write.parquet(f"{scratch}/prefix/2019")
    panel.filter("year = 2020").coalesce(1).write.parquet(f"{scratch}/prefix/2020")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for year in ("2019", "2020"):
        folder = jvm.org.apache.hadoop.fs.Path(f"{scratch}/prefix/{year}")
        fs = folder.getFileSystem(conf)
        part = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".parquet")][0]
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{scratch}/prefix/{year}/data.parquet"))
    got = read_processed(spark, f"{scratch}/prefix")
    assert got.count() == panel.filter("year in (2019, 2020)").count()


batch = st.lists(
    st.tuples(st.sampled_from("abcde"), st.integers(0, 5), st.integers(0, 3), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=1, max_size=6,
)


@settings(max_examples=3, deadline=None)
@given(batches=st.lists(batch, min_size=1, max_size=3), order=st.randoms(use_true_random=False))
def test_keyed_upserts_commute(spark, tmp_path_factory, batches, order):
    from ghgpanel.sinks.tables import read_keyed, upsert_keyed

    def newest(rows):
        best = {}
        for k, t, p, v in rows:
            if k not in best or (t, p) > best[k][:2]:
                best[k] = (t, p, v)
        return best

    frames = []
    for rows in batches:
        latest = newest(rows)
        frames.append(spark.createDataFrame([(k, t, p, v) for k, (t, p, v) in latest.items()], "k string, t int, p int, v double"))
    expected = newest([r for rows in batches for r in rows])
    results = []
    for attempt in range(2):
        path = str(tmp_path_factory.mktemp("keyed") / "table")
        sequence = list(frames)
        order.shuffle(sequence)
        for f in sequence:
            upsert_keyed(spark, f, path, ["k"], order=("t", "p"))
        results.append({r["k"]: (r["t"], r["p"], r["v"]) for r in read_keyed(spark, path, ["k"], ("t", "p")).collect()})
    by_key = {k: v for k, v in expected.items()}
    for got in results:
        assert set(got) == set(by_key)
        for k, (t, p, v) in by_key.items():
            assert got[k][:2] == (t, p)

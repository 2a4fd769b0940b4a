"""Fetch API responses on the executors.

Planned requests are rows; :func:`fetch_responses` sends each through a
caller-supplied transport inside ``mapInPandas``, so fetching runs in
parallel on the executors and the number of partitions caps the number of
concurrent calls. The transport is any picklable callable
``(path, query) -> (status, body)``; retries, back-off and pacing belong to
it. A raised exception becomes a row with a NULL status and the error text.

Fetching is a side effect and Spark may rerun a task, so store the result
(e.g. with ``write.parquet``) before parsing it, and parse the stored copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.functions import is_json_array

Transport = Callable[[str, str], tuple[int, str]]

# Statuses after which a request is sent again; so is one without an answer.
PASSING_STATUSES = (429, 500, 502, 503, 504)
ATTEMPTS = 4

PAGE_KEY = ("indicator", "year", "per_page", "page")


def fetch_responses(requests: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Add ``status``, ``error``, ``fetched_at`` and ``body`` to each request
    row (columns ``path`` and ``query`` are required)."""
    missing = [c for c in ("path", "query") if c not in requests.columns]
    if missing:
        raise ValueError(f"requests lack the columns: {', '.join(missing)}")
    schema = T.StructType(
        list(requests.schema.fields)
        + [
            T.StructField("status", T.IntegerType()),
            T.StructField("error", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    )

    def call(batches: Iterator) -> Iterator:
        for pdf in batches:
            statuses, errors, times, bodies = [], [], [], []
            for path, query in zip(pdf["path"], pdf["query"]):
                times.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                try:
                    status, body = transport(path, query)
                    statuses.append(int(status))
                    errors.append(None)
                    bodies.append(body)
                except Exception as exc:
                    statuses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                    bodies.append(None)
            out = pdf.copy()
            out["status"] = statuses
            out["status"] = out["status"].astype("Int32")
            out["error"] = errors
            out["fetched_at"] = times
            out["body"] = bodies
            yield out

    source = requests.repartition(partitions) if partitions else requests
    return source.mapInPandas(call, schema)


def land_indicator_calls(requests: DataFrame, transport: Transport, run_id: int, partitions: int | None = None) -> DataFrame:
    """Fetch planned indicator requests (``indicator, year, path, query``)
    and shape the answers like the landed indicator calls table
    (``fetch_id, run_id, endpoint, indicator, year, page, per_page, status,
    error, fetched_at, body``). ``fetch_id`` is a hash of the run and the
    request, so a rerun of the same run lands the same ids."""
    fetched = fetch_responses(requests, transport, partitions)
    return fetched.select(
        F.xxhash64(F.lit(int(run_id)), F.col("path"), F.col("query")).alias("fetch_id"),
        F.lit(int(run_id)).cast("bigint").alias("run_id"),
        F.lit("indicator").alias("endpoint"),
        "indicator",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.regexp_extract("query", r"(?:^|&)page=([0-9]+)", 1).try_cast("int"), F.lit(1)).alias("page"),
        F.regexp_extract("query", r"(?:^|&)per_page=([0-9]+)", 1).try_cast("int").alias("per_page"),
        "status",
        "error",
        "fetched_at",
        "body",
    )


def land_emission_calls(requests: DataFrame, transport: Transport, run_id: int, partitions: int | None = None) -> DataFrame:
    """Fetch planned emissions requests (``year, batch_no, countries,
    since_year, to_year``) and shape the answers like the landed emissions
    calls table."""
    planned = requests.select(
        "*",
        F.lit("country/emissions").alias("path"),
        F.format_string("since=%d&to=%d&countries=%s", "since_year", "to_year", "countries").alias("query"),
    )
    fetched = fetch_responses(planned, transport, partitions)
    return fetched.select(
        F.xxhash64(F.lit(int(run_id)), F.col("path"), F.col("query")).alias("fetch_id"),
        F.lit(int(run_id)).cast("bigint").alias("run_id"),
        F.col("path").alias("endpoint"),
        F.col("year").cast("int").alias("year"),
        F.col("since_year").cast("int").alias("since_year"),
        F.col("to_year").cast("int").alias("to_year"),
        F.col("batch_no").cast("int").alias("batch_no"),
        "countries",
        "status",
        "error",
        "fetched_at",
        "body",
    )


def fetch_all_pages(series: DataFrame, fetch: Callable[[DataFrame], DataFrame], out: str, attempts: int = ATTEMPTS) -> DataFrame:
    """Request page 1 of each ``indicator, year, per_page`` and every page that an
    answer reports, until none is missing.

    ``fetch`` takes requests (these columns, ``page`` and ``attempts``, counted
    from 1) and adds at least ``status`` and ``body``, for instance through
    :func:`fetch_responses`. Requests without an answer, or with a status that may
    pass, are sent up to ``attempts`` times. Each round's answers are stored before
    they are read, so nothing is sent twice because Spark repeats a task.

    Final answers are stored under ``out``: good ones (status 200, a JSON array)
    in ``landed``, others in ``failed``, which stop nothing. Returns them all, one
    row for each request, with ``good``. ``out`` must be a new folder.
    """
    spark = series.sparkSession
    waiting = series.select(*PAGE_KEY[:3]).distinct().withColumn("page", F.lit(1)).withColumn("attempts", F.lit(1))
    known, final, n = waiting.select(*PAGE_KEY), [], 0
    while True:
        fetch(waiting).write.parquet(f"{out}/rounds/{n}")
        answers, n = spark.read.parquet(f"{out}/rounds/{n}"), n + 1
        if answers.isEmpty():
            break
        again = (F.col("status").isNull() | F.col("status").isin(*PASSING_STATUSES)) & (F.col("attempts") < attempts)
        good = F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_array(F.col("body"))
        final.append(answers.where(~again).withColumn("good", good))
        # A number in quotes is no page count.
        pages = F.regexp_extract(F.get_json_object("body", "$[0]"), r'"pages":([0-9]+)[,}]', 1).try_cast("int")
        told = final[-1].where("good").select(*PAGE_KEY[:3], pages.alias("pages")).where("pages > 1")
        told = told.select(*PAGE_KEY[:3], F.explode(F.sequence(F.lit(2), "pages")).alias("page")).distinct()
        new = _without(told, known)
        known = known.union(new)
        retried = answers.where(again).select(*PAGE_KEY, (F.col("attempts") + 1).alias("attempts"))
        waiting = retried.union(new.withColumn("attempts", F.lit(1)))
    done = final[0] if final else answers.withColumn("good", F.lit(False))
    for more in final[1:]:
        done = done.union(more)
    for name, condition in (("landed", F.col("good")), ("failed", ~F.col("good"))):
        done.where(condition).drop("good").write.parquet(f"{out}/{name}")
    return done


def _without(requests: DataFrame, known: DataFrame) -> DataFrame:
    """The requests that are not known yet; nulls equal nulls."""
    known = known.toDF(*(f"_{c}" for c in PAGE_KEY))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAGE_KEY]
    return requests.join(known, same, "left_anti")

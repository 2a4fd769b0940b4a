"""Streaming ingest of the landing tables.

Each job reads a landing table as a file stream, keeps its progress in a
checkpoint and runs until the data available at start has been processed
(``availableNow``); run it again, or with a processing-time trigger, to take
new landings. Results land in sinks that are safe to replay:

- append-only observations go to Spark's file sink, whose commit log makes
  each micro-batch visible exactly once;
- keyed results are merged with :func:`ghgpanel.sinks.tables.upsert_keyed`,
  where the newer row (or the fuller aggregate) wins, so a replayed batch
  changes nothing;
- per-batch partial sums and newest values are written to their own
  ``batch_id`` partition, which a replay overwrites with the same rows.

Repeated landings of a call are dropped with streaming deduplication on
``fetch_id`` (no watermark, so a late copy is still recognised; the state
holds one key per call).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.config import (
    CORE_COLUMNS,
    CORE_INDICATORS,
    EMISSION_FILE_PREFIX,
    EMISSION_MEASURES,
    EMISSION_PANEL_COLUMNS,
    EMISSIONS_FEED,
    FEED_GASES,
    INDICATORS_FEED,
    KEY,
    checkpoint_root,
    output_root,
)
from ghgpanel.functions import normalized_name
from ghgpanel.operators.reshape import energy_percent
from ghgpanel.plans.feeds import INDICATOR_VALUE_KEY, ITEM_ORDER, latest_indicator_rows
from ghgpanel.plans.panels import emission_panel
from ghgpanel.sinks.files import path_exists, write_partitions
from ghgpanel.sinks.tables import read_keyed, upsert_keyed
from ghgpanel.sources import responses as R
from ghgpanel.sources.tables import read_table

# Files taken per micro-batch.
MAX_FILES_PER_TRIGGER = 16


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` as a stream of Parquet files.

    A table stored as a folder of part files is streamed file by file; a
    table stored as one file is streamed through its folder with a file-name
    filter. The schema is taken from the table's footer.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, source_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def stream_paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """(sink folder, checkpoint folder) of streaming job ``name``.

    Checkpoints go under the cluster's ``spark.checkpoint.dir`` when the
    session names one, else under the job's shared output root.
    """
    root = output_root(spark, source_dir)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = f"{configured.rstrip('/')}/ghgpanel-streams/{root.rsplit('/', 1)[-1]}" if configured else f"{root}/_checkpoints/streams"
    return f"{root}/{name}", f"{base}/{name}"


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _checkpoints(spark: SparkSession, source_dir: str) -> None:
    """Make sure RDD checkpoints have a shared folder to go to."""
    checkpoint_root(spark, f"{output_root(spark, source_dir)}/_checkpoints/rdd")


# ------------------------------------------------------------ observations

def stream_indicator_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid indicator observations, ingested as calls land; each call's
    items are kept once however often the call landed."""
    sink, ckpt = stream_paths(spark, source_dir, "stream_indicator_observations")
    calls = stream_table(spark, source_dir, "indicator_responses")
    obs = R.valid(R.indicator_items(calls, once=False)).dropDuplicates(["fetch_id", "pos"])
    _run(obs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ckpt).option("path", sink))
    return spark.read.parquet(sink).select(
        "fetch_id", "pos", "run_id", "indicator", "year", "country", "value", "fetched_at"
    )


# ------------------------------------------------------------ emission files

def stream_emission_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-country, per-year emission panel, ingested file by file.

    Every micro-batch ``n``

    - stores the header lines it saw (partition ``batch_id=n``);
    - reads its data lines, plus the lines still waiting from batch
      ``n - 1``, by their file's header from this or any earlier batch;
    - writes the partial sums of the keys those lines touch to partition
      ``batch_id=n`` of the partials, and the lines whose header has not
      arrived yet to partition ``batch_id=n`` of the waiting lines.

    A replayed batch reads the same inputs and overwrites its own
    partitions, so nothing is counted twice. The panel is the sum of the
    partials.
    """
    sink, ckpt = stream_paths(spark, source_dir, "stream_emission_files")
    _checkpoints(spark, source_dir)
    headers_path, partials_path, waiting_path = f"{sink}/headers", f"{sink}/partials", f"{sink}/waiting"
    lines = stream_table(spark, source_dir, "raw_lines").filter(F.col("path").contains(EMISSION_FILE_PREFIX))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_partitions(batch.filter(F.col("line_no") == 1).withColumn("batch_id", F.lit(batch_id)), headers_path, ["batch_id"])
        data = batch.filter(F.col("line_no") > 1)
        previous = f"{waiting_path}/batch_id={batch_id - 1}"
        if batch_id > 0 and path_exists(session, previous):
            data = data.unionByName(session.read.schema(batch.schema).parquet(previous).select(*batch.columns))
        data = data.checkpoint(eager=True)
        stored = session.read.schema(batch.schema).parquet(headers_path).select(*batch.columns)
        known = stored.join(data.select("path").distinct(), "path", "left_semi").dropDuplicates(["path"])
        matched = data.join(known.select("path"), "path", "left_semi")
        waiting = data.join(known.select("path"), "path", "left_anti")
        partial = emission_panel(matched.unionByName(known)).drop("energy_percent")
        write_partitions(partial.withColumn("batch_id", F.lit(batch_id)), partials_path, ["batch_id"])
        write_partitions(waiting.withColumn("batch_id", F.lit(batch_id)), waiting_path, ["batch_id"])

    _run(lines.writeStream.foreachBatch(ingest).option("checkpointLocation", ckpt))
    partial_schema = "country string, year int, " + ", ".join(f"{m} double" for m in EMISSION_MEASURES) + ", batch_id int"
    if not path_exists(spark, partials_path):
        partials = spark.createDataFrame([], partial_schema)
    else:
        partials = spark.read.schema(partial_schema).parquet(partials_path)
    panel = partials.groupBy("country", F.col("year").cast("int").alias("year")).agg(
        *[F.sum(m).alias(m) for m in EMISSION_MEASURES]
    )
    return panel.withColumn("energy_percent", energy_percent(F.col("energy"), F.col("total"))).select(*EMISSION_PANEL_COLUMNS)


# ------------------------------------------------------------ latest values

def stream_latest_indicator_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the newest valid value per indicator, country and year into a
    keyed table as calls land; an arrival with an earlier order never
    replaces a later one."""
    sink, ckpt = stream_paths(spark, source_dir, "stream_latest_indicator_upsert")
    table = f"{sink}/table"
    calls = stream_table(spark, source_dir, "indicator_responses")
    obs = R.valid(R.indicator_items(calls, once=False))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch.sparkSession, latest_indicator_rows(batch), table, INDICATOR_VALUE_KEY, ITEM_ORDER)

    _run(obs.writeStream.foreachBatch(merge).option("checkpointLocation", ckpt))
    return read_keyed(spark, table, INDICATOR_VALUE_KEY, ITEM_ORDER).select("indicator", "country", "year", "value", "run_id", "fetched_at")


# ------------------------------------------------------------ status counts

def stream_response_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls and failures per feed and hour of fetch time, counted as calls
    land; repeated landings count once and late calls are still counted."""
    sink, ckpt = stream_paths(spark, source_dir, "stream_response_status_counts")
    table = f"{sink}/table"

    def calls(name: str, feed: str) -> DataFrame:
        s = stream_table(spark, source_dir, name)
        return s.select(
            F.lit(feed).alias("feed"), "fetch_id", "fetched_at",
            (F.col("status").isNull() | (F.col("status") != 200)).alias("failed"),
        )

    both = calls("indicator_responses", INDICATORS_FEED).unionByName(calls("emission_responses", EMISSIONS_FEED))
    counts = (
        both.dropDuplicates(["feed", "fetch_id"])
        .groupBy("feed", F.window("fetched_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failures"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch.sparkSession, batch, table, ["feed", "window_start"])

    _run(counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", ckpt))
    return read_keyed(spark, table, ["feed", "window_start"]).select("feed", "window_start", "calls", "failures")


# ------------------------------------------------------------ combined panel

def feed_values(indicator_calls: DataFrame, emission_calls: DataFrame) -> DataFrame:
    """Usable values of both feeds as rows ``country, year, metric, newest``.
    ``metric`` is a core indicator's column or a gas; ``newest`` is the value
    behind its place in the arrival order, so that the greatest one is current."""
    observations = R.valid(R.indicator_items(indicator_calls, once=False)).filter(F.col("indicator").isin(*CORE_INDICATORS))
    entries = R.emission_entries(emission_calls, once=False).filter(F.col("gas").isin(*FEED_GASES))
    entries = entries.filter(F.col("country").isNotNull() & F.col("value").isNotNull())

    def rows(values: DataFrame, metric: Column) -> DataFrame:
        return values.select(*KEY, metric.alias("metric"), F.struct(*ITEM_ORDER, "value").alias("newest"))

    return rows(observations, normalized_name(F.col("indicator"))).unionByName(rows(entries, F.col("gas")))


def stream_combined_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per country and year with the newest value of each core
    indicator and gas, kept up as calls of both feeds land.

    Every micro-batch adds one row for each key it touches, in a partition of its
    own that a replay overwrites. The panel takes each column's newest value over
    all batches, so neither the order of arrival nor a repeated call changes it.
    """
    sink, ckpt = stream_paths(spark, source_dir, "stream_combined_panel")
    table, metrics = f"{sink}/table", (*CORE_COLUMNS, *FEED_GASES)
    values = feed_values(stream_table(spark, source_dir, "indicator_responses"), stream_table(spark, source_dir, "emission_responses"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*KEY).agg(*(F.max(F.when(F.col("metric") == m, F.col("newest"))).alias(m) for m in metrics))
        write_partitions(rows.withColumn("batch_id", F.lit(batch_id)), table, ["batch_id"])

    _run(values.writeStream.foreachBatch(merge).option("checkpointLocation", ckpt))
    newest = values.schema["newest"].dataType.simpleString()
    schema = "country string, year int, " + ", ".join(f"{m} {newest}" for m in metrics) + ", batch_id bigint"
    stored = spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)
    panel = stored.groupBy(*KEY).agg(*(F.max(m)["value"].alias(m) for m in metrics))
    return panel.select(*KEY, *CORE_COLUMNS, (F.col("sp_pop_totl") * F.col("en_atm_co2e_pc")).alias("total_emissions"), *FEED_GASES)

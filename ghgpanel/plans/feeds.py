"""Jobs and reports over the landed calls of the two feeds.

``indicator_responses`` and ``emission_responses`` hold one row per landed
API call with its raw JSON body. These jobs flatten the bodies into long
observations, widen them into raw panels per extraction run, plan the calls
an extraction makes, and report failures, gaps, copies and revisions.

Arrival order of items is ``(fetched_at, fetch_id, pos)``; "first", "last"
and "latest" are ``min_by``/``max_by`` over that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.config import (
    CORE_COLUMNS,
    CORE_INDICATORS,
    EMISSIONS_FEED,
    FEED_GASES,
    INDICATORS_FEED,
    KEY,
    output_root,
)
from ghgpanel.functions import call_failure_reason, normalized_name, ordering
from ghgpanel.operators.reshape import pivot_mean, pivot_pick
from ghgpanel.sinks.files import CSV_OPTIONS, write_csv_partitions, write_small_partitions
from ghgpanel.sinks.tables import read_keyed, upsert_keyed
from ghgpanel.sources import responses as R
from ghgpanel.sources.tables import read_table

ITEM_ORDER = ("fetched_at", "fetch_id", "pos")

# Keys of the tables of current values.
INDICATOR_VALUE_KEY = ("indicator", "country", "year")
EMISSION_VALUE_KEY = ("country", "year", "gas")
CORE_METRICS = dict(zip(CORE_INDICATORS, CORE_COLUMNS))
GAS_METRICS = {g: g for g in FEED_GASES}

# Years the extraction plans cover.
INDICATOR_YEARS = (1995, 2024)
EMISSION_REQUEST_YEARS = (2015, 2024)
EMISSION_BATCH_SIZE = 20

# Request shape of the indicator feed.
INDICATOR_PATH = "countries/all/indicators/"
INDICATOR_QUERY = "date=%d&format=json&per_page=400"


def _out(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{output_root(spark, source_dir)}/{name}"


def _order() -> Column:
    return ordering(*ITEM_ORDER)


# ------------------------------------------------------------ flattening

def indicator_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item of successful indicator calls as one long row, nulls
    included; a call stored twice gives its items once."""
    items = R.indicator_items(read_table(spark, source_dir, "indicator_responses"))
    return items.select("fetch_id", "pos", "run_id", "indicator", "year", "country", "value")


def valid_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable indicator observations (a value and a country code) with their
    arrival order; all indicators."""
    return R.valid_observations(read_table(spark, source_dir, "indicator_responses"))


def emission_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful emissions calls flattened to one row per record and gas."""
    e = R.emission_entries(read_table(spark, source_dir, "emission_responses"))
    return e.select("fetch_id", "pos", "gas", "run_id", "year", "country", "value")


# ------------------------------------------------------------ raw panels

def indicator_panel_per_run(indicator_responses: DataFrame, pick: str = "first") -> DataFrame:
    """One wide row per (run_id, country, year) with at least one valid item
    of a core code; each core column keeps the first (or last) valid value by
    arrival order. Year is the call's year, not the item's date."""
    obs = R.valid(R.indicator_items(indicator_responses, once=False)).filter(
        F.col("indicator").isin(list(CORE_INDICATORS))
    )
    return pivot_pick(obs, ["run_id", "country", "year"], "indicator", CORE_METRICS, _order(), pick)


def emission_panel_per_run(emission_responses: DataFrame, pick: str = "first") -> DataFrame:
    """One wide row per (run_id, country, year) of the emissions feed.

    ``pick='first'`` keeps the first non-null value of each gas (a key with
    entries but no values still gets a row); ``'mean'`` averages the
    non-null values (only keys with a value get a row). Records without a
    country are dropped; gases other than the five feed gases are ignored.
    """
    entries = R.emission_entries(emission_responses, once=(pick == "mean")).filter(
        F.col("country").isNotNull()
    )
    keys = ["run_id", "country", "year"]
    if pick == "mean":
        return pivot_mean(entries, keys, "gas", GAS_METRICS)
    return pivot_pick(entries, keys, "gas", GAS_METRICS, _order(), pick)


def failed_calls(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Calls that failed (no response, HTTP error, or a 200 without a JSON
    array body), one row per fetch_id, with ``reason``."""
    df = responses if endpoint is None else responses.filter(F.col("endpoint") == endpoint)
    cols = [c for c in df.columns if c != "body"]
    return (
        df.select(*cols, call_failure_reason(F.col("status"), F.col("body")).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


INDICATOR_CSV_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in CORE_COLUMNS]
)
EMISSION_CSV_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType())] + [T.StructField(g, T.DoubleType()) for g in FEED_GASES]
)


def _land_panel(
    spark: SparkSession,
    panel: DataFrame,
    rejects: DataFrame,
    root: str,
    columns: list[str],
    headers: dict[str, str],
    schema: T.StructType,
    on_error: str = "skip",
) -> DataFrame:
    """Write one raw CSV per run and year and the rejected calls apart, then
    return the landed panel read back. With ``on_error='raise'`` any failed
    call aborts the extraction before anything is written."""
    if on_error not in ("skip", "raise"):
        raise ValueError(f"on_error must be 'skip' or 'raise', not {on_error!r}")
    if on_error == "raise" and not rejects.isEmpty():
        sample = [r["fetch_id"] for r in rejects.select("fetch_id").limit(5).collect()]
        raise RuntimeError(f"failed calls, e.g. fetch_id {sample}; extraction aborted")
    panel = panel.select("run_id", "year", *columns).persist()
    write_csv_partitions(panel, f"{root}/raw", ["run_id", "year"], headers)
    # One row per run and year; only these are returned, not earlier runs'.
    produced = panel.select("run_id", "year").distinct().collect()
    panel.unpersist()
    write_small_partitions(rejects, f"{root}/rejects", ["run_id"])
    produced = spark.createDataFrame(produced, "_run bigint, _year int")
    stored = T.StructType([*schema.fields, T.StructField("run_id", T.LongType()), T.StructField("year", T.IntegerType())])
    landed = spark.read.options(**CSV_OPTIONS).schema(stored).csv(f"{root}/raw")
    landed = landed.join(produced, landed["run_id"].eqNullSafe(produced["_run"]) & landed["year"].eqNullSafe(produced["_year"]), "left_semi")
    return landed.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        # An empty text is read back as NULL; the panel has no NULL country.
        F.coalesce("country", F.lit("")).alias("country"),
        F.col("year").cast("int").alias("year"),
        *columns[1:],
    )


def _extract_indicators(spark: SparkSession, source_dir: str, pick: str, name: str, on_error: str = "skip") -> DataFrame:
    responses = read_table(spark, source_dir, "indicator_responses")
    panel = indicator_panel_per_run(responses, pick)
    rejects = failed_calls(responses, "indicator")
    columns = ["country", *CORE_COLUMNS]
    headers = dict(zip(CORE_COLUMNS, CORE_INDICATORS))
    return _land_panel(spark, panel, rejects, _out(spark, source_dir, name), columns, headers, INDICATOR_CSV_SCHEMA, on_error)


def extract_indicators(spark: SparkSession, source_dir: str, on_error: str = "skip") -> DataFrame:
    """Landed indicator calls to one raw wide row per run, country and year,
    first valid value per core code; writes one CSV per run and year with
    the codes as header and sets failed calls aside (or, with
    ``on_error='raise'``, aborts on the first failed call)."""
    return _extract_indicators(spark, source_dir, "first", "extract_indicators", on_error)


def extract_indicators_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`extract_indicators`, keeping the last valid value."""
    return _extract_indicators(spark, source_dir, "last", "extract_indicators_last")


def _extract_emissions(spark: SparkSession, source_dir: str, pick: str, name: str, on_error: str = "skip") -> DataFrame:
    responses = read_table(spark, source_dir, "emission_responses")
    panel = emission_panel_per_run(responses, pick)
    rejects = failed_calls(responses, "country/emissions")
    columns = ["country", *FEED_GASES]
    return _land_panel(spark, panel, rejects, _out(spark, source_dir, name), columns, {}, EMISSION_CSV_SCHEMA, on_error)


def extract_emissions(spark: SparkSession, source_dir: str, on_error: str = "skip") -> DataFrame:
    """Landed emissions calls to one raw wide row per run, country and year,
    first usable value per gas; writes one CSV per run and year and sets
    failed calls aside (or aborts on one with ``on_error='raise'``)."""
    return _extract_emissions(spark, source_dir, "first", "extract_emissions", on_error)


def extract_emissions_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`extract_emissions`, averaging repeated gas values."""
    return _extract_emissions(spark, source_dir, "mean", "extract_emissions_mean")


def quarterly_extract(spark: SparkSession, source_dir: str, years: tuple[int, int] = INDICATOR_YEARS) -> DataFrame:
    """An extraction run over both feeds: lands one raw wide CSV per feed,
    run and year (first values), keeps rejected calls apart and reports per
    (feed, run_id, year) the countries landed and the calls rejected."""
    lo, hi = years
    root = _out(spark, source_dir, "quarterly_extract")
    reports = []
    feeds = (
        (INDICATORS_FEED, "indicator_responses", "indicator"),
        (EMISSIONS_FEED, "emission_responses", "country/emissions"),
    )
    for feed, table, endpoint in feeds:
        responses = read_table(spark, source_dir, table).filter(F.col("year").between(lo, hi))
        if feed == INDICATORS_FEED:
            landed = _land_panel(
                spark, indicator_panel_per_run(responses), failed_calls(responses, endpoint),
                f"{root}/{feed}", ["country", *CORE_COLUMNS], dict(zip(CORE_COLUMNS, CORE_INDICATORS)),
                INDICATOR_CSV_SCHEMA,
            )
        else:
            landed = _land_panel(
                spark, emission_panel_per_run(responses), failed_calls(responses, endpoint),
                f"{root}/{feed}", ["country", *FEED_GASES], {}, EMISSION_CSV_SCHEMA,
            )
        calls = (
            responses.filter(F.col("endpoint") == endpoint)
            .select("run_id", "year", "fetch_id", call_failure_reason(F.col("status"), F.col("body")).alias("reason"))
            .groupBy("run_id", "year")
            .agg(F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("fetch_id"))).alias("rejected_calls"))
        )
        counts = landed.groupBy("run_id", "year").agg(F.count(F.lit(1)).alias("countries"))
        reports.append(
            calls.join(counts, ["run_id", "year"], "left").select(
                F.lit(feed).alias("feed"), "run_id", "year",
                F.coalesce(F.col("countries"), F.lit(0)).cast("bigint").alias("countries"),
                F.col("rejected_calls").cast("bigint").alias("rejected_calls"),
            )
        )
    return reports[0].unionByName(reports[1])


# ------------------------------------------------------------ catalogues and plans

def indicator_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The indicator codes, their labels, the column each becomes and whether
    it is a core code."""
    codes = read_table(spark, source_dir, "indicator_codes")
    return codes.select(
        "code", "label",
        normalized_name(F.col("code")).alias("column_name"),
        F.col("code").isin(list(CORE_INDICATORS)).alias("is_core"),
    )


def _years(lo: int, hi: int) -> Column:
    """The years from ``lo`` to ``hi``; none if ``hi`` is smaller."""
    return F.array(*[F.lit(y) for y in range(lo, hi + 1)]).cast("array<int>")


def indicator_requests(spark: SparkSession, source_dir: str, years: tuple[int, int] = INDICATOR_YEARS) -> DataFrame:
    """One planned call per core indicator and year with its path and query."""
    lo, hi = years
    codes = read_table(spark, source_dir, "indicator_codes").filter(F.col("code").isin(list(CORE_INDICATORS)))
    return codes.select(
        F.col("code").alias("indicator"),
        F.explode(_years(lo, hi)).alias("year"),
    ).select(
        "indicator", "year",
        F.concat(F.lit(INDICATOR_PATH), F.col("indicator")).alias("path"),
        F.format_string(INDICATOR_QUERY, F.col("year")).alias("query"),
    )


def run_country_list_calls(emission_responses: DataFrame) -> DataFrame:
    """Per run, its earliest (by fetched_at, fetch_id) successful
    ``definitions/countries`` call, with its body. The choice is made on the
    compact (run, time, id) rows; bodies are only read for the chosen calls."""
    ok = R.successful_calls(emission_responses, "definitions/countries")
    chosen = ok.groupBy("run_id").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("m")).select(
        "run_id", F.col("m.fetch_id").alias("fetch_id")
    )
    return ok.join(chosen, ["run_id", "fetch_id"], "left_semi").distinct()


def emission_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's ordered emissions country list (0-based ``pos``)."""
    calls = run_country_list_calls(read_table(spark, source_dir, "emission_responses"))
    return R.emission_country_entries(calls).select("run_id", "pos", "alpha3")


def emission_requests(
    spark: SparkSession, source_dir: str, batch_size: int = EMISSION_BATCH_SIZE, years: tuple[int, int] = EMISSION_REQUEST_YEARS
) -> DataFrame:
    """Cut each run's country list (nulls dropped, order kept) into batches
    and plan one call per batch and year.

    A run's list comes from one response body, so it is cut with array
    functions inside its own row: no shuffle and no window over the runs.
    """
    lo, hi = years
    calls = run_country_list_calls(read_table(spark, source_dir, "emission_responses"))
    lists = calls.select(
        "run_id",
        F.filter(
            F.transform(F.from_json(F.col("body"), R.EMISSION_COUNTRY_ENTRIES), lambda e: e["alpha3"]),
            lambda c: c.isNotNull(),
        ).alias("codes"),
    ).filter(F.size("codes") > 0)
    n_batches = F.ceil(F.size("codes") / F.lit(batch_size)).cast("int")
    batches = lists.select(
        "run_id", "codes", F.explode(F.sequence(F.lit(0), n_batches - 1)).alias("batch_no")
    ).select(
        "run_id", "batch_no",
        F.array_join(F.slice("codes", F.col("batch_no") * batch_size + 1, F.lit(batch_size)), ",").alias("countries"),
    )
    return batches.select(
        "run_id", F.explode(_years(lo, hi)).alias("year"), "batch_no", "countries"
    ).select(
        "run_id", "year", F.col("batch_no").cast("int").alias("batch_no"), "countries",
        F.col("year").alias("since_year"), (F.col("year") + 1).alias("to_year"),
    )


def indicator_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity ids the indicator feed's country list gives, the number of runs
    listing each and the name in the latest call listing it."""
    entries = R.indicator_country_entries(read_table(spark, source_dir, "indicator_responses"))
    return (
        entries.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.max_by("name", F.struct("fetched_at", "fetch_id", "pos")).alias("latest_name"),
        )
    )


def country_list_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes that only one feed's country list has."""
    ind = R.indicator_country_entries(read_table(spark, source_dir, "indicator_responses")).select(
        F.col("id").alias("code"), F.lit(True).alias("i"), F.lit(False).alias("e")
    )
    em = R.emission_country_entries(
        R.successful_calls(read_table(spark, source_dir, "emission_responses"), "definitions/countries")
    ).select(F.col("alpha3").alias("code"), F.lit(False).alias("i"), F.lit(True).alias("e"))
    both = ind.unionByName(em).filter(F.col("code").isNotNull())
    flags = both.groupBy("code").agg(F.bool_or("i").alias("in_indicator_list"), F.bool_or("e").alias("in_emission_list"))
    return flags.filter(F.col("in_indicator_list") != F.col("in_emission_list"))


# ------------------------------------------------------------ landing reports

def _both_feeds(spark: SparkSession, source_dir: str, cols: list[str]) -> DataFrame:
    ind = read_table(spark, source_dir, "indicator_responses").select(F.lit(INDICATORS_FEED).alias("feed"), *cols)
    em = read_table(spark, source_dir, "emission_responses").select(F.lit(EMISSIONS_FEED).alias("feed"), *cols)
    return ind.unionByName(em)


def failed_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed calls of both feeds that failed, with the reason."""
    calls = _both_feeds(spark, source_dir, ["fetch_id", "run_id", "endpoint", "status", "error", "body"])
    return (
        calls.select("feed", "fetch_id", "run_id", "endpoint", "status", "error",
                     call_failure_reason(F.col("status"), F.col("body")).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def response_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls per feed, endpoint and run by outcome (distinct fetch_id)."""
    calls = _both_feeds(spark, source_dir, ["fetch_id", "run_id", "endpoint", "status"])
    s = F.col("status")
    return calls.groupBy("feed", "endpoint", "run_id").agg(
        F.count_distinct("fetch_id").alias("calls"),
        F.count_distinct(F.when(s == 200, F.col("fetch_id"))).alias("ok"),
        F.count_distinct(F.when(s.isNotNull() & (s != 200), F.col("fetch_id"))).alias("http_errors"),
        F.count_distinct(F.when(s.isNull(), F.col("fetch_id"))).alias("no_response"),
    )


def duplicate_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls stored in more than one row, with the number of copies."""
    calls = _both_feeds(spark, source_dir, ["fetch_id"])
    return calls.groupBy("feed", "fetch_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def paging_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator requests where a run fetched fewer pages than the feed
    reported."""
    calls = R.successful_calls(read_table(spark, source_dir, "indicator_responses"), "indicator").filter(
        R.element_one(F.col("body")).isNotNull()
    )
    pages = F.get_json_object(F.col("body"), "$[0].pages").try_cast("int")
    paged = calls.select("run_id", "indicator", "year", "page", pages.alias("pages")).filter(F.col("pages") >= 1)
    return (
        paged.groupBy("run_id", "indicator", "year")
        .agg(F.max("pages").alias("pages_reported"), F.count_distinct("page").alias("pages_fetched"))
        .filter(F.col("pages_fetched") < F.col("pages_reported"))
    )


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator observations given more than once in one run with different
    values, with the first and last of them."""
    obs = R.valid_observations(read_table(spark, source_dir, "indicator_responses"))
    return (
        obs.groupBy("run_id", "indicator", "year", "country")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("value").alias("_values"),
            F.min_by("value", _order()).alias("first_value"),
            F.max_by("value", _order()).alias("last_value"),
        )
        .filter(F.col("_values") >= 2)
        .drop("_values")
    )


def partial_emission_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-years of the emissions feed with failed batches or asked-for
    countries that no successful answer names."""
    responses = read_table(spark, source_dir, "emission_responses")
    calls = responses.filter(F.col("endpoint") == "country/emissions").select(
        "run_id", "year", "batch_no", "countries", R.succeeded(responses).alias("ok")
    )
    per_batch = calls.filter(F.col("batch_no").isNotNull()).groupBy("run_id", "year", "batch_no").agg(
        F.bool_or("ok").alias("ok")
    )
    zero = F.lit(0).cast("bigint")
    batch_stats = per_batch.groupBy("run_id", "year").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(~F.col("ok")).alias("failed_batches"),
    ).select("run_id", "year", "batches", "failed_batches", zero.alias("missing_countries"))
    asked = (
        calls.select("run_id", "year", F.explode(F.split(F.col("countries"), ",")).alias("country"))
        .filter(F.col("country") != "")
        .distinct()
    )
    named = R.emission_record_countries(responses).distinct()
    missing = (
        asked.join(named, [asked[c].eqNullSafe(named[c]) for c in ("run_id", "year", "country")], "left_anti")
        .groupBy("run_id", "year")
        .agg(F.count(F.lit(1)).alias("missing_countries"))
        .select("run_id", "year", zero.alias("batches"), zero.alias("failed_batches"), "missing_countries")
    )
    run_years = calls.select("run_id", "year", zero.alias("batches"), zero.alias("failed_batches"), zero.alias("missing_countries"))
    # Counts are combined by grouping, not joined back, so that a run-year
    # with a NULL year stays one group like any other.
    out = (
        run_years.unionByName(batch_stats)
        .unionByName(missing)
        .groupBy("run_id", "year")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("batches", "failed_batches", "missing_countries")])
    )
    return out.withColumn("complete", (F.col("failed_batches") == 0) & (F.col("missing_countries") == 0))


def indicator_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator values that changed between extraction runs; each run's
    value is its first valid observation."""
    obs = R.valid_observations(read_table(spark, source_dir, "indicator_responses"), once=False)
    per_run = obs.groupBy("indicator", "country", "year", "run_id").agg(F.min_by("value", _order()).alias("value"))
    return (
        per_run.groupBy("indicator", "country", "year")
        .agg(F.count(F.lit(1)).alias("runs"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .filter((F.col("runs") >= 2) & (F.col("min_value") != F.col("max_value")))
        .withColumn("spread", F.col("max_value") - F.col("min_value"))
    )


# ------------------------------------------------------------ current values

def latest_indicator_rows(observations: DataFrame) -> DataFrame:
    """Per (indicator, country, year) the last valid observation, with its
    order columns kept so that later merges can compare."""
    latest = observations.groupBy("indicator", "country", "year").agg(
        F.max_by(F.struct("value", "run_id", "fetched_at", "fetch_id", "pos"), _order()).alias("r")
    )
    return latest.select("indicator", "country", "year", "r.*")


def latest_indicator_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current value per indicator, country and year (the most recently
    fetched valid observation over all runs), upserted into a keyed table;
    the newer row wins, so merges commute."""
    obs = R.valid_observations(read_table(spark, source_dir, "indicator_responses"), once=False)
    path = _out(spark, source_dir, "latest_indicator_values")
    upsert_keyed(spark, latest_indicator_rows(obs), path, INDICATOR_VALUE_KEY, ITEM_ORDER)
    return read_keyed(spark, path, INDICATOR_VALUE_KEY, ITEM_ORDER).select("indicator", "country", "year", "value", "run_id", "fetched_at")


def latest_emission_rows(entries: DataFrame) -> DataFrame:
    """Per (country, year, gas) the last usable entry, order columns kept."""
    usable = entries.filter(F.col("country").isNotNull() & F.col("value").isNotNull())
    latest = usable.groupBy("country", "year", "gas").agg(
        F.max_by(F.struct("value", "run_id", "fetched_at", "fetch_id", "pos"), _order()).alias("r")
    )
    return latest.select("country", "year", "gas", "r.*")


def latest_emission_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current value per country, year and gas (the most recently
    fetched usable entry over all runs), upserted into a keyed table."""
    entries = R.emission_entries(read_table(spark, source_dir, "emission_responses"), once=False)
    path = _out(spark, source_dir, "latest_emission_values")
    upsert_keyed(spark, latest_emission_rows(entries), path, EMISSION_VALUE_KEY, ITEM_ORDER)
    return read_keyed(spark, path, EMISSION_VALUE_KEY, ITEM_ORDER).select("country", "year", "gas", "value", "run_id", "fetched_at")


def current_indicator_rows(observations: DataFrame) -> DataFrame:
    """One wide row per (country, year) with a valid core observation: each
    core column is its latest valid value; plus ``total_emissions`` and the
    place of the row's newest observation in the arrival order (``as_of``)."""
    core = observations.filter(F.col("indicator").isin(list(CORE_INDICATORS)))
    wide = pivot_pick(core, ["country", "year"], "indicator", CORE_METRICS, _order(), "last", also=[F.max(_order()).alias("as_of")])
    return wide.withColumn("total_emissions", F.col("sp_pop_totl") * F.col("en_atm_co2e_pc"))


def current_indicator_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current wide indicator panel over all runs, upserted into a table
    keyed by country and year; an older state never replaces a newer one."""
    obs = R.valid_observations(read_table(spark, source_dir, "indicator_responses"), once=False)
    path = _out(spark, source_dir, "current_indicator_panel")
    upsert_keyed(spark, current_indicator_rows(obs), path, KEY, ["as_of"])
    return read_keyed(spark, path, KEY, ["as_of"]).select("country", "year", *CORE_COLUMNS, "total_emissions")

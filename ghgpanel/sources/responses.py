"""Parse the landed calls of the indicator and emissions feeds.

Each landed call is a row with request columns, the HTTP outcome and the raw
JSON ``body``. A call may be stored more than once (same ``fetch_id``, same
content). Bodies are large, so copies are never removed by shuffling whole
calls: items are exploded first and copies dropped on the compact item rows
(``distinct``, a hash aggregation that combines map-side; copies are
identical rows), and only where a result would count them twice.
Order-based picks (first, last, newest) are unaffected by identical copies
and skip that shuffle.

Bodies are exploded with the ``_outer`` generators followed by a filter on
the generated position: a plain ``explode`` makes the optimizer add a
``size(...) > 0`` filter on the parsed body, which is pushed down to the scan
and parses every body an extra time there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgpanel.functions import call_failure_reason, is_json_array, numeric_cell

# Items of element 1 of an indicator-feed body. Values are read as text and
# parsed as numerals so that one odd value cannot void the whole array.
INDICATOR_ITEMS = "array<struct<countryiso3code:string,date:string,value:string>>"

# Entries of element 1 of the indicator feed's country list.
INDICATOR_COUNTRY_ENTRIES = "array<struct<id:string,iso2Code:string,name:string>>"

# Records of an emissions-feed body; gas values stay text until parsed.
EMISSION_RECORDS = "array<struct<country:string,emissions:map<string,string>>>"

# Entries of the emissions feed's country list.
EMISSION_COUNTRY_ENTRIES = "array<struct<alpha3:string,name:string,continent:string>>"


def succeeded(df: DataFrame) -> Column:
    """Status 200 and a body that is a JSON array; false (never NULL) for a
    call without a status."""
    return F.col("status").eqNullSafe(F.lit(200)) & is_json_array(F.col("body"))


def with_failure_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL for a successful call)."""
    return df.withColumn("reason", call_failure_reason(F.col("status"), F.col("body")))


def successful_calls(responses: DataFrame, endpoint: str) -> DataFrame:
    """Calls to ``endpoint`` answered with status 200 and a JSON array."""
    return responses.filter((F.col("endpoint") == endpoint) & succeeded(responses))


def element_one(body: Column) -> Column:
    """Element 1 of a JSON array body as JSON text, NULL when it is absent,
    null or not itself an array."""
    el = F.get_json_object(body, "$[1]")
    return F.when(F.json_array_length(el).isNotNull(), el)


def indicator_items(responses: DataFrame, endpoint: str = "indicator", once: bool = True) -> DataFrame:
    """One row per item of element 1 of successful indicator calls.

    Columns: ``fetch_id, pos`` (0-based in element 1), ``run_id, indicator,
    year, fetched_at`` from the call, ``country`` (``countryiso3code`` as
    given) and ``value`` (double, NULL when null or not a number). With
    ``once`` a call stored twice gives its items once.
    """
    calls = successful_calls(responses, endpoint)
    items = calls.select(
        "fetch_id",
        "run_id",
        "indicator",
        "year",
        "fetched_at",
        F.posexplode_outer(F.from_json(element_one(F.col("body")), INDICATOR_ITEMS)).alias("pos", "item"),
    ).filter(F.col("pos").isNotNull()).select(
        "fetch_id",
        F.col("pos").cast("int").alias("pos"),
        "run_id",
        "indicator",
        "year",
        F.col("item.countryiso3code").alias("country"),
        numeric_cell(F.col("item.value")).alias("value"),
        "fetched_at",
    )
    return items.distinct() if once else items


def valid(items: DataFrame) -> DataFrame:
    """Usable observations: a value and a non-empty country code (zero is
    kept)."""
    return items.filter(
        F.col("value").isNotNull() & F.col("country").isNotNull() & (F.col("country") != "")
    )


def valid_observations(responses: DataFrame, once: bool = True) -> DataFrame:
    """Valid items of successful ``indicator`` calls, all indicators."""
    return valid(indicator_items(responses, "indicator", once=once))


def emission_entries(responses: DataFrame, once: bool = True) -> DataFrame:
    """One row per record and gas of successful ``country/emissions`` calls.

    Columns: ``fetch_id, pos`` (record position), ``gas``, ``run_id, year``
    from the call, ``country`` (NULL when absent), ``value`` (NULL when null
    or not a number, e.g. ``N/A``), ``fetched_at``. A null or empty emissions
    object gives no row.
    """
    calls = successful_calls(responses, "country/emissions")
    records = calls.select(
        "fetch_id",
        "run_id",
        "year",
        "fetched_at",
        F.posexplode_outer(F.from_json(F.col("body"), EMISSION_RECORDS)).alias("pos", "rec"),
    ).filter(F.col("pos").isNotNull())
    entries = records.select(
        "fetch_id",
        F.col("pos").cast("int").alias("pos"),
        "run_id",
        "year",
        F.col("rec.country").alias("country"),
        "fetched_at",
        F.explode_outer(F.col("rec.emissions")).alias("gas", "text"),
    ).filter(F.col("gas").isNotNull()).select(
        "fetch_id",
        "pos",
        "gas",
        "run_id",
        "year",
        "country",
        numeric_cell(F.col("text")).alias("value"),
        "fetched_at",
    )
    return entries.distinct() if once else entries


def emission_record_countries(responses: DataFrame) -> DataFrame:
    """``run_id, year, country`` named by records of successful emissions
    calls (country not null)."""
    calls = successful_calls(responses, "country/emissions")
    return (
        calls.select("run_id", "year", F.explode_outer(F.from_json(F.col("body"), EMISSION_RECORDS)).alias("rec"))
        .select("run_id", "year", F.col("rec.country").alias("country"))
        .filter(F.col("country").isNotNull())
    )


def indicator_country_entries(responses: DataFrame) -> DataFrame:
    """Entries of successful ``countries`` calls of the indicator feed:
    ``fetch_id, run_id, fetched_at, pos, id, name``."""
    calls = successful_calls(responses, "countries")
    return calls.select(
        "fetch_id",
        "run_id",
        "fetched_at",
        F.posexplode_outer(F.from_json(element_one(F.col("body")), INDICATOR_COUNTRY_ENTRIES)).alias("pos", "e"),
    ).filter(F.col("pos").isNotNull()).select("fetch_id", "run_id", "fetched_at", F.col("pos").cast("int").alias("pos"), F.col("e.id").alias("id"), F.col("e.name").alias("name"))


def emission_country_entries(calls: DataFrame) -> DataFrame:
    """Entries of ``definitions/countries`` bodies: ``fetch_id, run_id,
    fetched_at, pos, alpha3``. ``calls`` must already be successful calls."""
    return calls.select(
        "fetch_id",
        "run_id",
        "fetched_at",
        F.posexplode_outer(F.from_json(F.col("body"), EMISSION_COUNTRY_ENTRIES)).alias("pos", "e"),
    ).filter(F.col("pos").isNotNull()).select("fetch_id", "run_id", "fetched_at", F.col("pos").cast("int").alias("pos"), F.col("e.alpha3").alias("alpha3"))


def listed_codes(indicator_responses: DataFrame, emission_responses: DataFrame) -> DataFrame:
    """Distinct country codes either feed's country list gives (``code``)."""
    ind = indicator_country_entries(indicator_responses).select(F.col("id").alias("code"))
    em = emission_country_entries(successful_calls(emission_responses, "definitions/countries")).select(
        F.col("alpha3").alias("code")
    )
    return ind.unionByName(em).filter(F.col("code").isNotNull()).distinct()

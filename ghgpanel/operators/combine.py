"""Joining and stacking panels on ``(country, year)``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgpanel.config import KEY


def suffix_overlap(left: DataFrame, right: DataFrame, keys: Sequence[str] = KEY, suffixes: tuple[str, str] = ("_wb", "_ct")) -> tuple[DataFrame, DataFrame]:
    """Rename non-key columns present on both sides with the suffixes."""
    shared = [c for c in left.columns if c in right.columns and c not in keys]
    if not shared:
        return left, right
    return (
        left.withColumnsRenamed({c: c + suffixes[0] for c in shared}),
        right.withColumnsRenamed({c: c + suffixes[1] for c in shared}),
    )


def join_panels(indicators: DataFrame, emissions: DataFrame, how: str = "inner", keys: Sequence[str] = KEY) -> DataFrame:
    """Equi-join two panels on the key; shared non-key names get ``_wb`` and
    ``_ct``. NULL keys never match. ``how`` is ``inner`` or ``full``; with
    ``full`` the key columns come from whichever side has them."""
    left, right = suffix_overlap(indicators, emissions, keys)
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    if how == "full":
        # Rows with a NULL key are kept but match nothing, so they need not
        # meet in one task: a hash of the whole row spreads them.
        joined = _null_keys_spread(left, keys).join(_null_keys_spread(right, keys), [*keys, "_spread"], how)
    else:
        joined = left.join(right, list(keys), how)
    return joined.select(*keys, *rest)


def _null_keys_spread(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    whole = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    return panel.withColumn("_spread", F.when(whole, F.lit(0).cast("long")).otherwise(F.xxhash64(*panel.columns)))


def join_available(indicators: DataFrame, emissions: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Full outer join, except that an empty side is ignored: the other side
    is returned unchanged. Raises ``ValueError`` when both are empty."""
    left_empty = indicators.isEmpty()
    right_empty = emissions.isEmpty()
    if left_empty and right_empty:
        raise ValueError("both panels are empty; nothing to combine")
    if left_empty:
        return emissions
    if right_empty:
        return indicators
    return join_panels(indicators, emissions, "full", keys)


def union_years(frames: Sequence[DataFrame]) -> DataFrame | None:
    """Stack yearly tables by column name; missing columns become NULL and
    duplicates stay. Returns None when there is no input."""
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def add_region(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``region`` from the country reference list (exact ``iso3``
    match; NULL when nothing matches)."""
    ref = countries.select(F.col("iso3").alias("_iso3"), F.col("region"))
    return panel.join(ref, panel["country"] == ref["_iso3"], "left").drop("_iso3")

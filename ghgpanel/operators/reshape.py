"""Pivots and sums that turn long observations into wide panels.

Long observations carry an arrival order (a struct such as
``(fetched_at, fetch_id, pos)``). "First" and "last" are ``min_by`` and
``max_by`` over that order, with the order nulled out for rows of other
metrics or without a value, so one aggregation (one shuffle, with map-side
partial aggregation) produces every wide column at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgpanel.config import EMISSION_MEASURES, KEY


def _pick(pick: str, value: Column, order: Column) -> Column:
    if pick == "first":
        return F.min_by(value, order)
    if pick == "last":
        return F.max_by(value, order)
    raise ValueError(f"pick must be 'first' or 'last', not {pick!r}")


def pivot_pick(
    long: DataFrame,
    keys: Sequence[str],
    metric: str,
    metrics: dict[str, str],
    order: Column,
    pick: str = "first",
    value: str = "value",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Long to wide keeping the first (or last) non-null value per key and
    metric by ``order``. ``metrics`` maps metric values to output columns.
    Every key of ``long`` gets a row, even when all its values are NULL.
    ``also`` holds further aggregates to take in the same pass."""
    usable = F.col(value).isNotNull()
    aggs = [
        _pick(pick, F.col(value), F.when((F.col(metric) == m) & usable, order)).alias(out)
        for m, out in metrics.items()
    ]
    return long.groupBy(*keys).agg(*aggs, *also)


def pivot_mean(
    long: DataFrame,
    keys: Sequence[str],
    metric: str,
    metrics: dict[str, str],
    value: str = "value",
) -> DataFrame:
    """Long to wide taking the mean of the non-null values per key and metric.
    Keys whose values are all NULL get no row."""
    usable = long.filter(F.col(value).isNotNull() & F.col(metric).isin(list(metrics)))
    aggs = [F.avg(F.when(F.col(metric) == m, F.col(value))).alias(out) for m, out in metrics.items()]
    return usable.groupBy(*keys).agg(*aggs)


def sum_measures(df: DataFrame, measures: Sequence[str] = EMISSION_MEASURES, keys: Sequence[str] = KEY) -> DataFrame:
    """Sum the named measures per key; other columns are dropped. A group
    without any value gives NULL. Raises ``ValueError`` naming measures the
    input lacks."""
    missing = [m for m in measures if m not in df.columns]
    if missing:
        raise ValueError(f"missing measure columns: {', '.join(missing)}")
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def sum_all_measures(df: DataFrame, keys: Sequence[str] = KEY, exclude: Iterable[str] = ()) -> DataFrame:
    """Sum every non-key column per key, 0 for a group without values; rows
    with a NULL key are dropped first."""
    skip = set(keys) | set(exclude)
    measures = [c for c in df.columns if c not in skip]
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*[F.coalesce(F.sum(F.col(f"`{m}`")), F.lit(0.0)).alias(m) for m in measures])
    )


def with_total_emissions(df: DataFrame, population: str = "sp_pop_totl", per_capita: str = "en_atm_co2e_pc") -> DataFrame:
    """Adds ``total_emissions = population * per-capita CO2`` when both
    columns exist (NULL when either value is NULL)."""
    if population in df.columns and per_capita in df.columns:
        return df.withColumn("total_emissions", F.col(population) * F.col(per_capita))
    return df


def energy_percent(energy: Column, total: Column) -> Column:
    """``energy / total * 100``; NULL when either is NULL or total is 0."""
    return F.try_divide(energy, total) * F.lit(100.0)


def with_energy_percent(df: DataFrame) -> DataFrame:
    """Adds ``energy_percent`` from summed ``energy`` and ``total``."""
    return df.withColumn("energy_percent", energy_percent(F.col("energy"), F.col("total")))

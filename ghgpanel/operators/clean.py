"""Cleaning steps for panels read from CSV or Parquet.

These operate on ordinary DataFrames (for instance a CSV file read with
``spark.read.csv``) and are the building blocks of the processing jobs when
the raw files live as files rather than as ``raw_lines`` rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgpanel.config import KEY, column_name
from ghgpanel.functions import integer_cell, numeric_cell


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normal form (trimmed, lower-cased, spaces and
    dots as ``_``). Raises ``ValueError`` when two names collide."""
    names = [column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist; others are left alone."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def coerce_numeric(df: DataFrame, keep: Sequence[str] = KEY) -> DataFrame:
    """Make every column outside ``keep`` a ``double``: numerals parse, any
    other text (and NaN) becomes NULL. One projection for all columns."""
    def as_double(c: str) -> Column:
        col = F.col(f"`{c}`")
        dtype = dict(df.dtypes)[c]
        if dtype == "string":
            return numeric_cell(col).alias(c)
        return F.nanvl(col.cast("double"), F.lit(None).cast("double")).alias(c)

    return df.select(*[F.col(f"`{c}`") if c in keep else as_double(c) for c in df.columns])


def stamp_year(df: DataFrame, year: Column | int) -> DataFrame:
    """Set ``year`` (int) from the file, replacing any existing column."""
    value = year if isinstance(year, Column) else F.lit(int(year))
    return df.withColumn("year", value.cast("int"))


def default_year(df: DataFrame, year: Column | int) -> DataFrame:
    """Keep an existing ``year`` column (cells as integers, others NULL); set
    it from the file only when the column is absent."""
    if "year" in df.columns:
        dtype = dict(df.dtypes)["year"]
        cell = integer_cell(F.col("year")) if dtype == "string" else F.col("year").try_cast("int")
        return df.withColumn("year", cell)
    return stamp_year(df, year)


def drop_null_keys(df: DataFrame, keys: Iterable[str] = KEY) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    return df.dropna(subset=list(keys))


def valid_observations(df: DataFrame, value: str = "value", country: str = "country") -> DataFrame:
    """Keep observations with a value and a non-empty country; zero stays."""
    return df.filter(F.col(value).isNotNull() & F.col(country).isNotNull() & (F.col(country) != ""))

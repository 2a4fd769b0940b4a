"""Files in folders: raw CSV files as numbered lines, and Parquet files whose
columns differ as one table.

Landed CSV files have headers of their own, so a positional CSV scan over all of
them would mix up their columns. Their lines are brought into the shape of the
``raw_lines`` table instead, whose readers take each file by its own header.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.llm.storage import stored
from ghgpanel.sources.raw_files import MAX_BROADCAST_FILES

_COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"


def raw_lines_from_files(spark: SparkSession, root: str, glob: str = "*.csv*") -> DataFrame:
    """``path, line_no, line`` for every file matching ``glob`` under ``root``
    (searched recursively), plain or compressed. ``path`` is relative to
    ``root``'s parent folder, so that it keeps the feed folder names, and has no
    ending for the compression. Lines end with a newline, with or without a
    carriage return; empty ones count.

    A large plain file is read by several tasks. Each numbers the lines of its
    part of the file, and the lines of the parts before it are added.
    """
    parent = root.rstrip("/").rsplit("/", 1)[0]
    path = F.regexp_replace(F.regexp_replace("_metadata.file_path", r"^.*?" + re.escape(parent) + "/", ""), _COMPRESSED, "")
    files = spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob)
    # Many small files are slow to open, so each is read once.
    lines = stored(files.select(path.alias("path"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("id"), "value"), "file_lines")

    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    parts = parts.select("path", "part", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # One row for each part of a file, counted once and kept.
    parts = stored(parts, "file_parts")
    parts = F.broadcast(parts) if parts.count() <= MAX_BROADCAST_FILES else parts
    return lines.join(parts, ["path", "part"]).select("path", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), F.regexp_replace("value", r"\r$", "").alias("line"))


def read_processed(spark: SparkSession, prefix: str, file_name: str = "data.parquet") -> DataFrame:
    """Every Parquet file named like ``file_name`` (a pattern) under ``prefix`` as
    one table with the columns of all, see :func:`read_folders`."""
    found = spark.read.schema("_ int").options(recursiveFileLookup="true", pathGlobFilter=file_name).parquet(prefix).inputFiles()
    return read_folders(spark, prefix, sorted({os.path.dirname(f) for f in found}), file_name)


def read_folders(spark: SparkSession, root: str, folders: Sequence[str], file_name: str = "*.parquet") -> DataFrame:
    """The Parquet files of several folders under ``root``, stacked by column name.

    A column that a folder lacks is NULL there. Where folders store a column as
    different numbers, it is widened: to ``bigint`` for whole ones, else to
    ``double``; other differing types become text. Files within a folder may lack
    columns but agree in types. Folders named ``column=value`` give columns.
    """
    alike, types = defaultdict(list), defaultdict(list)
    reader = {"basePath": root, "pathGlobFilter": file_name, "mergeSchema": "true"}
    for folder in folders:
        schema = spark.read.options(**reader).parquet(folder).schema
        alike[schema.json()].append(folder)
    if not alike:
        raise ValueError(f"no file named {file_name} under {root}")
    schemas = {key: T.StructType.fromJson(json.loads(key)) for key in alike}
    for schema in schemas.values():
        for field in schema:
            types[field.name].append(field.dataType)
    wide = {name: _widest(kinds) for name, kinds in types.items()}
    tables = [spark.read.options(**reader).schema(schemas[key]).parquet(*some) for key, some in alike.items()]
    tables = [t.select(*(F.col(f"`{c}`").cast(wide[c]).alias(c) for c in t.columns)) for t in tables]
    stacked = tables[0]
    for table in tables[1:]:
        stacked = stacked.unionByName(table, allowMissingColumns=True)
    return stacked


def _widest(kinds: list[T.DataType]) -> T.DataType:
    if all(kind == kinds[0] for kind in kinds):
        return kinds[0]
    if all(isinstance(kind, T.IntegralType) for kind in kinds):
        return T.LongType()
    return T.DoubleType() if all(isinstance(kind, T.NumericType) for kind in kinds) else T.StringType()

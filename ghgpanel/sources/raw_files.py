"""Read the landed raw CSV files stored line by line in ``raw_lines``.

``raw_lines`` holds one row per line of each landed file: ``path``,
``line_no`` (1 is the header) and ``line``. Files of one feed do not share a
header: column order drifts, columns come and go and names vary in case,
spaces and dots. Each file is therefore read by its own header:

1. the header lines (``line_no = 1``) give, per path, the normalised names
   and, for each wanted column, its position in that file (0 when absent);
2. the data lines (``line_no > 1``, not blank) are split into fields;
3. an equi-join on ``path`` attaches the positions to every data line, and a
   column's cell is the field at its position.

The header side has one row per file. It is broadcast when a count shows at
most :data:`MAX_BROADCAST_FILES` files (a bounded table of small rows);
beyond that the join is a shuffled hash join built on the header side, and
adaptive execution splits the lines of a very large file across tasks with
its skew handling. The data lines are never broadcast. Positions are
computed once per file, never per line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgpanel.config import EMISSION_FILE_PREFIX, INDICATOR_FILE_PREFIX
from ghgpanel.functions import csv_fields, feed_of, file_year, normalized_name


# Largest number of files whose header table is broadcast (rows of a path
# and a few small ints: well under 200 MB).
MAX_BROADCAST_FILES = 500_000


def attach_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner-join data lines to their file's header row on ``path``.

    The header table is broadcast only after a count proves it small;
    otherwise both sides are shuffled on ``path`` and the header side is the
    hash-join build side.
    """
    if headers.count() <= MAX_BROADCAST_FILES:
        return lines.join(F.broadcast(headers), "path", "inner")
    return lines.join(headers.hint("shuffle_hash"), "path", "inner")


def _pos(name: str) -> str:
    return f"_pos_{name}"


def header_lines(raw_lines: DataFrame) -> DataFrame:
    """One row per file: ``path``, ``raw_names`` (header fields with quoting
    removed) and ``names`` (normalised), both in file order."""
    return (
        raw_lines.filter(F.col("line_no") == 1)
        .select("path", csv_fields(F.col("line")).alias("raw_names"))
        .withColumn("names", F.transform("raw_names", normalized_name))
    )


def data_lines(raw_lines: DataFrame) -> DataFrame:
    """Data lines: ``line_no`` above 1 and not blank, split into ``cells``."""
    return raw_lines.filter(
        (F.col("line_no") > 1) & (F.trim(F.col("line")) != "")
    ).select("path", "line_no", "line", csv_fields(F.col("line")).alias("cells"))


def restrict_to(raw_lines: DataFrame, path_marker: str | None) -> DataFrame:
    """Lines of files whose path contains ``path_marker`` (all when None)."""
    if path_marker is None:
        return raw_lines
    return raw_lines.filter(F.col("path").contains(path_marker))


def cells(raw_lines: DataFrame, columns: Iterable[str], path_marker: str | None = None) -> DataFrame:
    """Data lines with the text cell of each named (normalised) column.

    Returns ``path, line_no, line, feed, file_year`` plus one ``string``
    column per name (NULL when the file lacks the column or the line is
    short) and a boolean ``has_<name>`` telling whether the file has it.
    """
    columns = list(dict.fromkeys(columns))
    lines = restrict_to(raw_lines, path_marker)
    headers = header_lines(lines).select(
        "path",
        *[F.array_position("names", F.lit(c)).cast("int").alias(_pos(c)) for c in columns],
    )
    body = data_lines(lines)
    joined = attach_headers(body, headers)

    def cell(c: str) -> Column:
        p = F.col(_pos(c))
        return F.when(p > 0, F.try_element_at("cells", p))

    return joined.select(
        "path",
        "line_no",
        "line",
        feed_of(F.col("path")).alias("feed"),
        file_year(F.col("path")).alias("file_year"),
        *[cell(c).alias(c) for c in columns],
        *[(F.col(_pos(c)) > 0).alias(f"has_{c}") for c in columns],
    )


def emission_cells(raw_lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """:func:`cells` restricted to the yearly emission files."""
    return cells(raw_lines, columns, EMISSION_FILE_PREFIX)


def indicator_cells(raw_lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """:func:`cells` restricted to the yearly indicator files."""
    return cells(raw_lines, columns, INDICATOR_FILE_PREFIX)


def header_names_in_use(raw_lines: DataFrame, path_marker: str | None = None) -> DataFrame:
    """Distinct normalised header names over the files (one row per name)."""
    lines = restrict_to(raw_lines, path_marker)
    names = header_lines(lines).select(F.explode_outer("names").alias("name"))
    return names.filter(F.col("name").isNotNull()).distinct()

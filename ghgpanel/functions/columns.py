"""Built-in column expressions for raw CSV lines, names, numerals and JSON.

Everything here compiles to Catalyst expressions, so it runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ghgpanel.config import EMISSION_DIR, EMISSIONS_FEED, INDICATOR_DIR, INDICATORS_FEED

# A signed decimal or exponent numeral: "12", "-0.5", ".5", "3.", "4.66E+01".
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# One CSV field after its separating comma: either a quoted field (doubled
# quotes inside) or a run of non-comma characters. The line is matched with a
# comma in front, so every field, even an empty first one, is a non-empty
# match. Possessive quantifiers keep the Java matcher from backtracking on
# long quoted names.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

# The year token of a yearly file name: the last "_" token before ".csv", which
# the ending of a compressed file may follow.
_FILE_YEAR = r"_([^_/]*)\.csv(?:\.(?:gz|bz2|zst|lz4|snappy|deflate))?$"

# The year of a file in a partition folder, such as "year=2020/part-0.csv".
_FOLDER_YEAR = r"(?:^|/)year=([^/]*)/[^/]*\.csv[^/]*$"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split one CSV line (comma separated, double-quote quoting) into an
    ``array<string>`` of field texts with quoting removed."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(fields, _unquote)


def normalized_name(name: Column) -> Column:
    """Header name normal form: trimmed, lower-cased, each space or dot made
    ``_``. Applying it twice changes nothing."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"[ .]", "_")


def numeric_cell(cell: Column) -> Column:
    """The cell's value when it is a signed decimal or exponent numeral, else
    NULL (``n/a``, ``NaN``, ``-``, ``..`` and empty cells all become NULL)."""
    return F.when(cell.rlike(NUMERAL_PATTERN), cell.cast("double"))


def integer_cell(cell: Column) -> Column:
    """The cell as an ``int`` when it is a whole-number numeral, else NULL."""
    return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast("int"))


def bigint_cell(cell: Column) -> Column:
    """The cell as a ``bigint`` when it is a whole-number numeral, else NULL."""
    return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast("bigint"))


def exact_sum(number: Column) -> Column:
    """Sum of doubles that is the same for every order and partitioning of the
    rows, NULL when there is none.

    Numbers below 1e12 are added as decimals of 16 places, which is without
    rounding for numbers written with up to that many. Larger ones, which no
    measure in tonnes reaches, are added as doubles.
    """
    fixed = number.try_cast("decimal(28,16)")
    small, large = F.sum(fixed).cast("double"), F.sum(F.when(fixed.isNull(), number))
    return F.when(large.isNull(), small).otherwise(F.coalesce(small, F.lit(0.0)) + large)


def text_or_null(cell: Column) -> Column:
    """The cell text unchanged, NULL when it is empty or missing."""
    return F.when(cell != "", cell)


def file_year(path: Column) -> Column:
    """Year of a yearly raw file: the last ``_`` token of its name before
    ``.csv`` or, in a folder named ``year=...``, that folder's, as an ``int``
    (NULL when it is not a whole number)."""
    folder = F.regexp_extract(path, _FOLDER_YEAR, 1)
    return integer_cell(F.when(folder != "", folder).otherwise(F.regexp_extract(path, _FILE_YEAR, 1)))


def feed_of(path: Column) -> Column:
    """``indicators`` for indicator-feed paths, ``emissions`` for
    emissions-feed paths, else NULL."""
    return F.when(path.contains(INDICATOR_DIR), F.lit(INDICATORS_FEED)).when(
        path.contains(EMISSION_DIR), F.lit(EMISSIONS_FEED)
    )


def is_json_array(text: Column) -> Column:
    """True when the text is a well-formed JSON array (NULL text is false)."""
    return F.coalesce(F.json_array_length(text).isNotNull(), F.lit(False))


def call_failure_reason(status: Column, body: Column) -> Column:
    """Why a landed API call failed, NULL when it succeeded.

    ``no_response`` without a status, ``http_status`` for any status other
    than 200, ``bad_body`` for a 200 whose body is missing or not a JSON
    array. A 200 JSON array never fails, even without data.
    """
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("http_status"))
        .when(~is_json_array(body), F.lit("bad_body"))
    )


def ordering(*cols: str) -> Column:
    """Arrival order of feed items as a comparable struct, e.g.
    ``ordering("fetched_at", "fetch_id", "pos")``."""
    return F.struct(*[F.col(c) for c in cols])

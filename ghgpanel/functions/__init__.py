"""Column expressions used across the jobs."""

from ghgpanel.functions.columns import (
    NUMERAL_PATTERN,
    INTEGER_PATTERN,
    csv_fields,
    normalized_name,
    numeric_cell,
    integer_cell,
    bigint_cell,
    exact_sum,
    text_or_null,
    file_year,
    feed_of,
    is_json_array,
    call_failure_reason,
    ordering,
)

__all__ = [
    "NUMERAL_PATTERN",
    "INTEGER_PATTERN",
    "csv_fields",
    "normalized_name",
    "numeric_cell",
    "integer_cell",
    "bigint_cell",
    "exact_sum",
    "text_or_null",
    "file_year",
    "feed_of",
    "is_json_array",
    "call_failure_reason",
    "ordering",
]

"""Encoders that convert profile fields to numeric features.

Each encoder takes a column name and returns an expression of type double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional fractional part: no sign, exponent or "NaN".
UNSIGNED_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
WEEKEND = ("Saturday", "Sunday")

# Sentinel for a missing map key. Unlike null, it is scaled like any other value.
MISSING_VALUE = -1


def _cast_to_double(sql: str) -> Column:
    return F.expr(f"CAST({sql} AS DOUBLE)")


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _finite_or_null_sql(number_sql: str) -> str:
    return f"CASE WHEN abs({number_sql}) < double('Infinity') THEN {number_sql} END"


def _codepoint_sum_sql(text: str) -> str:
    return f"aggregate(split({text}, ''), 0L, (total, letter) -> total + ascii(letter))"


def _encode_map_entry(column: str, key: str, value_sql: str) -> Column:
    has_key = f"map_contains_key({column}, {_quote_sql_string(key)})"
    return _cast_to_double(
        f"CASE WHEN {has_key} THEN {value_sql} ELSE {MISSING_VALUE} END"
    )


def finite(column: str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return _cast_to_double(_finite_or_null_sql(f"double({column})"))


def text_code(column: str) -> Column:
    """Sum the Unicode code points of a string; 0 for an empty string, null for null."""
    return _cast_to_double(_codepoint_sum_sql(column))


def list_code(column: str) -> Column:
    """Sum the code points of a comma-separated list, excluding commas; 0 for null."""
    return _cast_to_double(_codepoint_sum_sql(f"replace(coalesce({column}, ''), ',')"))


def date_code(column: str) -> Column:
    """Sum the dash-separated parts of a date; null unless every part is ASCII digits."""
    total = (
        f"aggregate(split({column}, '-'), 0D, (total, part) -> total + double(part))"
    )
    is_well_formed = rf"{column} RLIKE r'\A[0-9]++(?:-[0-9]++)*+\z'"
    return _cast_to_double(
        f"CASE WHEN {is_well_formed} THEN {_finite_or_null_sql(total)} END"
    )


def key_count(column: str) -> Column:
    """Count the keys in a map; 0 for a null map."""
    return _cast_to_double(f"CASE WHEN {column} IS NULL THEN 0 ELSE size({column}) END")


def listed_days(column: str, days: Sequence[str]) -> Column:
    """Count how many of ``days`` are keys of an opening-hours map; -1 for a null map."""
    day_literals = ", ".join(map(_quote_sql_string, days))
    day_count = f"size(array_intersect(map_keys({column}), array({day_literals})))"
    return _cast_to_double(
        f"CASE WHEN {column} IS NULL THEN {MISSING_VALUE} ELSE {day_count} END"
    )


def attribute_flag(column: str, key: str) -> Column:
    """Encode exactly 'True' as 1, exactly 'False' as 0, a missing key as -1, otherwise null."""
    value = f"{column}[{_quote_sql_string(key)}]"
    return _encode_map_entry(
        column, key, f"CASE {value} WHEN 'True' THEN 1 WHEN 'False' THEN 0 END"
    )


def attribute_number(column: str, key: str) -> Column:
    """Parse a map value as an unsigned decimal; -1 for a missing key, null if invalid."""
    value = f"{column}[{_quote_sql_string(key)}]"
    number = _finite_or_null_sql(f"try_cast({value} AS DOUBLE)")
    return _encode_map_entry(
        column,
        key,
        f"CASE WHEN {value} RLIKE r'{UNSIGNED_DECIMAL_PATTERN}' THEN {number} END",
    )

"""Column expressions for lists and maps serialized as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(line: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(line) == ""


def parse_list_items(text: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty items."""
    items = F.transform(F.split(text, ","), lambda item: F.trim(item))
    return F.array_distinct(F.array_remove(items, ""))


def map_to_string(map_col: Column) -> Column:
    """Serialize a map as ``key=value;key=value``, sorted by key. Null values emit only the key."""
    formatted_entries = F.transform(
        F.sort_array(F.map_entries(map_col)),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return F.array_join(formatted_entries, ";")

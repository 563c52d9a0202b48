"""Helpers for matching manually entered values, querying lookup tables and building comma-separated lists.

Statuses, types and flags arrive in mixed case and with trailing spaces, so comparisons against known values
ignore both. Identifiers are always compared exactly. Unless stated otherwise, null input returns null.
"""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    create_map,
    isnotnull,
    lit,
    lower,
    rtrim,
    size,
    sort_array,
    try_element_at,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def _normalize_value(value: str) -> str:
    return value.rstrip(" ").lower()


def is_one_of(text: Column | str, *values: str) -> Column:
    """Check whether the text matches any of ``values`` after normalization."""
    return normalize_text(text).isin([_normalize_value(value) for value in values])


def is_not_one_of(text: Column | str, *values: str) -> Column:
    """Check whether the text is non-null and matches none of ``values`` after normalization."""
    return isnotnull(text) & ~is_one_of(text, *values)


def contains_text(text: Column | str, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case."""
    return lower(text).contains(_normalize_value(substring))


def ends_with(text: Column | str, suffix: str) -> Column:
    """Check whether the text ends with ``suffix`` after normalization."""
    return normalize_text(text).endswith(_normalize_value(suffix))


def lookup(key: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up an exact key in a small literal mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col, key)


def lookup_normalized(text: Column | str, mapping: Mapping[str, Any]) -> Column:
    """Like :func:`lookup`, but normalize both the text and the mapping keys first."""
    return lookup(
        normalize_text(text),
        {_normalize_value(key): value for key, value in mapping.items()},
    )


def canonicalize(text: Column | str, canonical_values: Iterable[str]) -> Column:
    """Map the text to its canonical spelling, or null if it matches none of ``canonical_values``."""
    return lookup_normalized(text, {value: value for value in canonical_values})


def lookup_prefix(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Return the value for the longest key that is a prefix of the text, or null if none matches."""
    lookups_by_length = [
        lookup(
            F.substring(text, 1, length),
            {key: mapping[key] for key in mapping if len(key) == length},
        )
        for length in sorted({len(key) for key in mapping}, reverse=True)
    ]
    return coalesce(*lookups_by_length, lit(None).cast("string"))


def join_with_commas(values: Column) -> Column:
    """Join array elements with commas, preserving order and skipping nulls. Return null for an empty array."""
    return when(size(values) > 0, array_join(values.cast("array<string>"), ","))


def join_distinct_values(value: Column | str) -> Column:
    """Aggregate distinct non-null values into an ascending, comma-separated string, or null if there are none."""
    return join_with_commas(sort_array(collect_set(value)))

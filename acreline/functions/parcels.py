"""Parse parcel numbers of the form ``SS-CCC-local``, with an ``_n`` suffix for split parcels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    left,
    length,
    lit,
    rtrim,
    substring_index,
    when,
)

from acreline.functions.text import lookup_prefix
from acreline.settings.land import County

# The state and county code prefix of a well-formed parcel number.
PLACE_CODE_PATTERN = "^[0-9]{2}-[0-9]{3}-"
PLACE_CODE_LENGTH = 7


def base_parcel(parcel_number: Column | str) -> Column:
    """Return the parent parcel number: the text before the first underscore."""
    return substring_index(parcel_number, "_", 1)


def is_split(parcel_number: Column | str) -> Column:
    """Check whether the parcel number identifies a split parcel."""
    return contains(parcel_number, lit("_"))


def review_parcel(parcel_number: Column) -> Column:
    """Return the parcel number under which reviews record a split parcel.

    Reviews assume a one-digit suffix and drop two characters, so two-digit suffixes map to ``X_``, not ``X``.
    """
    trimmed = rtrim(parcel_number)
    return when(is_split(parcel_number), left(trimmed, length(trimmed) - 2)).otherwise(
        parcel_number
    )


def county_of(parcel_number: Column | str, counties: Iterable[County]) -> Column:
    """Return the name of the county whose prefix matches the parcel number, or null."""
    return lookup_prefix(
        parcel_number, {county.prefix: county.name for county in counties}
    )


def county_state_of(parcel_number: Column | str, counties: Iterable[County]) -> Column:
    """Return the state of the county whose prefix matches the parcel number, or null."""
    return lookup_prefix(
        parcel_number, {county.prefix: county.state for county in counties}
    )


def recorded_acreage() -> Column:
    """Return the post-drilling acreage of a ``parcels`` row, falling back to its gross acreage."""
    return coalesce("post_drilling_acreage", "gross_acreage")

"""Date arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    lit,
    months_between,
    sequence,
    to_date,
    transform,
    trunc,
)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_start(date_col: Column) -> Column:
    """Return midnight on the given date as a ``timestamp_ntz``."""
    return date_col.cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    month_diff = months_between(end, start).cast("int")
    return transform(
        sequence(lit(0), month_diff), lambda offset: add_months(start, offset)
    )

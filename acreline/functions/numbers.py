"""Exact decimal arithmetic and money formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    ltrim,
    nullif,
    replace,
    try_divide,
)

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
QUANTITY_TOTAL = "decimal(28,8)"
ACREAGE_TOTAL = "decimal(28,6)"


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient truncated to a long, or null if the divisor is zero."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def divide_and_round(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Divide integers or decimals and round the exact quotient half away from zero.

    Return null if the divisor is zero or the result overflows ``decimal(precision, scale)``. Decimal division
    applies its own rounding, so the quotient is instead truncated one digit past the scale to avoid double rounding.
    """
    scaled_quotient = integer_divide(
        dividend * lit(Decimal(10 ** (scale + 1))), divisor
    )
    return (scaled_quotient * lit(Decimal(1).scaleb(-scale - 1))).try_cast(
        f"decimal({precision},{scale})"
    )


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def sum_or_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Return the sum as ``data_type``, or 0 if the group has no non-null values."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)


def sum_of_products(left: Column, right: Column) -> Column:
    """Return the exact sum of ``left * right`` per group, for decimals with scale 8 and up to 12 integer digits.

    A direct product would exceed the 38-digit precision limit, causing Spark to reduce the scale. The integer
    and fractional parts of ``left`` are therefore multiplied separately.
    """
    integer_part = floor(left)
    right = right.cast("decimal(20,8)")
    integer_sum = F.sum(integer_part.cast("decimal(13,0)") * right)
    fractional_sum = F.sum((left - integer_part).cast("decimal(8,8)") * right)
    return integer_sum.cast("decimal(29,8)") + fractional_sum.cast("decimal(37,16)")


def format_money(amount_col: str) -> Column:
    """Format a decimal column of scale 2 as a string with no leading zero: ``5000.00``, ``.00``, ``-.50``."""
    return replace(
        ltrim(col(amount_col).cast("string"), lit("0")), lit("-0."), lit("-.")
    )

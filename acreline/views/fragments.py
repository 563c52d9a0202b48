"""Spark SQL expression builders shared by the views and SQL functions. Column arguments are raw SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

# This collation ignores case and trailing spaces when comparing strings.
CASE_INSENSITIVE_COLLATION = "UTF8_LCASE_RTRIM"

LiteralValue = str | int | Decimal | date


def literal(value: LiteralValue) -> str:
    """Format a value as a SQL literal. Dollar signs are also escaped to prevent Spark variable substitution."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return str(value)


def literal_list(values: Iterable[LiteralValue]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def case_when(cases: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {default} END" if branches else default


def is_in(column: str, values: Iterable[LiteralValue]) -> str:
    """Check whether the column exactly matches one of ``values``."""
    return (
        f"{column} IN ({literals})" if (literals := literal_list(values)) else "false"
    )


def is_any(column: str, *names: str) -> str:
    """Check whether the column matches one of ``names``, ignoring case and trailing spaces."""
    return is_in(f"{column} COLLATE {CASE_INSENSITIVE_COLLATION}", names)


def is_other_than(column: str, *names: str) -> str:
    """Check whether the column is non-null and matches none of ``names``, ignoring case and trailing spaces."""
    return f"({column} IS NOT NULL AND NOT {is_any(column, *names)})"


def contains_ignore_case(column: str, substring: str) -> str:
    """Check whether the column contains ``substring``, ignoring case."""
    return f"contains(lower({column}), lower(rtrim({literal(substring)})))"


def ends_with(column: str, suffix: str) -> str:
    """Check whether the column ends with ``suffix``, ignoring case and trailing spaces."""
    return f"endswith(lower(rtrim({column})), lower(rtrim({literal(suffix)})))"


def lookup(
    column: str, mapping: Mapping[LiteralValue, LiteralValue], default: str = "NULL"
) -> str:
    """Look up the column's value in a small mapping by exact key match."""
    return case_when(
        (
            (f"{column} = {literal(key)}", literal(value))
            for key, value in mapping.items()
        ),
        default,
    )


def recode(
    column: str, mapping: Mapping[str, LiteralValue], default: str = "NULL"
) -> str:
    """Like :func:`lookup`, but ignore case and trailing spaces when matching keys."""
    return case_when(
        ((is_any(column, key), literal(value)) for key, value in mapping.items()),
        default,
    )


def lookup_prefix(column: str, mapping: Mapping[str, str]) -> str:
    """Look up the column's value by longest prefix match, or return null if no key matches."""
    longest_first = sorted(mapping, key=len, reverse=True)
    cases = (
        (f"startswith({column}, {literal(prefix)})", literal(mapping[prefix]))
        for prefix in longest_first
    )
    return case_when(cases, "CAST(NULL AS STRING)")


def base_parcel(column: str) -> str:
    """Extract the base parcel number, which is the text before the first underscore."""
    return f"substring_index({column}, '_', 1)"


def review_parcel_number(column: str) -> str:
    """Normalize a parcel number for reviews by dropping its last two characters if it contains an underscore."""
    return f"if(contains({column}, '_'), left(rtrim({column}), length(rtrim({column})) - 2), {column})"


def format_money(amount: str) -> str:
    """Format an amount as a string with two decimal places and no leading zero."""
    return f"replace(trim(LEADING '0' FROM string(CAST({amount} AS DECIMAL(28, 2)))), '-0.', '-.')"


def rounded_quotient(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Divide exactly and round half away from zero. The result is null on division by zero or overflow."""
    scaled_quotient = f"({dividend}) * {literal(Decimal(10 ** (scale + 1)))} div if({divisor} = 0, NULL, {divisor})"
    return f"try_cast(({scaled_quotient}) * {literal(Decimal(1).scaleb(-scale - 1))} AS DECIMAL({precision}, {scale}))"


def comma_list(array_expr: str) -> str:
    """Join array elements with commas, preserving their order. The result is null for an empty array."""
    return f"if(size({array_expr}) > 0, array_join(CAST({array_expr} AS ARRAY<STRING>), ','), NULL)"


def distinct_list(column: str) -> str:
    """Aggregate distinct values into a comma-separated string in ascending order, or null if there are none."""
    return comma_list(f"sort_array(collect_set({column}))")


def skew_join_condition(left: str, right: str, key: str) -> str:
    """Build a join condition for a potentially skewed join key. See ``skew_join`` for the rationale."""
    return f"{left}.{key} = {right}.{key} AND xxhash64({left}.{key}) = xxhash64({right}.{key})"

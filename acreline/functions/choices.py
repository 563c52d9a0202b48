"""Conditional expressions and aggregates that select one row per group."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default`` if none matches."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def min_struct(*fields: Column | str, where: Column | None = None) -> Column:
    """Return the minimum struct of ``fields`` in each group, comparing the fields in order. Nulls sort first.

    Unlike a ranking window, this aggregates partially before the shuffle, so a hot key costs one row per task.
    Multiple selections with different orderings share one pass, and it works on streaming DataFrames.
    """
    row_struct = struct(*fields)
    return F.min(row_struct if where is None else when(where, row_struct))


def nulls_last_sort_keys(*column_names: str) -> list[Column]:
    """Build sort keys for :func:`min_struct` that order by each column in turn, with nulls last."""
    return [
        sort_key
        for name in column_names
        for sort_key in (isnull(name).alias(f"no_{name}"), col(name))
    ]

"""Helpers for processing several inputs, or several variants of a rule, in one query plan."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_tags(
    df: DataFrame, tag_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per tag whose condition it meets.

    The result equals a union of filtered, tagged copies of ``df``, but the input is scanned only once.
    """
    tags = array(*(when(condition, tag) for tag, condition in conditions.items()))
    return df.withColumn(tag_col, explode(tags)).filter(isnotnull(tag_col))

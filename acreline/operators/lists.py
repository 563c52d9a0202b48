"""Aggregation of distinct values into comma-separated lists, including for groups too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    explode,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from acreline.functions.text import join_distinct_values
from acreline.operators.joins import lookup_join
from acreline.sources.workspace import materialized, release_materialized

# A group with more rows than this is considered skewed, and its lists are built across tasks.
CROWDED_ROWS = 250_000

# Rows are first counted in hash bins of the group key, with this many bins per ``CROWDED_ROWS`` rows.
_BINS_PER_SKEWED_GROUP = 4

_GROUP = "_group"


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed groups of a materialized table, for :func:`aggregate_with_lists`.

    Returns ``None`` in the usual case that there are none.
    """
    if (row_count := df.count()) <= CROWDED_ROWS:
        return None
    # Cheap pre-check: a skewed group implies an oversized bin, and counting bins avoids shuffling the keys.
    bins = df.groupBy(
        pmod(xxhash64(*keys), lit(_BINS_PER_SKEWED_GROUP * row_count // CROWDED_ROWS))
    ).count()
    if bins.filter(F.col("count") > CROWDED_ROWS).isEmpty():
        return None
    group_sizes = df.groupBy(struct(*keys).alias(_GROUP)).count()
    skewed_groups = materialized(
        group_sizes.filter(F.col("count") > CROWDED_ROWS).select(_GROUP)
    )
    if skewed_groups.isEmpty():
        release_materialized(skewed_groups)
        return None
    return skewed_groups


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], skewed_groups: DataFrame | None
) -> DataFrame:
    """Repartition by ``keys`` for :func:`aggregate_with_lists`, unless :func:`find_skewed_groups` detected skew.

    Small groups spread across partitions gain little from map-side aggregation, and their partial lists are
    larger than their rows.
    """
    return df.repartition(*keys) if skewed_groups is None else df


def aggregate_with_lists(
    df: DataFrame,
    keys: Sequence[str],
    list_cols: Mapping[str, str],
    aggregates: Sequence[Column],
    skewed_groups: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its keys, ``list_cols`` and ``aggregates``.

    ``list_cols`` maps an output name to a string column, whose distinct values are concatenated in ascending order;
    the list is null if there are none. Regular groups take a single aggregation, and ``skewed_groups`` go through
    :func:`aggregate_lists_by_range`. The result does not depend on which groups are treated as skewed.
    """

    def aggregate_groups(source_df: DataFrame, is_regular: Column) -> DataFrame:
        exprs = (
            join_distinct_values(when(is_regular, F.col(col))).alias(name)
            for name, col in list_cols.items()
        )
        return source_df.groupBy(*keys).agg(*exprs, *aggregates)

    if skewed_groups is None:
        return aggregate_groups(df, lit(True))
    skew_flags = skewed_groups.withColumn("_crowded", lit(True))
    flagged = lookup_join(
        df.withColumn(_GROUP, struct(*keys)), skew_flags, _GROUP, "left"
    )
    groups = aggregate_groups(flagged, isnull("_crowded"))
    skewed_lists = aggregate_lists_by_range(
        flagged.filter("_crowded"), [_GROUP], list_cols
    ).select(_GROUP, struct(*list_cols).alias("_long"))
    # Few rows, but each may be huge, so they are not broadcast.
    joined = groups.withColumn(_GROUP, struct(*keys)).join(
        skewed_lists.hint("merge"), _GROUP, "left"
    )
    return joined.withColumns(
        {name: coalesce(f"_long.{name}", name) for name in list_cols}
    ).select(*groups.columns)


def aggregate_lists_by_range(
    df: DataFrame, keys: Sequence[str], list_cols: Mapping[str, str]
) -> DataFrame:
    """Build the lists of :func:`aggregate_with_lists` in two stages, for groups with at least one non-null value.

    The values are deduplicated by hash and range-partitioned, and each partition is sorted and concatenated in its
    own task. The final stage only concatenates a group's partial lists in order.
    """
    value_map = create_map(
        *(expr for name, col in list_cols.items() for expr in (lit(name), F.col(col)))
    )
    values = (
        df.select(*keys, explode(value_map).alias("_list", "_value"))
        .dropna(subset="_value")
        .distinct()
    )
    partial_lists = (
        values.repartitionByRange(*keys, "_list", "_value")
        .withColumn("_range", spark_partition_id())
        .groupBy(*keys, "_list", "_range")
        .agg(
            F.expr("listagg(_value, ',') WITHIN GROUP (ORDER BY _value)").alias("_run")
        )
    )
    concat_template = "listagg(if(_list = '{0}', _run, NULL), ',') WITHIN GROUP (ORDER BY _range) AS {0}"
    return partial_lists.groupBy(*keys).agg(
        *(F.expr(concat_template.format(name)) for name in list_cols)
    )

"""Running aggregates and row numbers over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from acreline.sources.workspace import materialized

_RANGE = "_range"

# For each kind of running value: its aggregate function, and a function that combines partial results, ignoring nulls.
_RUNNING_AGGREGATES: dict[
    str, tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]
] = {
    "sum": (F.sum, lambda acc, value: coalesce(acc + value, acc, value)),
    "min": (F.min, least),
}


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, tuple[str, Column]],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over each ``by`` group, up to and including the current row.

    ``aggregates`` maps each new column to ``("sum" | "min", expression)``. A plain window would put a whole
    group in one task. Instead, the rows are range-partitioned, each partition runs its own window, and the
    group's aggregate over the preceding partitions is carried forward. The rows are materialized eagerly,
    because both steps must see the same partition boundaries.
    """
    partitioned = materialized(
        df.repartitionByRange(*by, *order).withColumn(_RANGE, spark_partition_id())
    )
    within_range = (
        Window.partitionBy(_RANGE, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    subtotals, carry_cols, result_cols = [], {}, {}
    for name, (kind, value) in aggregates.items():
        aggregate, combine = _RUNNING_AGGREGATES[kind]
        subtotals.append(aggregate(value).alias(name))
        carry_cols[f"_carried_{name}"] = aggregate(col(name)).over(preceding_ranges)
        result_cols[name] = combine(
            col(f"_carried_{name}"), aggregate(value).over(within_range)
        )

    # Only a partition's first group can continue from an earlier one, so there is at most one row per partition.
    segment = struct(_RANGE, *by)
    carry_df = (
        partitioned.groupBy(_RANGE, *by)
        .agg(*subtotals)
        .withColumns(
            {**carry_cols, "_continues": count("*").over(preceding_ranges) > 0}
        )
        .filter("_continues")
        .select(segment.alias("_segment"), *carry_cols)
    )
    joined = partitioned.join(broadcast(carry_df), segment == col("_segment"), "left")
    return joined.withColumns(result_cols).select(*df.columns, *aggregates)


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add consecutive row numbers from 1 as a long column, using one range shuffle. Runs eagerly."""
    partitioned = materialized(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_RANGE: spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # The IDs are consecutive within a partition, so one offset per partition turns them into row numbers.
    last_row_number = F.sum(count("*")).over(Window.orderBy(_RANGE))
    offsets = partitioned.groupBy(_RANGE).agg(
        (last_row_number - F.max("_serial")).alias("_shift")
    )
    return partitioned.join(broadcast(offsets), _RANGE).select(
        *df.columns, expr("_serial + _shift").alias(name)
    )

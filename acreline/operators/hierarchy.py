"""Rollups over parent-child hierarchies of any depth, without building the transitive closure."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from acreline.operators.components import connected_components
from acreline.operators.joins import skew_join
from acreline.sources.workspace import (
    materialized,
    release_materialized,
    materialize_with_cleanup,
)


def roll_up(
    nodes: DataFrame, node_col: str, parent_col: str, measure_col: str
) -> DataFrame:
    """Return each node's ``in_loop`` flag, ``ancestors`` and ``descendants`` counts, and ``total`` of a measure.

    ``nodes`` has one row per node, and the total covers the node and its descendants. Traversal stops at a null or
    unknown parent. Nodes in a cycle are each other's ancestors, but not their own. Each cycle is contracted to
    one node, which leaves a forest. Runs eagerly, in O(log d) iterations over one row per node for a depth of d.
    """
    base = nodes.select(node_col, parent_col, measure_col).toDF("node", "up", "total")
    links = materialized(
        skew_join(base, base.selectExpr("node AS up"), "up", "left_semi").select(
            "node", "up"
        )
    )
    cycles = materialize_with_cleanup(_find_cycles, links)
    members = (
        base.drop("up")
        .join(cycles, "node", "left")
        .withColumn("group", coalesce("loop", "node"))
    )

    acyclic_links = skew_join(
        links.join(cycles, "node", "left_anti"), cycles.toDF("up", "loop"), "up", "left"
    )
    forest = _merge_group_parts(
        [
            members.selectExpr("group", "1L AS above", "1L AS below", "total"),
            acyclic_links.selectExpr("node AS group", "coalesce(loop, up) AS up"),
        ]
    )
    release_materialized(links)
    return skew_join(
        members.drop("total"), _accumulate_over_forest(forest), "group"
    ).select(
        col("node").alias(node_col),
        isnotnull("loop").alias("in_loop"),
        (col("above") - 1).alias("ancestors"),
        (col("below") - 1).alias("descendants"),
        "total",
    )


def _find_cycles(links: DataFrame) -> DataFrame:
    """Return ``(node, loop)`` for every node in a cycle, identifying each cycle by its smallest node.

    Uses pointer jumping: once doubling the distance no longer shrinks the set of targets, those are the cycle nodes.
    """
    pointers, previous_count = links.select("*"), None
    while (target_count := pointers.select("up").distinct().count()) not in (
        0,
        previous_count,
    ):
        doubled = skew_join(pointers, pointers.toDF("up", "further"), "up").selectExpr(
            "node", "further AS up"
        )
        stale_pointers = pointers
        pointers = materialized(doubled)
        previous_count = target_count
        release_materialized(stale_pointers)
    cycle_links = links.join(
        pointers.selectExpr("up AS node").distinct(), "node", "left_semi"
    )
    return connected_components(cycle_links.toDF("a", "b")).toDF("node", "loop")


def _accumulate_over_forest(forest: DataFrame) -> DataFrame:
    """Accumulate each group's ``above``, ``below`` and ``total`` over the whole forest, including the group itself.

    The sums cover distances strictly less than the distance to ``up``. Each iteration adds the sums of the groups
    at that distance, which doubles it (pointer jumping).
    """
    while not (active := forest.filter(isnotnull("up"))).isEmpty():
        ancestors = forest.selectExpr("group AS up", "up AS further", "above")
        doubled = skew_join(active.select("group", "up"), ancestors, "up").selectExpr(
            "group", "further AS up", "above"
        )
        descendant_sums = active.selectExpr("up AS group", "below", "total")
        stale_forest = forest
        forest = _merge_group_parts([forest.drop("up"), doubled, descendant_sums])
        release_materialized(stale_forest)
    return forest


def _merge_group_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that each hold a subset of the columns, and materialize one aggregated row per group."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    sums = (F.sum(name).alias(name) for name in ("above", "below", "total"))
    return materialized(unioned.groupBy("group").agg(F.max("up").alias("up"), *sums))

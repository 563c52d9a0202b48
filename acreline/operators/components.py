"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from acreline.operators.joins import shuffled_join, skew_join
from acreline.sources.workspace import materialized, release_materialized

Batches = Iterator[pa.RecordBatch]

# Number of edges that a task holds in memory at once.
CHUNK_EDGES = 1_000_000


def build_shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with the same non-null value in ``value_col``.

    Each node is linked to the smallest node with that value, so n nodes give n - 1 edges rather than all pairs.
    """
    hubs = (
        df.groupBy(value_col)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("last"))
        .filter("a < last")
    )
    return (
        skew_join(df, hubs, value_col)
        .select("a", col(node_col).alias("b"))
        .filter("a < b")
    )


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label every endpoint of the ``(a, b)`` edges with the smallest node of its component: ``(node, component)``.

    Each iteration assigns new pseudo-random priorities and merges every node into the top-priority node
    reachable within any chunk of edges. That always covers its neighbours, so an iteration removes a constant
    fraction of the nodes and a chain of n takes O(log n) iterations. There is no iteration limit, and a
    high-degree node is spread over many chunks. The iterations run eagerly.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    remaining = materialized(edges.select("a", "b").dropna().distinct())
    root_mappings: list[DataFrame] = []
    while not root_mappings or not remaining.isEmpty():
        seed = lit(len(root_mappings))
        local_roots = remaining.withColumns(
            {"a_priority": xxhash64("a", seed), "b_priority": xxhash64("b", seed)}
        ).mapInArrow(
            lambda batches: _merge_chunks(batches, chunk_edges),
            f"node {node_type}, root {node_type}",
        )
        root_mapping = local_roots.groupBy("node").agg(
            min_by("root", xxhash64("root", seed)).alias("root")
        )
        root_mappings.append(materialized(root_mapping))
        stale_edges = remaining
        remaining = materialized(_contract_edges(remaining, root_mappings[-1]))
        release_materialized(stale_edges)
    release_materialized(remaining)

    roots = root_mappings.pop()
    for previous_mapping in reversed(root_mappings):
        joined = shuffled_join(
            previous_mapping, roots.toDF("root", "final_root"), "root", "left"
        )
        stale_roots = roots
        roots = materialized(
            joined.select("node", coalesce("final_root", "root").alias("root"))
        )
        release_materialized(previous_mapping, stale_roots)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return shuffled_join(roots, component_ids, "root").select("node", "component")


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Add each node's component as ``group_col``, and replace its other columns with their component totals.

    ``nodes`` has one row per node; an isolated node is its own component.
    """
    components = connected_components(edges).toDF(node_col, group_col)
    labelled = materialized(
        nodes.join(components, node_col, "left").withColumn(
            group_col, coalesce(group_col, node_col)
        )
    )
    measures = [name for name in nodes.columns if name != node_col]
    totals = labelled.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return skew_join(labelled.select(node_col, group_col), totals, group_col).select(
        node_col, group_col, *measures
    )


def label_local_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` in memory with the smallest node reachable via the edges ``a[i], b[i]``."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return parent


def _contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, dropping self-loops and duplicate edges."""
    remapped = shuffled_join(edges, root_mapping.toDF("a", "a_root"), "a")
    remapped = shuffled_join(remapped, root_mapping.toDF("b", "b_root"), "b").filter(
        "a_root != b_root"
    )
    return remapped.selectExpr(
        "least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b"
    ).distinct()


def _merge_chunks(batches: Batches, chunk_edges: int) -> Batches:
    chunk, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_edges):
            chunk.append(batch.slice(start, chunk_edges))
            size += len(chunk[-1])
            if size >= chunk_edges:
                yield _merge_chunk(pa.Table.from_batches(chunk))
                chunk, size = [], 0
    if chunk:
        yield _merge_chunk(pa.Table.from_batches(chunk))


def _merge_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the reachable node with the top priority (the lowest value)."""
    encoded = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    priority = np.empty(len(encoded.dictionary), dtype=np.int64)
    priority[endpoints] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priority_order = np.argsort(priority)
    nodes = encoded.dictionary.take(priority_order)
    a, b = np.split(np.argsort(priority_order)[endpoints], 2)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(label_local_components(a, b, len(nodes)))}
    )

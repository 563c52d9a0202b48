"""Hamming-distance similarity join over 64-bit codes, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, summing to ``distance - m + 1``.
Any two codes within ``distance`` are then within the threshold of at least one partition.
Every such allocation finds all matches, so each code uses the one with the lowest estimated cost, which
avoids the partitions where it has many candidates (Qin et al., "GPH: Similarity Search in Hamming
Space", 2018).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    pmod,
    struct,
    xxhash64,
)

from acreline.llm.fitting import sum_arrays
from acreline.operators.components import label_local_components
from acreline.operators.joins import shuffled_join

Batches = Iterator[pa.RecordBatch]

BITS = 64
# Maximum sub-partition width. Candidate counts are estimated from an exact histogram of each sub-partition.
_PIECE_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8.0
_PROBES_PER_BATCH = 250_000


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into sub-partitions (``pieces``), with corpus statistics for cost estimation."""

    pieces: Sequence[Sequence[int]]
    # Per sub-partition, the fraction of all codes at each exact distance from each value: [value, distance].
    shares: Sequence[np.ndarray]
    code_count: float

    @property
    def bits(self) -> list[int]:
        return [bit for subpartition in self.pieces for bit in subpartition]

    @property
    def mask(self) -> np.int64:
        return np.uint64(sum(1 << bit for bit in self.bits)).view(np.int64)

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate each code's probe and verification cost at each threshold from -1 up: [code, threshold + 1]."""
        distance_count = self.shares[0].shape[1]
        candidate_counts = np.zeros((len(codes), distance_count))
        candidate_counts[:, 0] = self.code_count
        for subpartition, shares in zip(self.pieces, self.shares):
            distance_shares = shares[_extract_bits(codes, subpartition)]
            candidate_counts = np.column_stack(
                [
                    (
                        candidate_counts[:, : distance + 1]
                        * distance_shares[:, distance::-1]
                    ).sum(axis=1)
                    for distance in range(distance_count)
                ]
            )
        probe_counts = np.array(
            [math.comb(len(self.bits), distance) for distance in range(distance_count)]
        )
        return np.pad(
            np.cumsum(candidate_counts + _PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    partition_count: int | None = None,
    block_size: int = 128,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``codes`` is a materialized DataFrame of distinct ``(node, code)`` longs. Skewed buckets are split into blocks of
    about ``block_size`` codes, which are verified in separate tasks. Each batch of verified edges is reduced
    to a spanning forest, so a dense cluster never emits all its pairs.
    """
    partitions = plan_partitions(codes, max_distance, partition_count)
    bucket_keys = array(
        *(col("code").bitwiseAND(int(partition.mask)) for partition in partitions)
    )
    index_entries = codes.select("node", "code", explode(bucket_keys).alias("key"))
    block_count = ceil(F.count("*") / block_size).alias("blocks")
    buckets = index_entries.groupBy("key").agg(
        block_count, F.min("node").alias("first")
    )
    blocks = (
        shuffled_join(index_entries, buckets, "key")
        .groupBy("key", pmod(xxhash64("code"), "blocks").alias("block"))
        .agg(collect_list(struct("node", "code")).alias("members"))
    )

    probes = codes.mapInArrow(
        lambda batches: _generate_probes(batches, partitions),
        "node long, code long, key long",
    )
    # Each code's probes find all its matches, so it only needs the buckets that contain a smaller node id.
    block_probes = shuffled_join(probes, buckets, "key").filter("first < node")
    block_probes = block_probes.select(
        "node", "code", "key", expr("explode(sequence(0L, blocks - 1))").alias("block")
    )
    candidates = shuffled_join(block_probes, blocks, ["key", "block"]).select(
        "node", "code", "members"
    )
    return candidates.mapInArrow(
        lambda batches: (
            _build_verified_forest(batch, max_distance) for batch in batches
        ),
        "a long, b long",
    )


def plan_partitions(
    codes: DataFrame, max_distance: int, count: int | None = None
) -> list[BitPartition]:
    """Choose the bit partitions and compute their statistics in two passes over all codes.

    By default each partition is roughly wide enough to distinguish the codes, and there are few enough partitions
    to leave a threshold budget to allocate. The partition count affects only the cost, never the matches.
    """
    moments = sum_arrays(codes.select("code"), _bit_moments, (BITS + 1, BITS + 1))
    code_count = max(moments[BITS, BITS], 1.0)
    count = count or max(2, min(max_distance, round(BITS / math.log2(code_count + 1))))
    groups = [
        [
            subpartition.tolist()
            for subpartition in np.array_split(bits, math.ceil(len(bits) / _PIECE_BITS))
        ]
        for bits in group_correlated_bits(moments / code_count, count)
    ]
    subpartitions = [subpartition for group in groups for subpartition in group]

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        values = [
            _extract_bits(batch["code"].to_numpy(), subpartition)
            for subpartition in subpartitions
        ]
        return np.stack(
            [
                np.bincount(subpartition_values, minlength=1 << _PIECE_BITS)
                for subpartition_values in values
            ]
        )

    histograms = iter(
        sum_arrays(
            codes.select("code"),
            compute_histograms,
            (len(subpartitions), 1 << _PIECE_BITS),
        )
        / code_count
    )
    return [
        BitPartition(
            group,
            [
                _shares_by_distance(next(histograms), len(subpartition), max_distance)
                for subpartition in group
            ],
            code_count,
        )
        for group in groups
    ]


def group_correlated_bits(mean_products: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the bit most correlated with the current group.

    ``mean_products[i, j]`` is the fraction of codes with both bits set. Grouping correlated bits confines
    skew to a few partitions, which the affected codes can then skip.
    """
    means = np.diag(mean_products)[:BITS]
    stddevs = np.sqrt(means * (1 - means)) + 1e-12
    abs_correlation = np.abs(
        mean_products[:BITS, :BITS] - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    np.fill_diagonal(abs_correlation, 0)

    unassigned, groups = list(range(BITS)), []
    for remaining_groups in range(count, 0, -1):
        group_size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < group_size:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds that find every match, as [partition, code], given per-partition ``costs``.

    A threshold ``t`` uses ``t + 1`` units of a budget of ``distance + 1``. For each number of units, the dynamic
    program tracks the minimum cost of allocating them to the partitions processed so far.
    """
    code_count, threshold_count = costs[0].shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        candidate_costs = np.full(
            (code_count, threshold_count, threshold_count), np.inf
        )
        for units in range(threshold_count):
            candidate_costs[:, units:, units] = (
                min_costs[:, : threshold_count - units] + partition_costs[:, [units]]
            )
        backpointers.append(candidate_costs.argmin(axis=2))
        min_costs = candidate_costs.min(axis=2)

    remaining_units = np.full(code_count, threshold_count - 1)
    allocations = []
    for units in reversed(backpointers):
        allocations.insert(0, units[np.arange(code_count), remaining_units])
        remaining_units = remaining_units - allocations[0]
    return np.stack([remaining_units, *allocations]) - 1


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Count the codes with each pair of bits set. An extra, always-set bit gives the total code count."""
    bits = (batch["code"].to_numpy()[:, None] >> np.arange(BITS)) & 1
    bits = np.column_stack([bits, np.ones(len(bits))])
    return bits.T @ bits


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bit positions from each code and pack them into an integer."""
    return sum(((codes >> bit) & 1) << position for position, bit in enumerate(bits))


def _flip_masks(bits: Sequence[int], count: int) -> list[int]:
    """Return every bitmask with exactly ``count`` of the given bits set."""
    return [sum(1 << bit for bit in subset) for subset in combinations(bits, count)]


def _shares_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    shares = np.zeros((len(values), max_distance + 1))
    for distance in range(max_distance + 1):
        for mask in _flip_masks(range(width), distance):
            shares[:, distance] += histogram[values ^ mask]
    return shares


def _generate_probes(batches: Batches, partitions: Sequence[BitPartition]) -> Batches:
    """For each code and partition, yield every bucket key within the allocated threshold."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        thresholds = allocate_thresholds(
            [partition.costs(codes) for partition in partitions]
        )
        for partition, partition_thresholds in zip(partitions, thresholds):
            for threshold in np.unique(partition_thresholds[partition_thresholds >= 0]):
                masks = [
                    mask
                    for count in range(threshold + 1)
                    for mask in _flip_masks(partition.bits, count)
                ]
                xor_masks = np.array(masks, np.uint64).view(np.int64)
                row_indices = np.flatnonzero(partition_thresholds == threshold)
                for chunk_indices in np.array_split(
                    row_indices,
                    math.ceil(len(row_indices) * len(xor_masks) / _PROBES_PER_BATCH),
                ):
                    bucket_keys = (
                        codes[chunk_indices, None] & partition.mask
                    ) ^ xor_masks
                    probe_batch = batch.select(["node", "code"]).take(
                        np.repeat(chunk_indices, len(xor_masks))
                    )
                    yield probe_batch.append_column(
                        "key", pa.array(bucket_keys.ravel())
                    )


def _build_verified_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Verify each probe against its block of candidates and return a spanning forest of the matching pairs."""
    members = batch["members"].flatten()
    probe_indices = batch["members"].value_parent_indices().to_numpy()
    differing_bits = (
        batch["code"].to_numpy()[probe_indices] ^ members.field("code").to_numpy()
    )
    is_match = np.bitwise_count(differing_bits.view(np.uint64)) <= max_distance
    endpoints = np.concatenate(
        [
            batch["node"].to_numpy()[probe_indices[is_match]],
            members.field("node").to_numpy()[is_match],
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_local_components(*np.split(node_indices, 2), len(nodes))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

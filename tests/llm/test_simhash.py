"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
import xxhash

from acreline.llm import pigeonhole
from acreline.llm.queries import simhash_groups
from acreline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    sorted_rows,
    random_text,
    with_extra_columns,
)
from tests.support.session import capture_physical_plans


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def brute_force_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def create_simhash_df(spark, fingerprints: dict[int, int]):
    return create_df(
        spark,
        "node long, code long",
        [
            (node, fingerprint - (fingerprint >> 63 << 64))
            for node, fingerprint in fingerprints.items()
        ],
    )


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    documents = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in documents}
    groups = brute_force_groups(fingerprints, 3)
    assert len(set(groups.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted_rows(simhash_groups(spark, sample_dir).collect()) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(("distance", "partitions"), [(3, 2), (3, 4), (6, None)])
def test_preserves_connectivity_in_chains_and_skewed_buckets(
    spark, distance, partitions
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), distance + rng.choice([-1, 0, 0, 1]))
            )
            fingerprints.add(fingerprint)
    centre = rng.getrandbits(64)
    fingerprints |= {centre ^ rng.getrandbits(14) << 50 for _ in range(500)}
    fingerprints = dict(enumerate(fingerprints))

    edges = pigeonhole.find_hamming_edges(
        create_simhash_df(spark, fingerprints), distance, partitions, block_size=16
    ).collect()
    assert reference_connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )
    assert len(edges) < 8 * len(fingerprints)


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.pad(
        np.random.default_rng(0).exponential(size=(3, 200, 4)).cumsum(axis=2),
        ((0, 0), (0, 0), (1, 0)),
    )
    thresholds = pigeonhole.allocate_thresholds(list(costs))
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all() and thresholds.min() == -1
    for i in range(200):
        allocations = [
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ]
        min_cost = min(
            costs[range(3), i, allocation].sum() for allocation in allocations
        )
        assert costs[range(3), i, thresholds[:, i] + 1].sum() == pytest.approx(min_cost)


def test_correlated_bits_share_a_partition_disabled_by_skew(spark):
    rng = random.Random(1)
    correlated_bits = set(range(0, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = {
        node: rng.getrandbits(63) & ~mask | rng.choice([0, mask])
        for node in range(3000)
    }
    partitions = pigeonhole.plan_partitions(
        create_simhash_df(spark, fingerprints), max_distance=3, count=4
    )
    assert set(partitions[0].bits) == correlated_bits
    thresholds = pigeonhole.allocate_thresholds(
        [
            partition.costs(np.array(list(fingerprints.values())))
            for partition in partitions
        ]
    )
    assert (thresholds[0] == -1).all()


def test_groups_and_deduplicates_edge_case_documents(spark):
    long_text = random_text(random.Random(2), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\x0b\n"),
        (4, "Two Words"),
        (5, "two\fwords"),
        (5, "two\fwords"),
        (6, "É x"),
        (7, "é x"),
        (8, long_text + " end"),
        (9, long_text),
        (None, "two words"),
    ]
    docs_df = with_extra_columns(
        create_df(spark, TEXT_SCHEMA, rows), "code", "node", "fingerprint", "unwanted"
    )
    groups = [1, 1, 1, 4, 4, 4, 6, 7, 8, 8, None]
    expected = [
        (doc_id, reference_simhash(text), group)
        for (doc_id, text), group in zip(rows, groups)
    ]
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in find_near_duplicate_groups(docs_df).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == [
        (1,),
        (4,),
        (6,),
        (7,),
        (8,),
        (None,),
    ]


def test_does_not_broadcast_fingerprints_probes_or_edges(spark):
    rng = random.Random(3)
    docs_df = create_df(
        spark,
        TEXT_SCHEMA,
        list(enumerate([random_text(rng, 20) for _ in range(10)] * 2)),
    )
    plans = capture_physical_plans(
        spark, lambda: find_near_duplicate_groups(docs_df).collect()
    )
    assert any("Join" in plan for plan in plans) and not any(
        "Broadcast" in plan for plan in plans
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_df(spark, TEXT_SCHEMA, [])).collect() == []

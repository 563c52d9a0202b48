"""Tests for the generic operators against brute-force reference implementations."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from acreline.operators.components import connected_components
from acreline.operators.hierarchy import roll_up
from acreline.operators.joins import flag_matches, skew_join
from acreline.operators.matching import (
    find_one_edit_pairs,
    find_wildcard_candidates,
    wildcard_join,
)
from acreline.operators.running import with_row_number, with_running_aggregates
from tests.support.compare import values
from tests.support.session import configured, get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def create_string_df(spark, column_name, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{column_name} string")


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS v"
    )
    counts_df = facts_df.groupBy("key").count()
    with configured(spark, skew_conf):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.max("v"), F.max("count"))
            for joined_df in (
                facts_df.join(counts_df, "key", "left"),
                skew_join(facts_df, counts_df, "key", "left"),
            )
        )
        assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="join key id"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_flag_matches_does_not_duplicate_rows_or_match_nulls(spark):
    flagged_df = flag_matches(
        create_string_df(spark, "k", ["a", "a", "b", None]),
        create_string_df(spark, "k", ["a", "a", None]),
        "k",
        "hit",
    )
    assert values(flagged_df, "k", "hit") == [
        (None, False),
        ("a", True),
        ("a", True),
        ("b", False),
    ]


def test_running_aggregates_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + ["a", "z"]),
            step,
            rng.choice([None, None, rng.randint(-99, 99)]),
        )
        for step in range(400)
    ]
    expected = []
    for key, step, _ in rows:
        window = [
            value
            for row_key, row_step, value in rows
            if row_key == key and row_step >= step and value is not None
        ]
        expected.append(
            (step, sum(window) if window else None, min(window, default=None))
        )
    df = spark.createDataFrame(rows, "key string, step int, value int")
    aggregates = {"total": ("sum", col("value")), "least": ("min", col("value"))}
    with configured(spark, NO_COALESCE_CONF):
        assert (
            values(
                with_running_aggregates(df, aggregates, [desc("step")], ["key"]),
                "step",
                "total",
                "least",
            )
            == expected
        )


def test_row_numbers_are_contiguous_with_skewed_sort_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 5, id % 11) AS day")
    with configured(spark, NO_COALESCE_CONF):
        numbered_rows = values(
            with_row_number(df, "position", ["day", "id"]), "day", "id", "position"
        )
    assert [position for _, _, position in numbered_rows] == list(range(1, 3001))


@pytest.mark.parametrize(
    ("node_type", "name"),
    [("bigint", lambda n: 2**62 + n), ("string", lambda n: f"é{n}")],
)
def test_connected_components_handles_long_chain_star_and_random_edges(
    spark, node_type, name
):
    rng = random.Random(5)
    pairs = (
        [(n, n + 1) for n in range(600)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(5000, 5000), (3, 2)]
    )
    pairs += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    rng.shuffle(pairs)
    edges = [(name(a), name(b)) for a, b in pairs]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [*edges, (name(0), None)], f"a {node_type}, b {node_type}"
    )
    result_df = connected_components(edges_df, chunk_edges=100)
    assert values(result_df, "node", "component") == sorted(
        (node, min(members)) for node, members in components.items()
    )


def test_roll_up_handles_chains_cycles_and_missing_parents(spark):
    rng = random.Random(2)
    parents = {n: n + 1 for n in range(19)} | {
        19: None,
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        50: 99,
    }
    parents |= {n: rng.randrange(100, 305) for n in range(100, 300)} | {
        400 + n: 400 + (n + 1) % 37 for n in range(60)
    }
    ancestors_by_node = {node: set() for node in parents}
    for node, ancestors in ancestors_by_node.items():
        current = parents[node]
        while current in parents and current not in ancestors:
            ancestors.add(current)
            current = parents[current]
    expected = []
    for node, ancestors in ancestors_by_node.items():
        descendants = [
            other
            for other in parents
            if other != node and node in ancestors_by_node[other]
        ]
        expected.append(
            (
                node,
                node in ancestors,
                len(ancestors - {node}),
                len(descendants),
                node + sum(descendants),
            )
        )
    nodes_df = spark.createDataFrame(
        list(parents.items()), "id int, boss int"
    ).withColumn("worth", col("id"))
    result_df = roll_up(nodes_df, "id", "boss", "worth")
    assert values(
        result_df, "id", "in_loop", "ancestors", "descendants", "total"
    ) == sorted(expected)


def test_roll_up_handles_chain_too_deep_for_transitive_closure(spark):
    chain_df = spark.range(30_000).selectExpr("id", "id - 1 AS boss", "2 AS worth")
    actual = values(
        roll_up(chain_df, "id", "boss", "worth"),
        "id",
        "ancestors",
        "descendants",
        "total",
    )
    assert actual == [(n, n, 29_999 - n, 2 * (30_000 - n)) for n in range(30_000)]


def test_wildcard_join_matches_regex_reference(spark):
    edge_cases = [
        "[a]",
        "a\\",
        "\\_",
        "\\%",
        "a.",
        "A",
        "a\nb",
        "%ab_a%b%",
        "a%_%b_%a",
        "%\\%_%",
    ]
    edge_cases += ["É_", "é😀", "😀_", "😀😀", "İx", "_X", "ΑΣ", "_Σ"]
    patterns = generate_all_strings("ab_%", 4) + edge_cases
    texts = generate_all_strings("ab", 6) + ["a_", "%", *edge_cases]

    def matches(pattern, text):
        regex = "".join(
            {"_": ".", "%": ".*"}.get(char, re.escape(char)) for char in pattern
        )
        return re.fullmatch(regex, text, re.IGNORECASE | re.DOTALL)

    result_df = wildcard_join(
        create_string_df(spark, "p", [*patterns, None]),
        create_string_df(spark, "t", [*texts, None]),
        "p",
        "t",
    )
    assert values(result_df, "p", "t") == sorted(
        (p, t) for p in patterns for t in texts if matches(p, t)
    )


@pytest.mark.parametrize("size", [1000, 4000])
def test_random_wildcards_yield_about_one_candidate_per_pattern(spark, size):
    rng = random.Random(size)
    texts = [f"{rng.getrandbits(128):032x}" for _ in range(size)]
    wildcard_positions = [rng.sample(range(32), 3) for _ in texts]
    patterns = [
        "".join("_" if n in positions else text[n] for n in range(32))
        for text, positions in zip(texts, wildcard_positions)
    ]
    candidates = find_wildcard_candidates(
        create_string_df(spark, "p", patterns),
        create_string_df(spark, "t", texts),
        "p",
        "t",
    )
    candidates = values(candidates, "p", "t")
    assert (
        set(zip(patterns, texts)) <= set(candidates) and len(candidates) <= 1.01 * size
    )


@pytest.mark.parametrize(
    "frame", ["_{}_", "%{}_", "%{}%"], ids=["fixed", "from the end", "floating"]
)
def test_candidate_count_scales_linearly_without_literal_trigrams(spark, frame):
    for size in (1000, 4000):
        rng = random.Random(size)
        texts = [f"{rng.getrandbits(128):032x}" for _ in range(size)]
        masks = (
            "".join(
                "x" * rng.randint(1, 2) + "_" * rng.randint(1, 3) for _ in range(15)
            )
            for _ in texts
        )
        char_mask_pairs = (zip(text[1:-1], mask) for text, mask in zip(texts, masks))
        patterns = [
            frame.format("".join(char if flag == "x" else "_" for char, flag in pairs))
            for pairs in char_mask_pairs
        ]
        candidates = find_wildcard_candidates(
            create_string_df(spark, "p", patterns),
            create_string_df(spark, "t", texts),
            "p",
            "t",
        )
        candidates = values(candidates, "p", "t")
        assert (
            set(zip(patterns, texts)) <= set(candidates)
            and len(candidates) <= 1.5 * size
        )


def test_wildcard_join_finds_all_matches_for_long_patterns_over_small_alphabet(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(300)]
    patterns = [
        "".join(rng.choices("aabb__%", k=rng.randint(1, 10))) for _ in range(300)
    ]
    expected = [
        (p, t)
        for p in patterns
        for t in texts
        if re.fullmatch(p.replace("_", ".").replace("%", ".*"), t)
    ]
    result_df = wildcard_join(
        create_string_df(spark, "p", patterns),
        create_string_df(spark, "t", texts),
        "p",
        "t",
    )
    assert values(result_df, "p", "t") == sorted(expected)


def test_wildcard_candidates_distinguish_serial_numbers_by_prefix_and_suffix(spark):
    texts = [f"unit-{number:05}" for number in range(5000)]
    patterns_df = create_string_df(
        spark, "p", sorted({f"{text[:7]}_{text[8:]}" for text in texts})
    )
    assert find_wildcard_candidates(
        patterns_df, create_string_df(spark, "t", texts), "p", "t"
    ).count() == len(texts)


@pytest.mark.parametrize("prefix", [0, 1, 2])
def test_one_edit_pairs_match_brute_force(spark, prefix):
    alphabet = "a😀"
    texts = generate_all_strings(alphabet, 6)

    def get_one_edit_neighbors(text):
        splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
        edits = {
            head + char + tail[offset:]
            for head, tail in splits
            for char in ["", *alphabet]
            for offset in (0, 1)
        }
        return {
            edit
            for edit in edits - {text}
            if edit in texts and edit[:prefix] == text[:prefix]
        }

    result_df = find_one_edit_pairs(
        create_string_df(spark, "typed", texts),
        create_string_df(spark, "known", texts),
        prefix,
    )
    assert values(result_df, "typed", "known") == sorted(
        (text, other) for text in texts for other in get_one_edit_neighbors(text)
    )

"""Test the differences decoded from fingerprints by peeling against plain set differences."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col

from acreline.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.support import create_df, with_extra_columns
from tests.support.session import get_physical_plan

VERSION_PAIR_SCHEMA = "old string, new string"


def hash_paragraphs(text: str | None) -> set[int]:
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), signed=True)
        for paragraph in paragraphs
    }


def numbered(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_recovers_exact_differences_without_udfs_or_shuffles(spark):
    rng = random.Random(6)
    pairs = [
        tuple(numbered(rng.choices(range(size), k=size)) for _ in "ab")
        for size in [*range(60), 400, 3000]
    ]
    pairs += [
        (None, None),
        (None, ""),
        ("a", None),
        ("a\n\n a\r\nb", "b\na"),
        ("é😀", "x"),
        ("é😀", "x"),
    ]
    versions_df = with_extra_columns(
        create_df(spark, VERSION_PAIR_SCHEMA, pairs), "change_sides", "digests"
    )
    comparison_df = compare_versions(versions_df, "old", "new")
    assert comparison_df.columns == [*versions_df.columns, "change"]

    rows = comparison_df.collect()
    assert len(rows) == len(pairs) and not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(comparison_df)
    )
    for row in rows:
        old_hashes = hash_paragraphs(row.old)
        new_hashes = hash_paragraphs(row.new)
        change = row.change
        assert (change.removed, change.added) == (
            sorted(old_hashes - new_hashes),
            sorted(new_hashes - old_hashes),
        )
        assert change.likeness == pytest.approx(
            len(old_hashes & new_hashes) / len(old_hashes | new_hashes)
            if old_hashes | new_hashes
            else 1
        )
        assert (change.old_fingerprint == change.new_fingerprint) == (
            old_hashes == new_hashes
        )
    assert {24, 96, 6144} <= {row.change.cells for row in rows}


def test_stored_fingerprints_recover_small_edit_in_long_text(spark):
    long_text = numbered(range(20_000))
    pairs = [
        (long_text, numbered(range(1, 20_001))),
        (long_text, numbered(range(500, 20_000))),
    ]
    fingerprint_pairs = (
        create_df(spark, VERSION_PAIR_SCHEMA, pairs)
        .select(fingerprint(col("old")), fingerprint(col("new")))
        .collect()
    )
    assert all(
        len(serialized) < 1300 for pair in fingerprint_pairs for serialized in pair
    )

    fingerprint_pairs += [(fingerprint_pairs[0][0], None), ("8/", "32/")]
    comparison_df = create_df(spark, VERSION_PAIR_SCHEMA, fingerprint_pairs).select(
        compare_fingerprints(col("old"), col("new"))
    )
    small_change, *undecodable_changes = (row[0] for row in comparison_df.collect())
    assert (set(small_change.removed), set(small_change.added)) == (
        hash_paragraphs("paragraph 0"),
        hash_paragraphs("paragraph 20000"),
    )
    assert (
        small_change.likeness == pytest.approx(19_999 / 20_001)
        and undecodable_changes == [None] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_versions(
            create_df(spark, VERSION_PAIR_SCHEMA, []), "old", "new"
        ).collect()
        == []
    )

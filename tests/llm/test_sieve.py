"""Tests for the Bloom filter table: no false negatives, few false positives, and no shuffle of the input."""

import pytest

from acreline.llm.sieve import flag_possible_members
from tests.llm.support import create_df, sorted_rows, with_extra_columns


@pytest.mark.parametrize(("slots", "most_strays"), [(20_000, 100), (2000, 7000)])
def test_flags_all_members_with_few_false_positives_and_no_shuffle(
    spark, slots, most_strays
):
    df = spark.range(120_000, numPartitions=5).selectExpr(
        "id", "xxhash64(id) AS h", "spark_partition_id() AS home"
    )
    candidates_df = flag_possible_members(
        df, df.filter("id < 20000"), "h", "maybe", slots
    ).filter("maybe")
    partition_check_df = candidates_df.selectExpr(
        "id", "home != spark_partition_id() AS moved"
    )
    true_positives, false_positives, shuffled = partition_check_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)", "any(moved)"
    ).first()
    assert true_positives == 20_000 and false_positives <= most_strays and not shuffled


@pytest.mark.parametrize(
    ("members", "found"), [([(-7,), (-7,), (None,)], True), ([], False)]
)
def test_handles_nulls_duplicates_and_column_name_collisions(spark, members, found):
    df = with_extra_columns(
        create_df(spark, "h long", [(-7,), (-7,), (None,)]), "slot", "bits"
    )
    flagged_df = flag_possible_members(
        df, create_df(spark, "h long", members), "h", "maybe", 8
    )
    expected = [(-7, "slot", "bits", found)] * 2 + [(None, "slot", "bits", False)]
    assert sorted_rows(flagged_df.collect()) == sorted_rows(expected)

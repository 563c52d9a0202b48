"""Tests that list aggregation splits skewed groups across tasks and matches a single aggregation."""

import hashlib
import random

import pytest
from pyspark.sql.functions import count, md5

from acreline.catalog import QUERIES
from acreline.operators import lists
from acreline.operators.lists import find_skewed_groups, aggregate_with_lists
from tests.support.compare import assert_same_rows, index_by_key, run_sql_definition
from tests.support.session import configured, get_physical_plan, capture_physical_plans

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_list_aggregation_range_partitions_skewed_group(spark):
    df = spark.range(1_500_010).selectExpr(
        "if(id < 10, 'small', 'hot') AS parcel", "string(id % 1000000) AS well"
    )
    with configured(spark, NO_COALESCE_CONF):
        skewed_df = find_skewed_groups(df, ["parcel"])
        agg_df = aggregate_with_lists(
            df, ["parcel"], {"wells": "well"}, [count("*").alias("contacts")], skewed_df
        )
        digests_df = agg_df.select("parcel", md5("wells").alias("digest"), "contacts")
        rows_by_parcel = index_by_key(digests_df, "parcel")
    for parcel, well_count, contact_count in (
        ("hot", 1_000_000, 1_500_000),
        ("small", 10, 10),
    ):
        expected_digest = hashlib.md5(
            ",".join(sorted(map(str, range(well_count)))).encode()
        ).hexdigest()
        assert rows_by_parcel[parcel][1:] == (expected_digest, contact_count)
    assert skewed_df.count() == 1 and "rangepartitioning" in get_physical_plan(
        digests_df
    )


def test_skew_detection_avoids_key_shuffle_when_no_group_is_skewed(spark, monkeypatch):
    monkeypatch.setattr(lists, "CROWDED_ROWS", 200)
    df = spark.range(2000).selectExpr("string(id % 1000) AS parcel")
    results = []
    plans = capture_physical_plans(
        spark, lambda: results.append(find_skewed_groups(df, ["parcel"]))
    )
    assert (
        results == [None]
        and plans
        and not any("struct(parcel" in plan for plan in plans)
    )


def test_list_aggregation_handles_null_keys_null_values_and_empty_strings(
    spark, monkeypatch
):
    monkeypatch.setattr(lists, "CROWDED_ROWS", 50)
    rng = random.Random(4)
    keys = ["hot"] * 300 + [None] * 200 + ["few"] * 5
    rows = [
        (key, rng.choice([None, "", "é", "Z", str(rng.randrange(99))]), None)
        for key in keys
    ]
    df = spark.createDataFrame(rows, "key string, a string, b string")
    with configured(spark, NO_COALESCE_CONF):
        rows_by_key = index_by_key(
            aggregate_with_lists(
                df, ["key"], {"x": "a", "y": "b"}, [], find_skewed_groups(df, ["key"])
            ),
            "key",
        )
    assert {key: row[1:] for key, row in rows_by_key.items()} == {
        key: (
            ",".join(
                sorted(
                    {a for row_key, a, _ in rows if row_key == key and a is not None}
                )
            ),
            None,
        )
        for key in keys
    }


@pytest.mark.parametrize("name", ["budget_parcels"])
def test_skew_handling_preserves_query_results(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr(lists, "CROWDED_ROWS", 3)
    result_df = QUERIES[name](spark, messy_dir)
    assert "listagg" in get_physical_plan(result_df)
    assert_same_rows(result_df, run_sql_definition(messy_dir, name))

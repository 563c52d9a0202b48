"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from acreline.catalog import QUERIES
from acreline.plans.ownership import owners
from tests.support.session import configured, get_physical_plan

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, tiny_dir):
    with configured(spark, NO_BROADCAST_CONF):
        yield lambda name: get_physical_plan(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize(
    "name",
    [
        "budget_footprint",
        "fee_in_unit",
        "open_orders_by_month",
        "unit_pattern_matches",
        "unmatched_order_candidates",
        "acreage_threshold_sweep",
    ],
)
def test_plan_has_no_cartesian_join_forced_broadcast_single_partition_or_python_udf(
    plan_of, name
):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition|Python|InPandas", plan_of(name)
    )


def test_parcel_acreage_join_shuffles_each_side_once(plan_of):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*gis_link", plan_of("budget_parcels")
            )
        )
        == 2
    )


def test_top_owners_applies_window_group_limit_before_shuffle(plan_of, monkeypatch):
    monkeypatch.setattr(owners, "materialized", lambda df: df)
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", plan_of("top_owners_by_county")
    )

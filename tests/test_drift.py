"""Tests for snapshotting published reports and measuring drift between snapshots."""

import re

import pytest

from acreline.jobs.drift import compute_drift, take_snapshot
from acreline.views.publishing import make_folder_resolver
from tests.support.session import capture_physical_plans


def test_snapshots_count_duplicates_and_nulls_and_avoid_shuffle(spark):
    versions = [["a", "a", "b", None], ["a", None, None, "c", "c"]]
    dfs = [spark.createDataFrame(zip(names), "name string") for names in versions]
    snapshots = []
    plans = capture_physical_plans(
        spark, lambda: snapshots.extend(take_snapshot({"names": df}) for df in dfs)
    )
    assert plans and not any("Exchange" in plan for plan in plans)
    first, second = snapshots
    assert compute_drift(first, {}).collect() == [("names", 4, None, None)]
    assert compute_drift(second, first).collect() == [("names", 5, 3, 2)]

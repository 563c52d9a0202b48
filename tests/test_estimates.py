"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from acreline.plans.orders.queries import approx_title_cost_quantiles
from acreline.plans.ownership.queries import approx_owner_counts
from tests.support.compare import index_by_key, run_sql_definition


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_owner_and_tract_counts_are_within_five_percent(spark, data_dir):
    estimates = index_by_key(
        approx_owner_counts(spark, data_dir), "detail_level", "state", "county"
    )
    exact_rows = run_sql_definition(data_dir, "exact_owner_counts").to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        estimate = estimates[exact["detail_level"], exact["state"], exact["county"]]
        assert estimate.right_rows == exact["right_rows"]
        for column in ("owner_count", "tract_count"):
            assert estimate[column] == pytest.approx(exact[column], rel=0.05, abs=2)


def test_cost_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    estimates = index_by_key(
        approx_title_cost_quantiles(spark, data_dir), "state", "county", "order_type"
    )
    groups = run_sql_definition(data_dir, "sorted_title_costs").to_pylist()
    assert len(estimates) == len(groups)
    for group in groups:
        estimate, costs = (
            estimates[group["state"], group["county"], group["order_type"]],
            group["costs"],
        )
        assert estimate.order_count == len(costs)
        assert estimate.p10 <= estimate.p50 <= estimate.p90
        for cost, quantile in (
            (estimate.p10, 0.1),
            (estimate.p50, 0.5),
            (estimate.p90, 0.9),
        ):
            ranks = range(bisect_left(costs, cost) + 1, bisect_right(costs, cost) + 1)
            assert any(
                abs(rank - quantile * len(costs)) <= 0.01 * len(costs) + 1
                for rank in ranks
            )

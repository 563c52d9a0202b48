"""Tests that order selection respects spending limits, avoids wasted spend, and matches or beats greedy baselines."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import pytest

from acreline.plans.budget import purchasing
from acreline.plans.budget.funding import select_orders, compute_yearly_limits
from acreline.plans.budget.purchasing import (
    DOES_NOT_FIT,
    FITS,
    UNDECIDED,
    assign_payment_years,
)
from acreline.plans.budget.queries import funded_order_selection, well_funding_outcomes
from acreline.settings import DEFAULTS
from acreline.settings.budget import FundingRules
from tests.support.compare import index_by_key, run_sql_definition, run_sql
from tests.support.session import get_physical_plan, capture_physical_plans
from tests.support.tables import arrow_table


def get_funding_years(spark, wells, prices, limits, **options) -> dict[str, int]:
    """Return the funding year of each selected parcel, given ``{well: (due year, parcels)}``."""
    rows = [
        (
            well,
            year,
            parcel,
            None if prices[parcel] is None else Decimal(prices[parcel]),
        )
        for well, (year, parcels) in wells.items()
        for parcel in parcels
    ]
    requirements_df = spark.createDataFrame(
        rows, "well_uid string, due_year int, parcel_number string, price decimal(18,2)"
    )
    return dict(
        select_orders(
            requirements_df,
            {year: Decimal(limit) for year, limit in limits.items()},
            **options,
        ).collect()
    )


@cache
def can_pay(prices: tuple, purses: tuple) -> bool:
    """Check by exhaustive search whether the prices can be bin-packed into the yearly budgets in ``purses``."""
    if not prices or sum(prices) > sum(purses):
        return not prices
    next_states = (
        (*purses[:n], balance - prices[0], *purses[n + 1 :])
        for n, balance in enumerate(purses)
        if balance >= prices[0]
    )
    return any(can_pay(prices[1:], tuple(sorted(balances))) for balances in next_states)


def validate_and_get_cleared_wells(wells, prices, limits, funded_years) -> list:
    """Return the cleared ``(name, due year)`` wells, asserting that no limit is exceeded and no other well fits."""
    remaining = dict(limits)
    for parcel, year in funded_years.items():
        remaining[year] -= prices[parcel]
    assert min(remaining.values()) >= 0
    unfunded = {
        well: [prices[p] for p in parcels if funded_years.get(p, 9999) > well[1]]
        for well, parcels in wells.items()
    }
    for (_, due_year), unfunded_prices in unfunded.items():
        budgets = tuple(
            balance for year, balance in remaining.items() if year <= due_year
        )
        assert not unfunded_prices or not can_pay(
            tuple(sorted(unfunded_prices, reverse=True)), budgets
        )
    return [well for well in wells if not unfunded[well]]


def cheapest_first(wells, prices, limits) -> int:
    """Count the wells cleared by greedily selecting the well with the lowest remaining cost."""
    spent = Counter()
    funded_parcels = set()
    cleared_count = 0
    costs = {
        well: sum(prices[parcel] for parcel in parcels)
        for well, parcels in wells.items()
    }
    while affordable := [
        (cost, well)
        for well, cost in costs.items()
        if spent[well[1]] + cost <= limits[well[1]]
    ]:
        cost, well = min(affordable)
        spent[well[1]] += costs.pop(well)
        new_parcels = wells[well] - funded_parcels
        for other in (
            other for other in costs if not new_parcels.isdisjoint(wells[other])
        ):
            costs[other] -= sum(prices[parcel] for parcel in new_parcels & wells[other])
        funded_parcels |= new_parcels
        cleared_count += 1
    return cleared_count


def lightest_first(wells, prices, limits) -> int:
    """Count the wells cleared in order of allocated cost (prices split equally), funding each in its due year."""
    wells_per_parcel, remaining, funded_years = (
        Counter(parcel for parcels in wells.values() for parcel in parcels),
        dict(limits),
        {},
    )
    for _, well in sorted(
        (sum(prices[p] / wells_per_parcel[p] for p in parcels), well)
        for well, parcels in wells.items()
    ):
        new_parcels = [parcel for parcel in wells[well] if parcel not in funded_years]
        if (cost := sum(prices[parcel] for parcel in new_parcels)) <= remaining[
            well[1]
        ]:
            remaining[well[1]] -= cost
            funded_years |= dict.fromkeys(new_parcels, well[1])
    return sum(
        all(funded_years.get(parcel, 9999) <= due_year for parcel in parcels)
        for (_, due_year), parcels in wells.items()
    )


@pytest.mark.parametrize(
    ("tables", "yearly_limit"), [("large_dir", None), ("messy_dir", Decimal(30_000))]
)
def test_selection_is_feasible_maximal_and_no_worse_than_greedy_baselines(
    spark, request, tables, yearly_limit
):
    data_dir = request.getfixturevalue(tables)
    settings = replace(DEFAULTS, funding=FundingRules(yearly_limit))
    orders = index_by_key(
        funded_order_selection(spark, data_dir, settings), "parcel_number"
    )
    limits = dict.fromkeys(range(2023, 2040), yearly_limit or 0)
    if yearly_limit is None:
        limits_sql = """SELECT plan_year, sum(amount) FROM spending_limits
                      WHERE rtrim(allotment_status) ILIKE 'approved' AND plan_year >= 2023 GROUP BY 1"""
        limits |= (row.values() for row in run_sql(data_dir, limits_sql).to_pylist())

    forecasts = {
        row["parcel_number"]: row["action_price"]
        for row in run_sql_definition(data_dir, "budget_rows").to_pylist()
        if row["budget_type"] == "Current (Reduced)"
        and row["title_order_action"] != "No Title Needed"
    }
    wells = defaultdict(set)
    for row in run_sql_definition(data_dir, "budget_footprint").to_pylist():
        if row["start_date"] and row["parcel_number"] in forecasts:
            wells[row["well_uid"], max(row["start_date"].year, 2023)].add(
                row["parcel_number"]
            )
    assert set(orders) == set(forecasts)
    for action in {order.title_order_action for order in orders.values()}:
        action_parcels = [
            parcel
            for parcel, order in orders.items()
            if order.title_order_action == action
        ]
        known_prices = [
            forecasts[parcel]
            for parcel in action_parcels
            if forecasts[parcel] is not None
        ]
        mean = (
            (sum(known_prices) / len(known_prices)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            if known_prices
            else 0
        )
        assert all(
            orders[parcel].price
            == (mean if forecasts[parcel] is None else forecasts[parcel])
            for parcel in action_parcels
        )

    prices = {parcel: order.price for parcel, order in orders.items()}
    funded_years = {
        parcel: order.funded_year
        for parcel, order in orders.items()
        if order.funded_year
    }
    cleared = validate_and_get_cleared_wells(wells, prices, limits, funded_years)
    assert {parcel for well in cleared for parcel in wells[well]} == set(funded_years)
    assert all(
        baseline(wells, prices, limits) <= len(cleared) < len(wells)
        for baseline in (cheapest_first, lightest_first)
    )
    if yearly_limit:
        outcomes = index_by_key(
            well_funding_outcomes(spark, data_dir, settings), "well_uid", "due_year"
        )
        assert {well: (row.orders, row.outcome) for well, row in outcomes.items()} == {
            well: (len(parcels), "cleared" if well in cleared else DOES_NOT_FIT)
            for well, parcels in wells.items()
        }


@pytest.mark.parametrize(
    "costs",
    [range(10, 100), [1900]],
    ids=["cheap orders", "dearer than a shard's money"],
)
def test_sharded_selection_continues_until_no_well_fits(spark, costs):
    rng = random.Random(5)
    prices = {
        f"{pad}.{lot}": rng.choice(costs) for pad in range(40) for lot in range(4)
    }
    pads = [rng.randrange(40 if len(costs) > 1 else 4) for _ in range(200)]
    wells = {
        (str(n), rng.randint(2023, 2025)): {
            f"{pad}.{rng.randrange(4) * (len(costs) > 1)}" for _ in range(3)
        }
        for n, pad in enumerate(pads)
    }
    limits = {2023: 2000, 2024: 500, 2025: 2000}
    requirements = {
        name: (due_year, parcels) for (name, due_year), parcels in wells.items()
    }
    cleared = validate_and_get_cleared_wells(
        wells,
        prices,
        limits,
        get_funding_years(spark, requirements, prices, limits, shard_needs=60),
    )
    single_shard_cleared = validate_and_get_cleared_wells(
        wells, prices, limits, get_funding_years(spark, requirements, prices, limits)
    )
    assert len(cleared) >= 0.9 * len(single_shard_cleared)


def test_uses_every_yearly_budget_through_due_year(spark):
    wells = {parcel: (2030, parcel) for parcel in "abcdefgh"}
    funded_years = get_funding_years(
        spark, wells, dict.fromkeys(wells, 100), dict.fromkeys(range(2023, 2031), 100)
    )
    assert sorted(funded_years.values()) == list(range(2023, 2031))


def test_orders_for_one_well_can_be_funded_in_different_years(spark):
    funded_years = get_funding_years(
        spark, {"well": (2024, "ab")}, {"a": 80, "b": 80}, {2023: 100, 2024: 100}
    )
    assert sorted(funded_years.values()) == [2023, 2024]


def test_finds_feasible_payment_assignment_whenever_one_exists():
    rng = random.Random(6)
    for _ in range(2000):
        prices = sorted(
            (rng.randint(0, 9) for _ in range(rng.randint(0, 7))), reverse=True
        )
        budgets = {year: rng.randint(0, 15) for year in range(2023, 2027)}
        status, years = assign_payment_years(prices, 2025, budgets)
        assert status == (
            FITS
            if can_pay(tuple(prices), tuple(budgets.values())[:3])
            else DOES_NOT_FIT
        )
        for price, year in zip(prices, years):
            budgets[year] -= price
            assert year <= 2025 and budgets[year] >= 0 and len(years) == len(prices)


def test_exact_fit_is_found_or_undecided_at_search_limit(monkeypatch):
    rng = random.Random(7)
    for _ in range(50):
        prices = [rng.randint(100_000, 2_000_000) for _ in range(16)]
        budgets = {
            2023: sum(prices[:5]),
            2024: sum(prices[5:10]),
            2025: sum(prices[10:]),
        }
        assert assign_payment_years(prices, 2025, budgets)[0] == FITS
    monkeypatch.setattr(purchasing, "SEARCH_STEPS", 20)
    assert assign_payment_years(prices, 2025, budgets) == (UNDECIDED, [])


def test_yearly_limit_is_net_of_approved_allotments(spark):
    rows = [
        (2022, "Approved", 9),
        (2023, "approved ", 70),
        (2023, "Approved", -20),
        (2023, "Requested", 9),
    ]
    rows += [
        (2024, "Approved", -5),
        (None, "Approved", 9),
        (2025, "Approved", None),
        (2025, None, 9),
    ]
    columns = ("plan_year", "allotment_status", "amount")
    allotments_df = spark.createDataFrame(
        arrow_table("spending_limits", [dict(zip(columns, row)) for row in rows])
    )
    assert compute_yearly_limits(
        None, range(2023, 2027), FundingRules(), allotments_df
    ) == {2023: 50, 2024: 0, 2025: 0, 2026: 0}


def test_prefers_shared_parcel_over_cheaper_standalone_well(spark):
    wells = {
        "lone": (2023, "x"),
        "pad 1": (2023, "ab"),
        "pad 2": (2023, "ac"),
        "pad 3": (2023, "a"),
    }
    funded_years = get_funding_years(
        spark, wells, {"x": 60, "a": 80, "b": 10, "c": 10}, {2023: 100}
    )
    assert funded_years == {"a": 2023, "b": 2023, "c": 2023}


def test_surplus_budget_funds_orders_early_but_never_after_due_year(spark):
    wells = {
        "early": (2023, "e"),
        "one": (2024, "a"),
        "two": (2024, "b"),
        "unpriced": (2025, "uv"),
    }
    prices = {"e": 150, "a": 70, "b": 90, "u": None, "v": 1}
    assert get_funding_years(
        spark, wells, prices, {2023: 100, 2024: 100, 2025: 1000}
    ) == {"a": 2024, "b": 2023}


def test_zero_price_orders_are_funded_with_zero_budget(spark):
    assert get_funding_years(
        spark, {"free": (2023, "f"), "dear": (2023, "fd")}, {"f": 0, "d": 1}, {2023: 0}
    ) == {"f": 2023}


def test_selection_avoids_semi_joins_and_inner_broadcast_joins(spark):
    wells = {"A": (2023, "xy"), "B": (2023, "yz"), "C": (2023, "xn")}
    funded_years = {}
    prices = {"x": 10, "y": 10, "z": 500, "n": None}
    plans = capture_physical_plans(
        spark,
        lambda: funded_years.update(
            get_funding_years(spark, wells, prices, {2023: 100})
        ),
    )
    assert funded_years == {"x": 2023, "y": 2023}
    assert plans and not any(
        "LeftSemi" in plan or "BroadcastHashJoin Inner" in plan for plan in plans
    )


def test_funding_outcomes_shuffle_once_by_well(spark, tiny_dir):
    plan = get_physical_plan(well_funding_outcomes(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(well_uid") == 1

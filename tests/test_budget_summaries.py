"""Tests for budget totals, comparisons and audits, with hand-computed expected values for five parcels.

=====  =====  ========================  =============================================  =====================
name   acres  intersected by            current policy                                 other policies
=====  =====  ========================  =============================================  =====================
big    5      wellbore of B, unit of C  opinion, 5,000                                 same
small  4      buffer of C               targeted scope, 900                            Ideal: opinion
lot    1      unit of C                 no title needed                                Ideal 3,000, else 900
weak   10     wellbore of B             upgrade, 2,000; 1,200 incurred on an abstract  same
draft  2      buffer of D               opinion; only a draft date, so no price        same
=====  =====  ========================  =============================================  =====================
"""

from datetime import date
from decimal import Decimal

import pytest

from acreline.plans.budget import queries
from tests.support.compare import index_by_key, values
from tests.support.land import LandDataBuilder

BIG = "42-059-big"
SMALL = "42-059-small"
LOT = "42-059-lot"
WEAK = "42-059-weak"
DRAFT = "54-103-draft"
POLICIES = ["Current (Reduced)", "Ideal", "Medium", "Medium Low"]
IS_CURRENT = "budget_type = 'Current (Reduced)'"


@pytest.fixture(scope="module")
def data_dir(folder_of):
    builder = LandDataBuilder()
    prices = {
        "Order SUTO": 5000,
        "Order SUAB": 3000,
        "Convert to SUTO": 2000,
        "Order Targeted Scope": 900,
    }
    for year, action, price in [
        *((2025, *entry) for entry in prices.items()),
        (2026, "Convert to SUTO", 2100),
    ]:
        forecast = {
            "plan_year": year,
            "forecast_status": "Active",
            "plan_action": action,
            "unit_cost": price,
        }
        builder.numbered(
            "cost_forecasts", "forecast_id", state="PA", county="Greene", **forecast
        )
    builder.well("B", drill="2025-03-01", draft="2026-03-01", dev_run="R1")
    builder.well("C", drill="2025-06-01", draft="2025-06-01", dev_run="R2")
    builder.well("D", draft="2026-01-01")
    for gis_link, acres in [
        (f"{BIG}_1", 2),
        (f"{BIG}_2", 3),
        (SMALL, 4),
        (LOT, 1),
        (WEAK, 10),
        (DRAFT, 2),
    ]:
        builder.parcel(gis_link, acres)
    builder.crosses("B", f"{BIG}_1", f"{BIG}_2", WEAK)
    builder.in_unit("C", f"{BIG}_1", LOT)
    builder.crosses("C", SMALL, layer="buffer")
    builder.crosses("D", DRAFT, layer="buffer")
    builder.order(WEAK, "Abstract", title_cost=1200, date_invoiced="2021-05-31")
    builder.workflow(LOT, "Title Complete")
    return folder_of(**builder.tables)


def test_medium_low_requires_opinions_only_for_wellbores_and_west_virginia_buffers(
    spark, data_dir
):
    actions_df = queries.title_actions(spark, data_dir).filter(
        "budget_type = 'Medium Low'"
    )
    assert dict(values(actions_df, "parcel_number", "title_needed")) == {
        BIG: 1,
        WEAK: 1,
        DRAFT: 1,
        SMALL: 3,
        LOT: 3,
    }


def test_totals_distinguish_null_year_from_subtotal(spark, data_dir):
    totals_df = (
        queries.budget_totals(spark, data_dir).filter(IS_CURRENT).drop("budget_type")
    )
    # Heirship costs are 91.80 per parcel in Greene, 1,458.60 in Wetzel, and zero where title is complete.
    dated = (4, 3, 5900, 0, 0, 7100, Decimal("275.40"))
    undated = (1, 1, 0, 0, 0, 0, Decimal("1458.60"))
    assert values(totals_df, *totals_df.columns) == [
        (1, None, None, None, 5, 4, 5900, 0, 0, 7100, Decimal("1734.00")),
        (2, None, None, None, *undated),
        (2, 2022, None, None, *dated),
        (3, None, "WV", None, *undated),
        (3, 2022, "PA", None, *dated),
        (4, None, "WV", "Wetzel", *undated),
        (4, 2022, "PA", "Greene", *dated),
    ]


def test_running_total_orders_null_dates_last(spark, data_dir):
    monthly_df = (
        queries.monthly_spend_forecast(spark, data_dir)
        .filter(IS_CURRENT)
        .drop("budget_type")
    )
    assert values(monthly_df, *monthly_df.columns) == [
        (None, 1, 0, 0, 0, 7100),
        (date(2021, 5, 1), 1, 1200, 0, 0, 1200),
        (date(2023, 6, 1), 3, 5900, 0, 0, 7100),
    ]


def test_parcel_blocks_only_dev_run_whose_wellbore_crosses_it(spark, data_dir):
    readiness_df = queries.devrun_title_readiness(spark, data_dir)
    assert values(readiness_df, *readiness_df.columns) == [
        ("R1", 1, date(2025, 3, 1), 2, 0, 2, 2, 7000),
        ("R2", 1, date(2025, 6, 1), 3, 1, 2, 0, 5900),
    ]


def test_parcel_cost_is_split_equally_across_wells_regardless_of_fragment_count(
    spark, data_dir
):
    allocation_df = (
        queries.well_cost_allocation(spark, data_dir)
        .filter(IS_CURRENT)
        .drop("budget_type")
    )
    assert values(allocation_df, *allocation_df.columns) == [
        ("B", 2, 1, 2500 + 1200),
        ("C", 3, 2, 2500 + 900),
        ("D", 1, 1, 0),
    ]


def test_policy_differences_include_only_changed_actions(spark, data_dir):
    differences_df = queries.policy_differences(spark, data_dir)
    assert values(
        differences_df, "parcel_number", "budget_type", "current_price", "price_change"
    ) == [
        (LOT, "Ideal", 0, 3000),
        (LOT, "Medium", 0, 900),
        (LOT, "Medium Low", 0, 900),
        (SMALL, "Ideal", 900, 4100),
    ]


def test_parcel_at_acreage_threshold_counts_as_large(spark, data_dir):
    sweep = index_by_key(
        queries.acreage_threshold_sweep(spark, data_dir),
        "wellbore_acres",
        "other_acres",
        "order_unleased",
    )
    assert len(sweep) == 50
    assert sweep[5, 5, False][3:] == (4, 1, 5000 + 900 + 2000)
    assert sweep[10, 5, False][3:] == (4, 1, 900 + 900 + 2000)
    assert sweep[3, 1, False][3:] == (5, 1, 5000 + 5000 + 3000 + 2000)
    assert sweep[5, 3, True][3:] == (5, 1, 5000 + 900 + 900 + 2000)


def test_sandbox_schedule_reprices_parcel_moved_to_another_year(spark, data_dir):
    impact_df = queries.sandbox_schedule_impact(spark, data_dir)
    assert values(
        impact_df,
        "parcel_number",
        "schedule_change",
        "shift_days",
        "production_price",
        "sandbox_price",
    ) == [
        (BIG, "later", 92, 5000, 5000),
        (WEAK, "later", 365, 2000, 2100),
        (DRAFT, "added", None, None, None),
    ]


def test_missing_date_takes_precedence_as_unpriced_reason(spark, data_dir):
    unpriced_df = queries.unpriced_title_work(spark, data_dir)
    assert values(unpriced_df, *unpriced_df.columns) == [
        (policy, "WV", "Wetzel", None, "Order Standup Opinion", "no date", 1, 2)
        for policy in POLICIES
    ]


def test_unprojected_orders_include_only_parcels_with_committed_costs(spark, data_dir):
    unprojected_df = queries.unprojected_title_orders(spark, data_dir)
    assert values(
        unprojected_df,
        "parcel_number",
        "budget_type",
        "cost_state",
        "consolidated_costs",
        "action_price",
    ) == [(WEAK, policy, "Incurred", 1200, 2000) for policy in POLICIES]

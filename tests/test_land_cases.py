"""Hand-computed boundary cases for the business rules in the unit, well and owner queries."""

from datetime import date
from decimal import Decimal

import pytest

from acreline.catalog import QUERIES
from tests.support.compare import values
from tests.support.land import LandDataBuilder


@pytest.fixture
def land() -> LandDataBuilder:
    return LandDataBuilder()


@pytest.fixture
def result(spark, folder_of, land):
    def run_query(query_name: str, *columns: str) -> list:
        result_df = QUERIES[query_name](spark, folder_of(**land.tables))
        return values(result_df, *(columns or result_df.columns))

    return run_query


def test_fee_in_unit_joins_active_fee_agreements_on_exact_gis_link(land, result):
    for unit, gis_link in [
        ("U", "P"),
        ("U", "P"),
        ("U", "P_1"),
        (None, "Q"),
        ("U", "R"),
        ("U", None),
    ]:
        land.add("unit_parcels", unit_uid=unit, gis_link=gis_link)
    agreements = [
        ("P", "FEE ", "active"),
        ("P", "Fee Surface", "Active"),
        ("Q", "Fee", "Active"),
    ]
    for gis_link, agreement_type, status in [
        *agreements,
        ("R", "Fee", "Expired"),
        (None, "Fee", "Active"),
    ]:
        terms = {"agreement_date": "2001-02-03", "acres_gross": 7}
        land.add(
            "agreements",
            gis_link=gis_link,
            agreement_type=agreement_type,
            agreement_status=status,
            **terms,
        )
    assert result(
        "fee_in_unit",
        "unit_uid",
        "gis_link",
        "agreement_type",
        "agreement_date",
        "acres_gross",
    ) == [
        (None, "Q", "Fee", date(2001, 2, 3), 7),
        *[("U", "P", "FEE ", date(2001, 2, 3), 7)] * 2,
    ]


def test_unit_acres_counts_duplicates_and_excludes_short_intersects_and_non_producing_units(
    land, result
):
    land.well("A", well_status="0_Tentative")
    for unit, feet in [("A", 100), ("B", "25.01"), ("C", 25), ("D", 100)]:
        land.add(
            "well_intersects",
            well_uid="A",
            layer="unit",
            unit_uid=unit,
            intersect_length=feet,
        )
    land.in_unit("A", "P", unit_name="b", percent_in_unit="0.25", intersect_acreage=2)
    land.in_unit("B", "P", unit_name="Z", percent_in_unit="0.75")
    land.in_unit("C", "P", unit_name="grazed", percent_in_unit=1)
    land.in_unit("D", "P", unit_name="idle", percent_in_unit=1, status="Non-Producing")
    land.in_unit("A", "Q")
    assert result("unit_acres") == [
        ("A", "P", "Z,b,b", 125.0, 4.0),
        ("A", "Q", None, None, None),
    ]


def test_crossings_use_first_active_stage_and_flag_out_of_unit_reason(land, result):
    land.well("A", sales="2025-09-01")
    land.add(
        "milestones",
        well_uid="A",
        schedule_name="production",
        milestone="First_Sales",
        start_date="2025-08-01",
    )
    land.well("T", well_status="0_Tentative")
    land.in_unit("A", "in")
    land.in_unit("T", "t")
    land.crosses("A", "in", "out")
    land.crosses("A", "out", stage="kickoff")
    land.crosses("A", "in", "curve", stage="Swing")
    land.crosses("A", "in", "old", stage="Abandoned Lateral")
    land.crosses("T", "t")
    assert result("wellbore_crossings", "gis_link", "wellbore_status") == [
        ("curve", "Air Curve"),
        ("in", "Wellbore"),
        ("out", "Non-wellbore"),
        ("t", "Wellbore"),
    ]
    assert result("out_of_unit_crossings") == [
        ("A", "curve", "Air Curve", True, False, date(2025, 8, 1)),
        ("A", "out", "Non-wellbore", True, False, date(2025, 8, 1)),
        ("T", "t", "Wellbore", False, True, None),
    ]


def test_map_date_is_stale_unless_it_matches_earliest_production_date(land, result):
    land.well(
        "A",
        "2025-02-01",
        "2025-01-01",
        "2025-06-01",
        map_drill_date="2025-01-01",
        map_sales_date="2025-06-01",
    )
    drilling_milestone = {
        "schedule_name": "production",
        "milestone": "Horizontal_Drilling",
    }
    land.add("milestones", well_uid="A", start_date="2025-01-10", **drilling_milestone)
    land.well("B", sales="2026-01-01")
    assert result("stale_map_dates", "well_uid", "milestone", "slip_days") == [
        ("A", "Horizontal_Drilling", 9),
        ("B", "First_Sales", None),
    ]


def test_lease_coverage_matches_agreements_on_gis_link_or_base_parcel(land, result):
    for unit, gis_link, acres in [
        ("U", "P_1", 1),
        ("U", "P_1", 3),
        ("U", "Q", 5),
        ("U", "R_1", 2),
        ("V", "S", None),
    ]:
        land.in_unit(unit, gis_link, intersect_acreage=acres)
    for gis_link in ("P", "P", "R_2"):
        land.add("agreements", gis_link=gis_link, health_flag="y ")
    for gis_link in ("P_1", "Q"):
        land.add(
            "agreements",
            gis_link=gis_link,
            agreement_type="Fee",
            agreement_status="Active",
        )
    assert result("unit_lease_coverage") == [
        ("U", 3, 10, 1, 3, 8, 0.3),
        ("V", 1, 0, 0, 0, 0, None),
    ]


def test_overallocated_parcels_must_exceed_tolerance_across_multiple_units(
    land, result
):
    shares = [
        ("a", "P", "0.6"),
        ("a", "P", "0.5"),
        ("B", "P", "0.4002"),
        ("a", "Q", "0.6"),
        ("B", "Q", "0.4001"),
    ]
    for unit, gis_link, share in [
        *shares,
        ("a", "R", 2),
        ("a", "S_1", "0.9"),
        ("B", "S_2", "0.9"),
    ]:
        land.in_unit(unit, gis_link, percent_in_unit=share)
    assert result("overallocated_parcels") == [("P", 2, Decimal("1.0002"), "B,a")]


def test_incomplete_tracts_reports_lowest_eligible_tract_id(land, result):
    land.parcel("P_1")
    excluded = [
        (1, "T", "complete "),
        (2, "An apportionment, A", "Curative"),
        (3, "T", None),
        (4, None, "Curative"),
    ]
    for tract_id, name, status in [
        *excluded,
        (10, "T", "Curative"),
        (9, "T", "In Progress"),
    ]:
        land.add(
            "tracts",
            tract_id=tract_id,
            tract_name=name,
            tract_status=status,
            parcel_ids=["P_1", "P_1", None, "x"],
        )
    assert result(
        "incomplete_tracts", "gis_link", "tract_id", "tract_status", "open_tracts"
    ) == [("P_1", 9, "In Progress", 2)]


def test_owner_interest_uses_total_unit_acres_as_denominator(land, result):
    for gis_link, acres in [("P", 2), ("Q", 6), ("unowned", 2)]:
        land.parcel(gis_link, 50)
        land.in_unit("U", gis_link, intersect_acreage=acres)
    land.add("tracts", tract_id=1, tract_name="T", parcel_ids=["P", "P", "Q"])
    for owner_id, record_type, interest in [
        (1, "Mineral", "0.5"),
        (1, "mineral", "0.25"),
        (2, "Mineral", 0),
        (3, "Royalty", 1),
    ]:
        land.rights(
            1, tract_id=1, owner_id=owner_id, record_type=record_type, interest=interest
        )
    land.add("ownership_rights", **land.tables["ownership_rights"][0])
    assert result("unit_owner_interests") == [("U", 1, 2, 6.0, 0.6)]


def test_top_owners_breaks_rank_ties_by_id_and_name_ties_by_code_point(land, result):
    land.parcel("P", "0.00005", state="PA", county="Greene")
    land.add("tracts", tract_id=1, tract_name="T", parcel_ids=["P", "P"])
    name_variants = [(12, name) for name in ("A", "b", "b", "B", "B", None, None, None)]
    for owner_id, name in [
        *((owner_id, None) for owner_id in range(11, 0, -1)),
        *name_variants,
    ]:
        land.rights(
            1,
            tract_id=1,
            owner_id=owner_id,
            owner_name=name,
            record_type="Mineral",
            interest="0.01",
        )
    assert result(
        "top_owners_by_county", "owner_rank", "owner_id", "owner_name", "net_acres"
    ) == [
        (1, 12, "B", Decimal("0.000004")),
        *(
            (owner_id + 1, owner_id, None, Decimal("0.000001"))
            for owner_id in range(1, 10)
        ),
    ]


def test_revenue_is_allocated_by_length_then_acreage_then_paying_tracts(land, result):
    land.well("A")
    for unit, feet in [("A", 50), ("B", 300), ("without land", 900)]:
        land.add(
            "well_intersects",
            well_uid="A",
            layer="unit",
            unit_uid=unit,
            intersect_length=feet,
        )
    for unit, gis_link, acres in [("A", "P", 1), ("A", "Q", 3), ("B", "P", 2)]:
        land.in_unit(unit, gis_link, intersect_acreage=acres)
    land.parcel("P")
    for tract_id, parcel_ids in [(1, ["P", "P"]), (2, ["P"]), (3, ["P"])]:
        land.add("tracts", tract_id=tract_id, tract_name="T", parcel_ids=parcel_ids)
    land.rights(
        1,
        tract_id=1,
        interest="0.5",
        royalty_rate="0.125",
        suspense_recommended="true ",
    )
    land.rights(1, tract_id=2, interest=1, lease_burdens="0.2")
    land.rights(
        1, tract_id=2, interest=1, lease_burdens="0.25", record_type="WI", owner_id=None
    )
    land.rights(1, tract_id=3, interest="1.00000001", royalty_rate="0.125")
    tract_share = (100 / 400 * 1 / 4 + 300 / 400) / 2
    assert result("well_revenue_interests") == [
        ("A", None, "WI Owner", 1, 0, tract_share * 0.75, 0),
        ("A", 1, "Royalty Owner", 2, 1, tract_share / 16, tract_share / 16),
    ]


def test_historic_costs_start_after_cutoff_and_round_half_away_from_zero(land, result):
    for cost, date_ordered in [
        ("0.01", "2020-01-02"),
        (0, "2021-01-01"),
        (99, "2020-01-01"),
        (None, "2021-01-01"),
    ]:
        land.order(
            None, "standup abstract ", title_cost=cost, date_ordered=date_ordered
        )
    for order_type, cost in [
        ("Standup Title Opinion", "-0.01"),
        ("Standup Title Opinion", 0),
        ("Abstract", 99),
    ]:
        land.order(
            None,
            order_type,
            "Title Canceled",
            state="PA",
            title_cost=cost,
            date_ordered="2021-01-01",
        )
    assert result("historic_title_cost") == [
        (None, None, "Standup Abstract", 2, Decimal("0.01")),
        ("PA", None, "Standup Title Opinion", 2, Decimal("-0.01")),
    ]


def test_latest_title_order_ranks_by_date_then_full_quality_code_then_id(land, result):
    for year, quality in [
        (2021, "1"),
        (2022, "2B"),
        (2022, "2A"),
        (2022, "2A"),
        (2023, None),
    ]:
        land.order(
            "P", status="Title Canceled", date_ordered=f"{year}-01-01", quality=quality
        )
    land.order("P", "Coal Title", date_ordered="2023-01-01", quality="1")
    land.order("Q", date_ordered="2020-01-01", quality="1")
    for state, county in [("PA", "Greene"), ("WV", "Doddridge")]:
        land.order(
            None,
            state=state,
            county=county,
            parcel_text="7",
            date_ordered="2020-01-02",
            quality="1",
        )
    assert result("latest_title_order", "parcel_number", "order_id") == [
        ("42-059-7", 8),
        ("P", 3),
    ]


def test_forecast_accuracy_uses_paid_orders_from_same_year(land, result):
    location = {"state": "PA", "county": "Greene"}
    for action, price in [
        ("Order SUTO", 1000),
        ("Order SUAB", 0),
        ("Convert to SUTO", 70),
    ]:
        forecast = {
            "plan_year": 2022,
            "forecast_status": "Active",
            "plan_action": action,
            "unit_cost": price,
        }
        land.numbered("cost_forecasts", "forecast_id", **forecast, **location)
    for order_type, cost in [
        *(("Standup Title Opinion", cost) for cost in (900, 1500, 0)),
        ("Standup Abstract", 50),
    ]:
        land.order(
            None, order_type, title_cost=cost, date_ordered="2022-01-01", **location
        )
    land.order(None, "upgrade ", title_cost=70, date_ordered="2021-12-31", **location)
    assert result(
        "forecast_accuracy",
        "order_type",
        "order_count",
        "mean_cost",
        "forecast_price",
        "cost_ratio",
    ) == [
        ("Standup Abstract", 1, 50, 0, None),
        ("Standup Title Opinion", 2, 1200, 1000, 1.2),
        ("Upgrade", 1, 70, None, None),
    ]


def test_scorecard_uses_discrete_turnaround_percentiles_and_inclusive_due_date(
    land, result
):
    order_fields = {"certifier": "X", "date_ordered": "2022-01-01"}
    for days in range(10):
        land.order(
            None,
            date_received=f"2022-01-{1 + days:02}",
            due_date="2022-01-08",
            **order_fields,
        )
    land.order(
        None,
        date_received="2021-12-31",
        due_date="2021-01-01",
        title_cost=300,
        estimated_cost=200,
        **order_fields,
    )
    land.order(None, title_cost=100, estimated_cost=0, **order_fields)
    land.order(None, certifier="X")
    assert result("certifier_scorecard") == [("X", 2022, 12, 10, 2, 4, 8, 1.5)]


def test_stale_titles_counts_rights_created_after_last_received_date(land, result):
    for gis_link in ("P_1", "P_3", "Q"):
        land.parcel(gis_link)
    land.add("tracts", tract_id=1, tract_name="T", parcel_ids=["P_1", "P_3", "Q"])
    for gis_link, date_received in [
        ("P", "2021-01-01"),
        ("P_2", "2022-01-01"),
        ("Q", "2022-03-01"),
    ]:
        land.order(gis_link, status="Title Canceled", date_received=date_received)
    for created_at in ("2022-01-01 23:59", "2022-01-02", "2022-03-01"):
        land.rights(1, tract_id=1, created_at=created_at)
    assert result(
        "stale_titles", "parcel_number", "last_received", "all_rights", "new_rights"
    ) == [("P", date(2022, 1, 1), 3, 2)]

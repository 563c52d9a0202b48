"""Boundary tests for the land, ownership and order rules, with hand-computed expected values."""

from datetime import date

from acreline.plans.land import queries as land_queries
from acreline.plans.orders import queries as order_queries
from acreline.plans.ownership import queries as ownership_queries
from tests.support.compare import values
from tests.support.land import LandDataBuilder


def test_eligibility_requires_over_25_feet_of_wellbore_and_exact_unit_id(
    spark, folder_of
):
    builder = LandDataBuilder()
    for well, feet, status in (
        ("grazing", 25, "1_Planned"),
        ("inside", "25.01", "0_Tentative"),
        ("blank", 99, None),
    ):
        builder.add("wells", well_uid=well, well_stage="LATERAL ", well_status=status)
        builder.add(
            "well_intersects",
            well_uid=well,
            layer="unit",
            unit_uid="U_",
            intersect_length=feet,
        )
    builder.in_unit("U_", "mine")
    builder.in_unit("U1", "lookalike")
    eligible_df = land_queries.eligible_unit_parcels(spark, folder_of(**builder.tables))
    assert values(eligible_df, "category", "well_uid", "gis_link") == [
        ("Budget", "inside", "mine")
    ]


def test_small_lot_unit_requires_over_100_lots_and_over_80_percent_small(
    spark, folder_of
):
    lot_counts = {"few": (100, 0), "even": (84, 21), "town": (81, 20)}
    lots = [
        {"unit_name": name, "gis_link": "lot", "gross_acre": acres}
        for name, (small_count, large_count) in lot_counts.items()
        for acres in ["2.99"] * small_count + [3] * large_count
    ]
    units_df = land_queries.small_lot_units(
        spark, folder_of(unit_parcels=[*lots, {"gross_acre": 1}])
    )
    assert values(units_df, "unit_name", "percent_under_three", "qsuto_no_order") == [
        (None, None, "False"),
        ("even", 80, "False"),
        ("few", 100, "False"),
        ("town", 80.2, "True"),
    ]


def test_interests_balance_within_tolerance(spark, folder_of):
    builder = LandDataBuilder()
    for tract, interest in enumerate(
        ["0.99989999", "0.9999", "1.0001", "1.00010001", None]
    ):
        builder.rights(1, tract_id=tract, record_type="wi", interest=interest)
    rights = builder.tables["ownership_rights"]
    balances_df = ownership_queries.tract_interest_balance(
        spark, folder_of(ownership_rights=rights + rights)
    )
    assert values(balances_df, "tract_id", "balance") == list(
        enumerate("short balanced balanced over unknown".split())
    )


def test_derives_missing_parcel_number(spark, folder_of):
    builder = LandDataBuilder()
    raw_entries = [
        (None, "GREENE", "9"),
        ("PA", "Greene", None),
        ("wv", "Harrison", "9"),
        ("OH", "Harrison", "9"),
    ]
    for state, county, text in [*raw_entries, ("PA", "Clinton", "9")]:
        builder.order(None, state=state, county=county, parcel_text=text)
    ledger_df = order_queries.title_order_ledger(spark, folder_of(**builder.tables))
    parcel_numbers = [
        number for _, number in values(ledger_df, "order_id", "parcel_number")
    ]
    assert parcel_numbers == ["42-059-9", "42-059-", "54-033-9", None, None]


def test_order_is_outstanding_until_date_received(spark, folder_of):
    builder = LandDataBuilder()
    builder.order(
        "P",
        date_ordered="2023-01-31",
        date_received="2023-03-31",
        due_date="2023-01-31",
        estimated_cost=5,
    )
    builder.order(
        "P", status="Title Ordered", date_ordered="2023-03-30", due_date="2023-05-30"
    )
    builder.order("P", date_ordered="2023-03-31", date_received="2023-03-01")
    builder.order("P", status="Needs Ordered", date_ordered="2023-04-01")
    data_dir = folder_of(**builder.tables)
    duplicates_df = order_queries.duplicate_title_orders(spark, data_dir)
    assert values(
        duplicates_df, "order_id", "outstanding_orders", "first_outstanding_id"
    ) == [(2, 1, 1), (3, 1, 2)]
    backlog_df = order_queries.open_orders_by_month(spark, data_dir)
    assert values(
        backlog_df, "month_end", "open_orders", "overdue_orders", "committed_cost"
    ) == [
        (date(2023, 1, 31), 1, 0, 5),
        (date(2023, 2, 28), 1, 1, 5),
        (date(2023, 3, 31), 1, 0, 0),
        (date(2023, 4, 30), 1, 0, 0),
        (date(2023, 5, 31), 1, 1, 0),
    ]

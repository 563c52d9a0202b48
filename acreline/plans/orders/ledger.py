"""Title order ledger: parcel number resolution, spend dates and selection of each parcel's best order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    isnotnull,
    isnull,
    lit,
    substring,
    unix_date,
    when,
)

from acreline.functions.choices import min_struct
from acreline.functions.dates import day_start, timestamp_ntz_literal
from acreline.functions.text import (
    normalize_text,
    is_one_of,
    is_not_one_of,
    lookup_normalized,
)
from acreline.settings import Settings
from acreline.settings.orders import OrderRules

# Cost states: not yet committed, committed but unpaid, and paid.
PROJECTED = "Projected"
IN_FLIGHT = "In-flight"
INCURRED = "Incurred"

# Maps the columns of a parcel's best order to their names in the budget output.
BEST_TITLE_COLUMNS = {
    "order_id": "order_id",
    "order_type": "title_tracker_type",
    "order_status": "title_tracker_status",
    "quality": "title_quality",
    "certifier": "certifier",
    "title_cost": "actual_title_cost",
    "estimated_cost": "estimated_title_cost",
    "spend_date": "spend_date",
    "cost_state": "cost_state",
}


def _parcel_number(settings: Settings, unrepaired_counties: tuple[str, ...]) -> Column:
    """Return the order's ``gis_link``, falling back to the county prefix plus the manually entered ``parcel_text``."""
    counties = settings.land.counties_except(unrepaired_counties)
    prefix = lookup_normalized(
        "county", {county.name: county.prefix for county in counties}
    )
    for county in counties:
        if county.name in settings.orders.ambiguous_counties:
            is_state_mismatch = is_one_of("county", county.name) & ~normalize_text(
                "state"
            ).eqNullSafe(county.state.lower())
            prefix = when(~is_state_mismatch, prefix)
    return coalesce("gis_link", concat(prefix, coalesce("parcel_text", lit(""))))


def _spend_date(rules: OrderRules) -> Column:
    delivery_date = coalesce("date_received", "expected_date", "due_date")
    payment_date = coalesce(
        "date_invoiced", date_add(delivery_date, rules.payment_days)
    )
    return coalesce(day_start(payment_date), "created_at")


def _cost_state(settings: Settings) -> Column:
    rules = settings.orders
    is_received = is_one_of("order_status", *rules.received_statuses)
    is_awaiting_invoice = isnull("date_invoiced") & (
        day_start(date_add("date_received", rules.invoice_wait_days))
        >= timestamp_ntz_literal(settings.as_of)
    )
    return (
        when(
            is_one_of("order_status", rules.ordered_status)
            | (is_received & is_awaiting_invoice),
            IN_FLIGHT,
        )
        .when(
            is_received | is_one_of("order_status", *rules.settled_statuses), INCURRED
        )
        .otherwise(PROJECTED)
    )


def build_order_ledger(orders: DataFrame, settings: Settings) -> DataFrame:
    """Add ``parcel_number``, ``spend_date``, ``cost_state`` and a ``repaired`` flag for derived parcel numbers."""
    return orders.withColumns(
        {
            "parcel_number": _parcel_number(
                settings, settings.orders.unrepaired_counties
            ),
            "spend_date": _spend_date(settings.orders),
            "cost_state": _cost_state(settings),
        }
    ).withColumn("repaired", isnull("gis_link") & isnotnull("parcel_number"))


def get_title_candidates(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the ledger rows that relate to oil and gas title and have a parcel number."""
    related_orders = orders.filter(
        is_not_one_of("order_type", *settings.orders.unrelated_types)
    )
    return build_order_ledger(related_orders, settings).filter(
        isnotnull("parcel_number")
    )


def is_valid_order_status(status_col: str, rules: OrderRules) -> Column:
    """Return whether the order status is anything other than cancelled. Never null."""
    return is_not_one_of(status_col, rules.canceled_status)


def _newest_first() -> list[Column]:
    return [
        isnull("date_ordered").alias("undated"),
        (-unix_date("date_ordered")).alias("age"),
    ]


def get_top_ranked_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return each parcel's top order, ranked by quality grade and then recency, regardless of status.

    Ungraded orders rank above all graded ones. ``orders`` may be a streaming DataFrame.
    """
    grade = substring("quality", 1, 1).alias("grade")
    return (
        get_title_candidates(orders, settings)
        .groupBy("parcel_number")
        .agg(min_struct(grade, *_newest_first(), *BEST_TITLE_COLUMNS).alias("best"))
        .selectExpr(
            "parcel_number",
            *(
                f"best.{source_col} AS {alias}"
                for source_col, alias in BEST_TITLE_COLUMNS.items()
            ),
        )
    )


def get_best_title(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return each parcel's top-ranked order unless it is cancelled. There is no fallback to the next-ranked order."""
    return get_top_ranked_orders(orders, settings).filter(
        is_valid_order_status("title_tracker_status", settings.orders)
    )


def get_latest_order(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return each parcel's latest graded order placed after ``history_after``, breaking ties by best quality."""
    rules = settings.orders
    output_cols = ["order_id", "date_ordered", "quality", "order_type", "title_cost"]
    return (
        orders.filter(
            (col("date_ordered") > rules.history_after) & isnotnull("quality")
        )
        .filter(is_not_one_of("order_type", *rules.unrelated_types))
        .withColumn(
            "parcel_number",
            _parcel_number(settings, rules.latest_order_unrepaired_counties),
        )
        .filter(isnotnull("parcel_number"))
        .groupBy("parcel_number")
        .agg(
            min_struct(
                *_newest_first(), col("quality").alias("grade"), *output_cols
            ).alias("latest")
        )
        .select("parcel_number", *(f"latest.{name}" for name in output_cols))
    )

"""Deadlines for placing required orders so that the title arrives before the parcel's first review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    lit,
)

from acreline.functions.parcels import base_parcel
from acreline.functions.text import lookup_normalized
from acreline.plans.budget.actions import (
    required_title_level,
    needs_order,
    with_actions,
)
from acreline.plans.budget.stages import Budget
from acreline.plans.orders.prices import PRODUCTS
from acreline.plans.reviews.deadlines import review_deadlines
from acreline.plans.reviews.footprint import review_contacts

_ACTION = "title_order_action"
_COUNTY_ACTION_KEYS = [_ACTION, "state", "county"]


def build_order_calendar(budget: Budget) -> DataFrame:
    """Return the order-by date and days remaining for each order the current policy requires.

    Lead time is based on the same action in the same county, falling back to all locations if the county has no
    history. The date is null if the parcel has no review or the action has never been delivered.
    """
    tables, settings = budget.tables, budget.settings
    orders = with_actions(
        budget.graded_parcels(),
        required_title_level(settings.budget.current_policy.rules),
    )
    earliest_reviews = (
        review_deadlines(review_contacts(tables, settings), settings)
        .groupBy(base_parcel("parcel_number").alias("parcel_number"))
        .agg(F.min("ooc_review_date").alias("needed_by"))
    )
    turnaround_counts = build_turnaround_histogram(tables.title_orders)
    percentile = settings.orders.lead_time_percent
    in_area = col("state").isin(*settings.land.state_prefixes.values())
    in_area &= col("county").isin([county.name for county in settings.land.counties])
    # Both broadcasts are bounded in size: products, states and counties all come from the settings.
    county_lead_times = broadcast(
        compute_lead_times(
            turnaround_counts.filter(in_area), _COUNTY_ACTION_KEYS, percentile
        ).withColumnRenamed("lead_days", "local_days")
    )
    overall_lead_times = broadcast(
        compute_lead_times(turnaround_counts, [_ACTION], percentile)
    )
    return (
        orders.filter(needs_order())
        .join(earliest_reviews, "parcel_number", "left")
        .join(county_lead_times, _COUNTY_ACTION_KEYS, "left")
        .join(overall_lead_times, _ACTION, "left")
        .withColumn("lead_days", coalesce("local_days", "lead_days"))
        .select("parcel_number", "state", "county", _ACTION, "needed_by", "lead_days")
        .withColumn("order_by_date", date_sub("needed_by", "lead_days"))
        .withColumn("days_left", datediff("order_by_date", lit(settings.as_of.date())))
    )


def build_turnaround_histogram(orders: DataFrame) -> DataFrame:
    """Count delivered orders by action, state, county and turnaround time in ``days``."""
    action = lookup_normalized(
        "order_type",
        {product.order_type: product.budget_action for product in PRODUCTS},
    ).alias(_ACTION)
    turnaround_days = datediff("date_received", "date_ordered").alias("days")
    delivered_orders = orders.select(action, "state", "county", turnaround_days).filter(
        f"{_ACTION} IS NOT NULL AND days >= 0"
    )
    return delivered_orders.groupBy(*_COUNTY_ACTION_KEYS, "days").agg(
        count("*").alias("orders")
    )


def compute_lead_times(
    turnaround_counts: DataFrame, group_keys: Sequence[str], percentile: int
) -> DataFrame:
    """Compute ``lead_days`` per group as the given percentile of :func:`build_turnaround_histogram` output.

    The percentile is exact, but the window only processes one row per distinct duration, regardless of order count.
    """
    window = Window.partitionBy(*group_keys)
    reaches_percentile = 100 * F.sum("orders").over(
        window.orderBy("days")
    ) >= percentile * F.sum("orders").over(window)
    histogram = (
        turnaround_counts.groupBy(*group_keys, "days")
        .agg(F.sum("orders").alias("orders"))
        .withColumn("reached", reaches_percentile)
    )
    return (
        histogram.filter("reached")
        .groupBy(*group_keys)
        .agg(F.min("days").alias("lead_days"))
    )

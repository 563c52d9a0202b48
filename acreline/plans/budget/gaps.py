"""Budget gap checks: unpriced work, unprojected costs and overlooked title orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when, year

from acreline.functions.numbers import ACREAGE_TOTAL, sum_or_zero
from acreline.functions.parcels import base_parcel, is_split
from acreline.operators.joins import skew_join
from acreline.plans.budget.actions import needs_order
from acreline.plans.budget.stages import Budget
from acreline.plans.orders.ledger import (
    PROJECTED,
    is_valid_order_status,
    get_title_candidates,
)


def find_unpriced_work(budget: Budget) -> DataFrame:
    """Summarize required orders that have no price by policy, location, year and action, with the reason."""
    reason = (
        when(isnull("dev_year"), "no date")
        .when(isnull("county"), "no county")
        .otherwise("no forecast")
    )
    return (
        budget.all_policies()
        .filter(isnull("action_price"))
        .withColumn("dev_year", year("earliest_dev_date"))
        .groupBy("budget_type", "state", "county", "dev_year", "title_order_action")
        .agg(
            reason.alias("reason"),
            count("*").alias("parcel_count"),
            sum_or_zero("parcel_acreage", ACREAGE_TOTAL).alias("acres"),
        )
    )


def find_hidden_orders(budget: Budget) -> DataFrame:
    """Return valid orders on parcels that the budget reports as having no title.

    Either the order is filed under a split parcel number, or an order with a cancelled or missing status outranks it.
    """
    parcels_without_title = (
        budget.with_title(budget.scheduled_parcels())
        .filter(isnull("order_id"))
        .select("parcel_number")
    )
    valid_orders = (
        get_title_candidates(budget.tables.title_orders, budget.settings)
        .filter(is_valid_order_status("order_status", budget.settings.orders))
        .withColumns(
            {
                "filed_under": col("parcel_number"),
                "parcel_number": base_parcel("parcel_number"),
            }
        )
    )
    return skew_join(
        valid_orders, parcels_without_title, "parcel_number", "left_semi"
    ).select(
        "order_id",
        "parcel_number",
        "filed_under",
        when(is_split("filed_under"), "split number")
        .otherwise("void winner")
        .alias("reason"),
        "order_type",
        "order_status",
        "title_cost",
    )


def find_unprojected_orders(budget: Budget) -> DataFrame:
    """Return required orders whose price is in no cost bucket because a lower-level title is already committed."""
    return (
        budget.all_policies()
        .filter(needs_order() & (col("cost_state") != PROJECTED))
        .select(
            "parcel_number",
            "budget_type",
            "order_id",
            "title_tracker_type",
            "cost_state",
            "consolidated_costs",
            "title_order_action",
            "action_price",
        )
    )

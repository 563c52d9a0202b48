"""Title order delivery metrics: certifier performance, turnaround time and backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from acreline.functions.dates import month_start, month_sequence
from acreline.functions.numbers import MONEY_TOTAL, safe_divide, sum_or_zero
from acreline.functions.text import is_one_of
from acreline.settings import Settings
from acreline.settings.orders import OrderRules


def was_placed(rules: OrderRules) -> Column:
    """Return whether an order was sent to a vendor: it has an order date and is delivered or outstanding."""
    is_delivered_or_outstanding = isnotnull("date_received") | is_one_of(
        "order_status", rules.ordered_status
    )
    return isnotnull("date_ordered") & is_delivered_or_outstanding


def certifier_scorecard(orders: DataFrame) -> DataFrame:
    """Compute turnaround, late deliveries and the actual-to-estimated cost ratio per certifier and order year.

    Percentiles are exact. They are computed from a histogram of whole days, so even the largest window
    partition holds one row per distinct turnaround rather than one per order.
    """
    group_cols = ["certifier", "order_year"]
    turnaround = datediff("date_received", "date_ordered")
    has_cost_and_estimate = expr("title_cost > 0 AND estimated_cost > 0")
    histogram = (
        orders.filter("certifier IS NOT NULL AND date_ordered IS NOT NULL")
        .withColumns(
            {
                "order_year": year("date_ordered"),
                "days": when(turnaround >= 0, turnaround),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(
            count("*").alias("order_count"),
            count("days").alias("delivered"),
            count_if(expr("days IS NOT NULL AND date_received > due_date")).alias(
                "late"
            ),
            F.sum(when(has_cost_and_estimate, col("title_cost"))).alias("cost"),
            F.sum(when(has_cost_and_estimate, col("estimated_cost"))).alias("estimate"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "no_slower": F.sum("delivered").over(group_window.orderBy("days")),
            "all_delivered": F.sum("delivered").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("no_slower") * 100 >= col("all_delivered") * percent, col("days"))
        )

    return cumulative.groupBy(*group_cols).agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("order_count", "delivered", "late")
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        safe_divide(F.sum("cost"), F.sum("estimate")).alias("cost_ratio"),
    )


def open_orders_by_month(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute open orders, overdue orders and committed cost per county at each month end before the as-of date.

    Each order emits deltas for the months it opens, becomes overdue and closes. A running total of the
    deltas per county is forward-filled across the months between, so the work per order does not depend
    on how long it stays open.
    """
    open_month = col("opens")
    close_month = col("closes")
    overdue_month = col("overdue_from")
    overdue_delta = (isnotnull("due_date") & (overdue_month < close_month)).cast("int")
    cost = zeroifnull("estimated_cost")
    metric_types = {
        "open_orders": "bigint",
        "overdue_orders": "bigint",
        "committed_cost": MONEY_TOTAL,
    }

    def build_delta(month: Column, *amounts: Column | int) -> Column:
        fields = (
            lit(amount).alias(name)
            for name, amount in zip(metric_types, amounts, strict=True)
        )
        return struct(month.alias("month"), *fields)

    deltas = array(
        build_delta(open_month, 1, 0, cost),
        build_delta(least(overdue_month, close_month), 0, overdue_delta, 0),
        build_delta(close_month, -1, -overdue_delta, -cost),
    )
    monthly_deltas = (
        orders.filter(was_placed(settings.orders))
        .withColumns(
            {
                "opens": month_start("date_ordered"),
                "closes": month_start(
                    least("date_received", lit(settings.as_of.date()))
                ),
                "overdue_from": month_start(
                    greatest("date_ordered", date_add("due_date", 1))
                ),
            }
        )
        .filter(open_month < close_month)
        .select("state", "county", inline(deltas))
        .groupBy("state", "county", "month")
        .agg(*(F.sum(name).alias(name) for name in metric_types))
    )
    county_window = Window.partitionBy("state", "county").orderBy("month")
    running_totals = monthly_deltas.withColumns(
        {
            **{
                name: F.sum(name).over(county_window).cast(data_type)
                for name, data_type in metric_types.items()
            },
            "steady_through": add_months(lead("month").over(county_window), -1),
        }
    )
    return (
        running_totals.filter("open_orders > 0")
        .withColumn(
            "month", explode(month_sequence(col("month"), col("steady_through")))
        )
        .select("state", "county", last_day("month").alias("month_end"), *metric_types)
    )

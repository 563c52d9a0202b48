"""Budget aggregations by region, month, development run and well."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnotnull,
    when,
)

from acreline.functions.dates import month_start
from acreline.functions.numbers import MONEY_TOTAL, safe_divide, sum_or_zero
from acreline.operators.joins import skew_join
from acreline.plans.budget.actions import needs_order
from acreline.plans.budget.costs import COST_BUCKETS
from acreline.plans.budget.footprint import AIR_CURVE, WELLBORE
from acreline.plans.budget.stages import Budget
from acreline.plans.orders.ledger import IN_FLIGHT, INCURRED, PROJECTED
from acreline.plans.orders.workflow import is_title_complete


def compute_budget_totals(budget: Budget) -> DataFrame:
    """Roll up totals by policy (``detail_level`` 1), plan year (2), state (3) and county (4).

    Parcels are aggregated once at the finest grain, and subtotals are rolled up from that small result.
    """
    rollup_cols = ["budget_type", "business_plan_year", "state", "county"]
    count_exprs = {
        "parcel_count": count("*"),
        "parcels_to_order": count_if(needs_order()),
    }
    amount_cols = [*COST_BUCKETS, "consolidated_costs", "heirship_cost"]
    sum_exprs = [sum_or_zero(name, MONEY_TOTAL).alias(name) for name in amount_cols]
    return (
        budget.all_policies(with_workflow=True)
        .groupBy(*rollup_cols)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()), *sum_exprs)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("detail_level"),
            *(sum_or_zero(name).alias(name) for name in count_exprs),
            *sum_exprs,
        )
        .filter("detail_level > 0")
        .select("detail_level", *rollup_cols, *count_exprs, *amount_cols)
    )


def compute_monthly_spend(budget: Budget) -> DataFrame:
    """Sum consolidated cost per policy and spend month, with a running total that counts undated parcels last."""
    cost = col("consolidated_costs")
    cost_types = {"projected": PROJECTED, "in_flight": IN_FLIGHT, "incurred": INCURRED}
    running_window = Window.partitionBy("budget_type").orderBy(
        asc_nulls_last("spend_month")
    )
    return (
        budget.all_policies()
        .groupBy("budget_type", month_start("dollar_spend_date").alias("spend_month"))
        .agg(
            count("*").alias("parcel_count"),
            *(
                sum_or_zero(
                    when(col("cost_type") == cost_type, cost), MONEY_TOTAL
                ).alias(name)
                for name, cost_type in cost_types.items()
            ),
        )
        .withColumn(
            "running_total",
            F.sum(sum(map(col, cost_types))).over(running_window).cast(MONEY_TOTAL),
        )
    )


def compute_dev_run_readiness(budget: Budget) -> DataFrame:
    """Summarize parcels with complete title and parcels still to be ordered, per development run."""
    contacts = budget.footprint.filter(isnotnull("dev_run"))
    schedule = contacts.groupBy("dev_run").agg(
        count_distinct("well_uid").alias("well_count"),
        F.min("start_date").alias("first_start"),
    )
    run_parcels = contacts.groupBy("dev_run", "parcel_number").agg(
        bool_or(col("wellbore_status").isin(WELLBORE, AIR_CURVE)).alias("crossed")
    )
    parcel_stats = (
        skew_join(
            run_parcels, budget.current_policy(with_workflow=True), "parcel_number"
        )
        .groupBy("dev_run")
        .agg(
            count("*").alias("parcel_count"),
            count_if(is_title_complete(budget.settings.orders)).alias(
                "complete_parcels"
            ),
            count_if(needs_order()).alias("parcels_to_order"),
            count_if(needs_order() & col("crossed")).alias("blocking_parcels"),
            sum_or_zero("action_price", MONEY_TOTAL).alias("open_price"),
        )
    )
    return schedule.join(parcel_stats, "dev_run")


def allocate_costs_to_wells(budget: Budget) -> DataFrame:
    """Split each parcel's consolidated cost equally among its wells, then sum per well and policy."""
    contacts = budget.footprint.select("well_uid", "parcel_number").distinct()
    well_counts = contacts.groupBy("parcel_number").agg(count("*").alias("sharers"))
    cost_shares = (
        budget.all_policies()
        .join(well_counts, "parcel_number")
        .withColumn("share", safe_divide(col("consolidated_costs"), col("sharers")))
    )
    return (
        skew_join(contacts, cost_shares, "parcel_number")
        .groupBy("well_uid", "budget_type")
        .agg(
            count("*").alias("parcel_count"),
            count_if(col("sharers") == 1).alias("sole_parcels"),
            sum_or_zero("share", "double").alias("allocated_cost"),
        )
    )

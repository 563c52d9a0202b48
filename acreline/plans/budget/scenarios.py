"""What-if budget scenarios for alternative policies, acreage thresholds and the sandbox (draft) schedule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    substring,
    when,
)

from acreline.functions.choices import first_match
from acreline.functions.numbers import MONEY_TOTAL, sum_or_zero
from acreline.plans.budget.actions import (
    required_title_level,
    needs_order,
    with_actions,
)
from acreline.plans.budget.costs import PRODUCTION_PRICES, SANDBOX_PRICES, action_price
from acreline.plans.budget.report import BUDGET_KEY, title_budget
from acreline.plans.budget.stages import Budget
from acreline.plans.land.schedules import PRODUCTION, SANDBOX, promote_schedule
from acreline.plans.orders.prices import PRODUCTS
from acreline.settings import Settings
from acreline.settings.budget import WEST_VIRGINIA_CODE, build_threshold_rules
from acreline.sources.store import KeyedTable
from acreline.sources.tables import Tables

SWEEP_ACRE_THRESHOLDS = (0, 1, 3, 5, 10)


def compare_policies(budget: Budget) -> DataFrame:
    """Return parcels whose order action differs between the current policy and another, with both prices."""
    is_current = col("budget_type") == budget.settings.budget.current_policy.name
    parcel_window = Window.partitionBy("parcel_number")
    action = col("title_order_action")
    price = col("action_price")
    return (
        budget.all_policies()
        .select(
            "parcel_number",
            "budget_type",
            F.max(when(is_current, action)).over(parcel_window).alias("current_action"),
            action.alias("other_action"),
            F.max(when(is_current, price)).over(parcel_window).alias("current_price"),
            price.alias("other_price"),
        )
        .filter("other_action != current_action")
        .withColumn(
            "price_change", expr("other_price - current_price").cast(MONEY_TOTAL)
        )
    )


def sweep_thresholds(
    budget: Budget, thresholds: Sequence[int] = SWEEP_ACRE_THRESHOLDS
) -> DataFrame:
    """Compute the order count and total price for every threshold pair, with and without unleased parcels.

    Parcels that behave identically under every parameter combination are pre-aggregated, so the grid is applied
    to a number of groups that does not grow with the parcel count.
    """
    acres = col("parcel_acreage")
    threshold_cases = (
        (acres >= threshold, threshold)
        for threshold in sorted(thresholds, reverse=True)
    )
    acreage_bucket = when(
        acres.isNotNull(), first_match(threshold_cases, default=min(thresholds) - 1)
    )
    parcels = budget.priced_parcels()
    parcel_groups = parcels.groupBy(
        "tier",
        "leased",
        "title_rank_available",
        acreage_bucket.alias("parcel_acreage"),
        substring("parcel_number", 1, len(WEST_VIRGINIA_CODE)).alias("parcel_number"),
        *(PRODUCTION_PRICES + product.price_column for product in PRODUCTS),
    ).agg(count("*").alias("parcels"))
    # A zero-count placeholder row keeps every parameter combination in the result when nothing is scheduled.
    grid = parcel_groups.unionByName(
        parcels.sparkSession.range(1).toDF("parcels"), allowMissingColumns=True
    )
    sweep_params = {
        "wellbore_acres": list(thresholds),
        "other_acres": list(thresholds),
        "order_unleased": [False, True],
    }
    for name, values in sweep_params.items():
        grid = grid.withColumn(name, explode(lit(values)))

    threshold_columns = col("wellbore_acres"), col("other_acres")
    required_level = first_match(
        (
            col("order_unleased") == order_unleased,
            required_title_level(
                build_threshold_rules(*threshold_columns, order_unleased=order_unleased)
            ),
        )
        for order_unleased in sweep_params["order_unleased"]
    )
    parcel_count = col("parcels")
    price = col("action_price")
    return (
        with_actions(grid, required_level)
        .withColumn("action_price", action_price())
        .groupBy(*sweep_params)
        .agg(
            sum_or_zero(when(needs_order(), parcel_count)).alias("parcels_to_order"),
            sum_or_zero(when(price.isNull(), parcel_count)).alias("unpriced"),
            sum_or_zero(price * parcel_count, MONEY_TOTAL).alias("total_price"),
        )
    )


def compute_sandbox_impact(budget: Budget) -> DataFrame:
    """Return parcels whose earliest drilling date differs in the sandbox schedule, with the price under each."""
    production_date = col("earliest_dev_date")
    sandbox_date = col("earliest_sandbox_dev_date")
    change_type = (
        when(production_date.isNull(), "added")
        .when(sandbox_date.isNull(), "dropped")
        .when(sandbox_date < production_date, "earlier")
        .otherwise("later")
    )
    return (
        budget.current_policy()
        .filter(~production_date.eqNullSafe(sandbox_date))
        .select(
            "parcel_number",
            production_date,
            sandbox_date,
            change_type.alias("schedule_change"),
            datediff(sandbox_date, production_date).alias("shift_days"),
            col("action_price").alias("production_price"),
            action_price(SANDBOX_PRICES).alias("sandbox_price"),
        )
    )


def adopt_draft_schedule(
    tables: Tables, settings: Settings, budget_table: KeyedTable
) -> DataFrame:
    """Sync the stored budget to the sandbox schedule and return the merge action for each key.

    If the table does not exist, it is first initialized from the production schedule. Only changed rows are
    written, so reruns are idempotent, including after an interruption.
    """

    def build_budget(schedule: str) -> DataFrame:
        return title_budget(
            Budget(
                tables.replacing(
                    milestones=promote_schedule(tables.milestones, schedule)
                ),
                settings,
            )
        )

    if not budget_table.exists():
        budget_table.replace(build_budget(PRODUCTION))
    return budget_table.sync(
        build_budget(SANDBOX), recalled=["earliest_dev_date", "consolidated_costs"]
    ).selectExpr(
        BUDGET_KEY,
        "merge_action",
        "old.earliest_dev_date AS old_dev_date",
        "new.earliest_dev_date AS new_dev_date",
        "old.consolidated_costs AS old_cost",
        "new.consolidated_costs AS new_cost",
    )

"""Title budget queries. Each reads the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from acreline.plans.budget import (
    actions,
    costs,
    footprint,
    funding,
    gaps,
    ordering,
    scenarios,
    summaries,
)
from acreline.plans.budget.stages import Budget
from acreline.settings import DEFAULTS, Settings
from acreline.sources.tables import Tables, read_planning_table
from acreline.sources.workspace import new_work_path, scratch
from acreline.views.publishing import run_with_report_view


def title_order_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the deadline for placing each required order so it arrives before the parcel's first ownership review."""
    return ordering.build_order_calendar(Budget.from_folder(spark, data_dir, settings))


def budget_footprint(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closest contact for each scheduled well and GIS parcel, with production and sandbox dates."""
    return footprint.budget_footprint(Tables.from_folder(spark, data_dir), settings)


def budget_parcels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the budget's base parcels with total acreage and lists of their splits, wells, runs and dates."""
    parcels = Budget.from_folder(spark, data_dir, settings).measured_parcels()
    return parcels.drop("state", "county", "tier", *footprint.EARLIEST_COLUMNS)


def budget_earliest_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parcel's earliest well and wellbore under the production and sandbox schedules."""
    parcels = Budget.from_folder(spark, data_dir, settings).scheduled_parcels()
    return parcels.select("parcel_number", *footprint.EARLIEST_COLUMNS)


def parcel_grades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parcel's policy inputs: acreage, exposure tier, available title rank and lease status."""
    parcels = Budget.from_folder(spark, data_dir, settings).graded_parcels()
    return parcels.select(
        "parcel_number",
        "parcel_acreage",
        "tier",
        "title_rank_available",
        "in_all_purpose_table",
    )


def title_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the required title level and order action for each parcel and policy."""
    policies = settings.budget.policies
    parcel_policies = actions.explode_policies(
        Budget.from_folder(spark, data_dir, settings).graded_parcels(), policies
    )
    return actions.with_actions(
        parcel_policies, actions.policy_title_level(policies)
    ).select(
        "parcel_number",
        "budget_type",
        "title_needed",
        "title_order_action",
        "title_order_action_macro",
    )


def budget_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast prices for each parcel and policy, in the parcel's production and sandbox years."""
    budget = Budget.from_folder(spark, data_dir, settings)
    policies = settings.budget.policies
    parcel_policies = actions.explode_policies(
        budget.with_prices(budget.scheduled_parcels()), policies
    )
    return costs.mask_unlisted_counties(parcel_policies, policies).select(
        "parcel_number", "budget_type", "state", "county", *costs.PRICE_COLUMNS
    )


def title_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return projected, in-flight, paid and consolidated title costs for each parcel and policy."""
    parcel_policies = Budget.from_folder(spark, data_dir, settings).all_policies()
    return parcel_policies.select(
        "parcel_number",
        "budget_type",
        "action_price",
        "cost_type",
        *costs.COST_BUCKETS,
        "consolidated_costs"
    )


def budget_timing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parcel's business plan year and spend date."""
    budget = Budget.from_folder(spark, data_dir, settings)
    return budget.with_title(budget.scheduled_parcels()).select(
        "parcel_number",
        "business_plan_year",
        "business_plan_year_formula_checker",
        "dollar_spend_date",
        "dollar_spend_date_year",
    )


def heirship_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the expected cost of tracing heirs for each parcel, at its county's rate."""
    budget = Budget.from_folder(spark, data_dir, settings)
    parcels = budget.with_workflow(budget.scheduled_parcels())
    return parcels.select("parcel_number", "heirship_cost", "heirship_cost_incl_tc")


def budget_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return budget totals and subtotals by policy, plan year, state and county."""
    return summaries.compute_budget_totals(
        Budget.from_folder(spark, data_dir, settings)
    )


def monthly_spend_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly spend forecast per policy, with a running total."""
    return summaries.compute_monthly_spend(
        Budget.from_folder(spark, data_dir, settings)
    )


def devrun_title_readiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return title readiness and remaining order cost for each development run."""
    return summaries.compute_dev_run_readiness(
        Budget.from_folder(spark, data_dir, settings)
    )


def well_cost_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the title cost per well, splitting each parcel's cost equally among the wells that touch it."""
    return summaries.allocate_costs_to_wells(
        Budget.from_folder(spark, data_dir, settings)
    )


def policy_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the orders that would change under another policy, with the price difference."""
    return scenarios.compare_policies(Budget.from_folder(spark, data_dir, settings))


def acreage_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return order costs across a grid of acreage thresholds."""
    return scenarios.sweep_thresholds(Budget.from_folder(spark, data_dir, settings))


def sandbox_schedule_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parcels that the sandbox schedule adds, drops or reschedules, with the price impact."""
    return scenarios.compute_sandbox_impact(
        Budget.from_folder(spark, data_dir, settings)
    )


def unpriced_title_work(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return required title work that has no price and therefore appears free in the budget."""
    return gaps.find_unpriced_work(Budget.from_folder(spark, data_dir, settings))


def unprojected_title_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return required orders excluded from projected costs because a lower-level title is already committed."""
    return gaps.find_unprojected_orders(Budget.from_folder(spark, data_dir, settings))


def hidden_title_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid orders that the budget misses, on parcels where it would order title again."""
    return gaps.find_hidden_orders(Budget.from_folder(spark, data_dir, settings))


def funded_order_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the orders to fund each year, aiming to clear the most wells within the spending limits.

    Returns one row per order the current policy requires, funded or not. A well is cleared when all its orders are
    funded by its drilling year. An order shared by multiple wells is paid for once.
    """
    allotments = read_planning_table(spark, data_dir, "spending_limits")
    return funding.get_order_funding(
        funding.plan_funding(Budget.from_folder(spark, data_dir, settings), allotments)
    )


def well_funding_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return whether each well is cleared, does not fit the remaining funds, or is undecided."""
    allotments = read_planning_table(spark, data_dir, "spending_limits")
    return funding.get_well_outcomes(
        funding.plan_funding(Budget.from_folder(spark, data_dir, settings), allotments)
    )

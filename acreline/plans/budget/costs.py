"""Title costs and spend timing for each parcel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from acreline.functions.choices import first_match
from acreline.functions.dates import day_start, timestamp_ntz_literal
from acreline.functions.numbers import MONEY
from acreline.functions.parcels import county_of
from acreline.functions.text import lookup, lookup_prefix
from acreline.operators.joins import skew_join
from acreline.plans.budget.actions import (
    needs_order,
    explode_policies,
    policy_title_level,
    with_actions,
)
from acreline.plans.orders.ledger import IN_FLIGHT, INCURRED, PROJECTED
from acreline.plans.orders.prices import PRODUCTS
from acreline.plans.orders.workflow import is_title_complete
from acreline.settings import Settings
from acreline.settings.budget import Policy
from acreline.settings.land import LandRules

# Each schedule's forecast price columns have their own prefix, and use the year of the schedule's earliest date.
PRODUCTION_PRICES = "lbf_"
SANDBOX_PRICES = "sandbox_lbf_"
PRICED_DATES = {
    PRODUCTION_PRICES: "earliest_dev_date",
    SANDBOX_PRICES: "earliest_sandbox_dev_date",
}
PRICE_COLUMNS = [
    prefix + price
    for prefix in PRICED_DATES
    for price in ("upgrade_cost", "suto_cost", "suab_cost", "targeted_scope")
]
COST_BUCKETS = ["projected_costs", "in_flight_costs", "paid_title_costs"]


def with_state_and_county(parcels: DataFrame, land_rules: LandRules) -> DataFrame:
    """Add the ``state`` and ``county`` that the parcel number encodes."""
    return parcels.withColumns(
        {
            "state": lookup_prefix("parcel_number", land_rules.state_prefixes),
            "county": county_of("parcel_number", land_rules.counties),
        }
    )


def with_prices(parcels: DataFrame, price_book: DataFrame) -> DataFrame:
    """Add the county's four prices for both the production year and the sandbox year.

    The price book is aggregated to one row per county, so that one join serves both years.
    """
    prices = struct(*(product.price_column for product in PRODUCTS))
    by_county = price_book.groupBy("state", "county").agg(
        map_from_entries(collect_list(struct("plan_year", prices))).alias(
            "prices_by_year"
        )
    )
    price_cols = {}
    for prefix, date_col in PRICED_DATES.items():
        year_prices = try_element_at("prices_by_year", F.year(date_col))
        price_cols |= {
            prefix + product.price_column: year_prices[product.price_column]
            for product in PRODUCTS
        }
    return (
        skew_join(parcels, by_county, ["state", "county"], "left")
        .withColumns(price_cols)
        .drop("prices_by_year")
    )


def mask_unlisted_counties(df: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Set the county and its prices to null on rows whose policy does not list that county."""
    county = first_match(
        (
            (
                (col("budget_type") == policy.name)
                & col("county").isin(list(policy.unlisted_counties)),
                None,
            )
            for policy in policies
            if policy.unlisted_counties
        ),
        default=col("county"),
    )
    is_listed = isnotnull("county")
    return df.withColumn("county", county).withColumns(
        {name: when(is_listed, col(name)) for name in PRICE_COLUMNS}
    )


def action_price(prefix: str = PRODUCTION_PRICES) -> Column:
    """Return the price of ``title_order_action``: 0 if there is nothing to order, null if it has no forecast."""
    action = col("title_order_action")
    prices = (
        (action == product.budget_action, col(prefix + product.price_column))
        for product in PRODUCTS
    )
    return first_match(prices, default=0)


def with_costs(df: DataFrame) -> DataFrame:
    """Split the cost of each priced action into projected, in-flight and paid, and add the consolidated cost.

    The buckets may not sum to the consolidated cost. Spend already committed to a title below the required level
    appears only in the consolidated cost, and the new order is then not projected.
    """
    is_covered = ~needs_order()
    state = coalesce("cost_state", lit(PROJECTED))
    price = col("action_price")
    actual = col("actual_title_cost")
    estimate = col("estimated_title_cost")
    return df.withColumn("action_price", action_price()).withColumns(
        {
            "cost_type": when(is_covered, state).otherwise(PROJECTED),
            "projected_costs": when(state == PROJECTED, price).otherwise(0),
            "in_flight_costs": when(
                is_covered & (state == IN_FLIGHT), estimate
            ).otherwise(0),
            "paid_title_costs": when(
                is_covered & (state == INCURRED), actual
            ).otherwise(0),
            "consolidated_costs": when(state == PROJECTED, price).otherwise(
                coalesce(actual, estimate, price)
            ),
        }
    )


def apply_policies(parcels: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Explode graded and priced parcels into one row per policy, and add the resulting action and costs."""
    policy_rows = mask_unlisted_counties(explode_policies(parcels, policies), policies)
    return with_costs(with_actions(policy_rows, policy_title_level(policies)))


def with_timing(parcels: DataFrame, settings: Settings) -> DataFrame:
    """Add the business plan year, which of its three formulas applied, and the spend date.

    Without an order, the spend date is the drilling date minus the lead time, or the as-of date if that is later.
    """
    rules = settings.budget
    year = F.year("earliest_dev_date")
    is_historical = year < rules.catch_up_year
    is_catch_up = year - rules.lead_years < rules.catch_up_year
    plan_year = (
        when(is_historical, year)
        .when(is_catch_up, rules.catch_up_year)
        .otherwise(year - rules.lead_years)
    )
    due_date = day_start(date_sub("earliest_dev_date", rules.lead_days))
    as_of = timestamp_ntz_literal(settings.as_of)
    spend_date = coalesce(
        "spend_date", when(due_date < as_of, as_of).otherwise(due_date)
    )
    return parcels.withColumns(
        {
            "business_plan_year": plan_year,
            "business_plan_year_formula_checker": when(is_historical, 1)
            .when(is_catch_up, 2)
            .otherwise(3),
            "dollar_spend_date": spend_date,
            "dollar_spend_date_year": F.year(spend_date),
        }
    )


def with_heirship(parcels: DataFrame, settings: Settings) -> DataFrame:
    """Add the county's expected heirship research cost, both including and excluding completed titles."""
    rules = settings.budget
    rate = coalesce(
        lookup("county", rules.heirship_rates), lit(rules.default_heirship_rate)
    )
    expected_cost = (rate * rules.heirship_fee).cast(MONEY)
    return parcels.withColumns(
        {
            "heirship_cost": when(is_title_complete(settings.orders), 0).otherwise(
                expected_cost
            ),
            "heirship_cost_incl_tc": expected_cost,
        }
    )

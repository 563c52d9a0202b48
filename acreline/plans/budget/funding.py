"""Select which title orders to fund under yearly spending limits.

A well is *cleared* once every order it needs is funded in its drilling year or earlier. Maximizing cleared wells
is a knapsack problem with shared item weights, which is NP-hard, so this module uses a greedy heuristic.
Each pass splits the price of every open order among the wells that need it, shortlists the wells with the lowest
allocated cost (``burden``), and partitions them into shards of wells that tend to share orders. Each shard receives
funds in proportion to its allocated cost and funds one well at a time. The next pass pools the unspent funds and
treats the funded orders as paid.

Passes repeat until no well is known to fit the remaining funds. For any input, no year exceeds its limit and
every funded order helps to clear a well.
"""

from collections.abc import Mapping
from decimal import ROUND_DOWN, Decimal
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    pandas_udf,
    size,
    struct,
    when,
    xxhash64,
)

from acreline.functions.numbers import MONEY, MONEY_TOTAL, divide_and_round, sum_or_zero
from acreline.functions.text import is_one_of, lookup
from acreline.operators.joins import shuffled_join, skew_join
from acreline.operators.running import with_running_aggregates
from acreline.plans.budget.actions import needs_order
from acreline.plans.budget.purchasing import (
    DOES_NOT_FIT,
    FITS,
    FundsByYear,
    fund_wells_greedily,
    assign_payment_years,
)
from acreline.plans.budget.stages import Budget
from acreline.settings.budget import FundingRules
from acreline.sources.workspace import (
    held,
    materialized,
    release_materialized,
    materialize_with_cleanup,
)

# Approximate number of (well, order) pairs processed per task.
NEEDS_PER_SHARD = 20_000
# Size the shortlist at this multiple of the available funds so shards have candidates to choose from.
SHORTLIST_BUDGET_FACTOR = 1.5
# The shortlist histogram buckets wells by allocated cost in one-percent steps.
STEPS_PER_LOG_UNIT = 100

CLEARED = "cleared"


class FundingPlan(NamedTuple):
    """Inputs and result of the order selection in :func:`plan_funding`."""

    orders: DataFrame
    needs: DataFrame
    limits: Mapping[int, Decimal]
    funded: DataFrame


def get_priced_orders(budget: Budget) -> DataFrame:
    """Return ``parcel_number, title_order_action, price`` for every order the current policy requires.

    Missing forecast prices are imputed with the mean price for the same action, or 0 if it has no priced orders.
    """
    orders = budget.current_policy().filter(needs_order())
    orders = materialized(
        orders.select("parcel_number", "title_order_action", "action_price")
    )
    mean_price = divide_and_round(
        F.sum("action_price"), count("action_price"), 18, 2
    ).alias("mean")
    # Safe to broadcast: one row per product.
    mean_prices = broadcast(orders.groupBy("title_order_action").agg(mean_price))
    price = coalesce("action_price", "mean", lit(0)).cast(MONEY).alias("price")
    return orders.join(mean_prices, "title_order_action").select(
        "parcel_number", "title_order_action", price
    )


def build_well_needs(budget: Budget, orders: DataFrame) -> DataFrame:
    """Pair each well on the production schedule with its parcels' orders from :func:`get_priced_orders`.

    ``due_year`` is the later of the drilling year and the current year.
    """
    due_year = greatest(F.year("start_date"), lit(budget.settings.as_of.year)).alias(
        "due_year"
    )
    contacts = budget.footprint.filter(isnotnull("start_date")).select(
        "well_uid", due_year, "parcel_number"
    )
    return shuffled_join(contacts.distinct(), orders, "parcel_number")


def select_orders(
    needs: DataFrame, limits: Mapping[int, Decimal], shard_needs: int = NEEDS_PER_SHARD
) -> DataFrame:
    """Return the ``(parcel_number, funding_year)`` pairs to fund, given :func:`build_well_needs` and yearly limits.

    A well's orders may be paid in different years. An order funded after a well's due year stays open for that
    well. If the well is selected, the order moves to an earlier year and the later year is refunded.
    """
    needs = _convert_to_cents(needs)
    funded = needs.select(
        "parcel_number", "cents", col("due_year").alias("funding_year")
    ).limit(0)
    previous_well_count = None
    while True:
        remaining_funds = _get_remaining_funds(limits, funded)
        with held(
            _filter_affordable_needs(
                _get_unmet_needs(needs, funded.drop("cents")), remaining_funds
            ),
            compact=True,
        ) as affordable_needs:
            if not (
                well_count := affordable_needs.select("well_uid").distinct().count()
            ):
                return funded.drop("cents")
            # If no shard could afford a well, give all funds to a single shard, which must clear at least one.
            budget_factor, previous_well_count = (
                SHORTLIST_BUDGET_FACTOR * (well_count != previous_well_count),
                well_count,
            )
            previous_funded, funded = funded, materialize_with_cleanup(
                _run_funding_pass,
                funded,
                affordable_needs,
                remaining_funds,
                budget_factor,
                shard_needs,
            )
        release_materialized(previous_funded)


def plan_funding(budget: Budget, allotments: DataFrame | None = None) -> FundingPlan:
    """Select the orders to fund under the limits from :func:`compute_yearly_limits`."""
    orders = get_priced_orders(budget)
    needs = materialized(build_well_needs(budget, orders), compact=True)
    current_year = budget.settings.as_of.year
    years = range(
        current_year, (needs.agg(F.max("due_year")).first()[0] or current_year) + 1
    )
    limits = compute_yearly_limits(needs, years, budget.settings.funding, allotments)
    return FundingPlan(orders, needs, limits, select_orders(needs, limits))


def get_order_funding(plan: FundingPlan) -> DataFrame:
    """Return every required order with its funding year, which is null if unfunded."""
    return plan.orders.join(
        plan.funded.withColumnRenamed("funding_year", "funded_year"),
        "parcel_number",
        "left",
    )


def get_well_outcomes(plan: FundingPlan) -> DataFrame:
    """Return ``due_year``, ``orders``, ``open_orders`` and ``outcome`` for each well that needs an order.

    A well that is not cleared either does not fit the remaining funds, or is undecided because the search for
    payment years reached its step limit.
    """
    needs_with_funding = skew_join(
        _convert_to_cents(plan.needs), plan.funded, "parcel_number", "left"
    )
    remaining_funds = _get_remaining_funds(
        plan.limits,
        plan.orders.select("parcel_number", _price_cents()).join(
            plan.funded, "parcel_number"
        ),
    )
    open_orders = collect_list(when(_is_unmet(), struct("cents"))).alias("open")
    wells = needs_with_funding.groupBy("well_uid", "due_year").agg(
        count("*").alias("orders"), open_orders
    )
    outcome = when(size("open") == 0, CLEARED).otherwise(
        _funding_outcome(col("open.cents"), remaining_funds)
    )
    return wells.withColumns(
        {"open_orders": size("open").cast("long"), "outcome": outcome}
    ).drop("open")


def compute_yearly_limits(
    needs: DataFrame, years: range, rules: FundingRules, allotments: DataFrame | None
) -> dict[int, Decimal]:
    """Return each year's limit: the configured value, else its approved allotments, else a share of the total cost.

    Negative allotments reduce a year's total, floored at zero. Allotments for past years do not carry over.
    """
    if rules.yearly_limit is not None:
        return dict.fromkeys(years, rules.yearly_limit)
    if allotments is not None:
        is_applicable = is_one_of("allotment_status", rules.approved_status) & col(
            "plan_year"
        ).between(years[0], years[-1])
        totals_by_year = dict(
            allotments.filter(is_applicable)
            .groupBy("plan_year")
            .agg(sum_or_zero("amount", MONEY_TOTAL))
            .collect()
        )
        return {year: max(Decimal(0), totals_by_year.get(year, 0)) for year in years}
    (total_cost,) = (
        needs.select("parcel_number", "price")
        .distinct()
        .agg(sum_or_zero(_spend_amount(), MONEY_TOTAL))
        .first()
    )
    return dict.fromkeys(
        years,
        (total_cost * rules.default_share / len(years)).quantize(
            Decimal("0.01"), ROUND_DOWN
        ),
    )


def _spend_amount() -> Column:
    """Return the order price floored at zero, so negative prices do not increase a year's funds."""
    return greatest("price", lit(0))


def _is_unmet() -> Column:
    """Return whether a required order is unfunded or funded after its due year."""
    return expr("funding_year IS NULL OR funding_year > due_year")


def _get_unmet_needs(needs: DataFrame, funded: DataFrame) -> DataFrame:
    return (
        skew_join(needs, funded, "parcel_number", "left")
        .filter(_is_unmet())
        .drop("funding_year")
    )


def _price_cents() -> Column:
    return when(isnotnull("price"), (_spend_amount() * 100).cast("long")).alias("cents")


def _convert_to_cents(needs: DataFrame) -> DataFrame:
    return needs.select("well_uid", "due_year", "parcel_number", _price_cents())


def _get_remaining_funds(
    limits: Mapping[int, Decimal], funded: DataFrame
) -> FundsByYear:
    spent_by_year = dict(funded.groupBy("funding_year").agg(F.sum("cents")).collect())
    return {
        year: max(int(limit * 100), 0) - spent_by_year.get(year, 0)
        for year, limit in limits.items()
    }


def _funding_outcome(open_prices: Column, purses: FundsByYear) -> Column:
    """Classify whether the remaining funds (``purses``) can cover a well's open prices by its ``due_year``."""

    @pandas_udf("string")
    def check_affordability(prices: pd.Series, due_years: pd.Series) -> pd.Series:
        results = (
            assign_payment_years(map(int, cents), due_year, purses)
            for cents, due_year in zip(prices, due_years)
        )
        return pd.Series([outcome for outcome, _ in results], dtype=object)

    non_null_prices = array_compact(open_prices)
    return when(
        size(non_null_prices) == size(open_prices),
        check_affordability(non_null_prices, "due_year"),
    ).otherwise(DOES_NOT_FIT)


def _filter_affordable_needs(unmet_needs: DataFrame, purses: FundsByYear) -> DataFrame:
    """Keep the needs of wells that could individually be cleared with the remaining funds."""
    open_orders = collect_list(struct("parcel_number", "cents")).alias("open")
    wells = (
        unmet_needs.filter(isnotnull("well_uid"))
        .groupBy("well_uid", "due_year")
        .agg(open_orders)
    )
    return wells.filter(_funding_outcome(col("open.cents"), purses) == FITS).select(
        "well_uid", "due_year", inline("open")
    )


def _with_cost_shares(needs: DataFrame) -> DataFrame:
    """Split each price among the wells that need the order, in proportion to their ``weight``."""
    total_weights = needs.groupBy("parcel_number").agg(F.sum("weight").alias("demand"))
    cost_share = F.round(col("cents") * (col("weight") / col("demand"))).cast("long")
    return (
        shuffled_join(needs, total_weights, "parcel_number")
        .withColumn("part", cost_share)
        .drop("weight", "demand")
    )


def _run_funding_pass(
    funded: DataFrame,
    needs: DataFrame,
    purses: FundsByYear,
    reach: float,
    shard_needs: int,
) -> DataFrame:
    """Run one pass over the affordable ``needs`` and return ``funded`` with the new and rescheduled orders."""
    allocated_cost = F.sum(col("part").cast("double"))
    # Reweight towards low-cost wells, to discount sharing with wells that are unlikely to be selected.
    weight = ceil(1e12 / (10_000 + allocated_cost.over(Window.partitionBy("well_uid"))))
    equal_shares = _with_cost_shares(needs.withColumn("weight", lit(1)))
    with held(
        equal_shares.withColumn("weight", weight).drop("part"), compact=True
    ) as weighted_needs:
        cost_shares = materialized(
            _with_cost_shares(weighted_needs).sortWithinPartitions("well_uid"),
            compact=True,
        )
    # MinHash: wells that share orders tend to have the same minimum hash, and so land in the same shard.
    wells = cost_shares.groupBy("well_uid", "due_year").agg(
        allocated_cost.alias("burden"),
        count("*").alias("needs"),
        F.min(xxhash64("parcel_number")).alias("vicinity"),
    )
    shortlist = with_running_aggregates(
        _shortlist_wells(wells, purses, reach, shard_needs),
        {"through": ("sum", col("needs"))},
        ["vicinity", "well_uid"],
    )
    (need_count,) = shortlist.agg(sum_or_zero("needs")).first()
    shard_count = max(1, round(need_count / shard_needs)) if reach else 1
    shard_id = floor(
        (col("through") - col("needs")) * shard_count / max(need_count, 1)
    ).alias("shard")
    sharded_wells = shortlist.withColumn("shard", shard_id).withColumn(
        "claim", ceil("burden") + 1
    )
    total_costs = dict(sharded_wells.groupBy("due_year").agg(F.sum("claim")).collect())

    def fund_shard(shard_pdf: pd.DataFrame) -> pd.DataFrame:
        shard_costs = (
            shard_pdf.drop_duplicates("well_uid")
            .groupby("due_year")["claim"]
            .sum()
            .to_dict()
        )
        return fund_wells_greedily(
            shard_pdf, _allocate_shard_funds(purses, shard_costs, total_costs)
        )

    sharded_needs = shuffled_join(
        cost_shares, sharded_wells.select("well_uid", "shard", "claim"), "well_uid"
    )
    newly_funded = sharded_needs.groupBy("shard").applyInPandas(
        fund_shard, funded.schema.toNullable()
    )
    return (
        funded.union(newly_funded)
        .groupBy("parcel_number", "cents")
        .agg(F.min("funding_year").alias("funding_year"))
    )


def _allocate_shard_funds(
    purses: FundsByYear, shard_costs: Mapping[int, int], total_costs: Mapping[int, int]
) -> FundsByYear:
    """Prorate each year's funds by the shard's cost share of wells due that year, or else in the next due year."""
    shard_funds = {}
    for year, cents in purses.items():
        due_year = min(
            (due_year for due_year in total_costs if due_year >= year),
            default=max(total_costs),
        )
        shard_funds[year] = (
            cents * shard_costs.get(due_year, 0) // total_costs[due_year]
        )
    return shard_funds


def _shortlist_wells(
    wells: DataFrame, purses: FundsByYear, reach: float, min_needs: int
) -> DataFrame:
    """Select the cheapest wells within ``reach`` times each year's cumulative funds, or about ``min_needs`` needs.

    Only a histogram by year and cost bucket is collected to the driver. Each year's last bucket is sampled by hash.
    """
    cost_bucket = floor(log1p("burden") * STEPS_PER_LOG_UNIT)
    hash_offset = xxhash64("well_uid") / 2.0**65 + 0.25
    histogram = (
        wells.groupBy(cost_bucket, "due_year")
        .agg(F.sum("burden"), F.sum("needs"), F.min(hash_offset))
        .collect()
    )
    capacity_by_year = {
        due_year: reach
        * sum(cents for year, cents in purses.items() if year <= due_year)
        for _, due_year, *_ in histogram
    }
    cutoff_by_year = {}
    for bucket, due_year, total_cost, need_count, min_offset in sorted(histogram):
        available_funds = min(
            capacity for year, capacity in capacity_by_year.items() if year >= due_year
        )
        fraction = (
            min(1.0, max(available_funds / total_cost, min_needs / need_count))
            if total_cost
            else 1.0
        )
        if fraction * max(total_cost, need_count) >= 1:
            cutoff_by_year[due_year] = bucket + max(fraction / 2, min_offset)
            capacity_by_year = {
                year: capacity - fraction * total_cost * (year >= due_year)
                for year, capacity in capacity_by_year.items()
            }
            min_needs -= fraction * need_count
    return wells.filter(cost_bucket + hash_offset <= lookup("due_year", cutoff_by_year))

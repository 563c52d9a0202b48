"""What title work is forecast to cost, and what it has cost."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, percentile_approx, when, year

from acreline.functions.choices import first_match
from acreline.functions.numbers import safe_divide, divide_and_round
from acreline.functions.text import normalize_text, is_one_of, canonicalize
from acreline.settings.orders import OrderRules
from acreline.sources.tables import Tables


class Product(NamedTuple):
    """One kind of title work, under the name that each table and report uses for it."""

    price_column: str
    forecast_action: str
    order_type: str
    budget_action: str


NEW_OPINION = Product(
    "suto_cost", "Order SUTO", "Standup Title Opinion", "Order Standup Opinion"
)
NEW_ABSTRACT = Product(
    "suab_cost", "Order SUAB", "Standup Abstract", "Order Standup Abstract"
)
UPGRADE = Product(
    "upgrade_cost", "Convert to SUTO", "Upgrade", "Upgrade Abstract to Opinion"
)
NEW_TARGETED_SCOPE = Product(
    "targeted_scope",
    "Order Targeted Scope",
    "Targeted Scope Abstract",
    "Order Targeted Scope Abstract",
)
PRODUCTS = (NEW_OPINION, NEW_ABSTRACT, UPGRADE, NEW_TARGETED_SCOPE)

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# A sketched quantile is off by at most one part in this many of the group's rows.
QUANTILE_ACCURACY = 2000


def price_book(forecasts: DataFrame) -> DataFrame:
    """One row per plan year, state and county, with the lowest active price of each product."""
    prices = [
        F.min(
            when(is_one_of("plan_action", product.forecast_action), col("unit_cost"))
        ).alias(product.price_column)
        for product in PRODUCTS
    ]
    return (
        forecasts.filter(
            "plan_year IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL"
        )
        .filter(is_one_of("forecast_status", "Active"))
        .filter(
            is_one_of("plan_action", *(product.forecast_action for product in PRODUCTS))
        )
        .groupBy("plan_year", "state", "county")
        .agg(*prices)
    )


def _filter_orders_by_product(orders: DataFrame, *products: Product) -> DataFrame:
    proper_type = canonicalize(
        "order_type", (product.order_type for product in products)
    )
    return orders.withColumn("order_type", proper_type).filter(isnotnull("order_type"))


def compute_historic_cost(orders: DataFrame, rules: OrderRules) -> DataFrame:
    """The mean cost of recent standup opinions and abstracts, per state and county."""
    return (
        _filter_orders_by_product(orders, NEW_OPINION, NEW_ABSTRACT)
        .filter((col("date_ordered") > rules.history_after) & isnotnull("title_cost"))
        .groupBy("state", "county", "order_type")
        .agg(
            count("*").alias("order_count"),
            divide_and_round(F.sum("title_cost"), count("*"), 18, 2).alias("mean_cost"),
        )
    )


def forecast_accuracy(tables: Tables) -> DataFrame:
    """The mean cost of each product per order year and county, against the price forecast for it."""
    actuals = (
        _filter_orders_by_product(tables.title_orders, *PRODUCTS)
        .filter("date_ordered IS NOT NULL AND title_cost > 0")
        .groupBy(
            year("date_ordered").alias("order_year"), "state", "county", "order_type"
        )
        .agg(
            count("*").alias("order_count"),
            safe_divide(F.sum("title_cost"), count("*")).alias("mean_cost"),
        )
    )
    book = price_book(tables.cost_forecasts).withColumnRenamed(
        "plan_year", "order_year"
    )
    price = first_match(
        (col("order_type") == product.order_type, col(product.price_column))
        for product in PRODUCTS
    )
    return actuals.join(book, ["order_year", "state", "county"], "left").select(
        *actuals.columns,
        price.alias("forecast_price"),
        safe_divide(col("mean_cost"), price).alias("cost_ratio"),
    )


def estimate_cost_quantiles(orders: DataFrame) -> DataFrame:
    """Low, typical and high cost per county and order type, from one mergeable sketch per group."""
    sketched = percentile_approx(
        "title_cost", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.filter("order_type IS NOT NULL AND title_cost > 0")
        .groupBy("state", "county", normalize_text("order_type").alias("order_type"))
        .agg(
            count("*").alias("order_count"),
            *(sketched[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )

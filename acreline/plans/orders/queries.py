"""Queries on title orders and prices. Each reads the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from acreline.plans.orders import audits, delivery, ledger, prices, workflow
from acreline.settings import DEFAULTS, Settings
from acreline.sources.tables import Tables


def title_order_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's parcel number (repaired where missing), spend date and cost state."""
    entries = ledger.build_order_ledger(
        Tables.from_folder(spark, data_dir).title_orders, settings
    )
    return entries.select(
        "order_id", "parcel_number", "repaired", "spend_date", "cost_state"
    )


def best_title(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the single title order used to budget each parcel."""
    return ledger.get_best_title(
        Tables.from_folder(spark, data_dir).title_orders, settings
    )


def latest_title_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parcel's latest order that has a quality grade."""
    return ledger.get_latest_order(
        Tables.from_folder(spark, data_dir).title_orders, settings
    )


def parcel_workflow_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each base parcel's title workflow status, resolving conflicting workflow rows."""
    return workflow.workflow_status(
        Tables.from_folder(spark, data_dir).parcel_workflow, settings.orders
    )


def price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast prices of the four title products, with one row per year and county."""
    return prices.price_book(Tables.from_folder(spark, data_dir).cost_forecasts)


def historic_title_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean historical cost of standup opinions and abstracts per county."""
    return prices.compute_historic_cost(
        Tables.from_folder(spark, data_dir).title_orders, settings.orders
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and forecast title costs by year, county and product."""
    return prices.forecast_accuracy(Tables.from_folder(spark, data_dir))


def approx_title_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of cost per county and order type."""
    return prices.estimate_cost_quantiles(
        Tables.from_folder(spark, data_dir).title_orders
    )


def certifier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnaround time, on-time performance and estimate accuracy per certifying firm and year."""
    return delivery.certifier_scorecard(
        Tables.from_folder(spark, data_dir).title_orders
    )


def open_orders_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the backlog of open vendor orders and its committed cost at each month end."""
    return delivery.open_orders_by_month(
        Tables.from_folder(spark, data_dir).title_orders, settings
    )


def duplicate_title_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders placed on a parcel that already had an open order, risking duplicate payment."""
    return audits.find_duplicate_orders(
        Tables.from_folder(spark, data_dir).title_orders, settings
    )


def unmatched_order_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find candidate parcel matches for orders with a mistyped parcel number."""
    return audits.find_parcel_typo_candidates(
        Tables.from_folder(spark, data_dir), settings
    )


def stale_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find parcels whose latest title may need updating because ownership has since changed."""
    return audits.stale_titles(Tables.from_folder(spark, data_dir), settings)

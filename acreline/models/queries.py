"""Train a model on the source tables in ``data_dir`` and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from acreline.models import orders, ownership
from acreline.settings import DEFAULTS, Settings
from acreline.sources.tables import Tables


def title_cost_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the cost of each recent or unplaced order, as an alternative to its county's flat price."""
    return orders.predict_costs(Tables.from_folder(spark, data_dir), settings)


def late_delivery_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each recent order is received after its due date."""
    return orders.predict_late_probabilities(
        Tables.from_folder(spark, data_dir).title_orders, settings
    )


def heirship_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each parcel's probability of needing heirship research, as an alternative to its county's fixed rate."""
    return ownership.predict_heirship_probabilities(
        Tables.from_folder(spark, data_dir), settings
    )


def tract_rights_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the number of rights in each incomplete tract, as an alternative to county averages and proxy ratios."""
    return ownership.predicted_rights(Tables.from_folder(spark, data_dir), settings)

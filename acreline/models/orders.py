"""Predict title order cost and late delivery from features available at order time.

Both models train on orders placed before the training cutoff and score only the remaining orders, which
prevents target leakage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    months_between,
    when,
)

from acreline.functions.parcels import base_parcel, is_split, recorded_acreage
from acreline.functions.text import normalize_text
from acreline.models.regression import (
    LINEAR,
    LOGISTIC,
    Features,
    safe_exp,
    with_prediction,
)
from acreline.operators.joins import skew_join
from acreline.plans.orders.ledger import build_order_ledger
from acreline.settings import Settings
from acreline.sources.tables import Tables
from acreline.sources.workspace import materialized


def _order_categorical_features() -> dict[str, Column]:
    return {
        "type": normalize_text("order_type"),
        "state": col("state"),
        "county": concat_ws("/", "state", "county"),
        "certifier": col("certifier"),
    }


def whole_parcel_acreage() -> Column:
    """Aggregate a base parcel's ``parcels`` rows to its unsplit acreage, falling back to the sum of its splits."""
    return coalesce(
        F.max(when(~is_split("gis_link"), recorded_acreage())),
        F.sum(recorded_acreage()),
    )


def predict_costs(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``predicted_cost`` for recent and unplaced orders using a log-linear model."""
    cutoff = lit(settings.orders.training_cutoff)
    features = Features(
        _order_categorical_features(),
        {
            "log_estimate": log("estimated_cost"),
            "log_acres": log1p("acres"),
            "years_on": months_between("date_ordered", cutoff) / 12,
        },
    )
    acreage_df = tables.parcels.groupBy(base_parcel("gis_link").alias("parcel")).agg(
        whole_parcel_acreage().alias("acres")
    )
    orders_df = build_order_ledger(tables.title_orders, settings).withColumn(
        "parcel", base_parcel("parcel_number")
    )
    features_df = materialized(
        skew_join(orders_df, acreage_df, "parcel", "left").select(
            "order_id", "title_cost", "date_ordered", *features.columns()
        )
    )
    is_before_cutoff = col("date_ordered") < cutoff
    train_df = features_df.filter(
        is_before_cutoff & (col("title_cost") > 0)
    ).withColumn("label", log("title_cost"))
    scored_df = with_prediction(
        train_df,
        features_df.filter(isnull("date_ordered") | ~is_before_cutoff),
        features,
        LINEAR,
    )
    return scored_df.select(
        "order_id", "title_cost", safe_exp("prediction").alias("predicted_cost")
    )


def predict_late_probabilities(orders_df: DataFrame, settings: Settings) -> DataFrame:
    """Return ``late_probability`` for recent orders with a due date, whether or not they have been received."""
    features = Features(
        _order_categorical_features(),
        {
            "log_estimate": log("estimated_cost"),
            "log_days_allowed": log(datediff("due_date", "date_ordered")),
        },
    )
    was_late = expr("date_received > due_date").alias("was_late")
    features_df = materialized(
        orders_df.filter(isnotnull("due_date")).select(
            "order_id", "date_ordered", was_late, *features.columns()
        )
    )
    is_before_cutoff = col("date_ordered") < settings.orders.training_cutoff
    train_df = features_df.filter(is_before_cutoff & isnotnull("was_late")).withColumn(
        "label", col("was_late").cast("double")
    )
    scored_df = with_prediction(
        train_df, features_df.filter(~is_before_cutoff), features, LOGISTIC
    )
    return scored_df.select(
        "order_id", "was_late", col("prediction").alias("late_probability")
    )

"""Predict ownership complexity: the number of rights per tract and the probability of needing heirship research."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    substring,
    xxhash64,
)

from acreline.functions.parcels import PLACE_CODE_LENGTH, base_parcel, recorded_acreage
from acreline.functions.text import is_one_of
from acreline.models.orders import whole_parcel_acreage
from acreline.models.regression import (
    LINEAR,
    LOGISTIC,
    Features,
    safe_exp,
    with_prediction,
)
from acreline.operators.concurrency import map_concurrently
from acreline.operators.joins import skew_join
from acreline.operators.tagging import union_all
from acreline.plans.ownership.tracts import (
    link_count,
    join_linked_parcels,
    with_right_count,
    deduplicate_tract_links,
)
from acreline.settings import Settings
from acreline.sources.tables import Tables
from acreline.sources.workspace import materialized

NUM_FOLDS = 5
# Fallback for when the held-out fold contains all labeled rows, leaving no training data.
PRIOR_PROBABILITY = 0.5


def predicted_rights(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``predicted_rights`` for each incomplete tract, training on the location and size of completed tracts."""
    features = Features(
        {"state": col("state"), "county": concat_ws("/", "state", "county")},
        {
            "log_links": log(link_count()),
            "log_acres": log1p("acres"),
            "log_largest_lot": log1p("largest_lot"),
        },
    )
    acreage_df = (
        join_linked_parcels(deduplicate_tract_links(tables.tracts), tables.parcels)
        .groupBy("tract_id")
        .agg(
            F.sum(recorded_acreage()).alias("acres"),
            F.max(recorded_acreage()).alias("largest_lot"),
        )
    )
    is_complete = coalesce(
        is_one_of("tract_status", settings.ownership.complete_status), lit(False)
    )
    features_df = materialized(
        with_right_count(tables.tracts, tables.ownership_rights)
        .join(acreage_df, "tract_id", "left")
        .select(
            "tract_id",
            "right_count",
            is_complete.alias("is_complete"),
            *features.columns()
        )
    )
    train_df = features_df.filter("is_complete AND right_count > 0").withColumn(
        "label", log("right_count")
    )
    scored_df = with_prediction(
        train_df, features_df.filter("NOT is_complete"), features, LINEAR
    )
    return scored_df.select(
        "tract_id", "right_count", safe_exp("prediction").alias("predicted_rights")
    )


def _build_parcel_features(tables: Tables, settings: Settings) -> DataFrame:
    """Return acreage, tract count, maximum rights per tract and ``had_heirship`` for each recorded base parcel."""
    parcels_df = tables.parcels.filter(isnotnull("gis_link")).withColumn(
        "parcel_number", base_parcel("gis_link")
    )
    right_counts_df = with_right_count(
        tables.tracts.select("tract_id"), tables.ownership_rights
    )
    ownership_df = (
        skew_join(
            join_linked_parcels(tables.tracts, parcels_df)
            .select("parcel_number", "tract_id")
            .distinct(),
            right_counts_df,
            "tract_id",
        )
        .groupBy("parcel_number")
        .agg(count("*").alias("tracts"), F.max("right_count").alias("most_rights"))
    )
    had_heirship = (
        count_if(is_one_of("workflow_status", settings.orders.heirship_step)) > 0
    )
    labels_df = tables.parcel_workflow.groupBy(
        base_parcel("gis_link").alias("parcel_number")
    ).agg(had_heirship.alias("had_heirship"))
    return (
        parcels_df.groupBy("parcel_number")
        .agg(whole_parcel_acreage().alias("acres"))
        .join(ownership_df, "parcel_number", "left")
        .join(labels_df, "parcel_number", "left")
    )


def predict_heirship_probabilities(tables: Tables, settings: Settings) -> DataFrame:
    """Predict ``heirship_probability`` for each base parcel from its location, size and ownership fragmentation.

    Predictions are out-of-fold: parcels are hashed into folds by parcel number, and each fold is scored by a model
    trained on the other folds. This prevents target leakage from a parcel's own workflow rows.
    """
    features = Features(
        {
            "state": substring("parcel_number", 1, 2),
            "county": substring("parcel_number", 1, PLACE_CODE_LENGTH),
        },
        {
            "log_acres": log1p("acres"),
            "log_tracts": log("tracts"),
            "log_most_rights": log("most_rights"),
        },
    )
    fold = pmod(xxhash64("parcel_number"), NUM_FOLDS).alias("fold")
    features_df = materialized(
        _build_parcel_features(tables, settings).select(
            "parcel_number", "had_heirship", fold, *features.columns()
        )
    )
    labeled_df = features_df.filter(isnotnull("had_heirship")).withColumn(
        "label", col("had_heirship").cast("double")
    )
    fallback = lit(None if labeled_df.isEmpty() else PRIOR_PROBABILITY)

    def score_fold(fold_index: int) -> DataFrame:
        is_held_out = col("fold") == fold_index
        return with_prediction(
            labeled_df.filter(~is_held_out),
            features_df.filter(is_held_out),
            features,
            LOGISTIC,
        )

    return union_all(map_concurrently(score_fold, range(NUM_FOLDS))).select(
        "parcel_number",
        "had_heirship",
        coalesce("prediction", fallback).alias("heirship_probability"),
    )

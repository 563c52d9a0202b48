"""Unit composition, lease coverage and clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from acreline.functions.numbers import (
    QUANTITY_TOTAL,
    safe_divide,
    divide_and_round,
    sum_or_zero,
)
from acreline.functions.parcels import base_parcel
from acreline.functions.text import join_distinct_values, is_one_of
from acreline.operators.components import (
    build_shared_value_edges,
    with_component_totals,
)
from acreline.operators.joins import skew_join
from acreline.operators.matching import wildcard_join
from acreline.plans.land.contacts import UNIT_LAYER, get_unit_crossings
from acreline.settings.land import LandRules
from acreline.sources.tables import Tables


def _is_active_fee() -> Column:
    return is_one_of("agreement_status", "Active") & is_one_of("agreement_type", "Fee")


def is_valid_lease() -> Column:
    """Return whether an ``agreements`` row marks its parcel as leased."""
    return is_one_of("health_flag", "Y")


def get_unit_pieces(unit_parcels: DataFrame) -> DataFrame:
    """Deduplicate to one ``(unit_uid, gis_link, acres)`` row per unit and piece, keeping the maximum acreage."""
    return (
        unit_parcels.filter("unit_uid IS NOT NULL AND gis_link IS NOT NULL")
        .groupBy("unit_uid", "gis_link")
        .agg(coalesce(F.max("intersect_acreage"), lit(0)).alias("acres"))
    )


def fee_in_unit(tables: Tables) -> DataFrame:
    """Join unit parcels to active fee agreements on an exact ``gis_link`` match."""
    return skew_join(
        tables.unit_parcels, tables.agreements.filter(_is_active_fee()), "gis_link"
    ).select(
        "unit_uid",
        "unit_name",
        "gis_link",
        "agreement_number",
        "agreement_type",
        "agreement_name",
        "original_lessee",
        "agreement_date",
        "acres_gross",
        "acres_net",
        "participant_name",
    )


def compute_lease_coverage(tables: Tables) -> DataFrame:
    """Compute leased and fee acreage per unit, matching agreements on either the piece or its base parcel."""
    agreement_flags = (
        tables.agreements.filter(is_valid_lease() | _is_active_fee())
        .groupBy(col("gis_link").alias("filed_under"))
        .agg(
            bool_or(is_valid_lease()).alias("leased"),
            bool_or(_is_active_fee()).alias("in_fee"),
        )
    )
    join_keys = array_distinct(array("gis_link", base_parcel("gis_link")))
    pieces = get_unit_pieces(tables.unit_parcels).withColumn(
        "filed_under", explode(join_keys)
    )
    acres = col("acres")
    return (
        skew_join(pieces, agreement_flags, "filed_under", "left")
        .groupBy("unit_uid", "gis_link", "acres")
        .agg(bool_or("leased").alias("leased"), bool_or("in_fee").alias("in_fee"))
        .groupBy("unit_uid")
        .agg(
            count("*").alias("piece_count"),
            sum_or_zero(acres, QUANTITY_TOTAL).alias("total_acres"),
            count_if("leased").alias("leased_pieces"),
            sum_or_zero(when(col("leased"), acres), QUANTITY_TOTAL).alias(
                "leased_acres"
            ),
            sum_or_zero(when(col("in_fee"), acres), QUANTITY_TOTAL).alias("fee_acres"),
        )
        .withColumn(
            "leased_share", safe_divide(col("leased_acres"), col("total_acres"))
        )
    )


def flag_small_lot_units(unit_parcels: DataFrame, rules: LandRules) -> DataFrame:
    """Compute the small-lot percentage per unit name and flag town units, where title is not ordered per lot."""
    lot_count = count("gis_link")
    small_lot_count = count_if(col("gross_acre") < rules.small_lot_acres)
    small_lot_percent = divide_and_round(small_lot_count * 100, lot_count, 20, 2)
    is_town_unit = (lot_count > rules.town_unit_lots) & (
        small_lot_percent > rules.town_unit_percent
    )
    return unit_parcels.groupBy("unit_name").agg(
        lot_count.alias("total_tracts"),
        small_lot_count.alias("under_three_tracts"),
        small_lot_percent.cast("double").alias("percent_under_three"),
        when(is_town_unit, "True").otherwise("False").alias("qsuto_no_order"),
    )


def overallocated_parcels(unit_parcels: DataFrame, rules: LandRules) -> DataFrame:
    """Find parcels whose shares in two or more units sum to more than 100% plus the tolerance.

    Parcels are filtered on their totals first, so unit lists are collected only for the few that qualify.
    """
    shares = (
        unit_parcels.filter(
            "gis_link IS NOT NULL AND unit_uid IS NOT NULL AND percent_in_unit IS NOT NULL"
        )
        .groupBy("gis_link", "unit_uid")
        .agg(F.max("percent_in_unit").alias("share"))
    )
    agg_exprs = count("*").alias("unit_count"), sum_or_zero(
        "share", QUANTITY_TOTAL
    ).alias("total_share")
    is_overallocated = (col("unit_count") > 1) & (
        col("total_share") > 1 + rules.share_tolerance
    )
    return (
        skew_join(
            shares,
            shares.groupBy("gis_link").agg(*agg_exprs).filter(is_overallocated),
            "gis_link",
            "left_semi",
        )
        .groupBy("gis_link")
        .agg(*agg_exprs, join_distinct_values("unit_uid").alias("unit_uids"))
    )


def find_unit_pattern_matches(tables: Tables) -> DataFrame:
    """Find the units matched by each unit ID in the well overlay, treating the ID as a ``LIKE`` pattern."""
    patterns = (
        tables.well_intersects.filter(
            is_one_of("layer", UNIT_LAYER) & isnotnull("unit_uid")
        )
        .groupBy(col("unit_uid").alias("unit_pattern"))
        .agg(count_distinct("well_uid").alias("well_count"))
    )
    units = (
        tables.unit_parcels.filter(isnotnull("unit_uid"))
        .groupBy("unit_uid")
        .agg(count_distinct("gis_link").alias("parcel_count"))
    )
    return wildcard_join(patterns, units, "unit_pattern", "unit_uid").selectExpr(
        "unit_pattern",
        "unit_uid",
        "unit_pattern = unit_uid AS is_equal",
        "well_count",
        "parcel_count",
    )


def cluster_units(tables: Tables, rules: LandRules) -> DataFrame:
    """Group units into connected components, linking units that share a base parcel or a well."""
    memberships = (
        tables.unit_parcels.filter(isnotnull("unit_uid"))
        .select("unit_uid", base_parcel("gis_link").alias("parcel"))
        .distinct()
    )
    units = memberships.select("unit_uid").distinct()
    well_units = skew_join(
        get_unit_crossings(tables.well_intersects, rules).distinct(), units, "unit_uid"
    )
    edges = build_shared_value_edges(memberships, "unit_uid", "parcel").union(
        build_shared_value_edges(well_units, "unit_uid", "well_uid")
    )

    # A parcel's units are all in the same cluster, so assign it to just one of them to avoid double counting.
    parcel_assignments = (
        memberships.filter(isnotnull("parcel"))
        .groupBy("parcel")
        .agg(F.min("unit_uid").alias("unit_uid"))
    )
    unit_sizes = units.join(
        parcel_assignments.groupBy("unit_uid").count(), "unit_uid", "left"
    ).select(
        "unit_uid",
        lit(1).alias("cluster_units"),
        zeroifnull("count").alias("cluster_parcels"),
    )
    return with_component_totals(unit_sizes, edges, "unit_uid", "cluster_id")

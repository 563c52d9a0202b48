"""Owner revenue interests per well, used to set up payments before first sales.

A well's revenue is allocated to units by wellbore length, then to each unit's pieces by acreage, then equally
to each piece's tracts with revenue-bearing rights. A tract's share is the same for all of its rights, so rights
are pre-aggregated by tract and owner and never joined to individual pieces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from acreline.functions.numbers import safe_divide, sum_or_zero
from acreline.functions.text import is_one_of, lookup_normalized
from acreline.operators.joins import skew_join
from acreline.plans.land.contacts import get_eligible_unit_parcels, get_unit_crossings
from acreline.plans.land.units import get_unit_pieces
from acreline.plans.ownership.rights import formation_rights, reached_parcels
from acreline.settings import Settings
from acreline.settings.ownership import OwnershipRules
from acreline.settings.reviews import TIL
from acreline.sources.tables import Tables

_OWNER_KEYS = ["owner_id", "owner_type"]


def well_revenue_interests(tables: Tables, settings: Settings) -> DataFrame:
    """Compute the right count, revenue interest and suspended interest per well, owner and owner type.

    Royalty owners receive their interest times the royalty rate; working-interest owners receive their interest
    net of lease burdens. Rights with a null rate are counted in ``unrated_rights`` and contribute no revenue.
    """
    rights = _filter_revenue_rights(tables.ownership_rights, settings.ownership)
    net_interest = col("interest").cast("double") * col("rate")
    owner_interests = (
        rights.distinct()
        .groupBy("tract_id", *_OWNER_KEYS)
        .agg(
            count("*").alias("rights"),
            count_if(isnull("rate")).alias("unrated"),
            sum_or_zero(net_interest, "double").alias("earned"),
            sum_or_zero(when(col("suspended"), net_interest), "double").alias(
                "suspended"
            ),
        )
    )
    return (
        skew_join(
            owner_interests,
            _compute_tract_shares(
                tables, rights.select("tract_id").distinct(), settings
            ),
            "tract_id",
        )
        .groupBy("well_uid", *_OWNER_KEYS)
        .agg(
            F.sum("rights").alias("right_count"),
            F.sum("unrated").alias("unrated_rights"),
            F.sum(col("share") * col("earned")).alias("revenue_interest"),
            F.sum(col("share") * col("suspended")).alias("suspended_interest"),
        )
    )


def _filter_revenue_rights(rights: DataFrame, rules: OwnershipRules) -> DataFrame:
    record_types = (rules.royalty_record_type, rules.working_record_type)
    rate = when(
        is_one_of("record_type", record_types[0]), col("royalty_rate")
    ).otherwise(1 - col("lease_burdens"))
    return (
        formation_rights(rights, rules)
        .filter(
            is_one_of("record_type", *record_types)
            & (col("interest") > 0)
            & (col("interest") <= 1)
        )
        .select(
            "tract_id",
            "owner_id",
            lookup_normalized(
                "record_type",
                {record_type: f"{record_type} Owner" for record_type in record_types},
            ).alias("owner_type"),
            "right_id",
            "interest",
            rate.alias("rate"),
            is_one_of("suspense_recommended", "TRUE").alias("suspended"),
        )
    )


def _compute_tract_shares(
    tables: Tables, revenue_tracts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the ``share`` of each well's revenue allocated to each tract."""
    eligible_parcels = get_eligible_unit_parcels(
        tables, {TIL: settings.reviews.til.scope}, settings.land
    )
    bore_lengths = (
        get_unit_crossings(tables.well_intersects, settings.land, "intersect_length")
        .groupBy("well_uid", "unit_uid")
        .agg(F.max("intersect_length").alias("feet"))
        .join(eligible_parcels, ["well_uid", "unit_uid"], "left_semi")
    )
    tract_parcels = (
        reached_parcels(tables, settings.ownership)
        .select("tract_id", "gis_link")
        .distinct()
    )
    revenue_tract_parcels = skew_join(
        tract_parcels, revenue_tracts, "tract_id", "left_semi"
    )

    well_unit_shares = _with_share(bore_lengths, col("feet"), "well_uid", "of_well")
    unit_piece_shares = _with_share(
        get_unit_pieces(tables.unit_parcels), col("acres"), "unit_uid", "of_unit"
    )
    piece_tract_shares = _with_share(
        revenue_tract_parcels, lit(1), "gis_link", "of_piece"
    )
    unit_tract_shares = (
        skew_join(piece_tract_shares, unit_piece_shares, "gis_link")
        .groupBy("unit_uid", "tract_id")
        .agg(F.sum(col("of_unit") * col("of_piece")).alias("of_unit"))
    )
    share = F.sum(col("of_well") * col("of_unit")).alias("share")
    return (
        skew_join(unit_tract_shares, well_unit_shares, "unit_uid")
        .groupBy("well_uid", "tract_id")
        .agg(share)
    )


def _with_share(
    df: DataFrame, amount: Column, group_key: str, output_column: str
) -> DataFrame:
    """Add each row's share of its group's total ``amount``, or 0 if the total is 0."""
    totals = df.groupBy(group_key).agg(F.sum(amount).alias("whole"))
    return skew_join(df, totals, group_key).select(
        *df.columns, zeroifnull(safe_divide(amount, col("whole"))).alias(output_column)
    )

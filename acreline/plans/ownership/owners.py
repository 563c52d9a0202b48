"""Mineral ownership by unit and county.

Net acres are the sum of interest times acreage over every right and parcel of a tract. This equals the owner's
total interest times the tract's total acreage, so pre-aggregating avoids a many-to-many join of rights and parcels.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    row_number,
)

from acreline.functions.choices import min_struct
from acreline.functions.numbers import ACREAGE_TOTAL, safe_divide, sum_of_products
from acreline.functions.text import is_one_of
from acreline.operators.joins import skew_join
from acreline.plans.land.units import get_unit_pieces
from acreline.plans.ownership.rights import formation_rights, reached_parcels
from acreline.plans.ownership.tracts import deduplicate_tract_links
from acreline.settings.ownership import OwnershipRules
from acreline.sources.tables import Tables
from acreline.sources.workspace import materialized


def _get_mineral_rights(tables: Tables, rules: OwnershipRules) -> DataFrame:
    return (
        formation_rights(tables.ownership_rights, rules)
        .filter(is_one_of("record_type", rules.mineral_record_type))
        .filter("owner_id IS NOT NULL AND interest IS NOT NULL")
    )


def _aggregate_owner_interests(rights: DataFrame, *extra_keys: str) -> DataFrame:
    """Count distinct ``rights`` and sum their ``interest`` per tract, owner and any ``extra_keys``."""
    group_keys = ["tract_id", "owner_id", *extra_keys]
    return (
        rights.select(*group_keys, "right_id", "interest")
        .distinct()
        .groupBy(*group_keys)
        .agg(count("*").alias("rights"), F.sum("interest").alias("interest"))
    )


def unit_owner_interests(tables: Tables, rules: OwnershipRules) -> DataFrame:
    """Compute each mineral owner's right count, net acres and acreage share per unit."""
    unit_pieces = get_unit_pieces(tables.unit_parcels)
    tract_parcels = (
        reached_parcels(tables, rules).select("tract_id", "gis_link").distinct()
    )
    tract_acres = (
        skew_join(tract_parcels, unit_pieces, "gis_link")
        .groupBy("tract_id", "unit_uid")
        .agg(F.sum("acres").cast("double").alias("acres"))
    )
    unit_totals = unit_pieces.groupBy("unit_uid").agg(
        F.sum("acres").alias("unit_acres")
    )
    owner_interests = _aggregate_owner_interests(
        _get_mineral_rights(tables, rules).filter("interest > 0")
    )
    net_acres = F.sum(col("interest") * col("acres"))
    return (
        skew_join(
            owner_interests, skew_join(tract_acres, unit_totals, "unit_uid"), "tract_id"
        )
        .groupBy("unit_uid", "owner_id")
        .agg(
            F.sum("rights").alias("right_count"),
            net_acres.alias("net_acres"),
            safe_divide(net_acres, F.max("unit_acres")).alias("unit_share"),
        )
    )


def top_owners_by_county(
    tables: Tables, rules: OwnershipRules, top_n: int = 10
) -> DataFrame:
    """Return each county's ``top_n`` mineral owners by net acres, with their most frequent name spelling.

    Owners are ranked first, so names and distinct parcel counts are computed only for the top owners.
    """
    owner_keys = ["state", "county", "owner_id"]
    rights = _get_mineral_rights(tables, rules)
    parcels = reached_parcels(
        tables.replacing(tracts=deduplicate_tract_links(tables.tracts)), rules
    ).filter("state IS NOT NULL AND county IS NOT NULL AND parcel_acreage IS NOT NULL")
    tract_acres = parcels.groupBy("tract_id", "state", "county").agg(
        F.sum("parcel_acreage").alias("acres")
    )
    # Spark applies the rank filter within each task before the shuffle, which avoids skew from large counties.
    rank_window = Window.partitionBy("state", "county").orderBy(
        desc("net_acres"), "owner_id"
    )
    top_owners = materialized(
        skew_join(_aggregate_owner_interests(rights), tract_acres, "tract_id")
        .groupBy(*owner_keys)
        .agg(
            sum_of_products(col("interest"), col("acres"))
            .cast(ACREAGE_TOTAL)
            .alias("net_acres")
        )
        .withColumn("owner_rank", row_number().over(rank_window))
        .filter(col("owner_rank") <= top_n)
    )

    name_variants = _aggregate_owner_interests(
        skew_join(rights, top_owners, "owner_id", "left_semi"), "owner_name"
    )
    holdings = skew_join(
        skew_join(name_variants, parcels, "tract_id"),
        top_owners,
        owner_keys,
        "left_semi",
    )
    parcel_rights = materialized(
        holdings.groupBy(*owner_keys, "owner_name", "parcel_id").agg(
            F.sum("rights").alias("rights")
        )
    )
    owner_names = (
        parcel_rights.filter(isnotnull("owner_name"))
        .groupBy(*owner_keys, "owner_name")
        .agg(F.sum("rights").alias("uses"))
        .groupBy(*owner_keys)
        .agg(min_struct(-col("uses"), "owner_name").owner_name.alias("owner_name"))
    )
    parcel_counts = parcel_rights.groupBy(*owner_keys).agg(
        count_distinct("parcel_id").alias("parcel_count")
    )
    return (
        top_owners.join(parcel_counts, owner_keys)
        .join(owner_names, owner_keys, "left")
        .select(
            "state",
            "county",
            "owner_rank",
            "owner_id",
            "owner_name",
            "net_acres",
            "parcel_count",
        )
    )

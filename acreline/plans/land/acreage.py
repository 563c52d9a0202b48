"""Acreage aggregation for parcels that are split into pieces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    isnotnull,
    sort_array,
    struct,
    when,
)

from acreline.functions.numbers import ACREAGE_TOTAL
from acreline.functions.parcels import recorded_acreage
from acreline.functions.text import join_with_commas


def aggregate_acreage(
    footprint: DataFrame, parcels: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum the acreage of the footprint's pieces (``gis_link``) per ``by`` group, and list the pieces.

    Each piece is counted once per distinct recorded acreage, regardless of how many wells touch it.
    """
    acreage_struct = struct(F.round(recorded_acreage(), 6).alias("acres"))
    # Both sides are aggregated to one row per piece, so the join has no hot keys and needs no extra shuffle.
    piece_acreages = (
        parcels.filter(isnotnull("gis_link"))
        .groupBy("gis_link")
        .agg(collect_set(acreage_struct).alias("records"))
    )
    piece_groups = footprint.groupBy("gis_link").agg(
        collect_set(struct(*by)).alias("groups")
    )
    return (
        piece_groups.join(piece_acreages, "gis_link", "left")
        .select("gis_link", "records", inline("groups"))
        .select(*by, "gis_link", inline_outer("records"))
        .groupBy(*by)
        .agg(
            F.sum("acres").cast(ACREAGE_TOTAL).alias("parcel_acreage"),
            sort_array(collect_list(struct("gis_link", "acres"))).alias("pieces"),
        )
        .select(
            *by,
            "parcel_acreage",
            join_with_commas(col("pieces.gis_link")).alias("unmodified_parcels"),
            when(
                isnotnull("parcel_acreage"), join_with_commas(col("pieces.acres"))
            ).alias("split_parcel_acreages"),
        )
    )

"""Parcel links, completion status and overlaps of mineral tracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from acreline.functions.numbers import QUANTITY_TOTAL, divide_and_round, sum_or_zero
from acreline.functions.text import (
    is_one_of,
    is_not_one_of,
    contains_text,
    canonicalize,
)
from acreline.operators.components import (
    build_shared_value_edges,
    with_component_totals,
)
from acreline.operators.joins import skew_join
from acreline.settings.ownership import OwnershipRules
from acreline.sources.tables import Tables


def deduplicate_tract_links(tracts: DataFrame) -> DataFrame:
    """Deduplicate each tract's ``parcel_ids`` within the row, which avoids a shuffle."""
    return tracts.withColumn("parcel_ids", array_distinct("parcel_ids"))


def explode_tract_links(tracts: DataFrame) -> DataFrame:
    """Return one ``(tract_id, parcel_id)`` row per non-null link, including duplicates."""
    links = tracts.select("tract_id", explode("parcel_ids").alias("parcel_id"))
    return links.filter(isnotnull("parcel_id"))


def join_linked_parcels(tracts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return ``tract_id`` and all parcel columns for each link with a matching parcel."""
    return skew_join(explode_tract_links(tracts), parcels, "parcel_id")


def link_count() -> Column:
    """Count a tract's parcel links, including those with no matching parcel."""
    return zeroifnull(array_size("parcel_ids"))


def with_right_count(tracts: DataFrame, rights: DataFrame) -> DataFrame:
    """Add ``right_count``, the number of distinct rights per tract across all types and formations."""
    counts = rights.groupBy("tract_id").agg(
        count_distinct("right_id").alias("right_count")
    )
    return tracts.join(counts, "tract_id", "left").withColumn(
        "right_count", zeroifnull("right_count")
    )


def compute_tract_factor(tracts: DataFrame, rules: OwnershipRules) -> DataFrame:
    """Compute mean parcel links per completed tract and its reciprocal, ``mt_factor``, by state and county.

    Tracts that share a name count as one.
    """
    return (
        tracts.filter(is_one_of("tract_status", rules.complete_status))
        .groupBy("state", "county", "tract_name")
        .agg(sum_or_zero(link_count()).alias("links"))
        .groupBy("state", "county")
        .agg(count("*").alias("tract_names"), sum_or_zero("links").alias("links"))
        .withColumn(
            "mean_links", divide_and_round(col("links"), col("tract_names"), 9, 5)
        )
        .withColumn("mt_factor", divide_and_round(lit(1), col("mean_links"), 6, 5))
    )


def incomplete_tracts(tables: Tables, rules: OwnershipRules) -> DataFrame:
    """Return the lowest-ID incomplete tract and the count of incomplete tracts per parcel number."""
    incomplete_tracts = tables.tracts.filter(
        is_not_one_of("tract_status", rules.complete_status)
        & ~contains_text("tract_name", rules.apportionment_marker)
    )
    parcel_summary = (
        join_linked_parcels(
            incomplete_tracts, tables.parcels.filter(isnotnull("gis_link"))
        )
        .groupBy("gis_link")
        .agg(
            F.min("tract_id").alias("tract_id"),
            count_distinct("tract_id").alias("open_tracts"),
        )
    )
    return skew_join(parcel_summary, incomplete_tracts, "tract_id").select(
        "gis_link",
        "tract_id",
        "tract_name",
        "state",
        "county",
        "tract_status",
        "open_tracts",
    )


def check_interest_balance(tables: Tables, rules: OwnershipRules) -> DataFrame:
    """Check whether mineral interests and working interests each sum to one per tract."""
    record_type = canonicalize("record_type", rules.drilling_record_types).alias(
        "record_type"
    )
    total_interest = sum_or_zero("interest", QUANTITY_TOTAL)
    balance_status = (
        when(bool_or(isnull("interest")), "unknown")
        .when(total_interest < 1 - rules.balance_tolerance, "short")
        .when(total_interest > 1 + rules.balance_tolerance, "over")
        .otherwise("balanced")
    )
    tract_totals = (
        tables.ownership_rights.filter(col("unit_formation") == rules.target_formation)
        .select("right_id", "tract_id", record_type, "owner_id", "interest")
        .filter("tract_id IS NOT NULL AND record_type IS NOT NULL")
        .distinct()
        .groupBy("tract_id", "record_type")
        .agg(
            count("*").alias("right_count"),
            count_distinct("owner_id").alias("owner_count"),
            total_interest.alias("total_interest"),
            balance_status.alias("balance"),
        )
    )
    return tract_totals.join(tables.tracts, "tract_id", "left").select(
        "tract_id",
        "record_type",
        "tract_name",
        "right_count",
        "owner_count",
        "total_interest",
        "balance",
    )


def build_research_groups(tables: Tables) -> DataFrame:
    """Group tracts into connected components by shared parcels and add each group's size."""
    links = explode_tract_links(tables.tracts)
    # All of a parcel's tracts are in the same group, so attribute it to one tract to avoid double counting.
    attributed_parcels = links.groupBy("parcel_id").agg(
        F.min("tract_id").alias("tract_id")
    )
    counts_by_tract = (
        with_right_count(tables.tracts, tables.ownership_rights)
        .join(attributed_parcels.groupBy("tract_id").count(), "tract_id", "left")
        .select(
            "tract_id",
            lit(1).alias("group_tracts"),
            zeroifnull("count").alias("group_parcels"),
            col("right_count").alias("group_rights"),
        )
    )
    return with_component_totals(
        counts_by_tract,
        build_shared_value_edges(links, "tract_id", "parcel_id"),
        "tract_id",
        "group_id",
    )

"""Queries on wells, units and parcels. Each reads the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from acreline.plans.land import contacts, regions, schedules, units
from acreline.settings import DEFAULTS, Settings
from acreline.sources.tables import Tables
from acreline.views.publishing import run_with_report_view


def fee_in_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active fee agreements on each unit's parcels and publish them as the ``fee_in_unit`` view."""
    tables = Tables.from_folder(spark, data_dir)
    return run_with_report_view(
        spark, data_dir, "fee_in_unit", DEFAULTS, lambda: units.fee_in_unit(tables)
    )


def parcel_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every parcel number in use, with its base parcel, state, county and ``has_record`` flag."""
    return regions.resolve_parcel_regions(
        Tables.from_folder(spark, data_dir), settings.land
    )


def eligible_unit_parcels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unit parcels of undeveloped wells for each review scope and the budget scope."""
    scopes = {
        category: track.scope for category, track in settings.reviews.tracks.items()
    }
    scopes["Budget"] = settings.budget.scope
    return contacts.get_eligible_unit_parcels(
        Tables.from_folder(spark, data_dir), scopes, settings.land
    )


def wellbore_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parcel crossed by a non-abandoned well stage, with the status label used in reviews."""
    return contacts.wellbore_crossings(
        Tables.from_folder(spark, data_dir).well_intersects
    )


def stale_map_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return wells whose map dates differ from the production schedule."""
    tables = Tables.from_folder(spark, data_dir)
    return schedules.stale_map_dates(tables.wells, tables.milestones, settings.reviews)


def out_of_unit_crossings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parcels that a wellbore crosses outside its own units. Reviews exclude these by default."""
    return contacts.out_of_unit_crossings(Tables.from_folder(spark, data_dir), settings)


def unit_acres(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the percentage and acreage of each parcel within each well's units."""
    return contacts.unit_acres(Tables.from_folder(spark, data_dir), settings)


def unit_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units that match a well's unit ID when its ``_`` and ``%`` are treated as wildcards."""
    return units.find_unit_pattern_matches(Tables.from_folder(spark, data_dir))


def small_lot_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the percentage of small lots in each unit, flagging units that are mostly town lots."""
    return units.flag_small_lot_units(
        Tables.from_folder(spark, data_dir).unit_parcels, settings.land
    )


def unit_lease_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acreage of each unit that is leased or held in fee."""
    return units.compute_lease_coverage(Tables.from_folder(spark, data_dir))


def overallocated_parcels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parcels whose shares across units sum to more than 100%."""
    return units.overallocated_parcels(
        Tables.from_folder(spark, data_dir).unit_parcels, settings.land
    )


def unit_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster units that share parcels or wells, so their title work can be planned together."""
    return units.cluster_units(Tables.from_folder(spark, data_dir), settings.land)

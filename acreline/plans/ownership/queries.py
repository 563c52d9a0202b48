"""Queries on tracts and ownership rights. Each reads the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from acreline.plans.ownership import estimates, owners, revenue, tracts
from acreline.settings import DEFAULTS, Settings
from acreline.sources.tables import Tables


def tract_factor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return completed tracts per linked parcel in each county, used to discount rights shared across parcels."""
    return tracts.compute_tract_factor(
        Tables.from_folder(spark, data_dir).tracts, settings.ownership
    )


def incomplete_tracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lowest-ID tract with incomplete title work for each parcel."""
    return tracts.incomplete_tracts(
        Tables.from_folder(spark, data_dir), settings.ownership
    )


def tract_interest_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether mineral interests and working interests each sum to one per tract."""
    return tracts.check_interest_balance(
        Tables.from_folder(spark, data_dir), settings.ownership
    )


def tract_research_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of overlapping tracts that must be researched together, with each group's size."""
    return tracts.build_research_groups(Tables.from_folder(spark, data_dir))


def unit_owner_interests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each mineral owner's net acres and acreage share per unit."""
    return owners.unit_owner_interests(
        Tables.from_folder(spark, data_dir), settings.ownership
    )


def well_revenue_interests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each royalty and working-interest owner's revenue share per well, and the portion to hold in suspense."""
    return revenue.well_revenue_interests(Tables.from_folder(spark, data_dir), settings)


def top_owners_by_county(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each county's top ten mineral owners by net acres."""
    return owners.top_owners_by_county(
        Tables.from_folder(spark, data_dir), settings.ownership
    )


def approx_owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct owner and tract counts by county, by state and overall."""
    return estimates.estimate_owner_counts(Tables.from_folder(spark, data_dir))

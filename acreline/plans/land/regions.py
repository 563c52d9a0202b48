"""An index of all parcel numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, isnotnull, lit

from acreline.functions.parcels import base_parcel, county_of
from acreline.functions.text import lookup_prefix
from acreline.settings.land import LandRules
from acreline.sources.tables import Tables


def resolve_parcel_regions(tables: Tables, rules: LandRules) -> DataFrame:
    """Derive the base parcel, state and county from every parcel number in the overlays or parcel records."""
    mapped_parcels = tables.well_intersects.select("gis_link").unionByName(
        tables.unit_parcels.select("gis_link")
    )
    return (
        mapped_parcels.withColumn("has_record", lit(False))
        .unionByName(tables.parcels.select("gis_link", lit(True).alias("has_record")))
        .filter(isnotnull("gis_link"))
        .groupBy("gis_link")
        .agg(bool_or("has_record").alias("has_record"))
        .select(
            "gis_link",
            base_parcel("gis_link").alias("base_parcel"),
            lookup_prefix("gis_link", rules.state_prefixes).alias("state"),
            county_of("gis_link", rules.counties).alias("county"),
            "has_record",
        )
    )

"""Well-to-parcel contacts: parcels that a well crosses or that lie in a unit it drains."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from acreline.functions.text import (
    join_with_commas,
    normalize_text,
    is_one_of,
    is_not_one_of,
    lookup,
    contains_text,
)
from acreline.operators.joins import flag_matches, skew_join
from acreline.operators.tagging import explode_tags
from acreline.plans.land.schedules import PRODUCTION, get_earliest_milestone_dates
from acreline.settings import Settings
from acreline.settings.land import LandRules, WellScope
from acreline.settings.reviews import TIL
from acreline.sources.tables import Tables

# Source tables needed to map scheduled wells to parcels.
MAP_TABLES = ("wells", "well_intersects", "unit_parcels", "milestones")

# Values of the ``layer`` and ``well_stage`` columns in ``well_intersects``.
PARCEL_LAYER = "parcel"
BUFFER_LAYER = "buffer"
UNIT_LAYER = "unit"
LATERAL = "lateral"
SWING = "swing"
ABANDONED = "abandoned"

# Review labels for the well stage that crosses a parcel.
STAGE_LABELS = {LATERAL: "Wellbore", SWING: "Air Curve"}
NOT_CROSSED = "Non-wellbore"


def get_unit_crossings(
    intersects: DataFrame, rules: LandRules, *extra_cols: str
) -> DataFrame:
    """Return ``(well_uid, unit_uid)`` and ``extra_cols`` for unit intersections longer than ``min_unit_feet``."""
    exceeds_min_length = col("intersect_length") > rules.min_unit_feet
    return intersects.filter(
        is_one_of("layer", UNIT_LAYER) & exceeds_min_length
    ).select("well_uid", "unit_uid", *extra_cols)


def _is_pending_lateral(scope: WellScope) -> Column:
    return is_one_of("well_stage", LATERAL) & is_not_one_of(
        "well_status", *scope.excluded_statuses
    )


def _is_open_unit() -> Column:
    return ~contains_text("unit_status", "Producing")


def get_wells_in_scope(wells: DataFrame, scopes: Mapping[str, WellScope]) -> DataFrame:
    """Return distinct ``(category, well_uid, well_name)`` rows for the laterals in each named scope."""
    conditions = {
        category: _is_pending_lateral(scope) for category, scope in scopes.items()
    }
    return (
        explode_tags(wells, "category", conditions)
        .select("category", "well_uid", "well_name")
        .distinct()
    )


def with_unit_parcels(
    wells: DataFrame, tables: Tables, scopes: Mapping[str, WellScope], rules: LandRules
) -> DataFrame:
    """Expand each row of :func:`get_wells_in_scope` to one row per ``unit_uid`` and ``gis_link`` in its scope.

    These joins fan out, so join well-level attributes first. The overlays are deduplicated before the
    joins, so duplicate rows cannot multiply and the result needs no extra shuffle.
    """
    well_units = skew_join(
        wells, get_unit_crossings(tables.well_intersects, rules).distinct(), "well_uid"
    )
    pieces = (
        tables.unit_parcels.filter(isnotnull("gis_link"))
        .groupBy("unit_uid", "gis_link")
        .agg(bool_or(_is_open_unit()).alias("unit_is_open"))
    )
    unfiltered_categories = [
        category for category, scope in scopes.items() if not scope.skip_producing_units
    ]
    return (
        skew_join(well_units, pieces, "unit_uid")
        .filter(col("unit_is_open") | col("category").isin(unfiltered_categories))
        .select(*wells.columns, "unit_uid", "gis_link")
    )


def get_eligible_unit_parcels(
    tables: Tables, scopes: Mapping[str, WellScope], rules: LandRules
) -> DataFrame:
    """Return each scope's unit parcels as distinct ``(category, well_uid, well_name, unit_uid, gis_link)`` rows."""
    return with_unit_parcels(
        get_wells_in_scope(tables.wells, scopes), tables, scopes, rules
    )


def wellbore_crossings(intersects: DataFrame) -> DataFrame:
    """Return one ``(well_uid, gis_link, wellbore_status)`` row per well and parcel crossed by a non-abandoned stage.

    If several stages cross a parcel, the first in alphabetical order determines the status.
    """
    label = coalesce(
        lookup(F.min(normalize_text("well_stage")), STAGE_LABELS), lit(NOT_CROSSED)
    )
    return (
        intersects.filter(
            is_one_of("layer", PARCEL_LAYER) & ~contains_text("well_stage", ABANDONED)
        )
        .filter("well_uid IS NOT NULL AND gis_link IS NOT NULL")
        .groupBy("well_uid", "gis_link")
        .agg(label.alias("wellbore_status"))
    )


def out_of_unit_crossings(tables: Tables, settings: Settings) -> DataFrame:
    """Find crossed parcels missing from the well's unit parcels in the TIL review, and add diagnostic columns."""
    track = settings.reviews.til
    eligible_parcels = get_eligible_unit_parcels(
        tables, {TIL: track.scope}, settings.land
    )
    unmatched = wellbore_crossings(tables.well_intersects).join(
        eligible_parcels, ["well_uid", "gis_link"], "left_anti"
    )
    unmatched = flag_matches(unmatched, eligible_parcels, "well_uid", "well_eligible")
    unmatched = flag_matches(unmatched, tables.unit_parcels, "gis_link", "in_any_unit")
    sales_dates = get_earliest_milestone_dates(
        tables.milestones, track.milestone, first_sales_date=PRODUCTION
    )
    return skew_join(unmatched, sales_dates, "well_uid", "left").select(
        "well_uid",
        "gis_link",
        "wellbore_status",
        "well_eligible",
        "in_any_unit",
        "first_sales_date",
    )


def unit_acres(tables: Tables, settings: Settings) -> DataFrame:
    """For each budget well and parcel, list the well's units containing the parcel and sum its share and acreage.

    Duplicate source rows all count. They are applied as row-count weights to avoid join fan-out.
    """
    scope = settings.budget.scope
    crossings = get_unit_crossings(tables.well_intersects, settings.land)
    well_units = skew_join(
        crossings.groupBy("well_uid", "unit_uid").agg(
            count("*").alias("crossing_rows")
        ),
        tables.wells.filter(_is_pending_lateral(scope))
        .groupBy("well_uid")
        .agg(count("*").alias("well_rows")),
        "well_uid",
    )
    shares = (
        tables.unit_parcels.filter(
            isnotnull("gis_link") & (_is_open_unit() | (not scope.skip_producing_units))
        )
        .groupBy("unit_uid", "gis_link", "unit_name")
        .agg(
            count("*").alias("parcel_rows"),
            F.sum("percent_in_unit").alias("share"),
            F.sum("intersect_acreage").alias("acres"),
        )
    )
    row_weight = col("crossing_rows") * col("well_rows")

    def weighted_sum(col_name: str) -> Column:
        # The casts keep the product's precision within 38 digits, beyond which Spark reduces the scale.
        return F.sum(
            col(col_name).cast("decimal(25,8)") * row_weight.cast("decimal(12,0)")
        )

    name_count = struct(
        "unit_name", (row_weight * col("parcel_rows")).cast("int").alias("repeats")
    )
    name_counts = sort_array(collect_list(when(isnotnull("unit_name"), name_count)))
    unit_names = flatten(
        transform(
            name_counts, lambda entry: array_repeat(entry.unit_name, entry.repeats)
        )
    )
    return (
        skew_join(well_units, shares, "unit_uid")
        .groupBy("well_uid", "gis_link")
        .agg(
            join_with_commas(unit_names).alias("units"),
            (weighted_sum("share") * 100).cast("double").alias("percent_in_unit"),
            weighted_sum("acres").cast("double").alias("intersect_acreage"),
        )
    )

"""Parcels affected by the drilling schedule, per well and aggregated per parcel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from acreline.functions.choices import min_struct, nulls_last_sort_keys
from acreline.functions.parcels import base_parcel
from acreline.functions.text import (
    join_with_commas,
    is_one_of,
    lookup,
    lookup_normalized,
)
from acreline.operators.joins import skew_join
from acreline.operators.lists import aggregate_with_lists
from acreline.plans.land.contacts import (
    BUFFER_LAYER,
    LATERAL,
    PARCEL_LAYER,
    SWING,
    get_eligible_unit_parcels,
)
from acreline.plans.land.schedules import (
    PRODUCTION,
    SANDBOX,
    get_earliest_milestone_dates,
)
from acreline.settings import Settings
from acreline.settings.budget import BUFFERED, CROSSED, IN_UNIT
from acreline.sources.tables import Tables

# Contact types between a well and a parcel, closest first, and the exposure tier of each.
WELLBORE = "Wellbore"
AIR_CURVE = "Aircurve"
BUFFER = "Wellbore Buffer"
UNIT_ONLY = "Non_Wellbore"
CONTACT_TIERS = {
    WELLBORE: CROSSED,
    AIR_CURVE: CROSSED,
    BUFFER: BUFFERED,
    UNIT_ONLY: IN_UNIT,
}
_CONTACT_RANKS = {contact: rank for rank, contact in enumerate(CONTACT_TIERS)}

# Maps each earliest-well variant, (date column, wellbores only), to its output date, run and well columns.
EARLIEST_EVENTS = {
    ("start_date", False): ("earliest_dev_date", "earliest_devrun", "earliest_well"),
    ("start_date", True): (
        "earliest_wellbore_date",
        "earliest_wb_devrun",
        "earliest_wb_well",
    ),
    ("sandbox_start", False): (
        "earliest_sandbox_dev_date",
        "earliest_sandbox_devrun",
        "earliest_sandbox_well",
    ),
    ("sandbox_start", True): (
        "earliest_sandbox_wellbore_date",
        "earliest_sandbox_wb_devrun",
        "earliest_sandbox_wb_well",
    ),
}
EARLIEST_COLUMNS = [name for names in EARLIEST_EVENTS.values() for name in names]


def get_closest_contacts(tables: Tables, settings: Settings) -> DataFrame:
    """Return the closest contact for each scheduled well and GIS parcel, with the well's drilling dates."""
    stage_rank = lookup_normalized(
        "well_stage",
        {LATERAL: _CONTACT_RANKS[WELLBORE], SWING: _CONTACT_RANKS[AIR_CURVE]},
    )
    intersect_rank = when(is_one_of("layer", PARCEL_LAYER), stage_rank).when(
        is_one_of("layer", BUFFER_LAYER), _CONTACT_RANKS[BUFFER]
    )
    unit_parcels = get_eligible_unit_parcels(
        tables, {"Budget": settings.budget.scope}, settings.land
    )
    contact_columns = ["well_uid", "gis_link", "well_name"]
    closest_contacts = (
        tables.well_intersects.select(
            *contact_columns, intersect_rank.alias("closeness")
        )
        .union(unit_parcels.select(*contact_columns, lit(_CONTACT_RANKS[UNIT_ONLY])))
        .filter("gis_link IS NOT NULL AND closeness IS NOT NULL")
        .groupBy("well_uid", "gis_link")
        .agg(min_struct("closeness", *nulls_last_sort_keys("well_name")).alias("best"))
        .select("well_uid", "gis_link", "best.well_name", "best.closeness")
    )
    milestone_dates = get_earliest_milestone_dates(
        tables.milestones,
        settings.budget.milestone,
        start_date=PRODUCTION,
        sandbox_start=SANDBOX,
    )
    return skew_join(closest_contacts, milestone_dates, "well_uid").select(
        "well_uid",
        "gis_link",
        base_parcel("gis_link").alias("parcel_number"),
        "well_name",
        lookup("closeness", dict(enumerate(CONTACT_TIERS))).alias("wellbore_status"),
        "start_date",
        "sandbox_start",
    )


def with_dev_runs(contacts: DataFrame, wells: DataFrame) -> DataFrame:
    """Add ``dev_run`` from the well records, which are keyed by well name rather than ID."""
    return skew_join(
        contacts,
        wells.groupBy("well_name").agg(F.min("dev_run").alias("dev_run")),
        "well_name",
        "left",
    )


def budget_footprint(tables: Tables, settings: Settings) -> DataFrame:
    """Return the output of :func:`get_closest_contacts` with each well's development run."""
    contacts = get_closest_contacts(tables, settings)
    return with_dev_runs(contacts, tables.wells).select(*contacts.columns, "dev_run")


def _earliest_event_aggregates() -> list[Column]:
    """Build aggregates for the earliest well in each schedule. For wellbores, null dates sort first."""
    tie_breakers = nulls_last_sort_keys("well_name", "dev_run")
    aggregates = []
    for (date_column, wellbores_only), (
        date_alias,
        run_alias,
        well_alias,
    ) in EARLIEST_EVENTS.items():
        is_candidate = (
            col("wellbore_status") == WELLBORE
            if wellbores_only
            else isnotnull(date_column)
        )
        earliest = min_struct(date_column, *tie_breakers, where=is_candidate)
        # A plain min avoids a sort-based aggregation in the many queries that only need the date.
        earliest_date = earliest[date_column] if wellbores_only else F.min(date_column)
        aggregates += [
            earliest_date.alias(date_alias),
            earliest.dev_run.alias(run_alias),
            earliest.well_name.alias(well_alias),
        ]
    return aggregates


def aggregate_by_parcel(
    footprint: DataFrame, skewed_parcels: DataFrame | None = None
) -> DataFrame:
    """Compute each base parcel's list columns, tier and earliest events in a single aggregation.

    A drilling date is listed once for each distinct sandbox date it is paired with. The well and run lists of
    ``skewed_parcels`` are built across multiple tasks.
    """
    statuses = [
        when(bool_or(col("wellbore_status") == status), status)
        for status in sorted(CONTACT_TIERS)
    ]
    date_pairs = collect_set(
        when(isnotnull("start_date"), struct("start_date", "sandbox_start"))
    )
    aggregates = [
        concat_ws(",", *statuses).alias("wellbore_statuses"),
        join_with_commas(sort_array(date_pairs["start_date"])).alias("hz_dates"),
        F.min(lookup("wellbore_status", CONTACT_TIERS)).alias("tier"),
        *_earliest_event_aggregates(),
    ]
    list_columns = {"wells": "well_name", "devruns": "dev_run"}
    parcels = aggregate_with_lists(
        footprint, ["parcel_number"], list_columns, aggregates, skewed_parcels
    )
    return parcels.selectExpr(
        "parcel_number",
        "wellbore_statuses",
        *list_columns,
        "hz_dates",
        "tier",
        *EARLIEST_COLUMNS
    )

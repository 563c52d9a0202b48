"""Register views and SQL functions in a catalog schema, or as session-scoped temporary objects if none is given.

Nothing is computed or materialized here. A report view resolves its sources on every read. Spark caches a catalog
table's file listing per session, so rows added by another application appear after ``REFRESH TABLE``, or automatically
if ``spark.sql.metadataCacheTTLSeconds`` is set.
"""

import operator
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from acreline.operators.concurrency import map_concurrently
from acreline.plans.land.contacts import MAP_TABLES
from acreline.settings import DEFAULTS, Settings
from acreline.settings.reviews import TIL, WBCO
from acreline.sources import files
from acreline.sources.schemas import SCHEMAS
from acreline.sources.tables import table_path
from acreline.views import budget, land, reviews
from acreline.views import fragments as sql

# Maps a source table name to its SQL table reference.
SourceResolver = Callable[[str], str]


class ReportView(NamedTuple):
    """A report view's source tables and the function that builds its CTEs."""

    tables: Sequence[str]
    steps: Callable[[Settings], land.Ctes]


_REVIEW_TABLES = (*MAP_TABLES, "parcels", "tracts", "ownership_rights", "staff")
_BUDGET_TABLES = (
    *MAP_TABLES,
    "parcels",
    "title_orders",
    "parcel_workflow",
    "agreements",
    "cost_forecasts",
)
REPORT_VIEWS = {
    "title_budget": ReportView(_BUDGET_TABLES, budget.title_budget),
    "til_review": ReportView(_REVIEW_TABLES, partial(reviews.review, TIL)),
    "wbco_review": ReportView(_REVIEW_TABLES, partial(reviews.review, WBCO)),
    "analyst_productivity": ReportView(
        ("ownership_rights", "staff"), land.analyst_productivity
    ),
    "fee_in_unit": ReportView(("unit_parcels", "agreements"), land.fee_in_unit),
}

# Source and report columns that hold statuses, types, flags and locations rather than identifiers.
CATEGORICAL_COLUMNS = frozenset(
    """active_status agreement_status agreement_type allotment_status budget_type category clearance_status
    contact_status cost_type county forecast_status health_flag in_all_purpose_table job_title layer milestone
    order_status order_type plan_action record_type right_status schedule_name state suspense_recommended taskforce
    title_order_action title_order_action_macro title_tracker_status title_tracker_type tract_status unit_status
    well_stage well_status wi_status workflow_status wrp_status""".split()
)


def make_catalog_resolver(schema: str) -> SourceResolver:
    """Return a resolver for the source tables in a catalog schema."""
    return lambda name: f"{schema}.{name}"


def make_folder_resolver(spark: SparkSession, data_dir: str) -> SourceResolver:
    """Return a resolver for the source tables in a data directory. Files are re-listed on every read."""
    escaped_path = files.qualify_path(spark, data_dir).replace("`", "``")
    return lambda name: f"parquet.`{table_path(escaped_path, name)}`"


def build_report_query(
    report_name: str, sources: SourceResolver, settings: Settings = DEFAULTS
) -> str:
    """Build a self-contained query for a report view, inlining the settings (including ``as_of``) as literals."""
    view = REPORT_VIEWS[report_name]
    source_ctes = {
        name: f"SELECT {', '.join(SCHEMAS[name].names)} FROM {sources(name)}"
        for name in view.tables
    }
    *ctes, (_, final_query) = (source_ctes | view.steps(settings)).items()
    return (
        "WITH "
        + ",\n".join(f"{name} AS ({query})" for name, query in ctes)
        + f"\n{final_query}"
    )


def define_reports(
    spark: SparkSession,
    sources: SourceResolver,
    settings: Settings = DEFAULTS,
    database: str | None = None,
    reports: Sequence[str] = tuple(REPORT_VIEWS),
) -> None:
    """Create or replace the report views."""

    def create_view(report_name: str) -> None:
        spark.sql(
            f"{_build_create_clause('VIEW', report_name, database)} AS {build_report_query(report_name, sources, settings)}"
        )

    map_concurrently(create_view, reports)


def run_with_report_view(
    spark: SparkSession,
    data_dir: str,
    report_name: str,
    settings: Settings,
    build_report: Callable[[], DataFrame],
) -> DataFrame:
    """Return ``build_report()`` for the directory's current data, creating the report's temporary view concurrently."""
    create_view = partial(
        define_reports,
        spark,
        make_folder_resolver(spark, data_dir),
        settings,
        reports=[report_name],
    )
    report_df, _ = map_concurrently(operator.call, [build_report, create_view])
    return report_df


def create_case_insensitive_view(
    spark: SparkSession, relation: str, view_name: str, database: str | None = None
) -> None:
    """Create a view of a source or report with a case-insensitive collation on its categorical columns.

    Comparisons, grouping and joins then match values as the reports do, so ``cost_type = 'projected '`` matches
    ``Projected``. Values are returned as stored, and identifiers still require an exact match.
    """
    select_exprs = (
        (
            f"`{name}` COLLATE {sql.CASE_INSENSITIVE_COLLATION} AS `{name}`"
            if name.lower() in CATEGORICAL_COLUMNS
            else f"`{name}`"
        )
        for name in spark.sql(f"SELECT * FROM {relation}").columns
    )
    spark.sql(
        f"{_build_create_clause('VIEW', view_name, database)} AS SELECT {', '.join(select_exprs)} FROM {relation}"
    )


def create_functions(
    spark: SparkSession, settings: Settings = DEFAULTS, database: str | None = None
) -> None:
    """Create or replace the scalar SQL functions. Spark inlines them, so they add no call overhead."""
    county_by_prefix = {county.prefix: county.name for county in settings.land.counties}
    functions = {
        "base_parcel(number STRING)": (
            "The parcel that a piece was split from.",
            sql.base_parcel("number"),
        ),
        "review_parcel(number STRING)": (
            "The number that reviews file a piece under.",
            sql.review_parcel_number("number"),
        ),
        "state_of(number STRING)": (
            "The state that a parcel number encodes, or null.",
            sql.lookup_prefix("number", settings.land.state_prefixes),
        ),
        "county_of(number STRING)": (
            "The county that a parcel number encodes, or null.",
            sql.lookup_prefix("number", county_by_prefix),
        ),
        "money_text(amount DECIMAL(38, 12))": (
            "An amount as the budget prints it.",
            sql.format_money("amount"),
        ),
    }
    for signature, (comment, body) in functions.items():
        create_clause = _build_create_clause("FUNCTION", signature, database)
        spark.sql(
            f"{create_clause} RETURNS STRING DETERMINISTIC COMMENT {sql.literal(comment)} RETURN {body}"
        )


def create_functions_and_views(
    spark: SparkSession,
    sources: SourceResolver,
    settings: Settings = DEFAULTS,
    database: str | None = None,
) -> None:
    """Create the SQL functions, the report views, and a ``<name>_caseless`` view for every source table and report."""
    create_functions(spark, settings, database)
    define_reports(spark, sources, settings, database)
    relations = {name: sources(name) for name in SCHEMAS}
    relations |= {
        name: f"{database}.{name}" if database else name for name in REPORT_VIEWS
    }
    map_concurrently(
        lambda name: create_case_insensitive_view(
            spark, relations[name], f"{name}_caseless", database
        ),
        list(relations),
    )


def _build_create_clause(object_type: str, name: str, database: str | None) -> str:
    return (
        f"CREATE OR REPLACE {object_type} {database}.{name}"
        if database
        else f"CREATE OR REPLACE TEMPORARY {object_type} {name}"
    )

"""CLI to run queries, load and validate sources, publish views, refresh reports and run streaming jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from acreline.catalog import QUERIES
from acreline.jobs.counties import county_budget
from acreline.jobs.history import measure_history, scheduled_run
from acreline.jobs.queries import load_sources, refresh_all_reports
from acreline.jobs.refresh import (
    catalog_reports,
    publish_reports,
    report_sizes,
    stored_reports,
)
from acreline.jobs.validation import validate
from acreline.session import build_session
from acreline.settings import DEFAULTS, Settings, moment
from acreline.sources.formats import EXPORT_OPTIONS
from acreline.sources.schemas import SCHEMAS
from acreline.sources.store import StoredTable, tables_under
from acreline.sources.tables import Tables
from acreline.sources.warehouse import output_schema
from acreline.streaming.live_table import read_source_stream
from acreline.streaming.queries import LIVE_TABLES
from acreline.views import publishing


def _load_settings_file(path: str) -> Settings:
    try:
        return Settings.from_json(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_settings(arguments: argparse.Namespace) -> Settings:
    return replace(
        arguments.settings, as_of=arguments.as_of or arguments.settings.as_of
    )


def _list(_arguments: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.save(
            arguments.output,
            format=arguments.format,
            **EXPORT_OPTIONS[arguments.format],
        )
    else:
        df.show(arguments.show)


def _load_tables(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    schema = arguments.schema
    return (
        Tables.from_catalog(spark, schema)
        if schema
        else Tables.from_folder(spark, arguments.data)
    )


def _run(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.query]
    options = (
        {"settings": _resolve_settings(arguments)}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(build_session(), arguments.data, **options), arguments)


def _run_county_budget(arguments: argparse.Namespace) -> None:
    _write_or_show(
        county_budget(
            build_session(),
            arguments.schema,
            arguments.counties,
            _resolve_settings(arguments),
        ),
        arguments,
    )


def _run_load(arguments: argparse.Namespace) -> None:
    counts_df = load_sources(
        build_session(),
        arguments.data,
        arguments.schema,
        arguments.buckets,
        _resolve_settings(arguments),
    )
    counts_df.groupBy("table_name").sum("row_count").show(truncate=False)


def _run_views(arguments: argparse.Namespace) -> None:
    spark, schema = build_session(), arguments.schema
    _load_tables(spark, arguments).check(*SCHEMAS)
    resolver = (
        publishing.make_catalog_resolver(schema)
        if schema
        else publishing.make_folder_resolver(spark, arguments.data)
    )
    publishing.create_functions_and_views(
        spark,
        resolver,
        _resolve_settings(arguments),
        output_schema(spark, arguments.database, "views"),
    )


def _run_refresh(arguments: argparse.Namespace) -> None:
    spark = build_session()
    settings = _resolve_settings(arguments)
    database = arguments.database
    if not arguments.schema:
        sizes_df = refresh_all_reports(
            spark,
            arguments.data,
            arguments.output,
            settings=settings,
            database=database,
        )
    elif database:
        scheduled_run(
            spark, arguments.schema, database, arguments.as_of or "now", settings
        )
        sizes_df = report_sizes(catalog_reports(spark, database))
    else:
        raise ValueError(
            "a run from a catalog schema stores its reports and snapshots in a --database"
        )
    sizes_df.show(truncate=False)


def _run_history(arguments: argparse.Namespace) -> None:
    history_df = measure_history(build_session(), arguments.database)
    history_df.orderBy(
        history_df.as_of_date.desc(), "report", "segment", "report_year"
    ).show(arguments.show, False)


def _run_expired(arguments: argparse.Namespace) -> None:
    for table in tables_under(build_session(), arguments.output):
        for folder in table.expired_folders():
            print(folder)


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    database = arguments.database
    reports = (
        catalog_reports(spark, database)
        if database
        else stored_reports(spark, arguments.output)
    )
    publish_reports(reports)
    publishing.create_functions(spark, _resolve_settings(arguments))
    for name in reports:
        publishing.create_case_insensitive_view(spark, name, f"{name}_caseless")
    spark.sql(arguments.statement).show(arguments.show, truncate=False)


def _run_validate(arguments: argparse.Namespace) -> None:
    spark = build_session()
    validate(
        _load_tables(spark, arguments),
        StoredTable(spark, f"{arguments.output}/source_findings"),
    ).show(truncate=False)


def _run_follow(arguments: argparse.Namespace) -> None:
    spark = build_session()
    table_cls = LIVE_TABLES[arguments.table]
    live_table = table_cls(
        spark,
        arguments.output,
        Tables.from_folder(spark, arguments.data),
        _resolve_settings(arguments),
    )
    stream_df = read_source_stream(
        spark, arguments.data, table_cls.source, arguments.files_per_batch
    )
    live_table.start(stream_df, arguments.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    data_options = argparse.ArgumentParser(add_help=False)
    data_options.add_argument(
        "--data",
        required=True,
        help="folder that holds the source tables as <name>.parquet",
    )
    source_options = argparse.ArgumentParser(add_help=False)
    exclusive_group = source_options.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument(
        "--data", help="folder that holds the source tables as <name>.parquet"
    )
    exclusive_group.add_argument(
        "--schema", help="catalog schema that holds the source tables"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="folder for the stored tables"
    )
    database_options = argparse.ArgumentParser(add_help=False)
    database_options.add_argument(
        "--database", required=True, help="catalog schema for the results"
    )
    storage_options = argparse.ArgumentParser(add_help=False)
    exclusive_group = storage_options.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument(
        "--database", help="catalog schema for the reports, as ordinary tables"
    )
    exclusive_group.add_argument(
        "--output", help="folder for the reports, as numbered versions"
    )
    export_options = argparse.ArgumentParser(add_help=False)
    export_options.add_argument(
        "--output",
        help="a new folder to export the whole result to, instead of printing",
    )
    export_options.add_argument("--format", default="parquet", choices=EXPORT_OPTIONS)
    settings_options = argparse.ArgumentParser(add_help=False)
    settings_options.add_argument(
        "--as-of",
        type=moment,
        help="the time to report as of, such as 2023-06-01, or 'now'",
    )
    settings_options.add_argument(
        "--settings",
        type=_load_settings_file,
        default=DEFAULTS,
        help="JSON file of changed rules",
    )
    show_options = argparse.ArgumentParser(add_help=False)
    show_options.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="acreline", description="Land-title planning on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the queries").set_defaults(action=_list)

    run_parser = subparsers.add_parser(
        "run",
        parents=[data_options, settings_options, show_options, export_options],
        help="show or export one query",
    )
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from 'acreline list'"
    )
    run_parser.set_defaults(action=_run)

    load_parser = subparsers.add_parser(
        "load",
        parents=[data_options, settings_options],
        help="store the sources by county and by tract",
    )
    load_parser.add_argument(
        "--schema", required=True, help="catalog schema to store the source tables in"
    )
    load_parser.add_argument(
        "--buckets", type=int, help="how many buckets the rights and tracts get"
    )
    load_parser.set_defaults(action=_run_load)

    county_parser = subparsers.add_parser(
        "county-budget",
        parents=[settings_options, show_options, export_options],
        help="budget some counties",
    )
    county_parser.add_argument("counties", nargs="+", metavar="county")
    county_parser.add_argument(
        "--schema", required=True, help="catalog schema that 'acreline load' filled"
    )
    county_parser.set_defaults(action=_run_county_budget)

    views_parser = subparsers.add_parser(
        "views",
        parents=[source_options, database_options, settings_options],
        help="publish views and functions",
    )
    views_parser.set_defaults(action=_run_views)

    validate_parser = subparsers.add_parser(
        "validate",
        parents=[source_options, output_options],
        help="check the source tables",
    )
    validate_parser.set_defaults(action=_run_validate)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[source_options, storage_options, settings_options],
        help="rebuild the six reports; from a schema, as of now by default and with dated snapshots",
    )
    refresh_parser.set_defaults(action=_run_refresh)

    history_parser = subparsers.add_parser(
        "history",
        parents=[database_options, show_options],
        help="compare the dated snapshots",
    )
    history_parser.set_defaults(action=_run_history)

    expired_parser = subparsers.add_parser(
        "expired",
        parents=[output_options],
        help="list the folders that no stored table needs",
    )
    expired_parser.set_defaults(action=_run_expired)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[storage_options, settings_options, show_options],
        help="query the stored reports by name",
    )
    sql_parser.add_argument("statement", help="a Spark SQL query")
    sql_parser.set_defaults(action=_run_sql)

    follow_parser = subparsers.add_parser(
        "follow",
        parents=[data_options, output_options, settings_options],
        help="keep a live table current",
    )
    follow_parser.add_argument("table", choices=LIVE_TABLES)
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    follow_parser.add_argument(
        "--files-per-batch", type=int, help="take in at most this many files at a time"
    )
    follow_parser.set_defaults(action=_run_follow)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with an error message on a missing table, schema error or invalid setting."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("acreline").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        sys.exit(f"acreline: {error}")

"""Entry points that refresh a live table from the files in ``data_dir`` and return its contents.

Reuse the same ``output_dir`` to process only the files added since the last run. If it is omitted, the table
is built from scratch in a new directory on shared storage. To process a directory continuously, use the table's
class and :meth:`~acreline.streaming.live_table.LiveTable.start`.
"""

from pyspark.sql import DataFrame, SparkSession

from acreline.settings import DEFAULTS, Settings
from acreline.sources.tables import Tables
from acreline.sources.workspace import new_work_path
from acreline.streaming import aggregates
from acreline.streaming.ingest import RightsIngest
from acreline.streaming.live_table import LiveTable, read_source_stream
from acreline.streaming.ratios import CountyRatios
from acreline.streaming.sessions import AnalystSessions

LIVE_TABLES = {
    table_cls.name: table_cls
    for table_cls in (
        RightsIngest,
        AnalystSessions,
        aggregates.AnalystDailyCounts,
        aggregates.BestTitles,
        aggregates.WorkflowProgress,
        CountyRatios,
        aggregates.ReviewDeadlines,
    )
}


def _process_available_files(
    kind: type[LiveTable],
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    output_dir: str | None,
) -> DataFrame:
    table = kind(
        spark,
        output_dir or new_work_path(spark, "stream"),
        Tables.from_folder(spark, data_dir),
        settings,
    )
    return table.catch_up(read_source_stream(spark, data_dir, kind.source))


def stream_rights_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine each incoming right exactly once, and return the validation outcome of every right."""
    return _process_available_files(RightsIngest, spark, data_dir, DEFAULTS, output_dir)


def stream_analyst_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return each user's work sessions, a finer-grained measure of time spent than active days."""
    return _process_available_files(
        AnalystSessions, spark, data_dir, DEFAULTS, output_dir
    )


def stream_analyst_daily_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Process new rights and return the number entered per analyst per day."""
    return _process_available_files(
        aggregates.AnalystDailyCounts, spark, data_dir, settings, output_dir
    )


def stream_best_title(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Process new orders and return each parcel's best title."""
    return _process_available_files(
        aggregates.BestTitles, spark, data_dir, settings, output_dir
    )


def stream_workflow_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Process new workflow rows and return each parcel's most advanced workflow status."""
    return _process_available_files(
        aggregates.WorkflowProgress, spark, data_dir, settings, output_dir
    )


def stream_rights_per_parcel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Process new rights and return the county ratios used to estimate the workload of both reviews."""
    return _process_available_files(CountyRatios, spark, data_dir, settings, output_dir)


def stream_review_deadlines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Process new schedule rows and return each parcel's review deadlines, without waiting for a full rebuild."""
    return _process_available_files(
        aggregates.ReviewDeadlines, spark, data_dir, settings, output_dir
    )

"""Queries on analysts and teams. Each reads the source tables in ``data_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from acreline.plans.staff import teams
from acreline.settings import DEFAULTS, Settings
from acreline.sources.tables import Tables
from acreline.views.publishing import run_with_report_view


def staff_taskforces(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each person's title team, assigned by ordered rules on their name and their manager's name."""
    members = teams.get_team_members(
        Tables.from_folder(spark, data_dir).staff, settings.staff
    )
    return members.select(
        "user_id", "user_name", "reports_to", "taskforce", "active_status"
    )


def management_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rights entered by each person and by their direct and indirect reports."""
    return teams.compute_management_rollup(
        Tables.from_folder(spark, data_dir), settings.staff
    )

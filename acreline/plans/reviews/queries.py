"""Queries on ownership reviews. Each reads the source tables in ``data_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from acreline.operators.concurrency import map_concurrently
from acreline.plans.land.acreage import aggregate_acreage
from acreline.plans.reviews import assignment
from acreline.plans.staff.teams import get_review_teams
from acreline.settings import DEFAULTS, Settings
from acreline.settings.reviews import TIL, WBCO
from acreline.sources.tables import Tables, read_planning_table
from acreline.views.publishing import (
    REPORT_VIEWS,
    define_reports,
    make_folder_resolver,
    run_with_report_view,
)

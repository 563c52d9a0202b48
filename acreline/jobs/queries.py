"""Entry points for the scheduled jobs. By default, each writes its output to a new path on shared storage."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from acreline.jobs import validation
from acreline.settings import DEFAULTS, Settings
from acreline.sources import layout
from acreline.sources.tables import Tables, register_sources
from acreline.sources.workspace import new_work_path

QUARTERLY_RUNS = (datetime(2023, 6, 1), datetime(2023, 9, 1), datetime(2023, 12, 1))

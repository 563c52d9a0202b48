"""Milestone dates from the production and draft (sandbox) schedules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    datediff,
    explode,
    isnotnull,
    lit,
    when,
)

from acreline.functions.text import is_one_of, canonicalize
from acreline.operators.joins import skew_join
from acreline.settings.reviews import ReviewRules

PRODUCTION, SANDBOX = "production", "sandbox"


def get_earliest_milestone_dates(
    milestones: DataFrame, milestone: str, **schedules: str
) -> DataFrame:
    """Return each well's earliest date for a milestone, with one column per ``column=schedule`` argument.

    The earliest date is used because rescheduled wells keep their old rows. Wells with no date in any
    of the schedules are omitted.
    """
    is_requested = is_one_of("milestone", milestone) & is_one_of(
        "schedule_name", *schedules.values()
    )
    min_date_exprs = [
        F.min(when(is_one_of("schedule_name", schedule), col("start_date"))).alias(
            column
        )
        for column, schedule in schedules.items()
    ]
    return (
        milestones.filter(is_requested & isnotnull("start_date"))
        .groupBy("well_uid")
        .agg(*min_date_exprs)
    )


def promote_schedule(milestones: DataFrame, schedule: str) -> DataFrame:
    """Filter milestones to ``schedule`` and relabel them as the production schedule."""
    return milestones.filter(is_one_of("schedule_name", schedule)).withColumn(
        "schedule_name", lit(PRODUCTION)
    )


def stale_map_dates(
    wells: DataFrame, milestones: DataFrame, rules: ReviewRules
) -> DataFrame:
    """Find drilling or sales map dates that differ from the well's earliest date in the production schedule.

    The comparison is null-safe: a date that is null on only one side counts as a mismatch.
    """
    date_cols = {
        rules.wbco.milestone: "map_drill_date",
        rules.til.milestone: "map_sales_date",
    }
    dates_by_milestone = create_map(
        *(
            expr
            for name, column in date_cols.items()
            for expr in (lit(name), col(column))
        )
    )
    map_dates = wells.filter(isnotnull("well_uid")).select(
        "well_uid", explode(dates_by_milestone).alias("milestone", "map_date")
    )
    scheduled_dates = (
        milestones.filter(is_one_of("schedule_name", PRODUCTION))
        .groupBy("well_uid", canonicalize("milestone", date_cols).alias("milestone"))
        .agg(F.min("start_date").alias("scheduled_date"))
    )
    return (
        skew_join(
            map_dates.distinct(), scheduled_dates, ["well_uid", "milestone"], "left"
        )
        .filter("map_date IS DISTINCT FROM scheduled_date")
        .withColumn("slip_days", datediff("scheduled_date", "map_date"))
    )

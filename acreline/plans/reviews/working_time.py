"""Analyst calendars and capacity. Workdays are Monday to Friday, indexed from 0 at a starting Monday."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    datediff,
    element_at,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
)

WORKDAYS_PER_WEEK = 5


def with_availability_intervals(
    analysts: DataFrame, availability: DataFrame, start_monday: date
) -> DataFrame:
    """Add ``stretches``, an array of each analyst's availability intervals.

    An interval holds its first workday (``day``), the fraction of each day worked (``rate``) and the cumulative
    capacity at its start (``before``).

    Where periods overlap, the lowest work share applies. Periods with a null date, an end before their start or a
    share outside [0, 1] are ignored. Analysts work full time on days not covered by a period.
    """
    period = struct(
        greatest(workdays_before(col("from_date"), start_monday), lit(0)).alias(
            "first"
        ),
        workdays_before(date_add("to_date", 1), start_monday).alias("end"),
        col("work_share").cast("double").alias("rate"),
    )
    periods = (
        availability.dropna(subset=["from_date", "to_date"])
        .filter(col("work_share").between(0, 1) & (period["first"] < period["end"]))
        .groupBy("user_id")
        .agg(collect_set(period).alias("periods"))
    )
    analyst_periods = coalesce("periods", array())

    def build_interval(day: Column, prior_capacity: Column) -> Column:
        active_periods = F.filter(
            analyst_periods, lambda p: (p["first"] <= day) & (day < p["end"])
        )
        rate = coalesce(array_min(active_periods["rate"]), lit(1.0))
        return array(
            struct(day.alias("day"), rate.alias("rate"), prior_capacity.alias("before"))
        )

    def append_interval(acc: Column, day: Column) -> Column:
        return concat(
            acc, build_interval(day, _cumulative_capacity(element_at(acc, -1), day))
        )

    boundary_days = sort_array(
        array_remove(array_union(analyst_periods["first"], analyst_periods["end"]), 0)
    )
    intervals = aggregate(
        boundary_days, build_interval(lit(0).cast("long"), lit(0.0)), append_interval
    ).alias("stretches")
    return analysts.join(periods, "user_id", "left").select(
        *analysts.columns, intervals
    )


def workdays_before(day: Column, start_monday: date) -> Column:
    """Count the workdays in ``[start_monday, day)``. This is also the index of the first workday on or after ``day``."""
    days = datediff(day, lit(start_monday))
    return floor(days / 7) * WORKDAYS_PER_WEEK + least(
        pmod(days, 7), lit(WORKDAYS_PER_WEEK)
    )


def capacity_before(workday: Column) -> Column:
    """Return the cumulative capacity of the row's ``stretches`` before ``workday``."""
    return _cumulative_capacity(
        _last_interval(
            F.filter("stretches", lambda interval: interval["day"] <= workday)
        ),
        workday,
    )


def finish_date(workload: Column, start_monday: date) -> Column:
    """Return the first working date on which cumulative capacity reaches ``workload``, or null if ``stretches`` is null."""
    finish_interval = _last_interval(
        F.filter("stretches", lambda interval: interval["before"] < workload)
    )
    day_offset = (
        ceil((workload - finish_interval["before"]) / finish_interval["rate"]) - 1
    )
    workday = when(
        isnotnull("stretches"), coalesce(finish_interval["day"] + day_offset, lit(0))
    )
    days = floor(workday / WORKDAYS_PER_WEEK) * 7 + workday % WORKDAYS_PER_WEEK
    return date_add(lit(start_monday), days.cast("int"))


def _cumulative_capacity(interval: Column, workday: Column) -> Column:
    return interval["before"] + (workday - interval["day"]) * interval["rate"]


def _last_interval(intervals: Column) -> Column:
    return try_element_at(intervals, lit(-1))

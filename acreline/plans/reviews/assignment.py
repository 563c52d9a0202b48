"""Assign each review an analyst, a queue position and a completion week.

Reviews with the same deadline and workdays are interchangeable, so they are grouped into lots. Workdays are estimated
per county, so the number of lots is bounded by the dates and counties, regardless of the parcel count.

1. Running sums over each team's pooled capacity admit the maximum number of reviews that can finish on time.
2. :mod:`~acreline.plans.reviews.sharing` allocates each lot's reviews among the analysts.
3. Each analyst's late reviews are merged into their queue at the earliest position that makes no on-time review late.
4. A running sum of workdays over each queue gives the finish dates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    sort_array,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from acreline.operators.joins import skew_join
from acreline.operators.running import with_row_number, with_running_aggregates
from acreline.plans.reviews.deadlines import PARCEL_KEY
from acreline.plans.reviews.sharing import BOOKINGS_SCHEMA, TOLERANCE, share_lots
from acreline.plans.reviews.working_time import (
    finish_date,
    capacity_before,
    with_availability_intervals,
    workdays_before,
)
from acreline.sources.schemas import PLANNING_SCHEMAS, create_empty_df
from acreline.sources.workspace import materialized

# A review counts as complete when its remaining work is at most this many workdays.
COMPLETION_TOLERANCE_WORKDAYS = 1e-6

_LOT_KEYS = ["category", "due_day", "workdays"]
_ANALYST_KEYS = ["category", "user_id"]


def estimate_review_workdays(combined_reviews: DataFrame) -> DataFrame:
    """Return ``workdays`` per track and parcel: the maximum estimate, falling back to the track mean, then 0."""
    reviews = materialized(
        combined_reviews.groupBy(*PARCEL_KEY, "ooc_review_date").agg(
            F.max("analyst_workdays_per_parcel").alias("estimate")
        )
    )
    # Safe to broadcast: there is only one row per track.
    track_means = materialized(
        reviews.groupBy("category").agg(avg("estimate").alias("mean"))
    )
    return reviews.join(broadcast(track_means), "category").select(
        *PARCEL_KEY,
        "ooc_review_date",
        coalesce("estimate", "mean", lit(0.0)).alias("workdays"),
    )


def assign_reviews(
    reviews: DataFrame,
    analysts: DataFrame,
    today: date,
    availability: DataFrame | None = None,
) -> DataFrame:
    """Add ``user_id``, ``work_order``, ``finish_date``, ``week_start`` and ``on_time`` to each review.

    ``reviews`` is the output of :func:`estimate_review_workdays`. ``analysts`` holds ``(category, user_id)``, and
    ``availability`` holds their absences and part-time periods. Analysts work through their queues with no idle
    time, starting on the first Monday on or after ``today``. ``week_start`` is the Monday of the week in which a
    review finishes. Reviews in a track with no analysts are returned unassigned.
    """
    start_monday = today + timedelta(days=-today.weekday() % 7)
    if availability is None:
        availability = create_empty_df(
            reviews.sparkSession, PLANNING_SCHEMAS["staff_availability"]
        )
    calendars = materialized(
        with_availability_intervals(
            analysts.select(*_ANALYST_KEYS), availability, start_monday
        )
    )

    dated_reviews = reviews.withColumn(
        "due_day", workdays_before(date_add("ooc_review_date", 1), start_monday)
    )
    numbered_reviews = with_row_number(
        dated_reviews, "position", order=[*_LOT_KEYS, "parcel_number"]
    )
    lot_counts = numbered_reviews.groupBy(*_LOT_KEYS).agg(
        F.min("position").alias("first_position"), count("*").alias("reviews")
    )
    lots = materialized(with_admitted_counts(lot_counts, calendars))
    allocations = (
        lots.groupBy("category")
        .cogroup(calendars.groupBy("category"))
        .applyInPandas(share_lots, BOOKINGS_SCHEMA)
    )
    lot_allocations = allocations.join(
        lots.select(*_LOT_KEYS, "first_position"), ["category", "first_position"]
    )
    bookings = _sequence_bookings(
        lot_allocations.join(calendars, _ANALYST_KEYS).withColumn(
            "supplied", capacity_before(col("due_day"))
        )
    )

    matching_booking = try_element_at(
        F.filter(
            "bookings", lambda booking: booking["from_position"] <= col("position")
        ),
        lit(-1),
    )
    booked_reviews = (
        skew_join(numbered_reviews, bookings, _LOT_KEYS, "left")
        .withColumn("booking", matching_booking)
        .select(*numbered_reviews.columns, "booking.*")
    )
    cumulative_late_work = col("before") + (
        col("position") - col("from_position") + 1
    ) * col("workdays")
    reviews_with_delay = booked_reviews.withColumn(
        "delay",
        when(col("punctual"), col("spare") + TOLERANCE).otherwise(cumulative_late_work),
    )
    running_sums = {"work_order": ("sum", lit(1)), "through": ("sum", col("workdays"))}
    scheduled_reviews = with_running_aggregates(
        materialized(reviews_with_delay),
        running_sums,
        ["delay", "punctual", "turn", "position"],
        _ANALYST_KEYS,
    )
    return (
        skew_join(scheduled_reviews, calendars, _ANALYST_KEYS, "left")
        .withColumn(
            "finish_date",
            finish_date(col("through") - COMPLETION_TOLERANCE_WORKDAYS, start_monday),
        )
        .select(
            *reviews.columns,
            "user_id",
            when(isnotnull("user_id"), col("work_order")).alias("work_order"),
            "finish_date",
            trunc("finish_date", "week").alias("week_start"),
            coalesce(col("finish_date") <= col("ooc_review_date"), lit(False)).alias(
                "on_time"
            ),
        )
    )


def with_admitted_counts(lots: DataFrame, calendars: DataFrame) -> DataFrame:
    """Add ``admitted``, the number of reviews in each lot that fit within the team's pooled capacity.

    Reviews are admitted shortest first to maximize the count. The unavoidable late work is the maximum excess of
    work due over capacity at any deadline. A lot's reviews are admitted as long as adding them to all shorter
    reviews, and to earlier reviews of the same size, does not increase that excess.
    """
    upcoming_lots = lots.filter("due_day > 0")
    deadlines = (
        upcoming_lots.select("category", "due_day")
        .distinct()
        .join(calendars, "category")
    )
    team_capacity = deadlines.groupBy("category", "due_day").agg(
        F.sum(capacity_before(col("due_day"))).alias("supply")
    )
    distinct_sizes = collect_set("workdays").over(Window.partitionBy("category"))
    size_window = Window.partitionBy("category", "size")
    forward_window = size_window.orderBy("due_day")
    reverse_window = size_window.orderBy(desc("due_day"))
    same_size_work = col("own")
    excess = col("excess")
    overflow = greatest(
        F.max(excess + same_size_work).over(forward_window),
        F.max(excess).over(reverse_window) + same_size_work,
        lit(0),
    )
    admissible_work = (
        same_size_work - overflow + greatest(F.max(excess).over(size_window), lit(0))
    )
    admitted_counts = (
        upcoming_lots.withColumn("sizes", distinct_sizes)
        .withColumn("size", explode("sizes"))
        .groupBy("category", "size", "due_day")
        .agg(
            expr("sum(if(workdays < size, workdays * reviews, 0)) AS shorter"),
            expr("sum(if(workdays = size, workdays * reviews, 0)) AS own"),
        )
        .join(team_capacity, ["category", "due_day"])
        .withColumns(
            {
                "own": F.sum(same_size_work).over(forward_window),
                "excess": F.sum("shorter").over(forward_window) - col("supply"),
            }
        )
        .withColumn("taken", floor(try_divide(admissible_work + TOLERANCE, "size")))
        .withColumn(
            "admitted", col("taken") - lag("taken", default=0).over(forward_window)
        )
        .selectExpr("category", "due_day", "size AS workdays", "admitted")
    )
    default_admitted = when(col("due_day") > 0, col("reviews")).otherwise(0)
    return lots.join(admitted_counts, _LOT_KEYS, "left").withColumn(
        "admitted", least(coalesce("admitted", default_admitted), "reviews")
    )


def _sequence_bookings(bookings: DataFrame) -> DataFrame:
    """Collect each lot's ``bookings`` into an array sorted by ``from_position``, the first review each one covers.

    ``before`` is the workdays queued ahead of a booking with the same analyst and ``punctual`` flag. For an on-time
    booking, ``spare`` is its slack: the workdays of late work that can precede it without making it or a
    subsequent booking late.
    """
    workload = col("reviews") * col("workdays")
    queue_window = Window.partitionBy(*_ANALYST_KEYS, "punctual")
    lot_window = Window.partitionBy(*_LOT_KEYS).orderBy(
        desc("punctual"), "user_id", "turn"
    )
    booking_struct = struct(
        "from_position", "user_id", "punctual", "turn", "before", "spare"
    )
    return (
        bookings.withColumn(
            "before", F.sum(workload).over(queue_window.orderBy("turn")) - workload
        )
        .withColumn(
            "spare",
            F.min(col("supplied") - col("before") - workload).over(
                queue_window.orderBy(desc("turn"))
            ),
        )
        .withColumn(
            "from_position",
            col("first_position") + F.sum("reviews").over(lot_window) - col("reviews"),
        )
        .groupBy(*_LOT_KEYS)
        .agg(sort_array(collect_list(booking_struct)).alias("bookings"))
    )

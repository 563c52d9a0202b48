"""Sessionization: group each user's entries into work sessions separated by an inactivity gap.

Spark's session window requires a watermark, which drops late rows, and processes all of a user's rows in one task.
This module instead uses time buckets as wide as the maximum gap. A user's entries in one bucket always share a
session, so they are pre-aggregated to one interval per bucket before any window function runs. The number of
intervals per user is then bounded by the time range rather than the row count.
"""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    hour,
    isnotnull,
    isnull,
    minute,
    sequence,
    to_date,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from acreline.operators.joins import skew_join
from acreline.sources.schemas import SCHEMAS
from acreline.sources.store import KeyedTable
from acreline.sources.workspace import held
from acreline.streaming.ingest import RightsArchive, collect_distinct_dates, unseen
from acreline.streaming.live_table import LiveTable

MAX_PAUSE_MINUTES = 30

_ENTRY_COLUMNS = ["right_id", "tract_id", "created_by_id", "created_at"]
_SESSION_KEY = ["created_by_id", "session_start"]
_SESSION_SCHEMA = """created_by_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
                     right_count bigint, tract_count bigint"""


def _time_bucket(ts_col: str) -> Column:
    minutes = (
        unix_date(to_date(ts_col)).cast("bigint") * 24 + hour(ts_col)
    ) * 60 + minute(ts_col)
    return floor(minutes / MAX_PAUSE_MINUTES)


def get_affected_sessions(entries: DataFrame, stored_sessions: DataFrame) -> DataFrame:
    """Return the start and end of every session that the new entries create, extend, fall within or merge.

    ``absorbed`` lists the start times of stored sessions that were merged in and whose keys are now obsolete.
    """
    new_intervals = entries.groupBy(
        "created_by_id", _time_bucket("created_at").alias("slot")
    ).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
    )
    old_intervals = skew_join(
        stored_sessions,
        entries.select("created_by_id").distinct(),
        "created_by_id",
        "left_semi",
    )
    user_window = Window.partitionBy("created_by_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = isnotnull("slot")
    return (
        new_intervals.unionByName(old_intervals, allowMissingColumns=True)
        .withColumn(
            "after_pause",
            col("session_start") > prev_max_end + timedelta(minutes=MAX_PAUSE_MINUTES),
        )
        .withColumn("pauses", count_if("after_pause").over(user_window))
        .groupBy("created_by_id", "pauses")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            collect_list(when(~is_new, col("session_start"))).alias("old_starts"),
            bool_or(is_new).alias("touched"),
        )
        .filter("touched")
        .selectExpr(
            *_SESSION_KEY,
            "session_end",
            "array_remove(old_starts, session_start) AS absorbed",
        )
    )


def add_session_counts(sessions: DataFrame, entries: DataFrame) -> DataFrame:
    """Count already deduplicated ``entries`` and distinct tracts per session, using an equi-join on time buckets."""
    buckets = sessions.select(
        *_SESSION_KEY,
        "session_end",
        explode(
            sequence(_time_bucket("session_start"), _time_bucket("session_end"))
        ).alias("slot"),
    )
    return (
        skew_join(
            entries.withColumn("slot", _time_bucket("created_at")),
            buckets,
            ["created_by_id", "slot"],
        )
        .groupBy(*_SESSION_KEY, "session_end")
        .agg(
            count("*").alias("right_count"),
            count_distinct("tract_id").alias("tract_count"),
        )
    )


class AnalystSessions(LiveTable):
    """Work sessions for each user. Each batch rewrites only the sessions it affects."""

    name = "analyst_sessions"
    source = "ownership_rights"

    @cached_property
    def _entries(self) -> RightsArchive:
        fields = [SCHEMAS[self.source][name] for name in _ENTRY_COLUMNS]
        return RightsArchive(self.spark, f"{self.folder}/entries", fields)

    @cached_property
    def _sessions(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/sessions",
            _SESSION_KEY,
            StructType.fromDDL(_SESSION_SCHEMA),
        )

    def updates(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(*_ENTRY_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(unseen(batch_df, self._entries)) as new_entries:
            self._entries.append(new_entries)
        # Use the full batch, not just the new entries, so that a replay recovers from a failure between the two writes.
        with held(get_affected_sessions(batch_df, self._sessions.read())) as affected:
            start_day, end_day = (
                unix_date(to_date(bound)) for bound in ("session_start", "session_end")
            )
            session_dates = explode(
                transform(sequence(start_day, end_day), date_from_unix_date)
            )
            entries = self._entries.read(
                collect_distinct_dates(
                    affected.select(session_dates.alias("day")), "day"
                )
            )
            obsolete_keys = affected.select(
                "created_by_id", explode("absorbed").alias("session_start")
            )
            changes = add_session_counts(affected, entries).unionByName(
                obsolete_keys, allowMissingColumns=True
            )
            self._sessions.merge(
                changes.withColumn("gone", isnull("session_end")), deleted="gone"
            )

    def read(self) -> DataFrame:
        return self._sessions.read()

"""Live tables that run a batch report's aggregation as a streaming query and upsert the changed groups."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from acreline.functions.choices import min_struct, nulls_last_sort_keys
from acreline.plans.orders.ledger import is_valid_order_status, get_top_ranked_orders
from acreline.plans.orders.workflow import workflow_progress
from acreline.plans.reviews.deadlines import PARCEL_KEY, first_event, with_deadlines
from acreline.plans.reviews.footprint import WELL_KEY, event_contacts, review_milestones
from acreline.plans.staff.productivity import analyst_days, daily_entries
from acreline.sources.store import KeyedTable
from acreline.sources.workspace import held
from acreline.streaming.live_table import LiveTable


class AnalystDailyCounts(LiveTable):
    """Daily counts of rights entered by each team analyst. Late-arriving rights count toward their entry date."""

    name = "analyst_daily_counts"
    source = "ownership_rights"

    @cached_property
    def _days(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/days", key=["created_by_id", "work_date"]
        )

    def updates(self, source_df: DataFrame) -> DataFrame:
        return daily_entries(source_df, self.settings)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df) as daily_counts:
            self._days.merge(
                analyst_days(daily_counts, self.tables.staff, self.settings.staff)
            )

    def read(self) -> DataFrame:
        return self._days.read()


class BestTitles(LiveTable):
    """The top-ranked title order for each parcel.

    If that order is void, the parcel's row is deleted. The order remains in the streaming state, so only a
    higher-ranked order can restore the row.
    """

    name = "best_titles"
    source = "title_orders"

    @cached_property
    def _titles(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/titles", key=["parcel_number"])

    def updates(self, source_df: DataFrame) -> DataFrame:
        return get_top_ranked_orders(source_df, self.settings)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_void = ~is_valid_order_status("title_tracker_status", self.settings.orders)
        self._titles.merge(batch_df.withColumn("is_void", is_void), deleted="is_void")

    def read(self) -> DataFrame:
        return self._titles.read()


class WorkflowProgress(LiveTable):
    """Each parcel's most advanced workflow status, with its row count and last change."""

    name = "workflow_progress"
    source = "parcel_workflow"

    @cached_property
    def _parcels(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/parcels", key=["parcel_number"])

    def updates(self, source_df: DataFrame) -> DataFrame:
        return workflow_progress(source_df, self.settings.orders)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._parcels.merge(batch_df)

    def read(self) -> DataFrame:
        return self._parcels.read()


class ReviewDeadlines(LiveTable):
    """Review deadlines for each parcel. New schedule rows can only move a deadline earlier.

    The streaming state holds the earliest milestone per well. Each batch recomputes only the parcels linked to
    its wells, and upserts only those whose deadline changed.
    """

    name = "review_deadlines"
    source = "milestones"

    @cached_property
    def _deadlines(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/deadlines", key=PARCEL_KEY)

    def updates(self, source_df: DataFrame) -> DataFrame:
        return (
            review_milestones(source_df, self.settings.reviews)
            .groupBy(*WELL_KEY)
            .agg(
                min_struct(
                    "start_date", *nulls_last_sort_keys("dev_run", "dev_run_start")
                ).alias("first")
            )
            .select(
                *WELL_KEY, "first.start_date", "first.dev_run", "first.dev_run_start"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df) as events:
            contacts = event_contacts(events, self.tables, self.settings)
            candidates = contacts.groupBy(*PARCEL_KEY).agg(first_event().alias("first"))
            if self._deadlines.exists():
                existing = self._deadlines.read().select(
                    *PARCEL_KEY, col("first").alias("stored")
                )
                candidates = candidates.join(existing, PARCEL_KEY, "left").filter(
                    "stored IS NULL OR first < stored"
                )
            self._deadlines.merge(
                with_deadlines(candidates.drop("stored"), self.settings.reviews)
            )

    def read(self) -> DataFrame:
        return self._deadlines.read().select(
            *PARCEL_KEY,
            "earliest_date",
            "earliest_well",
            "earliest_devrun",
            "ooc_review_date",
            "short_term_target_review_date",
        )

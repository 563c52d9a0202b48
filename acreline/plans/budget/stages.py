"""Stages of the title budget pipeline."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit, when

from acreline.functions.text import lookup_normalized
from acreline.operators.lists import find_skewed_groups, repartition_unless_skewed
from acreline.plans.budget import costs
from acreline.plans.budget.footprint import (
    budget_footprint,
    get_closest_contacts,
    aggregate_by_parcel,
    with_dev_runs,
)
from acreline.plans.land.acreage import aggregate_acreage
from acreline.plans.land.contacts import MAP_TABLES
from acreline.plans.land.units import is_valid_lease
from acreline.plans.orders.ledger import get_best_title
from acreline.plans.orders.prices import price_book
from acreline.plans.orders.workflow import workflow_status
from acreline.settings import Settings
from acreline.settings.orders import NO_TITLE
from acreline.sources.tables import Tables
from acreline.sources.workspace import materialized


class Budget:
    """Budget pipeline over a set of source tables. Each stage reads only the tables it needs.

    Every fact table is aggregated to one row per ``parcel_number`` before it is joined, so the joins have
    no hot keys and reuse the partitioning of the upstream aggregations. Rows are expanded per policy
    only after the last join.
    """

    def __init__(self, tables: Tables, settings: Settings) -> None:
        self.tables = tables
        self.settings = settings

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> "Budget":
        """Create a budget from the source tables in ``data_dir``."""
        return cls(Tables.from_folder(spark, data_dir), settings)

    @cached_property
    def _contacts(self) -> DataFrame:
        return materialized(
            get_closest_contacts(self.tables, self.settings), compact=True
        )

    @cached_property
    def footprint(self) -> DataFrame:
        """One row per scheduled well and parcel piece, computed once and shared across stages."""
        return with_dev_runs(self._contacts, self.tables.wells)

    def scheduled_parcels(self) -> DataFrame:
        """Return one row per base parcel, with its state, county, list columns, tier and earliest events."""
        return costs.with_state_and_county(
            aggregate_by_parcel(budget_footprint(self.tables, self.settings)),
            self.settings.land,
        )

    def measured_parcels(self) -> DataFrame:
        """Return :meth:`scheduled_parcels` with each parcel's total acreage and lists of its pieces."""
        self.tables.check(*MAP_TABLES, "parcels")
        acreage = aggregate_acreage(
            self.footprint, self.tables.parcels, by=["parcel_number"]
        )
        skewed_groups = find_skewed_groups(self._contacts, ["parcel_number"])
        parcels = aggregate_by_parcel(
            repartition_unless_skewed(self.footprint, ["parcel_number"], skewed_groups),
            skewed_groups,
        )
        return costs.with_state_and_county(parcels, self.settings.land).join(
            acreage, "parcel_number", "left"
        )

    def graded_parcels(self) -> DataFrame:
        """Return :meth:`measured_parcels` with the remaining policy inputs: available title and lease status."""
        self.tables.check(*MAP_TABLES, "parcels", "title_orders", "agreements")
        leases = (
            self.tables.agreements.filter(is_valid_lease())
            .selectExpr("gis_link AS parcel_number")
            .distinct()
        )
        title_level = lookup_normalized(
            "title_tracker_type", self.settings.orders.title_levels
        )
        is_leased = isnotnull("leased")
        return (
            self.with_title(self.measured_parcels())
            .join(leases.withColumn("leased", lit(True)), "parcel_number", "left")
            .withColumns(
                {
                    "title_rank_available": coalesce(title_level, lit(NO_TITLE)),
                    "leased": is_leased,
                    "in_all_purpose_table": when(is_leased, "Yes").otherwise("No"),
                }
            )
        )

    def priced_parcels(self, with_workflow: bool = False) -> DataFrame:
        """Return :meth:`graded_parcels` with prices and, optionally, workflow status."""
        self.tables.check(
            "cost_forecasts", *(["parcel_workflow"] if with_workflow else [])
        )
        parcels = self.graded_parcels()
        return self.with_prices(
            self.with_workflow(parcels) if with_workflow else parcels
        )

    def all_policies(self, with_workflow: bool = False) -> DataFrame:
        """Return the action and costs for each parcel and policy, including inactive policies."""
        return costs.apply_policies(
            self.priced_parcels(with_workflow), self.settings.budget.policies
        )

    def current_policy(self, with_workflow: bool = False) -> DataFrame:
        """Return one row per parcel, with its action and costs under the current policy."""
        return costs.apply_policies(
            self.priced_parcels(with_workflow), [self.settings.budget.current_policy]
        )

    def with_title(self, parcels: DataFrame) -> DataFrame:
        """Add each parcel's best title order, plan year and spend date."""
        parcels_with_title = parcels.join(
            get_best_title(self.tables.title_orders, self.settings),
            "parcel_number",
            "left",
        )
        return costs.with_timing(parcels_with_title, self.settings)

    def with_workflow(self, parcels: DataFrame) -> DataFrame:
        """Add each parcel's workflow status and its heirship charges."""
        status = workflow_status(self.tables.parcel_workflow, self.settings.orders)
        return costs.with_heirship(
            parcels.join(status, "parcel_number", "left"), self.settings
        )

    def with_prices(self, parcels: DataFrame) -> DataFrame:
        """Add each parcel's forecast prices."""
        return costs.with_prices(parcels, price_book(self.tables.cost_forecasts))

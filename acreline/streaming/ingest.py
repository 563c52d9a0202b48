"""Exactly-once ingestion of ownership rights."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, to_date, when, year
from pyspark.sql.types import StructField, StructType

from acreline.operators.joins import flag_matches
from acreline.sources.schemas import DATE, INTEGER, SCHEMAS, TEXT
from acreline.sources.store import StoredTable
from acreline.sources.tables import Tables
from acreline.sources.workspace import held
from acreline.streaming.live_table import LiveTable

ACCEPTED = "accepted"
DAY, YEAR = "created_day", "created_year"


def collect_distinct_dates(df: DataFrame, timestamp_col: str) -> list[date]:
    """Collect a column's distinct dates for scan pruning. With one value per day, the result stays small."""
    return [day for (day,) in df.select(to_date(timestamp_col)).distinct().collect()]


class RightsArchive:
    """An append-only table with one row per ``right_id``, partitioned by year and sorted by date.

    Batches are deduplicated against the table itself, which avoids unbounded streaming state. A duplicate has
    the same ``created_at`` as the original however late it arrives, so only the batch's dates are scanned and
    Parquet statistics skip the rest. Partitioning by day would create a small file for every late row.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: list[StructField]
    ) -> None:
        schema = StructType(
            [*fields, StructField(DAY, DATE), StructField(YEAR, INTEGER)]
        )
        self.table = StoredTable(spark, path, schema, keep=1)

    def read(self, dates: list[date] | None = None) -> DataFrame:
        """Read the stored rights, optionally filtered by creation date."""
        df = self.table.read()
        if dates is not None:
            df = df.filter(
                col(YEAR).isin({day.year for day in dates}) & col(DAY).isin(dates)
            )
        return df.drop(DAY, YEAR)

    def append(self, rights: DataFrame) -> None:
        """Atomically append rights that have been deduplicated with :func:`unseen` and materialized."""
        dated_rights = rights.withColumns(
            {DAY: to_date("created_at"), YEAR: year("created_at")}
        )
        self.table.append(dated_rights, order_by=[DAY, "right_id"], partition_by=[YEAR])


def unseen(batch_df: DataFrame, *archives: RightsArchive) -> DataFrame:
    """Deduplicate the batch by ``right_id`` and drop rights that already exist in any of the archives."""
    rights = batch_df.dropDuplicates(["right_id"])
    existing_archives = [archive for archive in archives if archive.table.exists()]
    dates = collect_distinct_dates(batch_df, "created_at") if existing_archives else []
    for archive in existing_archives:
        # Semi-join to the batch's IDs first to avoid shuffling the stored IDs when the batch is small.
        duplicates = archive.read(dates).join(
            batch_df.select("right_id").distinct(), "right_id", "left_semi"
        )
        rights = rights.join(duplicates, "right_id", "left_anti")
    return rights


def with_outcome(rights: DataFrame, tables: Tables) -> DataFrame:
    """Add an ``outcome`` column containing the first validation failure, or ``accepted`` if there is none."""
    flagged = flag_matches(rights, tables.tracts, "tract_id", "known_tract")
    flagged = flag_matches(
        flagged,
        tables.staff.selectExpr("user_id AS created_by_id"),
        "created_by_id",
        "known_user",
    )
    outcome = (
        when(~col("known_tract"), "no tract")
        .when(isnull("owner_id"), "no owner")
        .when(isnull("interest") | ~col("interest").between(0, 1), "bad interest")
        .when(~col("known_user"), "unknown creator")
        .otherwise(ACCEPTED)
    )
    return flagged.select(*rights.columns, outcome.alias("outcome"))


class RightsIngest(LiveTable):
    """Write each incoming right exactly once: unchanged to ``accepted``, or with a reason to ``quarantine``."""

    name = "rights_ingest"
    source = "ownership_rights"

    @cached_property
    def accepted(self) -> RightsArchive:
        """The archive of rights that passed validation."""
        return RightsArchive(
            self.spark, f"{self.folder}/accepted", SCHEMAS[self.source].fields
        )

    @cached_property
    def quarantine(self) -> RightsArchive:
        """The archive of rights that failed validation, with the reason in ``outcome``."""
        fields = [*SCHEMAS[self.source], StructField("outcome", TEXT)]
        return RightsArchive(self.spark, f"{self.folder}/quarantine", fields)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rights = unseen(batch_df, self.accepted, self.quarantine)
        with held(with_outcome(new_rights, self.tables)) as validated:
            is_valid = col("outcome") == ACCEPTED
            self.accepted.append(validated.filter(is_valid).drop("outcome"))
            self.quarantine.append(validated.filter(~is_valid))

    def read(self) -> DataFrame:
        all_rights = (
            self.accepted.read()
            .withColumn("outcome", lit(ACCEPTED))
            .unionByName(self.quarantine.read())
        )
        return all_rights.select("right_id", "tract_id", "created_at", "outcome")

"""Measure drift between two snapshots of the published reports. Snapshots store only a digest of each row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from acreline.functions.numbers import sum_or_zero
from acreline.operators.changes import row_digest
from acreline.operators.concurrency import map_concurrently
from acreline.operators.tagging import union_all
from acreline.sources.workspace import materialized

# Maps each report name to a DataFrame with one ``digest`` per row, including duplicates.
Snapshot = Mapping[str, DataFrame]


def take_snapshot(reports: Mapping[str, DataFrame]) -> Snapshot:
    """Eagerly evaluate the reports in parallel and materialize their row digests."""

    def materialize_digests(df: DataFrame) -> DataFrame:
        return materialized(
            df.select(row_digest(df.columns).alias("digest")), compact=True
        )

    return dict(
        zip(reports, map_concurrently(materialize_digests, list(reports.values())))
    )


def compute_drift(current: Snapshot, previous: Snapshot) -> DataFrame:
    """Return ``report, row_count, added_rows, removed_rows`` for each report, counting duplicates.

    ``added_rows`` and ``removed_rows`` are null for reports missing from the previous snapshot.
    """

    def compute_report_drift(report: str) -> DataFrame:
        has_previous = report in previous
        diff_df = current[report].selectExpr("digest", "1 AS copies", "1 AS gain")
        if has_previous:
            combined_df = diff_df.union(
                previous[report].selectExpr("digest", "0", "-1")
            )
            diff_df = combined_df.groupBy("digest").agg(
                F.sum("copies").alias("copies"), F.sum("gain").alias("gain")
            )
        return diff_df.agg(
            lit(report).alias("report"),
            sum_or_zero("copies").alias("row_count"),
            when(lit(has_previous), sum_or_zero(greatest("gain", lit(0)))).alias(
                "added_rows"
            ),
            when(lit(has_previous), sum_or_zero(greatest(-col("gain"), lit(0)))).alias(
                "removed_rows"
            ),
        )

    return union_all(map(compute_report_drift, current))

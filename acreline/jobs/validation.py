"""Data quality checks for the source tables at load time."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType

from acreline.functions.numbers import sum_or_zero
from acreline.functions.parcels import PLACE_CODE_PATTERN
from acreline.operators.concurrency import map_concurrently
from acreline.operators.joins import lookup_join, skew_join
from acreline.operators.tagging import union_all
from acreline.sources.formats import EXPORT_OPTIONS
from acreline.sources.schemas import SCHEMAS
from acreline.sources.store import StoredTable, spread_evenly
from acreline.sources.tables import Tables
from acreline.sources.workspace import materialized, scratch

NULL_KEY = "null key"
REPEATED = "repeated row"
ORPHAN = "orphan"
BAD_LINK = "bad link"


class ForeignKey(NamedTuple):
    """A scalar or array column whose non-null values should exist in a column of the target table."""

    column: str
    target_table: str
    target_column: str


FOREIGN_KEYS = {
    "well_intersects": ForeignKey("well_uid", "wells", "well_uid"),
    "unit_parcels": ForeignKey("gis_link", "parcels", "gis_link"),
    "milestones": ForeignKey("well_uid", "wells", "well_uid"),
    "tracts": ForeignKey("parcel_ids", "parcels", "parcel_id"),
    "ownership_rights": ForeignKey("tract_id", "tracts", "tract_id"),
    "parcel_workflow": ForeignKey("gis_link", "parcels", "gis_link"),
    "staff": ForeignKey("reports_to_id", "staff", "user_id"),
}


def _row_as_json(table_name: str) -> Column:
    return to_json(struct(*SCHEMAS[table_name].fieldNames()), EXPORT_OPTIONS["json"])


def _find_failing_digests(df: DataFrame, table_name: str, tables: Tables) -> DataFrame:
    """Return ``digest``, ``copies`` and ``reasons`` for each distinct failing row, using only narrow columns."""
    columns = SCHEMAS[table_name].fieldNames()
    checks = {NULL_KEY: bool_or(isnull(columns[0])), REPEATED: count("*") > 1}
    if "gis_link" in columns:
        checks[BAD_LINK] = bool_or(~col("gis_link").rlike(PLACE_CODE_PATTERN))
    reasons = array(*(when(failed, reason) for reason, failed in checks.items()))
    results_df = df.groupBy("digest").agg(
        count("*").alias("copies"), reasons.alias("reasons")
    )

    if table_name in FOREIGN_KEYS:
        column, target_table, target_column = FOREIGN_KEYS[table_name]
        fk_value = (
            explode(column)
            if isinstance(SCHEMAS[table_name][column].dataType, ArrayType)
            else col(column)
        )
        target_keys_df = (
            tables[target_table].select(col(target_column).alias("value")).distinct()
        )
        unmatched_df = skew_join(
            df.select("digest", fk_value.alias("value")).dropna(),
            target_keys_df,
            "value",
            "left_anti",
        )
        orphans_df = unmatched_df.select(
            "digest", lit(ORPHAN).alias("orphan")
        ).distinct()
        results_df = results_df.join(orphans_df, "digest", "left").withColumn(
            "reasons", expr("array_append(reasons, orphan)")
        )
    return results_df.select(
        "digest", "copies", array_compact("reasons").alias("reasons")
    ).filter("size(reasons) > 0")


def find_failing_rows(table_name: str, tables: Tables) -> DataFrame:
    """Return one ``(table_name, reason, copies, record)`` row per failed check for each distinct source row.

    ``record`` is the full row as JSON, and ``copies`` is its occurrence count. Rows are identified by the
    SHA-256 of their record, so the checks avoid shuffling wide columns and only failing rows are fetched in full.
    """
    hashed_df = tables[table_name].withColumn(
        "digest", unhex(sha2(_row_as_json(table_name), 256))
    )
    failing_df = lookup_join(
        hashed_df,
        materialized(_find_failing_digests(hashed_df, table_name, tables)),
        "digest",
        "inner",
    )
    records_df = failing_df.select(
        "reasons", "copies", _row_as_json(table_name).alias("record")
    ).distinct()
    return records_df.select(
        lit(table_name).alias("table_name"),
        explode("reasons").alias("reason"),
        "copies",
        "record",
    )


def validate(tables: Tables, findings: StoredTable) -> DataFrame:
    """Write the failing rows of all tables to ``findings`` and return one row of summary counts per table."""
    tables.check(*SCHEMAS)
    with scratch():
        findings.replace(
            spread_evenly(
                union_all(
                    map_concurrently(
                        lambda name: find_failing_rows(name, tables), list(SCHEMAS)
                    )
                )
            )
        )

    row_count_dfs = [
        tables[name].agg(lit(name).alias("table_name"), count("*").alias("rows"))
        for name in SCHEMAS
    ]
    copies, reason = col("copies"), col("reason")
    return (
        union_all(row_count_dfs)
        .unionByName(findings.read(), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(when(reason == NULL_KEY, copies)).alias("null_keys"),
            sum_or_zero(when(reason == REPEATED, copies - 1)).alias("repeated_rows"),
            sum_or_zero(when(reason == ORPHAN, copies)).alias("orphans"),
            sum_or_zero(when(reason == BAD_LINK, copies)).alias("bad_links"),
        )
    )

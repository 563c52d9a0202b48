"""Title workflow status per parcel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from acreline.functions.choices import min_struct
from acreline.functions.parcels import base_parcel
from acreline.functions.text import is_one_of, lookup_normalized
from acreline.settings.orders import OrderRules

# A null status has rank 1, the workflow steps follow in order, and an unknown status has the highest rank.
_NO_STATUS_RANK = 1


def _complete_rank(rules: OrderRules) -> int:
    return _NO_STATUS_RANK + len(rules.workflow_steps)


def is_title_complete(rules: OrderRules) -> Column:
    """Return whether ``title_workflow_rank`` equals the rank of the final workflow step."""
    return col("title_workflow_rank") == _complete_rank(rules)


def workflow_progress(workflow: DataFrame, rules: OrderRules) -> DataFrame:
    """Return each base parcel's most advanced row, row count and last modified time. Supports streaming input."""
    unknown_rank = lit(_complete_rank(rules) + 1)
    step_ranks = {
        step: rank
        for rank, step in enumerate(rules.workflow_steps, start=_NO_STATUS_RANK + 1)
    }
    rank = when(isnull("wrp_status"), _NO_STATUS_RANK).otherwise(
        coalesce(lookup_normalized("wrp_status", step_ranks), unknown_rank)
    )
    precedence = when(
        is_one_of("wrp_status", *rules.reopening_steps), unknown_rank
    ).otherwise(rank)
    return (
        workflow.filter(isnotnull("gis_link"))
        .withColumnRenamed("workflow_status", "wrp_status")
        .groupBy(base_parcel("gis_link").alias("parcel_number"))
        .agg(
            min_struct(
                (-precedence).alias("behind"), "workflow_id", "wrp_status"
            ).alias("lead"),
            count("*").alias("row_count"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .select("*", "lead.workflow_id", "lead.wrp_status")
        .select(
            "parcel_number",
            "workflow_id",
            "wrp_status",
            rank.alias("title_workflow_rank"),
            "row_count",
            "last_modified_at",
        )
    )


def workflow_status(workflow: DataFrame, rules: OrderRules) -> DataFrame:
    """Return the most advanced workflow status and its rank for each base parcel."""
    return workflow_progress(workflow, rules).drop("row_count", "last_modified_at")

"""Approximate distinct counts of owners and tracts in the ownership records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from acreline.operators.joins import skew_join
from acreline.sources.tables import Tables

# HyperLogLog with 2^15 registers gives a standard error of about 0.6% using at most 32 KB per group.
SKETCH_BITS = 15


def estimate_owner_counts(tables: Tables) -> DataFrame:
    """Count rights rows and estimate distinct owners and tracts: overall (level 0), by state (1) and county (2).

    HyperLogLog sketches are built once per county and merged for the higher rollup levels, so an owner in
    several counties is not double counted.
    """
    distinct_columns = {"owner_count": "owner_id", "tract_count": "tract_id"}
    return (
        skew_join(tables.ownership_rights, tables.tracts, "tract_id")
        .groupBy("state", "county")
        .agg(
            count("*").alias("right_rows"),
            *(
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
        .rollup("state", "county")
        .agg(
            (2 - bit_count(grouping_id())).alias("detail_level"),
            F.sum("right_rows").alias("right_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ),
        )
        .select("detail_level", "state", "county", "right_rows", *distinct_columns)
    )

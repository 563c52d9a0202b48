"""Write the source tables to a catalog schema, partitioned and bucketed for downstream jobs.

- Parcel tables are partitioned by ``place``, the state and county code of the parcel number, so a run for a subset
  of counties scans only their files. Rows that may be relevant to any county go in one shared partition.
- Rights and tracts are bucketed by ``tract_id``, so the largest table is grouped and joined without a shuffle.
  Each bucket is read by a single task, so the rights of skewed tracts go in a separate, unbucketed table. The
  ``ownership_rights`` view is the union of both.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    regexp_extract,
    when,
)

from acreline.functions.text import is_one_of
from acreline.operators.concurrency import map_concurrently
from acreline.operators.tagging import union_all
from acreline.settings.land import County
from acreline.sources.schemas import SCHEMAS, conform_to_schema
from acreline.sources.store import spread_evenly
from acreline.sources.tables import BUCKETED, LOOSE, Tables
from acreline.sources.warehouse import Buckets, CatalogTable

LOCATION_PARTITIONED_TABLES = (
    "well_intersects",
    "unit_parcels",
    "parcels",
    "title_orders",
    "parcel_workflow",
    "agreements",
)
SHARED_PARTITION = "shared"
MIN_BUCKETS, RIGHTS_PER_BUCKET = 16, 20_000_000

_RIGHTS, _TRACT = "ownership_rights", "tract_id"
_LOCATION_PREFIX_PATTERN = "^[0-9]{2}-[0-9]{3}"


def write_source_tables(
    spark: SparkSession,
    tables: Tables,
    schema: str,
    counties: Sequence[County],
    num_buckets: int | None = None,
) -> None:
    """Overwrite the source tables in a catalog schema with ``tables``, which must be stored elsewhere.

    By default, ``num_buckets`` scales with the number of rights. The ``places`` lookup table maps each of the
    ``counties`` to the partitions it needs.
    """
    tables.check(*SCHEMAS)
    rights_count = tables[_RIGHTS].count()
    num_buckets = num_buckets or max(MIN_BUCKETS, rights_count // RIGHTS_PER_BUCKET)
    locations_df = _build_location_lookup(spark, counties)
    bucket_spec = Buckets(_TRACT, num_buckets)

    def get_table(name: str) -> CatalogTable:
        return CatalogTable(spark, f"{schema}.{name}")

    def write_table(name: str) -> None:
        df = tables[name]
        if name in LOCATION_PARTITIONED_TABLES:
            get_table(name).overwrite(
                _repartition_by_location(name, df), partition_by=["place"]
            )
        elif name == "tracts":
            get_table(name).overwrite(
                df.repartition(num_buckets, _TRACT), buckets=bucket_spec
            )
        elif name == _RIGHTS:
            is_unbucketed = isnull(_TRACT) | col(_TRACT).isin(
                _find_skewed_tracts(df, rights_count // num_buckets)
            )
            get_table(name + BUCKETED).overwrite(
                df.filter(~is_unbucketed).repartition(num_buckets, _TRACT),
                buckets=bucket_spec,
            )
            get_table(name + LOOSE).overwrite(spread_evenly(df.filter(is_unbucketed)))
            union_sql = " UNION ALL ".join(
                f"SELECT * FROM {schema}.{name}{suffix}" for suffix in (BUCKETED, LOOSE)
            )
            spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {union_sql}")
        else:
            get_table(name).overwrite(df)

    map_concurrently(write_table, list(SCHEMAS))
    get_table("places").overwrite(locations_df)


def append_rows(schema: str, name: str, df: DataFrame) -> None:
    """Append to a table created by :func:`write_source_tables`. New rights stay unbucketed until the next rewrite."""
    df = conform_to_schema(name, df)
    target_table = name + LOOSE if name == _RIGHTS else name
    (
        _repartition_by_location(name, df)
        if name in LOCATION_PARTITIONED_TABLES
        else df
    ).write.insertInto(f"{schema}.{target_table}")


def load_tables_for_counties(
    spark: SparkSession, schema: str, counties: Sequence[str]
) -> Tables:
    """Load the source tables, filtering the parcel tables to rows that may be relevant to the given counties.

    Each parcel table is semi-joined to ``places`` so that Spark applies dynamic partition pruning.
    """
    # Safe to broadcast: the lookup has only two rows per county.
    partitions_df = broadcast(
        spark.table(f"{schema}.places")
        .filter(col("county").isin(*counties))
        .select("place")
    )
    filtered_dfs = {
        name: spark.table(f"{schema}.{name}").join(partitions_df, "place", "left_semi")
        for name in LOCATION_PARTITIONED_TABLES
    }
    return Tables.from_catalog(spark, schema).replacing(**filtered_dfs)


def get_partition_row_counts(spark: SparkSession, schema: str) -> DataFrame:
    """Return ``table_name, part, row_count``, where ``part`` is a partition, ``bucketed``, ``loose`` or ``whole``."""
    table_parts = [
        *((name, name, col("place")) for name in LOCATION_PARTITIONED_TABLES),
        *(
            (name, name, lit("whole"))
            for name in SCHEMAS
            if name not in (*LOCATION_PARTITIONED_TABLES, _RIGHTS, "tracts")
        ),
        ("tracts", "tracts", lit("bucketed")),
        (_RIGHTS, _RIGHTS + BUCKETED, lit("bucketed")),
        (_RIGHTS, _RIGHTS + LOOSE, lit("loose")),
    ]
    labeled_df = union_all(
        spark.table(f"{schema}.{physical_name}").select(
            lit(name).alias("table_name"), part_col.alias("part")
        )
        for name, physical_name, part_col in table_parts
    )
    return labeled_df.groupBy("table_name", "part").agg(count("*").alias("row_count"))


def _repartition_by_location(name: str, df: DataFrame) -> DataFrame:
    """Add the ``place`` partition column and rebalance on it to produce evenly sized output files."""
    is_single_county = col("gis_link").rlike(_LOCATION_PREFIX_PATTERN)
    if name == "well_intersects":
        # A wellbore's unit can contain parcels from any county, so unit rows go in the shared partition.
        is_single_county &= ~is_one_of("layer", "unit")
    location = when(
        is_single_county, regexp_extract("gis_link", _LOCATION_PREFIX_PATTERN, 0)
    ).otherwise(SHARED_PARTITION)
    return df.withColumn("place", location).hint("rebalance", "place")


def _find_skewed_tracts(rights_df: DataFrame, avg_bucket_size: int) -> list[int]:
    """Return the IDs of tracts with more rights than an average bucket. There are fewer such tracts than buckets."""
    counts_df = rights_df.groupBy(_TRACT).count().dropna()
    return [
        tract_id
        for tract_id, _ in counts_df.filter(col("count") > avg_bucket_size).collect()
    ]


def _build_location_lookup(
    spark: SparkSession, counties: Sequence[County]
) -> DataFrame:
    rows = []
    for county in counties:
        if not (prefix_match := re.match(_LOCATION_PREFIX_PATTERN, county.prefix)):
            raise ValueError(
                f"the prefix of {county.name} does not start with a state and county code"
            )
        rows += [
            (county.state, county.name, location)
            for location in (prefix_match[0], SHARED_PARTITION)
        ]
    return spark.createDataFrame(
        rows, "state string, county string, place string"
    ).coalesce(1)

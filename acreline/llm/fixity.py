"""Audit web archive replicas with Merkle trees.

Records that start in the same offset range are hashed, in order, into a leaf, and adjacent nodes into a parent,
up to one root per archive and replica. Matching roots prove that the copies are identical. When roots differ, only
the children of mismatched nodes are compared, level by level, down to the records.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    isnull,
    lit,
    lower,
    map_from_entries,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from acreline.llm.warc import read_warc
from acreline.operators.joins import lookup_join, skew_join
from acreline.sources.workspace import materialized, release_materialized

LEAF_BYTES = 1 << 16
FAN_OUT = 32

# Spark cannot read larger files, so a tree spanning this many bytes covers any archive.
_MAX_ARCHIVE_BYTES = 1 << 31


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    leaf_bytes: int = LEAF_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compare archives with the same relative path across the ``replicas`` directories and locate damaged records.

    Returns ``archive, replica, root, finding, offset, length, record_id, target_uri``, with one row per finding and
    one ``intact`` row for each copy without findings. The consensus record at each offset is the intact record held
    by the most replicas; ties go to the replica listed first. Compared with it, a copy's record is

    - ``corrupt`` if it is unreadable or fails its own checksum, even if all replicas have the same damage;
    - ``altered`` if it is valid but differs from the consensus;
    - ``moved`` if the copy stores it at another offset, e.g. after an insertion or deletion;
    - ``missing`` if the copy lacks it, and ``extra`` if most replicas have no record at that offset.

    ``absent`` means that the whole file is missing from the replica or is empty. Records that were gzipped together
    have no individual offsets and are compared as one unit. The result is empty if there are no archives.
    """
    if not replicas or fan_out < 2 or leaf_bytes < 1:
        raise ValueError(
            "an audit needs a replica, a fan-out of two or more and leaves of a byte or more"
        )
    names = list(replicas)
    scans = (
        read_warc(spark, replicas[name], with_content=False).withColumn(
            "replica", lit(name)
        )
        for name in names
    )
    records = materialized(
        reduce(DataFrame.union, scans).withColumn(
            "node", _node_key(col("offset"), leaf_bytes)
        )
    )
    levels = build_merkle_levels(records, leaf_bytes, fan_out)
    findings = _findings(
        _deduplicate_by_offset(
            lookup_join(records, find_suspect_leaves(levels), "node", "inner")
        ),
        names,
    )
    release_materialized(*levels[:-1])

    roots = (
        levels[-1]
        .groupBy("node.archive")
        .agg(map_from_entries(collect_list(struct("replica", "digest"))))
    )
    copies = roots.toDF("archive", "roots").withColumn("replica", explode(lit(names)))
    copies = copies.select(
        "archive", "replica", lower(F.hex(col("roots")[col("replica")])).alias("root")
    )
    default_finding = when(isnull("root"), "absent").otherwise("intact")
    report = copies.join(findings, ["archive", "replica"], "left")
    return report.withColumn("finding", coalesce("finding", default_finding))


def build_merkle_levels(
    records: DataFrame, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT
) -> list[DataFrame]:
    """Return the materialized tree levels, leaves first, with columns ``replica, node, parent, digest, intact``.

    A node is a struct of its archive and its index within the level. It is intact if all records under it are.
    """
    levels, span_bytes = [], leaf_bytes
    children = records.selectExpr(
        "replica", "node AS parent", "offset AS place", "digest", "intact"
    )
    while not levels or span_bytes < _MAX_ARCHIVE_BYTES * fan_out:
        sorted_children = sort_array(collect_set(struct("place", "digest")))
        hash_input = array_join(
            transform(
                sorted_children,
                lambda c: concat_ws(":", c["place"], F.hex(c["digest"])),
            ),
            ",",
        )
        nodes = children.groupBy("replica", col("parent").alias("node")).agg(
            unhex(sha2(hash_input, 256)).alias("digest"),
            bool_and("intact").alias("intact"),
        )
        levels.append(
            materialized(
                nodes.withColumn(
                    "parent", _node_key(col("node.index"), fan_out, "node.archive")
                )
            )
        )
        children = levels[-1].withColumn("place", col("node.index"))
        span_bytes *= fan_out
    return levels


def find_suspect_leaves(levels: Sequence[DataFrame]) -> DataFrame:
    """Traverse the trees top-down and return each suspect leaf ``node`` with the replicas that hold its archive.

    A node is suspect if it differs across those replicas or is not intact. The children of all other nodes
    are skipped.
    """
    archive_replicas = (
        levels[-1].groupBy("parent").agg(collect_set("replica").alias("holders"))
    )
    suspects = materialized(archive_replicas.withColumnRenamed("parent", "node"))
    for level in reversed(levels):
        candidates = lookup_join(
            level, suspects.withColumnRenamed("node", "parent"), "parent", "inner"
        )
        is_consistent = (
            (size(collect_set("digest")) == 1)
            & (count("*") == size("holders"))
            & bool_and("intact")
        )
        compared = candidates.groupBy("node", "holders").agg(
            is_consistent.alias("agreed")
        )
        parent_suspects = suspects
        suspects = materialized(compared.filter("NOT agreed").drop("agreed"))
        release_materialized(parent_suspects)
    return suspects


def _node_key(place: Column, bucket_size: int, archive: str = "archive") -> Column:
    return struct(
        col(archive).alias("archive"), floor(place / bucket_size).alias("index")
    )


def _deduplicate_by_offset(records: DataFrame) -> DataFrame:
    first_record = F.min(
        struct("intact", "place", "digest", "length", "record_id", "target_uri")
    ).alias("first")
    return (
        records.groupBy("archive", "offset", "replica", "holders")
        .agg(first_record)
        .select("*", "first.*")
        .drop("first")
    )


def _replica_priority(replica: Column, names: list[str]) -> Column:
    return -array_position(lit(names), replica)


def _findings(records: DataFrame, names: list[str]) -> DataFrame:
    """Select the consensus record at each suspect offset by vote and classify each replica's mismatch."""
    copies = col("copies")
    consensus = col("truth")
    actual = col("own")

    def build_vote_key(copy: Column) -> Column:
        votes = size(F.filter(copies, lambda other: other["digest"] == copy["digest"]))
        return when(
            copy["intact"],
            struct(
                votes, _replica_priority(copy["replica"], names), copy.alias("copy")
            ),
        )

    record_struct = struct(
        "replica", "digest", "intact", "length", "record_id", "target_uri"
    )
    vote_winner = when(
        2 * size(copies) >= size("holders"),
        array_max(transform(copies, build_vote_key))["copy"],
    )
    mismatches = (
        records.groupBy("archive", "offset", "holders")
        .agg(collect_list(record_struct).alias("copies"))
        .withColumn("truth", vote_winner)
        .withColumn("replica", explode("holders"))
        .withColumn(
            "own",
            get(F.filter(copies, lambda copy: copy["replica"] == col("replica")), 0),
        )
        .filter(~actual["digest"].eqNullSafe(consensus["digest"]))
        .withColumn("digest", consensus["digest"])
    )
    replica_digests = (
        records.select("archive", "replica", "digest")
        .distinct()
        .withColumn("elsewhere", lit(True))
    )
    finding = (
        when(~actual["intact"], "corrupt")
        .when(isnull(consensus), "extra")
        .when(col("elsewhere"), "moved")
        .when(isnull(actual), "missing")
        .otherwise("altered")
    )
    metadata_cols = (
        coalesce(consensus[name], actual[name]).alias(name)
        for name in ("length", "record_id", "target_uri")
    )
    # If the replicas are evenly split on a record's offset, report it as moved only in those listed later.
    has_priority = _replica_priority(col("replica"), names) > _replica_priority(
        consensus["replica"], names
    )
    wins_offset_tie = (
        col("elsewhere")
        & isnull(actual)
        & (2 * size(copies) == size("holders"))
        & has_priority
    )
    joined = skew_join(
        mismatches, replica_digests, ["archive", "replica", "digest"], "left"
    )
    joined = joined.filter(~wins_offset_tie.eqNullSafe(True))
    return joined.select(
        "archive", "replica", finding.alias("finding"), "offset", *metadata_cols
    )

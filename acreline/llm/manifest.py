"""Merkle manifest for a dataset: a root hash that commits to every document, with a short inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines their roots. Trees are stored as blocks:
aligned subtrees of bounded height, laid out by :mod:`~acreline.llm.tree_layout`. The roots of one tier of blocks
are the leaves of the next, so a task holds at most one block of a source in memory, regardless of source size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnull,
    lit,
    lower,
    octet_length,
    sha2,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from acreline.functions.numbers import integer_divide
from acreline.llm.corpus import replicate_rows
from acreline.llm.tree_layout import DIGEST_BYTES, BlockLayout
from acreline.operators.joins import skew_join
from acreline.operators.running import with_row_number
from acreline.operators.tagging import union_all
from acreline.sources.workspace import held, materialized

FAN_OUT = 16
BLOCK_HEIGHT = 3
# Columns hashed into each leaf. The first must be the document id and the second its source.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Reserved tree ids; per-source trees are numbered from 1.
_TREE_OF_SOURCES, _NO_TREE = 0, -1
_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_PROOFS_PER_BATCH = 256


@dataclass(frozen=True)
class Manifest:
    """The result of :func:`build_manifest`. ``root`` is ``None`` for an empty dataset.

    ``entries`` has each document's ``id, source, leaf`` and its ``position`` in its source's ``tree``. ``blocks``
    has the ``nodes`` of each ``tier, tree, block``, and the node key of its root in the next tier as ``parent``.
    """

    entries: DataFrame
    blocks: DataFrame
    root: str | None
    tiers: int
    fields: Sequence[str]
    fan_out: int
    block_height: int

    def write(self, path: str) -> None:
        """Write three Parquet tables to a new directory. The summary is written last as a completion marker."""
        self.entries.write.parquet(f"{path}/entries")
        self.blocks.write.parquet(f"{path}/blocks")
        summary_df = self.entries.sparkSession.range(1, numPartitions=1).select(
            lit(self.root).cast("string").alias("root"),
            lit(list(self.fields)).alias("fields"),
            *(
                lit(getattr(self, name)).alias(name)
                for name in ("tiers", "fan_out", "block_height")
            ),
        )
        summary_df.write.parquet(f"{path}/summary")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by :meth:`Manifest.write`."""
    summary_df, entries_df, blocks_df = (
        spark.read.parquet(f"{path}/{name}")
        for name in ("summary", "entries", "blocks")
    )
    return Manifest(entries_df, blocks_df, **summary_df.first().asDict())


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of the fields in order, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    string_values = [col(name).cast("string") for name in fields]
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value)
        for value in string_values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof, for comparison with the published root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def build_manifest(
    docs_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    fan_out: int = FAN_OUT,
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Hash every row into a leaf and build the Merkle trees. Texts are read once and never shuffled.

    Each source's leaves are sorted by id. Groups of ``fan_out`` consecutive nodes, including a final partial group
    of any size, are hashed level by level until only the source's subroot remains. The subroots, in byte order of
    source, are combined into the root the same way. ``block_height`` affects the storage layout but not the digests.

    Null sources and ids sort first, and ties on both are broken by leaf digest. Each duplicate row gets its own
    leaf. Texts are hashed without truncation, and null and empty texts hash differently. Other columns are ignored.
    """
    if fan_out < 2 or block_height < 1:
        raise ValueError(
            "a manifest needs a fan-out of two or more and blocks of one level or more"
        )
    # Include the input partition id in the sort key to avoid skew when many rows are identical.
    leaves_df = docs_df.select(
        *fields[:2], leaf_digest(fields), spark_partition_id()
    ).toDF("id", "source", "leaf", "split")
    with held(leaves_df) as persisted_df:
        ranked_df = with_row_number(
            persisted_df, "rank", ["source", "id", "leaf", "split"]
        ).withColumn("key", struct("source"))
    with held(
        ranked_df.groupBy("key").agg(
            F.min("rank").alias("first"), count("*").alias("width")
        )
    ) as source_sizes_df:
        sources_df = with_row_number(source_sizes_df, "tree", ["key"])
        source_count, max_width = source_sizes_df.agg(
            count("*"), F.max("width")
        ).first()
    joined_df = skew_join(ranked_df, sources_df, "key")
    entries_df = materialized(
        joined_df.selectExpr(
            "id", "source", "leaf", "tree", "rank - first AS position", "width"
        )
    )

    leaves_df = entries_df.select(
        "tree", "position", "width", unhex("leaf").alias("digest")
    )
    *lower_tiers, subroots_df = _build_tiers(
        leaves_df, max_width or 1, fan_out, block_height
    )
    parent_key = _node_key(lit(_TREE_OF_SOURCES), col("tree") - 1)
    subroots_df = subroots_df.withColumns(
        {"parent": parent_key, "subroot": lower(F.hex("digest"))}
    )
    leaves_df = subroots_df.select(
        "parent.*", lit(source_count).cast("long").alias("width"), "digest"
    )
    tiers = [
        *lower_tiers,
        subroots_df,
        *_build_tiers(leaves_df, source_count, fan_out, block_height),
    ]
    (root,) = tiers[-1].agg(F.max(lower(F.hex("digest")))).first()
    blocks_df = union_all(
        tier_df.withColumn("tier", lit(tier)) for tier, tier_df in enumerate(tiers)
    )
    return Manifest(
        entries_df.drop("width"),
        blocks_df.drop("width"),
        root,
        len(tiers),
        fields,
        fan_out,
        block_height,
    )


def verify_documents(manifest: Manifest, docs_df: DataFrame) -> DataFrame:
    """Verify each row of ``docs_df``, which may be any subset or later copy of the dataset, against the manifest.

    Returns one row per input row with the id, the manifest's ``leaf``, ``subroot`` and ``root``, the ``proof``
    (``left`` and ``right`` siblings at each level), the ``folded_root`` recomputed from the row's current content and
    that proof, and ``verified``, true if the roots match. A row is matched to the first identical entry, or else the
    first with its id. Unmatched rows have no proof and fail verification. Empty input gives empty output.
    """
    id_col = manifest.fields[0]
    entry = struct(_node_key(col("tree"), col("position")).alias("place"), "leaf")
    expected_df = manifest.entries.select(
        struct("id").alias("key"), col("leaf").alias("found"), entry.alias("entry")
    )
    actual_df = docs_df.select(
        struct(col(id_col).alias("id")).alias("key"),
        leaf_digest(manifest.fields).alias("found"),
    )
    deduplicated_df = (
        actual_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("key", "found")
        .agg(count_if(isnull("entry")).alias("copies"), F.min("entry").alias("equal"))
        .filter("copies > 0")
    )
    matched_df = skew_join(
        deduplicated_df,
        expected_df.groupBy("key").agg(F.min("entry").alias("namesake")),
        "key",
        "left",
    )
    matched_entry = coalesce("equal", "namesake")
    leaf_key = coalesce(
        matched_entry["place"],
        _node_key(lit(_NO_TREE), shiftrightunsigned(xxhash64("found"), 1)),
    )
    requests_df = matched_df.select(
        leaf_key.alias("place"),
        struct("key.id", matched_entry["leaf"].alias("leaf"), "found", "copies"),
    )

    proofs_df = _with_proofs(manifest, 0, requests_df.toDF("place", "item")).select(
        "item.*", "subroot", "proof"
    )
    computed_roots_df = proofs_df.withColumn(
        "folded_root", folded_root(col("found"), col("proof"))
    )
    root = lit(manifest.root).cast("string")
    is_verified = coalesce(col("folded_root") == root, lit(False)).alias("verified")
    return replicate_rows(computed_roots_df, col("copies"), "copy").select(
        col("id").alias(id_col),
        "leaf",
        "subroot",
        root.alias("root"),
        "proof",
        "folded_root",
        is_verified,
    )


def _node_key(tree: Column, position: Column) -> Column:
    return struct(tree.cast("long").alias("tree"), position.alias("position"))


def _build_tiers(
    leaves_df: DataFrame, max_width: int, fan_out: int, block_height: int
) -> list[DataFrame]:
    """Build materialized tiers of blocks over ``tree, position, width, digest`` rows until each tree has one block.

    A tree that needs fewer tiers than one of ``max_width`` leaves is carried forward as a root-only block of height 0.
    """
    leaves_per_block = fan_out**block_height

    @arrow_udf("binary")
    def build_block_nodes(heights: pa.Array, leaf_digests: pa.Array) -> pa.Array:
        get_layout = lru_cache(partial(BlockLayout, fan_out))
        block_inputs = zip(heights.to_pylist(), leaf_digests.to_pylist())
        return pa.array(
            [
                get_layout(height, len(digests) // DIGEST_BYTES).build(digests)
                for height, digests in block_inputs
            ],
            pa.binary(),
        )

    ordered_digests = transform(
        sort_array(collect_list(struct("position", "digest"))),
        lambda node: F.hex(node["digest"]),
    )
    height = sum(
        (col("width") > fan_out**level).cast("int") for level in range(block_height)
    )
    blocks_df = materialized(
        leaves_df.groupBy(
            "tree",
            integer_divide(col("position"), lit(leaves_per_block)).alias("block"),
            "width",
        )
        .agg(
            height.alias("height"),
            count("*").alias("leaves"),
            unhex(array_join(ordered_digests, "")).alias("nodes"),
        )
        .withColumn("nodes", build_block_nodes("height", "nodes"))
        .withColumns(
            {
                "digest": substring("nodes", 1, DIGEST_BYTES),
                "subroot": lit(None).cast("string"),
            }
        )
        .withColumn("parent", _node_key(col("tree"), col("block")))
    )
    if max_width <= leaves_per_block:
        return [blocks_df]
    roots_df = blocks_df.select(
        "parent.*",
        integer_divide(
            col("width") + leaves_per_block - 1, lit(leaves_per_block)
        ).alias("width"),
        "digest",
    )
    return [
        blocks_df,
        *_build_tiers(
            roots_df, -(-max_width // leaves_per_block), fan_out, block_height
        ),
    ]


def _with_proofs(manifest: Manifest, tier: int, requests_df: DataFrame) -> DataFrame:
    """Return ``item, subroot, proof`` for each ``(place, item)`` request for a leaf of the given tier.

    Each block recursively gets the proof for its own root from the tier above, then is sorted ahead of its requests
    within a partition. The large per-document proofs are therefore built last and never shuffled.
    """
    if tier == manifest.tiers:
        empty_proof = array().cast(from_arrow_type(_PROOF_TYPE))
        return requests_df.select(
            "item",
            lit(None).cast("string").alias("subroot"),
            empty_proof.alias("proof"),
        )
    fan_out = manifest.fan_out
    leaves_per_block = manifest.fan_out**manifest.block_height
    block = struct("tree", "block", "height", "leaves", "nodes", "subroot")
    block_requests_df = (
        manifest.blocks.filter(col("tier") == tier)
        .select("parent", block)
        .toDF("place", "item")
    )
    subroot = coalesce("subroot", "item.subroot").alias("subroot")
    block_with_proof = struct(
        "item.height", "item.leaves", "item.nodes", "proof", subroot
    ).alias("holder")
    block_proofs_df = _with_proofs(manifest, tier + 1, block_requests_df).select(
        "item.tree", "item.block", block_with_proof
    )
    leaf_requests_df = requests_df.selectExpr(
        "place.tree",
        f"place.position div {leaves_per_block} AS block",
        f"place.position % {leaves_per_block} AS index",
        "item",
    )

    def build_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_layout = lru_cache(partial(BlockLayout, fan_out))
        for chunk in (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(_PROOFS_PER_BATCH)
        ):
            subroots, proofs = [], []
            for tree, index, block_data in zip(
                chunk["tree"].to_pylist(), chunk["index"].to_pylist(), chunk["holder"]
            ):
                if index is None:
                    height, leaf_count, nodes, proof, block_subroot = (
                        block_data.as_py().values()
                    )
                    layout = get_layout(height, leaf_count)
                    block_proof = [tuple(step.values()) for step in proof]
                else:
                    subroots.append(None if tree == _NO_TREE else block_subroot)
                    proofs.append(
                        None
                        if tree == _NO_TREE
                        else layout.siblings(nodes, index) + block_proof
                    )
            items = chunk["item"].filter(chunk["index"].is_valid())
            column_names = ["item", "subroot", "proof"]
            yield pa.record_batch(
                [items, pa.array(subroots, pa.string()), pa.array(proofs, _PROOF_TYPE)],
                column_names,
            )

    combined_df = block_proofs_df.unionByName(
        leaf_requests_df, allowMissingColumns=True
    ).repartition("tree", "block")
    schema = combined_df.select(
        "item", "holder.subroot", "holder.proof"
    ).schema.toNullable()
    return combined_df.sortWithinPartitions("tree", "block", "index").mapInArrow(
        build_proofs, schema
    )

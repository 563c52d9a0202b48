"""Near-duplicate document detection and deduplication using SimHash."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, split, transform

from acreline.llm.corpus import exclude_keys
from acreline.llm.pigeonhole import BITS, find_hamming_edges
from acreline.operators.components import connected_components
from acreline.operators.joins import shuffled_join
from acreline.sources.workspace import held, materialized, release_materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Matches the seed of Spark's xxhash64, so shingle hashes are identical in Python and SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than
    half the word shingles, including duplicates. Text shorter than a shingle is treated as a single shingle.
    Text that is null or contains no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer ID, ``fingerprint`` (a long) and ``component_id`` of each input row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the minimum ID in the connected component. Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint zero and are matched normally. Duplicate rows are preserved. Rows that
    share an ID are treated as one document, with edges from all of their texts. Rows with a null ID have no edges
    and a null component. Other columns are ignored, and empty input yields empty output.
    """
    node = col(id_col).cast("long").alias("node")
    fingerprint = simhash(col(text_col), shingle_words).alias("code")
    return _cluster_fingerprints(
        materialized(docs_df.select(node, fingerprint)), max_distance, id_col
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose ID is null or the minimum in their near-duplicate group, preserving all columns."""
    return _deduplicate_by_group(
        docs_df,
        find_near_duplicate_groups(
            docs_df, shingle_words, max_distance, id_col, text_col
        ),
        id_col,
    )


def drop_trimmed_duplicates(
    docs_df: DataFrame,
    originals_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate like :func:`drop_near_duplicates`, allowing for lines removed since ``originals_df``.

    Line-level deduplication reduces a near-duplicate to its unique lines, which no longer match anything. Documents
    are therefore matched on both their original and current fingerprints. An original is used only if it has the
    document's ID and contains all of its lines. Originals of documents that were already dropped are ignored.
    """
    node = col(id_col).cast("long").alias("node")
    fingerprint = simhash(col(text_col), shingle_words).alias("code")
    line_hashes = transform(split(text_col, "\n"), lambda line: F.hash(line))
    with held(
        docs_df.select(node, fingerprint, line_hashes.alias("kept_lines"))
    ) as current_df:
        untrimmed_df = originals_df.select(
            node, fingerprint, line_hashes.alias("lines")
        )
        joined_df = shuffled_join(
            untrimmed_df, current_df.drop("code").distinct(), "node"
        )
        matched_df = joined_df.filter(
            "size(lines) > size(kept_lines) AND size(array_except(kept_lines, lines)) = 0"
        )
        fingerprints_df = materialized(
            current_df.select("node", "code").union(matched_df.select("node", "code"))
        )
    return _deduplicate_by_group(
        docs_df, _cluster_fingerprints(fingerprints_df, max_distance, id_col), id_col
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, id_col: str
) -> DataFrame:
    distinct_df = materialized(
        fingerprints_df.dropna().groupBy("code").agg(F.min("node").alias("node"))
    )
    exact_edges_df = (
        shuffled_join(
            fingerprints_df.toDF("b", "code"), distinct_df.toDF("code", "a"), "code"
        )
        .filter("a < b")
        .select("a", "b")
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df, max_distance).union(exact_edges_df)
    )
    release_materialized(distinct_df)
    return shuffled_join(fingerprints_df, components_df, "node", "left").select(
        col("node").alias(id_col),
        col("code").alias("fingerprint"),
        coalesce("component", "node").alias("component_id"),
    )


def _deduplicate_by_group(
    docs_df: DataFrame, groups_df: DataFrame, id_col: str
) -> DataFrame:
    return exclude_keys(
        docs_df,
        col(id_col),
        groups_df.filter(col(id_col) != col("component_id")).select(id_col),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )

"""Shared helpers for the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    translate,
    xxhash64,
)

from acreline.sources.tables import table_path

BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_COPIES_PER_BLOCK = 1 << 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory, such as ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, name))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to ``BATCH_BYTES`` unless the session already configures one.

    Spark's default suits narrow rows, but a batch of full texts is copied several times in off-heap memory.
    Results are unaffected: a text larger than the batch size is still passed in full.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document's join key from its id and a hash of its text.

    Rows with the same id and text share one result, while rows that only share an id stay separate. The key is
    null-safe, so null ids join like any other. Keys sort by id, nulls first.
    """
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def prevent_inlining(value: Column) -> Column:
    """Wrap a column so that the optimizer does not inline it into downstream expressions.

    An array inlined into a lambda or a pushed-down filter would be recomputed once per element.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as a single expression that evaluates ``value`` only once."""
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Emit one or more copies of each row, numbered from 1. Indices are generated in blocks to bound array size."""
    start_col = unique_column_name(df, f"first_{index_col}")
    blocks_df = df.withColumn(
        start_col, explode(sequence(lit(1), num_copies, lit(_COPIES_PER_BLOCK)))
    )
    block_end = col(start_col) + least(
        num_copies - col(start_col), lit(_COPIES_PER_BLOCK - 1)
    )
    return blocks_df.withColumn(
        index_col, explode(sequence(start_col, block_end))
    ).drop(start_col)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining narrow per-document results back to the texts.

    The results grow with the corpus, so they are never broadcast. In each partition they are small relative to
    the texts, so building a hash table from them avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def exclude_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` against the single column of ``excluded_df``, preserving all columns."""
    key_col = unique_column_name(df, "unwanted")
    return df.join(
        hint_shuffle_hash(excluded_df.toDF(key_col)), key == col(key_col), "left_anti"
    )

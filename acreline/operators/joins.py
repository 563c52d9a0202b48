"""Equi-joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnotnull, lit, xxhash64

_DIGEST = "_key_digest"
# Hashes do not compress, so keep only enough bits to speed up sorting.
_DIGEST_MASK = 0xFFFF

# Maximum number of narrow rows to broadcast: about 100 MB as a hash table.
BROADCAST_ROWS = 1_000_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``left.join(right, on, how)``, planned so that adaptive query execution (AQE) can split skewed keys.

    Spark splits a skewed join partition only if both inputs come straight from a shuffle and nothing
    downstream relies on the join's partitioning. An input that was just aggregated on the key, or a
    downstream aggregation on the key, silently disables that. Adding a hash of the key to the join keys
    gives the join its own partitioning, which avoids both cases. A side that Spark measures as small is
    still broadcast.

    The key columns must have the same types on both sides. In an outer, semi or anti join only the left
    side is split, so reduce the right side to one row per key first. Where both sides are unique on the
    key, use a plain join, which can reuse their partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} has a different type on each side")
    digest = xxhash64(*keys).bitwiseAND(_DIGEST_MASK)
    joined = left.withColumn(_DIGEST, digest).join(
        right.withColumn(_DIGEST, digest), [_DIGEST, *keys], how
    )
    return joined.drop(_DIGEST)


def shuffled_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skew_join` as a sort-merge join, for two sides that grow with the data and must not be broadcast.

    Spark estimates the size of exploded rows and Python UDF output from their source file, and a small file of narrow
    rows makes a large hash table. Based on those estimates, it would collect far more than fits in driver memory.
    """
    return skew_join(left, right.hint("merge"), on, how)


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str,
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow, materialized lookup table: by broadcast up to ``max_rows`` rows, otherwise by :func:`skew_join`.

    AQE would also detect a small side, but only after it has started to shuffle the large one.
    """
    if lookup.count() <= max_rows:
        return left.join(broadcast(lookup), on, how)
    return skew_join(left, lookup, on, how)


def flag_matches(df: DataFrame, other: DataFrame, on: str, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other``, without duplicating rows."""
    keys = other.select(on).distinct().withColumn(flag_col, lit(True))
    return skew_join(df, keys, on, "left").withColumn(flag_col, isnotnull(flag_col))

"""A blocked Bloom filter for pre-filtering rows before a shuffle, built with DataFrame operations only.

Each hash maps to one 64-bit slot and sets three bits in it. The filter table has one row per occupied slot, so its
broadcast size is bounded by the slot count regardless of how many hashes are inserted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
)

from acreline.llm.corpus import unique_column_name


def flag_possible_members(
    df: DataFrame, members_df: DataFrame, on: str, flag_col: str, num_slots: int
) -> DataFrame:
    """Add a boolean column indicating whether the 64-bit hash in column ``on`` may be present in ``members_df``.

    Rows in ``df`` are not shuffled or duplicated, and null hashes never match. There are no false negatives. The
    false positive rate is below 0.1% with one slot per member, and about 1 in 16 with ten members per slot.
    """
    slot_col = unique_column_name(df, "slot")
    bits_col = unique_column_name(df, "bits")
    slot_index = pmod(shiftright(on, 18), lit(num_slots))
    mask = _bloom_mask(on)
    bloom_df = members_df.groupBy(slot_index.alias(slot_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined_df = df.join(broadcast(bloom_df), slot_index == col(slot_col), "left")
    return joined_df.withColumn(
        flag_col, coalesce(mask.bitwiseAND(col(bits_col)) == mask, lit(False))
    ).drop(slot_col, bits_col)


def _bloom_mask(hash_col: str) -> Column:
    """Build a bitmask from three bit positions encoded in the lowest 18 bits of the hash."""
    positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)

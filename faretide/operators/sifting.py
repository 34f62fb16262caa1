"""Bloom filtering to avoid shuffling rows that a join or deduplication cannot affect."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of rows in the broadcast Bloom filter. Ten million keys give a false positive rate of about 5%.
SLOTS = 1 << 20


def _bloom_slot_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the slot that a key hashes to, and a 64-bit mask of the three bits that it sets."""
    key_hash = xxhash64(*keys)
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return pmod(key_hash, lit(SLOTS)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `lookup_df` and rows whose key is not.

    The broadcast is capped at `SLOTS` rows: more keys only add false positives to the first result.
    `lookup_df` should be materialized, and key types must match on both sides. Each result rescans `df`.
    """
    slot, mask = _bloom_slot_and_mask(keys)
    bloom_filter = broadcast(
        lookup_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_marks"))
    )
    might_contain = (slot == col("_slot")) & (col("_marks").bitwiseAND(mask) == mask)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_filter_join(
    df: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a left, left_anti or left_semi join to the materialized `others`, shuffling only rows that may match."""
    candidates, unmatched = split_by_bloom_filter(df, others, keys)
    joined = candidates.join(others, list(keys), how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )

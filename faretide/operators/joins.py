"""Skew-aware lookup joins that avoid shuffling a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct

from faretide.functions.arithmetic import total
from faretide.sources.scratch import materialize

# Maximum uncompressed size at which a lookup table is broadcast.
BROADCAST_BYTES = 64 << 20
# A key is hot if it holds more than 1 / HOT_KEYS of the rows, so there are fewer than HOT_KEYS hot keys.
HOT_KEYS = 10_000


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast: bool = False,
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join. The join keys appear once in the output."""
    aliases = {key: f"_right_{key}" for key in keys}
    right = right.withColumnsRenamed(aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(
        F.broadcast(right) if broadcast else right, join_conditions, how
    ).drop(*aliases.values())


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate size as the rows' string length plus per-field overhead. File sizes can understate this by 100x."""
    return df.select(
        total(octet_length(struct("*").cast("string")) + 16 * len(df.columns))
    ).first()[0]


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a materialized `lookup` with unique join keys, using null-safe equality.

    The lookup is broadcast if its estimated size is small enough. Otherwise rows with hot keys are
    broadcast-joined to the few matching lookup rows, and only the remaining, non-skewed rows are
    shuffled. `how` is inner, left, left_semi or left_anti.
    """
    if _estimate_uncompressed_bytes(lookup) <= BROADCAST_BYTES:
        return join_null_safe(df, lookup, keys, how, broadcast=True)

    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    total_rows = key_counts.select(F.sum("_rows")).scalar()
    hot_keys = materialize(
        key_counts.filter(col("_rows") > total_rows / HOT_KEYS).select(*keys)
    )
    hot_rows = join_null_safe(df, hot_keys, keys, "left_semi", broadcast=True)
    other_rows = join_null_safe(df, hot_keys, keys, "left_anti", broadcast=True)
    hot_lookup = join_null_safe(lookup, hot_keys, keys, "left_semi", broadcast=True)
    hot_joined = join_null_safe(hot_rows, hot_lookup, keys, how, broadcast=True)
    return hot_joined.unionByName(join_null_safe(other_rows, lookup, keys, how))

"""Deduplication and top-k selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, row_number

from faretide.operators.sifting import split_by_bloom_filter
from faretide.sources.scratch import materialize

# Up to this row count, a full sort is faster than finding the duplicate keys first.
SORTED_WHOLE = 500_000


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    Spark applies a rank limit on both sides of the shuffle (`WindowGroupLimit`, for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so each input partition shuffles at most `k`
    rows per key, regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and deduplicate to one intact row per key.

    Keeps the row that sorts first, comparing columns from left to right with nulls last. Unlike
    `dropDuplicates`, this is deterministic across retries and changes in partitioning.

    For large tables, keys are counted first so that only potential duplicates are sorted and
    shuffled. `df` is evaluated several times and must return the same rows each time.
    """
    order_by = [asc_nulls_last(name) for name in df.columns if name != key] or [key]
    valid_rows = df.filter(col(key).isNotNull())
    if df.count() <= SORTED_WHOLE:
        return first_per_key(valid_rows, [key], order_by)
    duplicate_keys = (
        valid_rows.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        valid_rows, materialize(duplicate_keys.select(key)), [key]
    )
    return unique_rows.unionByName(first_per_key(possible_duplicates, [key], order_by))

"""Exact quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module uses histograms
instead: the first pass counts values in narrow buckets and finds the bucket containing each target
rank. If that bucket has a single distinct value, as is typical for prices and distances, the search
is complete. Otherwise the bucket is subdivided and counted again, at most three more times.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from faretide.operators.joins import join_lookup
from faretide.sources.scratch import materialize

# Buckets per factor of e in the first pass, and sub-buckets per bucket in later passes. Values below 10^12
# fall into fewer than two million buckets on either side of zero, which bounds the size of every window here.
RESOLUTION = 1 << 16


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and `value`, dropping null values."""
    return df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        col("value").isNotNull()
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[Decimal],
    weight: str | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Compute per-group quantiles of the non-null decimal(18,6) column `value` using exact arithmetic.

    The quantile `p` of n values is interpolated at the zero-based position `p * (n - 1)`.
    Probabilities must have at most four decimal places. `weight` names an optional column of
    frequency weights. Returns the `by` columns, `p`, `n_values` and `quantile`.
    `keep` materializes each pass's result, which has up to two rows per group and probability.
    """
    df = df.select(*by, "value", (col(weight) if weight else lit(1)).alias("weight"))
    ranks = _locate_ranks(df, by, probabilities)
    interpolated = F.sum(col("share") * col("low")).over(Window.partitionBy(*by, "p"))
    while True:
        estimates = keep(ranks.withColumn("quantile", interpolated))
        if estimates.filter(col("low") < col("high")).isEmpty():
            return estimates.filter(col("side") == 0).select(
                *by, "p", "n_values", "quantile"
            )
        ranks = _narrow_ranges(df, estimates.drop("quantile"), by)


def _count_ranges(df: DataFrame, keys: Sequence[str], bucket_id: Column) -> DataFrame:
    """Build a histogram per key: each bucket's `low` and `high` value, `size`, and cumulative count `before` it."""
    buckets = df.groupBy(*keys, bucket_id.alias("range_no")).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy(*keys).orderBy("range_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return buckets.withColumns(
        {
            "before": F.sum("size").over(running_window) - col("size"),
            "in_all": F.sum("size").over(full_window),
        }
    )


def _find_ranges_for_ranks(buckets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the bucket containing each `rank`, and make the rank relative to the start of that bucket."""
    rank_in_bucket = col("rank") - col("before")
    return buckets.filter(
        (rank_in_bucket >= 0) & (rank_in_bucket < col("size"))
    ).select(
        *by,
        "n_values",
        "p",
        "side",
        "share",
        rank_in_bucket.alias("rank"),
        "low",
        "high",
    )


def _locate_ranks(
    df: DataFrame, by: Sequence[str], probabilities: Sequence[Decimal]
) -> DataFrame:
    """Return a row for each of the one or two ranks a quantile needs, with its interpolation weight in `share`."""
    value = col("value").cast("double")
    log_bucket_id = floor(signum(value) * log1p(F.abs(value)) * RESOLUTION)
    buckets = _count_ranges(df, by, log_bucket_id).withColumnRenamed(
        "in_all", "n_values"
    )

    endpoints = [
        struct(lit(p).cast("decimal(5,4)").alias("p"), lit(side).alias("side"))
        for p in probabilities
        for side in (0, 1)
    ]
    position = col("p") * (col("n_values") - 1)
    fraction = (position - floor(position)).cast("decimal(5,4)")
    # Prefilter on a cheap estimate of the position to avoid decimal arithmetic on the other buckets.
    approx_position = col("p").cast("double") * col("n_values") - col("before")
    candidates = (
        buckets.select("*", inline(array(*endpoints)))
        .filter(approx_position.between(-3, col("size") + 3))
        .withColumn("rank", floor(position).cast("long") + col("side"))
        .withColumn("share", when(col("side") == 1, fraction).otherwise(1 - fraction))
        .filter(col("share") > 0)
    )
    return _find_ranges_for_ranks(candidates, by)


def _narrow_ranges(df: DataFrame, ranks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split each bucket that still has multiple distinct values, and keep the sub-bucket containing the rank."""
    is_unresolved = col("low") < col("high")
    rank_columns = [name for name in ranks.columns if name not in by]
    # The collected list has at most two entries per probability.
    unresolved = (
        ranks.filter(is_unresolved)
        .groupBy(*by)
        .agg(collect_list(struct(*rank_columns)).alias("searches"))
    )
    candidates = (
        join_lookup(df, materialize(unresolved), by, "inner")
        .select(*df.columns, inline("searches"))
        .filter(col("value").between(col("low"), col("high")))
    )
    sub_bucket_id = floor(
        (col("value") - col("low")) * RESOLUTION / (col("high") - col("low"))
    )
    sub_buckets = _count_ranges(
        candidates, [*by, "n_values", "p", "side", "share", "rank"], sub_bucket_id
    )
    return ranks.filter(~is_unresolved).unionByName(
        _find_ranges_for_ranks(sub_buckets, by)
    )

"""Shared helpers for corpus operators: materializing intermediate results and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from faretide.session import default_settings, shuffle_partitions
from faretide.sources.scratch import materialize

# Each split of a skewed group holds at most the average rows per task divided by this factor.
SPLITS_PER_TASK = 4
# Smaller splits are not worth the cost of replicating the group's row.
MIN_SPLIT_ROWS = 64


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes an action's shuffle files as soon as the action finishes."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and clean up its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def max_rows_per_split(groups: DataFrame, total_rows: int) -> int:
    """Return the maximum number of rows that a task should receive from a single group."""
    return max(
        MIN_SPLIT_ROWS,
        -(-total_rows // (SPLITS_PER_TASK * shuffle_partitions(groups.sparkSession))),
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `groups`, which has one row per key, salting skewed keys to spread them across tasks.

    The `group_size` column of `groups` holds the row count for each key. Rows with a skewed key are
    salted by `salt_by`, and the matching row of `groups` is replicated for each salt. Only the skewed
    keys are broadcast, and there are fewer than `SPLITS_PER_TASK` of them per shuffle partition.

    Group sizes are read several times, so either materialize `groups` or pass `sizes`, a materialized
    table with the same keys and sizes. `how` is inner or left; keys missing from `groups` must be rare.
    """
    sizes = groups if sizes is None else sizes
    total_rows = sizes.agg(F.sum("group_size")).first()[0] or 0
    n_splits = ceil(col("group_size") / max_rows_per_split(sizes, total_rows))
    skewed_keys = sizes.select(*join_keys, n_splits.alias("_parts")).filter(
        col("_parts") > 1
    )
    salt = pmod(xxhash64(salt_by), coalesce("_parts", lit(1)))
    salted = (
        df.join(broadcast(skewed_keys), list(join_keys), "left")
        .withColumn("_salt", salt)
        .drop("_parts")
    )
    replicated = groups.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), n_splits - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")

"""Lags and running totals over groups that may be too large for one task.

A window sends each group to a single task. These operators first range-partition the rows into
chunks of about equal size on the full sort key, so a large group spans many chunks. Windows run
within each chunk, and one summary row per chunk carries state across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, spark_partition_id, struct

from faretide.operators.joins import join_null_safe
from faretide.sources.scratch import materialize

_CHUNK_COLUMN = "_chunk"


def _range_partition(df: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep them stable across both consumers and retries.
    return materialize(
        df.repartitionByRange(*sort_key).withColumn(_CHUNK_COLUMN, spark_partition_id())
    )


def _propagate_to_next_chunk(
    chunks: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each chunk's summary row to the rows of the same group in the next chunk."""
    # Every boundary is the sort key of an actual row, so only the last chunk can be empty. There is one
    # summary row per shuffle partition, which bounds the broadcast size.
    shifted = summaries.withColumn(_CHUNK_COLUMN, col(_CHUNK_COLUMN) + 1)
    return join_null_safe(chunks, shifted, [_CHUNK_COLUMN, *keys], broadcast=True)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    name: str = "previous",
) -> DataFrame:
    """Add a struct with the `columns` of the previous row in the group, or null for the group's first row.

    `order_by` is ascending and must be unique within each group.
    """
    chunks = _range_partition(df, [*keys, *order_by])
    values = struct(*columns)
    last_rows = (
        chunks.groupBy(_CHUNK_COLUMN)
        .agg(F.max(struct(*keys, *order_by, values.alias("_carried"))).alias("last"))
        .select(_CHUNK_COLUMN, *(f"last.{key}" for key in keys), "last._carried")
    )
    row_window = Window.partitionBy(_CHUNK_COLUMN, *keys).orderBy(*order_by)
    return (
        _propagate_to_next_chunk(chunks, last_rows, keys)
        .withColumn(name, coalesce(lag(values).over(row_window), "_carried"))
        .drop(_CHUNK_COLUMN, "_carried")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_so_far`, each column's cumulative sum within the group, including the current row.

    `order_by` is ascending; ties are summed in arbitrary order. The columns must not contain nulls.
    """
    chunks = _range_partition(df, [*keys, *order_by])
    # Only the last group in a chunk can continue into the next chunk.
    last_groups = (
        chunks.groupBy(_CHUNK_COLUMN, *keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .groupBy(_CHUNK_COLUMN)
        .agg(F.max(struct(*keys, *columns)).alias("last"))
        .select(_CHUNK_COLUMN, "last.*")
    )
    chunk_window = Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)
    offsets = struct(*(F.sum(name).over(chunk_window).alias(name) for name in columns))
    joined = _propagate_to_next_chunk(
        chunks,
        last_groups.select(_CHUNK_COLUMN, *keys, offsets.alias("_carried")),
        keys,
    )

    row_window = (
        Window.partitionBy(_CHUNK_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"{c}_so_far": F.sum(c).over(row_window) + coalesce(f"_carried.{c}", lit(0))
        for c in columns
    }
    return joined.withColumns(totals).drop(_CHUNK_COLUMN, "_carried")

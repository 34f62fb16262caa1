"""Exact isotonic regression: a non-decreasing least squares fit, computed for many groups in parallel."""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from faretide.functions.arithmetic import ratio
from faretide.operators.joins import join_lookup
from faretide.sources.scratch import materialize


def isotonic_fit(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Return materialized `observations` and `fitted` values per group and distinct `x`. Null is its own group.

    Uses the pool adjacent violators algorithm (PAVA). Pooling order does not affect the result, so it
    first runs in parallel within range-sorted batches. Only the resulting partial pools are then
    merged in one task per group. Rows with a missing `x` or `y` are dropped.
    """

    def assign_pools(points: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
        """Run PAVA on sorted points and add a `pool` column with the minimum x of each point's pool."""
        pools = []
        for i, point in enumerate(points.to_pylist()):
            group, start, weight, y_sum = (
                point[by],
                i,
                point["observations"],
                Fraction(point["amount"]),
            )
            while (
                pools
                and pools[-1][0] == group
                and pools[-1][3] * weight >= y_sum * pools[-1][2]
            ):
                _, start, previous_weight, previous_y_sum = pools.pop()
                weight = weight + previous_weight
                y_sum = y_sum + previous_y_sum
            pools.append((group, start, weight, y_sum))
        starts = [start for _, start, *_ in pools]
        start_by_row = [
            start
            for start, end in zip(starts, [*starts[1:], len(points)])
            for _ in range(start, end)
        ]
        return points.append_column(
            "pool", points[x].take(pa.array(start_by_row, pa.int64()))
        )

    def aggregate_pools(points: DataFrame) -> DataFrame:
        sums = F.sum("observations").alias("observations"), F.sum("amount").alias(
            "amount"
        )
        return points.groupBy(by, col("pool").alias(x)).agg(*sums)

    valid_rows = df.dropna(subset=[x, y])
    points = valid_rows.groupBy(by, x).agg(
        count("*").alias("observations"), F.sum(y).alias("amount")
    )
    sorted_points = points.repartitionByRange(by, x).sortWithinPartitions(by, x)
    points = materialize(
        sorted_points.mapInArrow(
            lambda batches: map(assign_pools, batches), _schema_with_pool(points, x)
        )
    )
    partial_pools = aggregate_pools(points)
    partial_pools = materialize(
        partial_pools.groupBy(by).applyInArrow(
            lambda table: assign_pools(table.sort_by(x)),
            _schema_with_pool(partial_pools, x),
        )
    )

    fitted = ratio(col("amount"), col("observations")).alias("fitted")
    pool_means = materialize(
        aggregate_pools(partial_pools).select(by, col(x).alias("pool"), fitted)
    )
    pool_means = materialize(
        join_lookup(partial_pools, pool_means, [by, "pool"]).select(
            by, col(x).alias("pool"), "fitted"
        )
    )
    return materialize(
        join_lookup(points, pool_means, [by, "pool"]).select(
            by, x, "observations", "fitted"
        )
    )


def _schema_with_pool(points: DataFrame, x: str) -> StructType:
    return points.withColumn("pool", col(x)).schema

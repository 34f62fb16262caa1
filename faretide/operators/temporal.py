"""Temporal joins that avoid a per-key Cartesian product.

Both sides are unioned into one timeline per key and evaluated with running aggregates, so the cost
grows with the sum of the input sizes rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    last,
    lit,
    sequence,
    struct,
    when,
)

from faretide.functions.arithmetic import total
from faretide.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    fractional_seconds_since_origin,
    seconds_since_origin,
)
from faretide.operators.joins import join_lookup
from faretide.sources.scratch import materialize


def asof_join(
    probes: DataFrame,
    candidates: DataFrame,
    *,
    key: str,
    probe_time: str,
    candidate_time: str,
    min_gap: int,
    max_gap: int,
    forward: bool = False,
    name: str = "match",
) -> DataFrame:
    """Add the nearest candidate with the same key to each probe row as a struct, or null if none matches.

    A candidate matches if it is `min_gap` to `max_gap` seconds (inclusive) before the probe, or after
    it if `forward`. Ties on time are broken by the other columns: a backward join takes the greatest
    and a forward join takes the least. Null keys never match.

    Probe times must be whole seconds, and callers should pre-aggregate probes to a few per key and second.
    Candidates are deduplicated to one per key and second, and each key's timeline is bucketed by day, so a
    window partition covers at most a day of seconds, even for a hot key.
    """
    # A forward join is a backward join on negated timestamps.
    sign, nearest_agg = (-1, F.min) if forward else (1, F.max)
    validity_seconds = max_gap - min_gap
    bucket_seconds = max(SECONDS_PER_DAY, validity_seconds)

    record = struct(
        candidate_time,
        *(c for c in candidates.columns if c not in (key, candidate_time)),
    )
    valid_from = (
        ceil(sign * fractional_seconds_since_origin(col(candidate_time))).cast("long")
        + min_gap
    )
    first_bucket = floor(col("_second") / bucket_seconds)
    last_bucket = floor((col("_second") + validity_seconds) / bucket_seconds)
    right = (
        candidates.dropna(subset=[key, candidate_time])
        .groupBy(key, valid_from.alias("_second"))
        .agg(nearest_agg(record).alias(name))
        .withColumn("_slice", explode(sequence(first_bucket, last_bucket)))
    )
    left = probes.withColumn(
        "_second", sign * seconds_since_origin(col(probe_time))
    ).withColumn("_slice", first_bucket)

    timeline = left.unionByName(right, allowMissingColumns=True).withColumn(
        "_is_probe", isnull(name)
    )
    window = Window.partitionBy(key, "_slice").orderBy("_second", "_is_probe")
    latest = last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    gap = col("_second") - sign * fractional_seconds_since_origin(
        col(name)[candidate_time]
    )
    return (
        timeline.withColumn(name, latest)
        .filter("_is_probe")
        .select(*probes.columns, when(gap <= max_gap, col(name)).alias(name))
    )


def with_prior_totals(
    probes: DataFrame,
    points: DataFrame,
    *,
    key: str,
    probe_time: str,
    point_time: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add to each probe row the sums of `measures` over all strictly earlier points with the same key.

    The total over any time range is the difference between two probes, so ranges may be long and
    overlap freely. Point times must be whole seconds; probe keys and times must not be null.

    Points are pre-aggregated by hour before any shuffle. Only hours containing a probe are aggregated
    by second, so a window partition holds either one key's hours or one hour's seconds.
    """
    hour = floor(col("_second") / SECONDS_PER_HOUR)
    probes = probes.withColumn(
        "_second", ceil(fractional_seconds_since_origin(col(probe_time))).cast("long")
    )
    probe_markers = probes.select(
        key, "_second", hour.alias("_hour"), lit(True).alias("_asked")
    )
    points = (
        points.dropna(subset=[key, point_time])
        .select(key, seconds_since_origin(col(point_time)).alias("_second"), *measures)
        .withColumn("_hour", hour)
    )

    def compute_prior_sums(
        df: DataFrame, group_keys: list[str], time_column: str, prefix: str
    ) -> DataFrame:
        bucket_totals = (
            df.unionByName(probe_markers, allowMissingColumns=True)
            .groupBy(*group_keys, time_column)
            .agg(
                F.max("_asked").alias("_asked"), *(total(m).alias(m) for m in measures)
            )
        )
        prior_window = (
            Window.partitionBy(*group_keys)
            .orderBy(time_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sums = [
            coalesce(F.sum(m).over(prior_window), lit(0)).alias(prefix + m)
            for m in measures
        ]
        return (
            bucket_totals.select(*group_keys, time_column, "_asked", *sums)
            .filter("_asked")
            .drop("_asked")
        )

    same_hour = join_lookup(
        points,
        materialize(probe_markers.select(key, "_hour").distinct()),
        [key, "_hour"],
        "left_semi",
    )
    prior_hour_sums = compute_prior_sums(points, [key], "_hour", "_hours_")
    same_hour_sums = compute_prior_sums(
        same_hour, [key, "_hour"], "_second", "_seconds_"
    )
    prior_totals = same_hour_sums.join(prior_hour_sums, [key, "_hour"]).select(
        key,
        "_second",
        *((col(f"_hours_{m}") + col(f"_seconds_{m}")).alias(m) for m in measures),
    )
    return join_lookup(
        probes, materialize(prior_totals), [key, "_second"], "inner"
    ).drop("_second")

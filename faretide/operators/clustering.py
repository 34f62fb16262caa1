"""Deterministic k-means that never returns an empty cluster.

MLlib's initialization depends on partitioning, and it may return fewer clusters than requested.
Here each initial centroid is sampled from all rows using a hash of the vectors.
Lloyd's algorithm then runs over all rows, one aggregation per iteration, until the centroids converge.
"""

from __future__ import annotations

import json
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from faretide.errors import ConvergenceError

_NUM_INIT_TRIALS = 40
_MAX_ITERATIONS = 500
# Centroids have converged once no coordinate changes by more than this.
_TOLERANCE = 1e-12


def k_means(
    points: DataFrame, vector_col: str, k: int, seed: int = 0
) -> tuple[DataFrame, np.ndarray]:
    """Group materialized `points` into `k` clusters, or one per distinct vector if there are fewer.

    Returns the points with their `cluster_no` and `distance` to its centroid, and the centroids.
    """
    centroids = _init_centroids(points, vector_col, k, seed)
    if not len(centroids):
        return _assign_clusters(points, vector_col, centroids), np.zeros((0, 0))

    # Average as decimals so the result does not depend on summation order.
    mean = array(
        *(
            avg(col(vector_col)[i].cast("decimal(28,18)")).cast("double")
            for i in range(centroids.shape[1])
        )
    )
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_clusters(points, vector_col, centroids)
        means = [
            row[1] for row in sorted(assigned.groupBy("cluster_no").agg(mean).collect())
        ]
        if len(means) < len(centroids):
            farthest = (
                assigned.orderBy(desc("distance"), vector_col)
                .select(vector_col)
                .take(len(centroids) - len(means))
            )
            means += [row[0] for row in farthest]
        elif np.abs(np.array(means) - centroids).max() <= _TOLERANCE:
            return assigned, centroids
        centroids = np.array(means)
    raise ConvergenceError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _init_centroids(
    points: DataFrame, vector_col: str, k: int, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ trials (Arthur and Vassilvitskii, 2007), sharing one pass per centroid.

    Points are weighted by squared distance to the nearest chosen centroid. Weighted sampling picks
    the point with the smallest hash-derived exponential variate divided by its weight.
    """
    vector_counts, trials = points.groupBy(vector_col).count(), [
        [] for _ in range(_NUM_INIT_TRIALS)
    ]
    while True:
        trial_centroids = from_json(
            lit(json.dumps(trials)), "array<array<array<double>>>"
        )
        min_sq_dist = coalesce(
            array_min(transform("seeds", lambda c: _squared_distance(vector_col, c))),
            lit(1.0),
        )
        per_trial = vector_counts.select(
            "*", posexplode(trial_centroids).alias("try", "seeds")
        )
        weighted = per_trial.withColumn("weight", min_sq_dist * col("count"))
        uniform = (
            pmod(xxhash64(lit(seed), "try", size("seeds"), vector_col), lit(1 << 52))
            + 0.5
        ) / (1 << 52)
        sampled_vector = min_by(vector_col, try_divide(-log(uniform), "weight"))
        samples = sorted(
            weighted.groupBy("try")
            .agg(sampled_vector, F.sum("weight").cast("float"))
            .collect()
        )
        if len(trials[0]) == k or not samples or samples[0][1] is None:
            return np.array(trials[min(samples, key=itemgetter(2), default=[0])[0]])
        trials = [
            [*centroids, new_centroid]
            for centroids, (_, new_centroid, _) in zip(trials, samples)
        ]


def _squared_distance(vector_col: str, centroid: Column) -> Column:
    squared_diffs = zip_with(vector_col, centroid, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _assign_clusters(
    points: DataFrame, vector_col: str, centroids: np.ndarray
) -> DataFrame:
    def build_distance_struct(centroid: Column, cluster_no: Column) -> Column:
        distance = sqrt(_squared_distance(vector_col, centroid))
        return struct(
            distance.alias("distance"), cluster_no.cast("long").alias("cluster_no")
        )

    centroid_array = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    nearest = points.withColumn(
        "_nearest", array_min(transform(centroid_array, build_distance_struct))
    )
    return nearest.select(*points.columns, "_nearest.cluster_no", "_nearest.distance")

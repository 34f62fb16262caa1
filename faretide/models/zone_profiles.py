"""Cluster zones by daily demand profile, to check whether zone type is the right granularity for caps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    transform,
)

from faretide.functions import clock
from faretide.models.holdout import model_store
from faretide.operators.clustering import k_means
from faretide.sources.scratch import inline_table, materialize


def cluster_zones(
    rides: DataFrame, warehouse: str, k: int = 5, min_rides: int = 50, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster the zones with at least `min_rides` by their 24 hourly shares of requests.

    Publishes and returns the zones, with their `peak_hour`, `cluster_no` and `distance` from the
    cluster centroid, and the centroids as one `share` per cluster and hour of the day.
    """
    hourly_counts = array(*(count_if(col("hour_of_day") == hour) for hour in range(24)))
    profiles = materialize(
        rides.filter(col("zone_id").isNotNull())
        .select("zone_id", clock.request_hour())
        .groupBy("zone_id")
        .agg(F.count("*").alias("rides"), hourly_counts.alias("hourly"))
        .filter(col("rides") >= min_rides)
        .select(
            "zone_id",
            "rides",
            (array_position("hourly", array_max("hourly")) - 1).alias("peak_hour"),
            transform("hourly", lambda count: count / col("rides")).alias("profile"),
        )
    )
    zones, centroids = k_means(profiles, "profile", k, seed)
    shares = [
        (i, hour, share)
        for i, centroid in enumerate(centroids.tolist())
        for hour, share in enumerate(centroid)
    ]
    schema = "cluster_no bigint, hour_of_day bigint, share double"
    with model_store(rides.sparkSession, warehouse, "zone_profiles").commit(
        "clusters"
    ) as commit:
        mean_profiles = inline_table(rides.sparkSession, shares, schema)
        return commit.write("rows", zones.drop("profile")), commit.write(
            "mean_profiles", mean_profiles
        )

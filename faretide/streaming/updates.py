"""Streaming transformations of the update feed, which has at-least-once delivery and no ordering guarantee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from faretide.functions import clock, parsing
from faretide.streaming.dedup import deduplicate_stream


def latest_ride_state(updates_df: DataFrame) -> DataFrame:
    """Return each ride's latest message, ordered by `received_at` then `update_id`, and its number of `versions`."""
    state = struct(
        "received_at",
        "update_id",
        "ride_status",
        "cancel_reason",
        *(
            parsing.plain_decimal(col(name)).alias(name)
            for name in ("surge_multiplier", "final_fare")
        ),
    )
    fields = [
        "update_id",
        "received_at",
        "ride_status",
        "cancel_reason",
        "surge_multiplier",
        "final_fare",
    ]
    return (
        deduplicate_stream(
            updates_df.filter(col("ride_id").isNotNull()).select("ride_id", *fields),
            ["update_id"],
        )
        .groupBy("ride_id")
        .agg(F.max(state).alias("state"), count("*").alias("versions"))
        .select("ride_id", *(f"state.{name}" for name in fields), "versions")
    )


def feed_health(
    updates_df: DataFrame, late_after_seconds: int = 2 * clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Count deliveries, distinct messages, unparseable request timestamps and late messages by hour received."""
    received_at = col("received_at")
    requested_at = parsing.wall_clock(col("request_timestamp"))
    deliveries_df = updates_df.withColumn("hour_start", clock.hour_start(received_at))
    delay = clock.seconds_since_origin(received_at) - clock.seconds_since_origin(
        requested_at
    )
    messages_df = deduplicate_stream(
        deliveries_df.select("hour_start", "update_id", delay.alias("delay")),
        ["update_id"],
    )
    # The union has one row per distinct message with its `update_id`, and one row per delivery with a null id.
    return (
        messages_df.unionByName(
            deliveries_df.select("hour_start"), allowMissingColumns=True
        )
        .groupBy("hour_start")
        .agg(
            count_if(col("update_id").isNull()).alias("deliveries"),
            count("update_id").alias("messages"),
            (count("update_id") - count("delay")).alias("bad_timestamps"),
            count_if(col("delay") > late_after_seconds).alias("late_messages"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )

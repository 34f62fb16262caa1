"""Streaming transformations of raw ride records. Results do not depend on lateness, arrival order or batching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, to_json, uuid, when

from faretide.cleaning import rejection_reason, parse_columns
from faretide.functions import clock, parsing
from faretide.functions.identity import row_digest
from faretide.functions.outcomes import is_cancelled, is_surge_cancel
from faretide.functions.pricing import RECOMMENDED_CAPS, Caps, cap_low
from faretide.schemas import RIDE_COLUMNS
from faretide.streaming.dedup import deduplicate_stream

ZONE_HOUR = ["zone_id", "hour_start"]


def _with_event_time(raw_df: DataFrame, required_col: str = "zone_id") -> DataFrame:
    """Add the event time as `requested_at`. Drop rows without a ride id, `required_col` or a parseable timestamp."""
    parsed_df = raw_df.withColumn(
        "requested_at", parsing.wall_clock(col("request_timestamp"))
    )
    return parsed_df.dropna(subset=["ride_id", required_col, "requested_at"])


def validate_records(raw_df: DataFrame) -> DataFrame:
    """Parse and deduplicate rides, keeping each ride's first record with a valid timestamp, multiplier and fare.

    Invalid records are flagged as `quarantined`, with the rejection `reason` and the raw record in `as_received`.
    """
    is_invalid = col("reason").isNotNull()
    validated_df = raw_df.withColumn("reason", rejection_reason()).withColumns(
        {
            "as_received": when(is_invalid, to_json(struct(*RIDE_COLUMNS))),
            "quarantined": is_invalid,
            # A unique key exempts invalid records from deduplication, so one pass handles valid and invalid records.
            "serial": when(is_invalid, uuid()),
        }
    )
    return deduplicate_stream(parse_columns(validated_df), ["ride_id", "serial"]).drop(
        "serial"
    )


def zone_hour_surge(raw_df: DataFrame) -> DataFrame:
    """Aggregate requests, surge and cancellations by zone and hour. Exact duplicates count once."""
    records_df = _with_event_time(raw_df).select(
        row_digest(RIDE_COLUMNS),
        "zone_id",
        clock.hour_start(col("requested_at")).alias("hour_start"),
        parsing.plain_double(col("surge_multiplier")).alias("surge"),
        is_cancelled().alias("is_cancelled"),
    )
    return (
        deduplicate_stream(records_df.filter(col("surge").isNotNull()), ["digest"])
        .groupBy(*ZONE_HOUR)
        .agg(
            count("*").alias("requests"),
            avg("surge").alias("avg_surge"),
            F.max("surge").alias("max_surge"),
            count_if("is_cancelled").alias("cancelled"),
        )
    )


def cap_breach_alerts(
    raw_df: DataFrame,
    caps: Caps = RECOMMENDED_CAPS,
    min_rides: int = 3,
    window: str = "60 minutes",
    slide: str = "15 minutes",
) -> DataFrame:
    """Return the sliding windows in which a zone quoted at least `min_rides` distinct rides above its cap."""
    breaches_df = (
        _with_event_time(raw_df)
        .withColumn("surge", parsing.plain_double(col("surge_multiplier")))
        .filter(col("surge") > cap_low(caps))
        .select(
            "zone_id",
            F.window("requested_at", window, slide)["start"].alias("window_start"),
            "ride_id",
            "surge",
        )
    )
    dedup_keys = ["zone_id", "window_start", "ride_id"]
    # A ride counts once per window, but any of its versions can raise the maximum surge.
    return (
        deduplicate_stream(breaches_df.select(*dedup_keys), dedup_keys)
        .unionByName(breaches_df.drop("ride_id"), allowMissingColumns=True)
        .groupBy("zone_id", "window_start")
        .agg(
            count("ride_id").alias("breaching_rides"), F.max("surge").alias("max_surge")
        )
        .filter(col("breaching_rides") >= min_rides)
    )


def supply_pressure(raw_df: DataFrame, supply_df: DataFrame) -> DataFrame:
    """Compute requests per idle driver for each zone and hour present in both streams.

    A union and aggregation replaces a stream-stream join, so either side may arrive first and no input rows
    are buffered in join state. The idle driver count comes from the latest snapshot; ties use the lowest count.
    """
    keys = [*ZONE_HOUR, "ride_id"]
    rides_df = (
        _with_event_time(raw_df)
        .withColumn("hour_start", clock.hour_start(col("requested_at")))
        .select(*keys)
    )
    snapshot_ts = col("snapshot_time")
    snapshots_df = supply_df.dropna(
        subset=["zone_id", "snapshot_time", "drivers_idle"]
    ).select(
        "zone_id",
        clock.hour_start(snapshot_ts).alias("hour_start"),
        struct(
            (-clock.fractional_seconds_since_origin(snapshot_ts)).alias("age"),
            "drivers_idle",
        ).alias("reading"),
    )
    drivers_idle = col("drivers_idle")
    return (
        deduplicate_stream(rides_df, keys)
        .unionByName(snapshots_df, allowMissingColumns=True)
        .groupBy(*ZONE_HOUR)
        .agg(
            count("ride_id").alias("requests"),
            F.min("reading")["drivers_idle"].alias("drivers_idle"),
        )
        .filter((col("requests") > 0) & drivers_idle.isNotNull())
        .withColumn(
            "requests_per_idle_driver",
            when(drivers_idle > 0, col("requests") / drivers_idle),
        )
    )


def surge_cancels(raw_df: DataFrame) -> DataFrame:
    """Return each rider's surge cancellations, one row per ride, with the earliest reported request time."""
    cancels_df = _with_event_time(raw_df.filter(is_surge_cancel()), "rider_id")
    return cancels_df.groupBy("rider_id", "ride_id").agg(
        F.min("requested_at").alias("cancelled_at")
    )

"""Streaming jobs. Each takes a `LiveFolder` and its input streams, starts its query, and returns a `LiveTable`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from faretide.analyses.riders import AT_RISK_CANCELS
from faretide.operators.dedup import top_k_per_key
from faretide.operators.joins import join_lookup
from faretide.schemas import RIDE_COLUMNS
from faretide.sources.scratch import materialize, scratch_scope
from faretide.streaming import rides, updates
from faretide.streaming.live import LiveFolder, LiveTable

_CHURN_ALERTS_SCHEMA = "rider_id string, surge_cancels bigint, at_risk_since timestamp_ntz, last_cancel_at timestamp_ntz"


def ingest_rides(live: LiveFolder, raw: DataFrame) -> LiveTable:
    """Append deduplicated valid rides to `rides`, and all invalid records to its `quarantined=true` partition."""
    sink = live.append("rides", rides.validate_records(raw), ["quarantined"])
    return LiveTable(
        sink.queries,
        lambda: sink.read().filter(~col("quarantined")).select(*RIDE_COLUMNS),
    )


def latest_ride_state(live: LiveFolder, feed: DataFrame) -> LiveTable:
    """Upsert each ride's latest reported state into `latest_ride_state`."""
    return live.upsert(
        "latest_ride_state", updates.latest_ride_state(feed), ["ride_id"]
    )


def feed_health(live: LiveFolder, feed: DataFrame) -> LiveTable:
    """Upsert the update feed's hourly health metrics into `feed_health`."""
    return live.upsert("feed_health", updates.feed_health(feed), ["hour_start"])


def zone_hour_surge(live: LiveFolder, raw: DataFrame) -> LiveTable:
    """Upsert surge metrics by zone and hour into `zone_hour_surge`."""
    return live.upsert("zone_hour_surge", rides.zone_hour_surge(raw), rides.ZONE_HOUR)


def cap_breach_alerts(live: LiveFolder, raw: DataFrame) -> LiveTable:
    """Upsert an alert into `cap_breach_alerts` per zone and one-hour sliding window with repeated cap breaches."""
    return live.upsert(
        "cap_breach_alerts", rides.cap_breach_alerts(raw), ["zone_id", "window_start"]
    )


def supply_pressure(live: LiveFolder, raw: DataFrame, supply: DataFrame) -> LiveTable:
    """Upsert requests per idle driver by zone and hour into `supply_pressure`."""
    return live.upsert(
        "supply_pressure", rides.supply_pressure(raw, supply), rides.ZONE_HOUR
    )


def churn_alerts(
    live: LiveFolder, raw: DataFrame, min_cancels: int = AT_RISK_CANCELS
) -> LiveTable:
    """Flag each rider in `churn_alerts` in the micro-batch where they reach `min_cancels` surge cancellations.

    A late record can move any cancellation earlier, which can change either alert timestamp.
    Cancellations are therefore stored one row each in `surge_cancels`, not as an array per rider, and
    alerts for the riders in each micro-batch are recomputed from that table.
    """
    keys = ["rider_id", "ride_id"]
    stream_df = rides.surge_cancels(raw)
    cancels = live.table("surge_cancels", keys, stream_df.schema)
    alerts = live.table(
        "churn_alerts", ["rider_id"], StructType.fromDDL(_CHURN_ALERTS_SCHEMA)
    )

    def update_alerts(batch_df: DataFrame) -> None:
        with scratch_scope():
            riders_df = materialize(batch_df.select("rider_id").distinct())
            rider_cancels_df = cancels.version().read(
                lambda df: join_lookup(df, riders_df, ["rider_id"], "left_semi"),
                cancels.parts_of(riders_df).__contains__,
            )
            alerts.upsert(
                _build_churn_alerts(materialize(rider_cancels_df), min_cancels)
            )
        alerts.fold(live.max_overlays)

    return LiveTable(
        live.upsert("surge_cancels", stream_df, keys, then=update_alerts).queries,
        alerts.read,
    )


def _build_churn_alerts(cancels_df: DataFrame, min_cancels: int) -> DataFrame:
    at_risk_df = (
        top_k_per_key(cancels_df, ["rider_id"], ["cancelled_at"], min_cancels)
        .filter(col("rank") == min_cancels)
        .select("rider_id", col("cancelled_at").alias("at_risk_since"))
    )
    return (
        cancels_df.groupBy("rider_id")
        .agg(
            count("*").alias("surge_cancels"),
            F.max("cancelled_at").alias("last_cancel_at"),
        )
        .join(at_risk_df, "rider_id")
        .select("rider_id", "surge_cancels", "at_risk_since", "last_cancel_at")
    )


# The tables that each job reads as streams, in argument order.
JOB_INPUTS = {
    ingest_rides: ["stg_rides_raw"],
    latest_ride_state: ["ride_updates"],
    feed_health: ["ride_updates"],
    zone_hour_surge: ["stg_rides_raw"],
    cap_breach_alerts: ["stg_rides_raw"],
    supply_pressure: ["stg_rides_raw", "driver_supply_snapshot"],
    churn_alerts: ["stg_rides_raw"],
}

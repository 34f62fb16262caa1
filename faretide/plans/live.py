"""Plans that run a streaming job over the currently available files and return a snapshot of its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faretide.cleaning import REQUIRED_COLUMNS
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.sources.scratch import create_scratch_folder
from faretide.sources.tables import stream_table
from faretide.streaming import jobs
from faretide.streaming.live import LiveFolder, LiveTable


def _run_until_caught_up(
    job: Callable[..., LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    streams = (stream_table(spark, data_dir, table) for table in jobs.JOB_INPUTS[job])
    return cast_decimals_to_double(
        job(LiveFolder(spark, create_scratch_folder(spark)), *streams).wait()
    )


def stream_ingest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, parse and deduplicate ride records as they arrive, appending each ride once."""
    accepted_df = _run_until_caught_up(jobs.ingest_rides, spark, data_dir)
    return accepted_df.select(
        "ride_id", "zone_id", "zone_type", *REQUIRED_COLUMNS, "ride_status", "rider_id"
    )


def stream_latest_ride_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's latest reported state from the out-of-order update feed."""
    return _run_until_caught_up(jobs.latest_ride_state, spark, data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, malformed timestamps and late records in the update feed per hour."""
    return _run_until_caught_up(jobs.feed_health, spark, data_dir)


def stream_zone_hour_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, surge and cancellations per zone and hour for the live surge map."""
    return _run_until_caught_up(jobs.zone_hour_surge, spark, data_dir)


def stream_cap_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a zone quotes three rides above its cap within a one-hour sliding window."""
    return _run_until_caught_up(jobs.cap_breach_alerts, spark, data_dir)


def stream_supply_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per idle driver for each zone and hour from the ride and supply streams."""
    return _run_until_caught_up(jobs.supply_pressure, spark, data_dir)


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag riders as soon as they cancel a second ride because of surge."""
    return _run_until_caught_up(jobs.churn_alerts, spark, data_dir)

"""Plans for curve fitting, predictive models and driver prepositioning.

Predictive plans train on rides before `cutoff` and are evaluated on rides from `cutoff` onward.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.jobs.policies import compare_policies
from faretide.models import (
    cancellation,
    churn,
    demand,
    outlook,
    prepositioning,
    surge_context,
    zone_profiles,
)
from faretide.models.pricing_curve import audit_prices
from faretide.models.response import RiderResponse
from faretide.plans.inputs import rides, supply_snapshots, zones
from faretide.sources.scratch import create_scratch_folder
from faretide.sources.tables import read_table

# Start of the pricing study's holdout week (a Monday).
DEFAULT_CUTOFF = date(2025, 4, 7)

_CONTEXT_COLUMNS = ("zone_id", "zone_type", "weather_flag", "event_flag")


def cancel_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the probability of losing a request as a function of surge for each zone type."""
    return RiderResponse(rides(spark, data_dir, "zone_type", "ride_status")).curves


def optimal_surge_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue and cancellations for caps from 1.0 to 3.0 and find the optimal cap per zone type."""
    return RiderResponse(
        rides(spark, data_dir, "zone_type", "ride_status")
    ).optimal_caps()


def cap_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed caps and the two derived cap policies by repricing all rides under each."""
    rides_df = rides(spark, data_dir, "zone_type", "ride_status", "cancel_reason")
    return cast_decimals_to_double(
        compare_policies(rides_df, create_scratch_folder(spark))
    )


def pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each ride's multiplier and fare against those expected from its demand-supply ratio and base fare."""
    rides_df = rides(spark, data_dir, "ride_id", "zone_type", "dsr", "base_fare")
    return cast_decimals_to_double(audit_prices(rides_df, create_scratch_folder(spark)))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by daily demand profile. Each cluster's mean profile is stored with the assignments."""
    clusters_df, _ = zone_profiles.cluster_zones(
        rides(spark, data_dir, "zone_id"), create_scratch_folder(spark)
    )
    return clusters_df


def zone_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean share of requests by hour of day for each cluster in `zone_profile_clusters`."""
    _, profiles_df = zone_profiles.cluster_zones(
        rides(spark, data_dir, "zone_id"), create_scratch_folder(spark)
    )
    return profiles_df


def cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict rider cancellation probability for rides from the cutoff onward, using request-time features."""
    rides_df = rides(
        spark, data_dir, "ride_id", "ride_status", "driver_eta_min", *_CONTEXT_COLUMNS
    )
    return cancellation.train_and_score(
        rides_df, cutoff, create_scratch_folder(spark)
    ).rows


def surge_context_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict surge for rides from the cutoff onward, using location, time, weather and event features."""
    rides_df = rides(spark, data_dir, "ride_id", *_CONTEXT_COLUMNS)
    return cast_decimals_to_double(
        surge_context.train_and_score(
            rides_df, cutoff, create_scratch_folder(spark)
        ).rows
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly requests per zone for the week starting at the cutoff."""
    rides_df = rides(spark, data_dir, "zone_id")
    return demand.train_and_forecast(
        rides_df, zones(spark, data_dir), cutoff, create_scratch_folder(spark)
    ).rows


def rider_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each existing rider's risk of not returning in the week starting at the cutoff."""
    rides_df = rides(spark, data_dir, "rider_id", "ride_status", "cancel_reason")
    return churn.train_and_score(rides_df, cutoff, create_scratch_folder(spark)).rows


def preposition_outlook(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return idle drivers, rain forecast, events and expected requests per zone, as known one hour in advance."""
    return outlook.publish_outlook(
        rides=rides(spark, data_dir, "zone_id"),
        supply=supply_snapshots(spark, data_dir),
        zones=zones(spark, data_dir),
        forecasts=read_table(spark, data_dir, "weather_forecasts"),
        calendar=read_table(spark, data_dir, "event_calendar"),
        start=cutoff,
        warehouse=create_scratch_folder(spark),
    ).rows


def _plan_driver_moves(
    spark: SparkSession, data_dir: str, clean: DataFrame, start: date
) -> DataFrame:
    return prepositioning.plan_moves(
        rides=clean,
        supply=supply_snapshots(spark, data_dir),
        zones=zones(spark, data_dir),
        weather=read_table(spark, data_dir, "weather_reports"),
        calendar=read_table(spark, data_dir, "event_calendar"),
        start=start,
        warehouse=create_scratch_folder(spark),
    )


def driver_preposition_plan(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Plan idle driver moves between zones 45 minutes before rain, events and rush hours in the holdout week."""
    rides_df = rides(spark, data_dir, "open_requests_zone", *_CONTEXT_COLUMNS)
    return cast_decimals_to_double(
        _plan_driver_moves(spark, data_dir, rides_df, cutoff)
    )


def preposition_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Backtest `driver_preposition_plan` against actual surge and unmet demand in its origin and destination zones."""
    rides_df = rides(
        spark,
        data_dir,
        "open_requests_zone",
        "ride_status",
        "cancel_reason",
        *_CONTEXT_COLUMNS,
    )
    return prepositioning.backtest(
        _plan_driver_moves(spark, data_dir, rides_df, cutoff), rides_df
    )

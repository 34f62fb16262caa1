"""Plans for revenue and cancellation trade-offs, dashboard KPIs and surge cap recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.analyses import caps, dashboard, revenue
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.plans.inputs import rides


def zone_band_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count, cancellation rate and revenue by zone type and surge band to support the caps."""
    return cast_decimals_to_double(
        revenue.zone_band_evidence(rides(spark, data_dir, "zone_type", "ride_status"))
    )


def cancel_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate by surge band."""
    return revenue.cancel_rate_by_band(rides(spark, data_dir, "ride_status"))


def revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone type's revenue with a no-surge baseline for the same rides."""
    return cast_decimals_to_double(
        revenue.revenue_lift(rides(spark, data_dir, "zone_type", "ride_status"))
    )


def revenue_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's revenue lift with a 95% confidence interval."""
    return revenue.revenue_lift_interval(
        rides(spark, data_dir, "zone_id", "ride_status")
    )


def cancel_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down rider cancellations and failed driver searches by reason."""
    return revenue.cancel_reasons(
        rides(spark, data_dir, "ride_status", "cancel_reason")
    )


def zone_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current surge, cancellation rate and quoted surge premium by zone type."""
    return revenue.zone_scorecard(rides(spark, data_dir, "zone_type", "ride_status"))


def band_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the revenue and cancellation indexes by surge band to show where the trade-off reverses."""
    return revenue.band_tradeoff(rides(spark, data_dir, "ride_status"))


def ride_outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down requests by surge band and outcome."""
    return revenue.ride_outcome_funnel(rides(spark, data_dir, "ride_status"))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four headline KPIs."""
    return cast_decimals_to_double(
        dashboard.headline_kpis(rides(spark, data_dir, "ride_status", "dsr"))
    )


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for every combination of the zone type, city and hour slicers."""
    rides_df = rides(spark, data_dir, "zone_type", "city", "ride_status", "dsr")
    return cast_decimals_to_double(dashboard.sliced_kpis(rides_df))


def rider_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pickup wait time, overall and by surge band."""
    return dashboard.rider_wait_time(rides(spark, data_dir, "driver_eta_min"))


def stratified_ride_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted stratified sample of 200 rides per zone type and surge band for desktop tools."""
    return cast_decimals_to_double(
        dashboard.ride_extract(
            rides(spark, data_dir, "ride_id", "zone_type"), seed=seed
        )
    )


def surge_vs_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone type's mean surge with its recommended cap."""
    return cast_decimals_to_double(
        caps.surge_vs_cap(rides(spark, data_dir, "zone_type"))
    )


def recommend_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a cap per zone type, based on the first surge band that loses more than 25% of its requests."""
    return cast_decimals_to_double(
        caps.recommend_caps(rides(spark, data_dir, "zone_type", "ride_status"))
    )


def cap_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice historical rides under the recommended caps and aggregate by city and zone type."""
    rides_df = rides(
        spark, data_dir, "city", "zone_type", "ride_status", "cancel_reason"
    )
    return cast_decimals_to_double(caps.cap_revenue_impact(rides_df))

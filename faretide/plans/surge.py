"""Plans for analysing surge pricing by location, time and trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.analyses import surge, triggers
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.plans.inputs import rides, zones
from faretide.sources.tables import read_table


def surge_by_zone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean surge, mean fare and ride volume by zone type."""
    return surge.surge_by_zone_type(rides(spark, data_dir, "zone_type"))


def current_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean surge by zone type, highest first."""
    return surge.current_surge(rides(spark, data_dir, "zone_type"))


def surge_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean surge by zone type and hour of day."""
    return surge.surge_by_hour(rides(spark, data_dir, "zone_type"))


def surge_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean surge and ride volume by city."""
    return surge.surge_by_city(rides(spark, data_dir, "city"))


def dsr_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly demand-supply ratio between weekdays and weekends."""
    return surge.dsr_by_day_type(rides(spark, data_dir, "dsr"))


def ride_surge_deviation(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Compare each ride's surge multiplier with the mean for its zone type."""
    rides_df = rides(spark, data_dir, "ride_id", "rider_id", "zone_type")
    return cast_decimals_to_double(surge.ride_surge_deviation(rides_df, ordered))


def surge_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean surge into a matrix of zone type by hour of day."""
    return surge.surge_heatmap(rides(spark, data_dir, "zone_type"))


def peak_surge_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hours of the day with the highest surge for each zone type."""
    return surge.peak_surge_hours(rides(spark, data_dir, "zone_type"))


def zone_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride volume and mean surge for every zone in the dimension table."""
    return surge.zone_comparison(
        rides(spark, data_dir, "zone_id"), zones(spark, data_dir)
    )


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time and multiplier quantiles per zone to show typical and tail values that means hide."""
    return surge.zone_quantiles(rides(spark, data_dir, "zone_id", "driver_eta_min"))


def surge_variance_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of surge variance explained by each of city, zone, zone type and hour."""
    return surge.surge_variance_by_factor(
        rides(spark, data_dir, "city", "zone_id", "zone_type")
    )


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous high-surge periods per zone, with their duration, peak and lost requests."""
    return cast_decimals_to_double(
        surge.surge_episodes(rides(spark, data_dir, "zone_id", "ride_status"))
    )


def context_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uplift in mean surge from rain and events."""
    return triggers.context_uplift(rides(spark, data_dir, "weather_flag", "event_flag"))


def rain_lead_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate surge by the weather reported 30 minutes before each request."""
    rides_df = rides(spark, data_dir, "city", "zone_type", "weather_flag")
    return triggers.rain_lead_surge(
        rides_df, read_table(spark, data_dir, "weather_reports")
    )


def event_window_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand and surge around each calendar event with the same hours one week earlier."""
    calendar_df = read_table(spark, data_dir, "event_calendar")
    return triggers.event_window_demand(rides(spark, data_dir, "zone_id"), calendar_df)

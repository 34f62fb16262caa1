"""Plans for analysing driver supply in relation to demand and surge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.analyses import supply
from faretide.jobs.handoff import publish_zone_hour_panel
from faretide.plans.inputs import rides, supply_snapshots, zones
from faretide.sources.scratch import create_scratch_folder


def _build_supply_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.zone_hour_panel(
        rides(spark, data_dir, "zone_id"), supply_snapshots(spark, data_dir)
    )


def supply_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean surge and mean drivers online by zone type."""
    return supply.supply_response(
        rides(spark, data_dir, "zone_id", "zone_type"),
        supply_snapshots(spark, data_dir),
    )


def zone_hour_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone-hour panel of supply, demand and surge used by the supply analyses."""
    rides_df = rides(spark, data_dir, "zone_id")
    return publish_zone_hour_panel(
        rides_df, supply_snapshots(spark, data_dir), create_scratch_folder(spark)
    )


def supply_demand_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drivers online with ride requests by hour of day."""
    return supply.supply_demand_hourly(_build_supply_panel(spark, data_dir))


def supply_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in drivers online per 1% increase in surge."""
    return supply.supply_elasticity(_build_supply_panel(spark, data_dir))


def supply_elasticity_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate supply elasticity, controlling for zone size and platform-wide fluctuations."""
    return supply.adjusted_supply_elasticity(_build_supply_panel(spark, data_dir))


def supply_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between drivers online and ride requests by zone type."""
    return supply.supply_demand_correlation(
        _build_supply_panel(spark, data_dir), zones(spark, data_dir)
    )


def supply_lag_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each zone's driver supply response to surge at lags of up to three hours."""
    return supply.supply_lag_response(_build_supply_panel(spark, data_dir))


def supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the hourly supply snapshots and the rides requested during them."""
    return supply.supply_gaps(
        rides(spark, data_dir, "zone_id"), supply_snapshots(spark, data_dir)
    )


def driver_zone_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drivers' zone transitions between rides and whether they move toward higher surge."""
    return supply.driver_zone_moves(
        rides(spark, data_dir, "ride_id", "driver_id", "zone_id", "ride_status")
    )


def driver_bonus_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each zone's top three recurring hours by unmet demand as scheduled bonus windows."""
    return supply.driver_bonus_windows(
        rides(spark, data_dir, "zone_id", "ride_status", "cancel_reason")
    )

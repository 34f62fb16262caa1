"""Analyses of how driver supply responds to demand and surge.

Rides and snapshots are each pre-aggregated to one row per zone and clock hour before they are
joined, so busy zones do not skew joins or window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    lead,
    lit,
    log,
    regr_slope,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from faretide.functions import clock
from faretide.functions.arithmetic import mean, rounded_ratio, total, has_variation
from faretide.functions.outcomes import is_completed, is_unmet
from faretide.operators.dedup import top_k_per_key
from faretide.operators.fixed_effects import fit_two_way_fixed_effects
from faretide.operators.ordered import with_previous_row
from faretide.sources.scratch import inline_table

_ZONE_HOUR_KEYS = ["zone_id", "hour"]


def _group_by_zone_hour(df: DataFrame, time_col: str, *extra_keys: str) -> GroupedData:
    hour = clock.hour_number(col(time_col)).alias("hour")
    return df.filter(col("zone_id").isNotNull() & col(time_col).isNotNull()).groupBy(
        "zone_id", hour, *extra_keys
    )


def supply_response(rides: DataFrame, supply: DataFrame) -> DataFrame:
    """Return the mean surge multiplier and mean drivers online per zone type, highest surge first.

    The means cover every (ride, snapshot) pair in the same zone and clock hour. Weighting each
    side's sums by the other side's count avoids a many-to-many join.
    """
    hourly_demand = _group_by_zone_hour(rides, "request_timestamp", "zone_type").agg(
        count("*").cast("decimal(19,0)").alias("rides"),
        F.sum("surge_multiplier").alias("surge_sum"),
    )
    hourly_supply = _group_by_zone_hour(supply, "snapshot_time").agg(
        count("*").alias("snapshots"),
        count("drivers_online").alias("readings"),
        F.sum("drivers_online").alias("drivers_sum"),
    )

    def sum_product(demand_col: str, supply_col: str) -> Column:
        return F.sum(col(demand_col) * col(supply_col))

    return (
        hourly_demand.join(hourly_supply, _ZONE_HOUR_KEYS)
        .groupBy("zone_type")
        .agg(
            rounded_ratio(
                sum_product("surge_sum", "snapshots"),
                sum_product("rides", "snapshots"),
                2,
            ).alias("avg_surge"),
            rounded_ratio(
                sum_product("rides", "drivers_sum"), sum_product("rides", "readings"), 0
            ).alias("avg_drivers_online"),
        )
        .orderBy(desc("avg_surge"), asc_nulls_last("zone_type"))
    )


def zone_hour_panel(rides: DataFrame, supply: DataFrame) -> DataFrame:
    """Return drivers online, requests and mean surge for each zone and clock hour that has a snapshot."""
    hourly_supply = _group_by_zone_hour(supply, "snapshot_time").agg(
        count("*").alias("snapshots"),
        mean("drivers_online").alias("avg_drivers_online"),
    )
    hourly_demand = _group_by_zone_hour(rides, "request_timestamp").agg(
        count("*").alias("requests"), mean("surge_multiplier").alias("avg_surge")
    )
    return hourly_supply.join(hourly_demand, _ZONE_HOUR_KEYS, "left").select(
        "zone_id",
        clock.hour_number_to_timestamp(col("hour")).alias("hour_start"),
        "snapshots",
        "avg_drivers_online",
        coalesce("requests", lit(0)).alias("requests"),
        "avg_surge",
    )


def supply_demand_hourly(panel: DataFrame) -> DataFrame:
    """Return the mean drivers online and mean requests across zones for each hour of the day."""
    return panel.groupBy(clock.hour_of_day(col("hour_start")).alias("hour_of_day")).agg(
        avg("avg_drivers_online").alias("avg_drivers_online"),
        mean("requests").alias("avg_requests"),
    )


def _with_log_columns(panel: DataFrame) -> DataFrame:
    """Return `log_drivers` and `log_surge` per zone-hour. Each is null unless its input is positive."""
    return panel.select(
        "zone_id",
        clock.hour_number(col("hour_start")).alias("hour"),
        log("avg_drivers_online").alias("log_drivers"),
        log("avg_surge").alias("log_surge"),
    )


def supply_elasticity(panel: DataFrame) -> DataFrame:
    """Return one row with the elasticity of drivers online to surge, pooled over all zone-hours."""
    slope = when(has_variation("log_surge"), regr_slope("log_drivers", "log_surge"))
    return (
        _with_log_columns(panel)
        .dropna()
        .agg(slope.alias("elasticity"), count("*").alias("n_zone_hours"))
    )


def adjusted_supply_elasticity(panel: DataFrame) -> DataFrame:
    """Return one row with the supply elasticity, controlling for zone and date-hour fixed effects.

    The pooled estimate is confounded by zone size and platform-wide peaks. This estimate uses only
    the variation that remains after removing both fixed effects.
    """
    fit = fit_two_way_fixed_effects(
        _with_log_columns(panel).dropna(),
        y="log_drivers",
        x="log_surge",
        unit="zone_id",
        period="hour",
    )
    schema = "elasticity double, n_zone_hours bigint, n_zones bigint, n_hours bigint"
    return inline_table(panel.sparkSession, [fit], schema)


def supply_demand_correlation(panel: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the Pearson correlation of drivers online and requests, by the zone type in `zones`."""
    drivers = col("avg_drivers_online")
    requests = col("requests")
    # Spark's `corr` raises an error on a constant column in ANSI mode.
    pearson = try_divide(
        covar_pop(drivers, requests), stddev_pop(drivers) * stddev_pop(requests)
    )
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return (
        panel.filter(drivers.isNotNull())
        .join(zones.select("zone_id", "zone_type"), "zone_id")
        .groupBy("zone_type")
        .agg(
            when(has_variation(drivers) & has_variation(requests), clamped).alias(
                "correlation"
            )
        )
    )


def supply_lag_response(panel: DataFrame, max_lag: int = 3) -> DataFrame:
    """Return each zone's supply elasticity at lags of 0 to `max_lag` hours. Missing hours are not filled."""
    zone_window = Window.partitionBy("zone_id").orderBy("hour")
    # With at most one row per hour, looking `max_lag` rows ahead covers every lag up to `max_lag` hours.
    leads = array(
        *(
            lead(struct("hour", "log_drivers"), n).over(zone_window)
            for n in range(max_lag + 1)
        )
    )
    lag = (col("later.hour") - col("hour")).alias("lag_hours")
    slope = when(
        has_variation("log_surge") & has_variation("log_drivers"),
        regr_slope("log_drivers", "log_surge"),
    )
    return (
        _with_log_columns(panel)
        .withColumn("upcoming", leads)
        .filter(col("log_surge").isNotNull())
        .select("zone_id", "hour", "log_surge", explode("upcoming").alias("later"))
        .select("zone_id", lag, "log_surge", "later.log_drivers")
        .filter((col("lag_hours") <= max_lag) & col("log_drivers").isNotNull())
        .groupBy("zone_id", "lag_hours")
        .agg(count("*").alias("n_pairs"), slope.alias("elasticity"))
    )


def supply_gaps(rides: DataFrame, supply: DataFrame) -> DataFrame:
    """Find each run of missing hours between a zone's snapshots, and count the rides requested during it.

    These rides are excluded from the analyses that rely on supply snapshots.
    """
    coverage = _group_by_zone_hour(supply, "snapshot_time").agg(
        lit(True).alias("covered")
    )
    hourly_demand = _group_by_zone_hour(rides, "request_timestamp").agg(
        count("*").alias("rides")
    )
    covered_hour = when(col("covered"), col("hour"))
    preceding_window = (
        Window.partitionBy("zone_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Grouping by the last covered hour puts a gap's rides in the same group as the covered hour that ends it.
    return (
        coverage.join(hourly_demand, _ZONE_HOUR_KEYS, "full")
        .withColumn("first_missing", F.max(covered_hour).over(preceding_window) + 1)
        .groupBy("zone_id", "first_missing")
        .agg(
            (F.max(covered_hour) - col("first_missing")).alias("gap_hours"),
            total(when(col("covered").isNull(), col("rides"))).alias("rides_affected"),
        )
        .filter(col("gap_hours") > 0)
        .select(
            "zone_id",
            clock.hour_number_to_timestamp(col("first_missing")).alias("gap_start"),
            "gap_hours",
            "rides_affected",
        )
    )


def driver_zone_moves(rides: DataFrame) -> DataFrame:
    """Count zone changes between drivers' consecutive same-day completed rides, and those toward higher surge."""
    completed_rides = rides.filter(
        is_completed() & col("driver_id").isNotNull() & col("zone_id").isNotNull()
    ).select(
        "driver_id",
        clock.request_date(),
        "request_timestamp",
        "ride_id",
        "zone_id",
        "surge_multiplier",
    )
    ride_pairs = with_previous_row(
        completed_rides,
        ["driver_id", "request_date"],
        ["request_timestamp", "ride_id"],
        ["zone_id", "surge_multiplier"],
    )
    return (
        ride_pairs.filter(col("previous.zone_id") != col("zone_id"))
        .groupBy(
            col("previous.zone_id").alias("from_zone_id"),
            col("zone_id").alias("to_zone_id"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("driver_id").alias("drivers"),
            count_if(col("surge_multiplier") > col("previous.surge_multiplier")).alias(
                "moves_to_higher_surge"
            ),
        )
    )


def driver_bonus_windows(rides: DataFrame, k: int = 3) -> DataFrame:
    """Return each zone's top `k` (day type, hour) slots by unmet demand, for scheduling driver bonuses.

    A request is unmet if no driver was found or the rider cancelled because of surge.
    """
    slots = (
        rides.filter(col("zone_id").isNotNull())
        .groupBy("zone_id", clock.request_day_type(), clock.request_hour())
        .agg(
            count("*").alias("requests"),
            count_if(is_unmet()).alias("unmet_requests"),
            mean("surge_multiplier").alias("avg_surge"),
        )
        .filter(col("unmet_requests") > 0)
    )
    top_slots = top_k_per_key(
        slots, ["zone_id"], [desc("unmet_requests"), "day_type", "hour_of_day"], k
    )
    return top_slots.select(
        "zone_id",
        "rank",
        "day_type",
        "hour_of_day",
        "requests",
        "unmet_requests",
        "avg_surge",
    )

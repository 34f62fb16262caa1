"""Analyses of surge pricing by location and time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)

from faretide.analyses.tallies import requests, with_measures
from faretide.functions import clock
from faretide.functions.arithmetic import mean, ratio, rounded_ratio, has_variation
from faretide.functions.outcomes import is_cancelled
from faretide.operators.dedup import top_k_per_key
from faretide.operators.joins import join_lookup
from faretide.schemas import AMOUNT_SUM
from faretide.sources.scratch import materialize

# Grouping columns for each factor compared in `surge_variance_by_factor`.
VARIANCE_FACTORS = {
    "city": ("city",),
    "zone_id": ("zone_id",),
    "zone_type": ("zone_type",),
    "hour": ("hour_of_day",),
    "zone_type_hour": ("zone_type", "hour_of_day"),
}


def _avg_surge(alias: str = "avg_surge") -> Column:
    return rounded_ratio(F.sum("surge_sum"), requests(), 2).alias(alias)


def surge_by_zone_type(rides: DataFrame) -> DataFrame:
    """Return the mean multiplier, mean quoted fare and request count per zone type, highest surge first."""
    avg_fare = rounded_ratio(F.sum("fare_sum"), requests(), 0)
    return (
        with_measures(rides)
        .groupBy("zone_type")
        .agg(_avg_surge(), avg_fare.alias("avg_fare"), requests().alias("total_rides"))
        .orderBy(desc("avg_surge"), asc_nulls_last("zone_type"))
    )


def current_surge(rides: DataFrame) -> DataFrame:
    """Return the mean multiplier per zone type, highest first, as the baseline for setting caps."""
    return (
        with_measures(rides)
        .groupBy("zone_type")
        .agg(_avg_surge("current_avg_surge"))
        .orderBy(desc("current_avg_surge"), asc_nulls_last("zone_type"))
    )


def surge_by_city(rides: DataFrame) -> DataFrame:
    """Return the mean multiplier and request count per city, highest surge first."""
    return (
        with_measures(rides)
        .groupBy("city")
        .agg(_avg_surge(), requests().alias("total_rides"))
        .orderBy(desc("avg_surge"), asc_nulls_last("city"))
    )


def _hourly_surge(rides: DataFrame) -> DataFrame:
    return with_measures(rides).groupBy("hour_of_day", "zone_type").agg(_avg_surge())


def surge_by_hour(rides: DataFrame) -> DataFrame:
    """Return the mean multiplier per hour of the day and zone type. Hours without rides are omitted."""
    return _hourly_surge(rides).orderBy(asc_nulls_last("zone_type"), "hour_of_day")


def surge_heatmap(rides: DataFrame) -> DataFrame:
    """Pivot `surge_by_hour` into the columns `h00` to `h23`, with null for hours without rides."""
    hour_cols = [
        F.max(when(col("hour_of_day") == h, col("avg_surge"))).alias(f"h{h:02d}")
        for h in range(24)
    ]
    return _hourly_surge(rides).groupBy("zone_type").agg(*hour_cols)


def peak_surge_hours(rides: DataFrame, k: int = 3) -> DataFrame:
    """Return each zone type's top `k` hours of the day by mean surge, breaking ties by earliest hour."""
    peaks = top_k_per_key(
        _hourly_surge(rides), ["zone_type"], [desc("avg_surge"), "hour_of_day"], k
    )
    return peaks.select("zone_type", "hour_of_day", "avg_surge", "rank")


def dsr_by_day_type(rides: DataFrame) -> DataFrame:
    """Return the mean demand-supply ratio recorded on rides, per hour of the day on weekdays and weekends."""
    return (
        with_measures(rides)
        .groupBy("hour_of_day", "day_type")
        .agg(rounded_ratio(F.sum("dsr_sum"), F.sum("dsr_count"), 2).alias("avg_dsr"))
        .orderBy("day_type", "hour_of_day")
    )


def ride_surge_deviation(
    rides: DataFrame, ordered: bool = False, sums: DataFrame | None = None
) -> DataFrame:
    """Return the difference between each ride's multiplier and the unrounded mean of its zone type.

    The means are joined back, because a window would put each zone type's rides in one task.
    `ordered` sorts by zone type and then by difference, descending, which requires a full shuffle.
    Pass `sums`, the rides pre-aggregated by zone type, to scan `rides` only once.
    """
    exact_mean = F.sum("surge_sum").cast(AMOUNT_SUM) / requests()
    by_zone_type = with_measures(rides if sums is None else sums).groupBy("zone_type")
    means = materialize(
        by_zone_type.agg(_avg_surge("zone_avg_surge"), exact_mean.alias("mean"))
    )
    deviations = join_lookup(
        rides.select("ride_id", "rider_id", "zone_type", "surge_multiplier"),
        means,
        ["zone_type"],
    )
    difference = F.round(col("surge_multiplier") - col("mean"), 2).cast("double")
    deviations = deviations.withColumn("diff_from_zone_avg", difference).drop("mean")
    if not ordered:
        return deviations
    # Many rides share a zone type and multiplier. Adding `ride_id` lets the sort split them across partitions.
    return deviations.orderBy(
        asc_nulls_last("zone_type"), desc("diff_from_zone_avg"), "ride_id"
    )


def zone_comparison(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the request count and mean multiplier for every zone in `zones`, including those without rides."""
    zone_stats = rides.groupBy("zone_id").agg(
        count("*").alias("total_rides"), mean("surge_multiplier").alias("avg_surge")
    )
    return zones.join(zone_stats, "zone_id", "left").fillna({"total_rides": 0})


def zone_quantiles(rides: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return each zone's approximate p50 and p95 of ETA and multiplier, with a rank error of `1 / accuracy`."""

    def approx_quantiles(column: str, prefix: str) -> list[Column]:
        percentiles = percentile_approx(
            col(column).cast("double"), [0.5, 0.95], accuracy
        )
        return [
            percentiles[0].alias(f"{prefix}_p50"),
            percentiles[1].alias(f"{prefix}_p95"),
        ]

    return rides.groupBy("zone_id").agg(
        count("*").alias("rides"),
        *approx_quantiles("driver_eta_min", "eta"),
        *approx_quantiles("surge_multiplier", "surge"),
    )


def surge_variance_by_factor(rides: DataFrame) -> DataFrame:
    """Return the percentage of the multiplier's variance explained by each factor (eta squared).

    This tests whether caps should be set by zone type and hour rather than by city.
    """
    dimensions = ["city", "zone_id", "zone_type", "hour_of_day"]
    multiplier = col("surge_multiplier")
    total_sum_squares = when(
        has_variation(multiplier), var_pop(multiplier) * count("*")
    )
    overall_stats = rides.select(
        struct(mean(multiplier).alias("mean"), total_sum_squares.alias("spread"))
    ).scalar()

    # Pre-aggregate at the finest grain so the grouping sets expand the aggregates instead of every ride.
    group_stats = (
        rides.groupBy("city", "zone_id", "zone_type", clock.request_hour())
        .agg(count("*").alias("rides"), F.sum(multiplier).alias("surge_sum"))
        .groupingSets(list(VARIANCE_FACTORS.values()), *dimensions)
        .agg(
            grouping_id().alias("left_out"),
            F.sum("rides").alias("n"),
            F.sum("surge_sum").alias("sum"),
        )
        .withColumn("overall", overall_stats)
    )
    deviation = ratio(col("sum"), col("n")) - col("overall.mean")
    variance_pct = try_divide(
        100 * col("n") * deviation * deviation, col("overall.spread")
    )

    def in_grouping_set(factor: str) -> Column:
        bits = "".join(
            "0" if name in VARIANCE_FACTORS[factor] else "1" for name in dimensions
        )
        return col("left_out") == int(bits, 2)

    explained = {
        factor: F.sum(when(in_grouping_set(factor), variance_pct))
        for factor in VARIANCE_FACTORS
    }
    # Clamp rounding errors so a finer grouping never explains less than a coarser one, and none exceeds 100%.
    explained["zone_type_hour"] = greatest(
        *(explained[f] for f in ("zone_type_hour", "zone_type", "hour"))
    )
    factor_structs = [
        struct(
            lit(factor).alias("factor"),
            count_if(in_grouping_set(factor)).alias("n_groups"),
            when(percent > 100, 100.0).otherwise(percent).alias("explained_pct"),
        )
        for factor, percent in explained.items()
    ]
    return group_stats.agg(array(*factor_structs).alias("factors")).select(
        inline("factors")
    )


def surge_episodes(rides: DataFrame, threshold: Decimal = Decimal("1.5")) -> DataFrame:
    """Find each zone's runs of consecutive clock hours with a mean multiplier of at least `threshold`."""
    surge_hours = (
        rides.filter(col("zone_id").isNotNull())
        .groupBy("zone_id", clock.hour_number(col("request_timestamp")).alias("hour"))
        .agg(
            count("*").alias("rides"),
            F.sum("surge_multiplier").alias("surge_sum"),
            F.max("surge_multiplier").alias("peak_surge"),
            count_if(is_cancelled()).alias("cancelled_rides"),
        )
        .filter(col("surge_sum") >= col("rides") * threshold)
    )
    # Gaps and islands: the hour minus its row number is constant within a run of consecutive hours.
    run_id = col("hour") - row_number().over(
        Window.partitionBy("zone_id").orderBy("hour")
    )
    return (
        surge_hours.withColumn("run", run_id)
        .groupBy("zone_id", "run")
        .agg(
            clock.hour_number_to_timestamp(F.min("hour")).alias("episode_start"),
            count("*").alias("episode_hours"),
            F.sum("rides").alias("rides"),
            F.max("peak_surge").alias("peak_surge"),
            F.sum("cancelled_rides").alias("cancelled_rides"),
        )
        .drop("run")
    )

"""KPIs, aggregate tables and extracts for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayname,
    explode,
    grouping_id,
    lit,
    sequence,
    trunc,
    when,
)

from faretide.functions import clock
from faretide.functions.arithmetic import ratio, total
from faretide.functions.outcomes import is_completed, paid_fare
from faretide.functions.pricing import FIVE_BANDS, SurgeBands, is_surged, surge_premium
from faretide.operators.sampling import stratified_sample

SLICER_COLUMNS = ("zone_type", "city", "hour_of_day")


def additive_measures() -> dict[str, Column]:
    """Return aggregate expressions, keyed by name, whose results can be summed across any dimension."""
    return {
        "rides": count("*"),
        "surged_rides": count_if(is_surged()),
        "completed_rides": count_if(is_completed()),
        "surge_sum": total("surge_multiplier"),
        "revenue": total(paid_fare()),
        "surge_revenue": total(when(is_completed(), surge_premium())),
    }


def _kpi_base_measures() -> list[Column]:
    measures = {
        **additive_measures(),
        "dsr_sum": F.sum("dsr"),
        "dsr_count": count("dsr"),
    }
    return [measure.alias(name) for name, measure in measures.items()]


def _kpis() -> list[Column]:
    return [
        ratio(F.sum("surge_sum"), F.sum("rides")).alias("avg_surge"),
        ratio(100 * F.sum("surged_rides"), F.sum("rides")).alias("pct_rides_surged"),
        F.sum("surge_revenue").alias("total_surge_revenue"),
        ratio(F.sum("dsr_sum"), F.sum("dsr_count")).alias("avg_dsr"),
    ]


def headline_kpis(rides: DataFrame) -> DataFrame:
    """Return one row with the mean multiplier, share of requests surged, premium paid and mean demand-supply ratio."""
    return rides.agg(*_kpi_base_measures()).agg(*_kpis())


def sliced_kpis(rides: DataFrame, slicers: Sequence[str] = SLICER_COLUMNS) -> DataFrame:
    """Compute the headline KPIs for every combination of the slicer columns.

    A rolled-up slicer is null and has its bit set in `grouping_id`, where the first slicer is the
    most significant bit. Rides are pre-aggregated to the finest grain before the cube is computed.
    """
    pre_aggregated = (
        rides.select("*", clock.request_hour())
        .groupBy(*slicers)
        .agg(*_kpi_base_measures())
    )
    return pre_aggregated.cube(*slicers).agg(
        grouping_id().alias("grouping_id"), *_kpis()
    )


def rider_wait_time(rides: DataFrame, bands: SurgeBands = FIVE_BANDS) -> DataFrame:
    """Compute mean minutes to pickup per surge band and overall (`all`), including median-imputed ETAs."""
    per_band = rides.groupBy(bands.label()).agg(
        count("driver_eta_min").alias("rides_with_eta"),
        F.sum("driver_eta_min").alias("minutes"),
    )
    overall = per_band.select(lit("all"), total("rides_with_eta"), F.sum("minutes"))
    avg_wait = ratio(col("minutes"), col("rides_with_eta"))
    return per_band.union(overall).select(
        "surge_band", "rides_with_eta", avg_wait.alias("avg_wait_min")
    )


def ride_measures(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate the additive measures by zone, date and hour, and join the zone dimension attributes."""
    measures = additive_measures()
    return (
        rides.groupBy("zone_id", clock.request_date(), clock.request_hour())
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(zones, "zone_id", "left")
        .withColumn("day_type", clock.day_type(col("request_date")))
        .select(
            "zone_id",
            "request_date",
            "hour_of_day",
            "city",
            "zone_type",
            "day_type",
            *measures,
        )
    )


def date_dimension(measures: DataFrame) -> DataFrame:
    """Build a date dimension from the first to the last ride date, so that charts include days with no rides."""
    day = col("request_date")
    date_range = measures.agg(
        F.min(day).alias("first"), datediff(F.max(day), F.min(day)).alias("days")
    )
    return (
        date_range.select("first", explode(sequence(lit(0), "days")).alias("offset"))
        .select(date_add("first", "offset").alias("request_date"))
        .withColumns(
            {
                "day_name": dayname(day),
                "day_type": clock.day_type(day),
                "week_start": clock.week_start(day),
                "month_start": trunc(day, "month"),
            }
        )
    )


def ride_extract(rides: DataFrame, per_stratum: int = 200, seed: int = 0) -> DataFrame:
    """Return a weighted stratified sample that fits a desktop tool and covers each zone type's rare high bands."""
    banded = rides.select(
        "ride_id", "zone_type", FIVE_BANDS.label(), "request_timestamp", "final_fare"
    )
    return stratified_sample(
        banded, ["zone_type", "surge_band"], "ride_id", per_stratum, seed
    )

"""Analyses of predictable surge triggers: rain and public events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from faretide.functions.arithmetic import mean, ratio
from faretide.functions.clock import SECONDS_PER_MINUTE
from faretide.operators.temporal import asof_join, with_prior_totals

RAIN = "Rain"
EVENT = "Event"
# Maps each factor to (flag column, baseline value, exposed value). "None" is a literal string, not a null.
CONTEXT_FLAGS = {
    "weather": ("weather_flag", "Clear", RAIN),
    "event": ("event_flag", "None", EVENT),
}
# How long before an event starts its attendees begin to travel.
EVENT_LEAD = timedelta(minutes=60)


def context_uplift(rides: DataFrame) -> DataFrame:
    """Compare the mean multiplier with and without each factor, returning one row for rain and one for events."""

    def mean_surge_when(flag_col: str, value: str) -> Column:
        return mean(when(col(flag_col) == value, col("surge_multiplier")))

    factor_structs = [
        struct(
            lit(factor).alias("factor"),
            mean_surge_when(flag_col, baseline).alias("baseline_surge"),
            mean_surge_when(flag_col, exposed).alias("exposed_surge"),
        )
        for factor, (flag_col, baseline, exposed) in CONTEXT_FLAGS.items()
    ]
    return (
        rides.agg(array(*factor_structs).alias("factors"))
        .select(inline("factors"))
        .withColumn("uplift", col("exposed_surge") - col("baseline_surge"))
    )


def with_reported_weather(
    df: DataFrame,
    weather: DataFrame,
    time_col: str,
    lead_minutes: int = 30,
    max_age_minutes: int = 120,
) -> DataFrame:
    """Add `reported_weather` from the city's latest report `lead_minutes` to `max_age_minutes` before `time_col`."""
    joined = asof_join(
        df,
        weather.filter(col("weather_flag").isNotNull()).select(
            "city", "observed_at", "weather_flag"
        ),
        key="city",
        probe_time=time_col,
        candidate_time="observed_at",
        min_gap=lead_minutes * SECONDS_PER_MINUTE,
        max_gap=max_age_minutes * SECONDS_PER_MINUTE,
        name="report",
    )
    return joined.select(
        *df.columns, col("report.weather_flag").alias("reported_weather")
    )


def rain_lead_surge(
    rides: DataFrame, weather: DataFrame, lead_minutes: int = 30
) -> DataFrame:
    """Return mean surge by zone type and the weather reported as of `lead_minutes` before the request.

    If reported rain predicts higher surge, there is time to reposition drivers before prices rise.
    `rides_in_rain` shows how often the report agreed with the ride's own weather flag.
    """
    per_second = rides.groupBy("city", "request_timestamp", "zone_type").agg(
        count("*").alias("rides"),
        F.sum("surge_multiplier").alias("surge_sum"),
        count_if(col("weather_flag") == RAIN).alias("rides_in_rain"),
    )
    return (
        with_reported_weather(per_second, weather, "request_timestamp", lead_minutes)
        .groupBy("zone_type", "reported_weather")
        .agg(
            F.sum("rides").alias("rides"),
            ratio(F.sum("surge_sum"), F.sum("rides")).alias("avg_surge"),
            F.sum("rides_in_rain").alias("rides_in_rain"),
        )
    )


def usable_events(calendar: DataFrame) -> DataFrame:
    """Return the calendar entries that have a zone and end after they start."""
    return calendar.filter(
        col("zone_id").isNotNull() & (col("ends_at") > col("starts_at"))
    )


def event_window_demand(
    rides: DataFrame, calendar: DataFrame, lead: timedelta = EVENT_LEAD
) -> DataFrame:
    """Compare requests and surge from `lead` before each event until its end with the same window a week earlier."""
    window_start = col("starts_at") - lit(lead)
    window_end = col("ends_at")
    # A window's total is the zone's running total at the window end minus the running total at its start.
    boundaries = [
        struct(
            lit(window).alias("window"),
            lit(sign).alias("sign"),
            (time - lit(offset)).alias("time"),
        )
        for window, offset in (
            ("event", timedelta(0)),
            ("baseline", timedelta(weeks=1)),
        )
        for sign, time in ((-1, window_start), (1, window_end))
    ]
    running_totals = with_prior_totals(
        usable_events(calendar).select(
            "calendar_id", "zone_id", inline(array(*boundaries))
        ),
        rides.withColumn("rides", lit(1)),
        key="zone_id",
        probe_time="time",
        point_time="request_timestamp",
        measures=["rides", "surge_multiplier"],
    )

    def sum_in_window(window: str, measure: str) -> Column:
        return F.sum(when(col("window") == window, col("sign") * col(measure)))

    def mean_surge_in_window(window: str) -> Column:
        return ratio(
            sum_in_window(window, "surge_multiplier"), sum_in_window(window, "rides")
        )

    return running_totals.groupBy("calendar_id", "zone_id").agg(
        sum_in_window("event", "rides").alias("requests"),
        mean_surge_in_window("event").alias("avg_surge"),
        sum_in_window("baseline", "rides").alias("baseline_requests"),
        mean_surge_in_window("baseline").alias("baseline_surge"),
    )

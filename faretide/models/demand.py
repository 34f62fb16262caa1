"""Forecast a week of hourly requests per zone, so driver bonuses can be scheduled in advance.

Most zones have too little data to estimate their own seasonality. Each zone's estimate is shrunk toward
that of its zone type, and deviates only as far as its own history supports.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
)

from faretide.functions import clock
from faretide.functions.clock import HOURS_PER_WEEK
from faretide.models.factors import FactorModel, Term
from faretide.models.holdout import ScoringResult, model_store, evaluate_regression
from faretide.sources.scratch import materialize

TERMS = (
    Term("hour", ["zone_type", "day_type", "hour_of_day"], prior=2),
    Term("weekday", ["zone_type", "weekday"], prior=200),
    Term("zone", ["zone_id"], prior=1),
    Term("zone_hour", ["zone_id", "day_type", "hour_of_day"], prior=200),
)


def zone_hours(zones: DataFrame, start: date, hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Return one row per zone and clock hour from midnight on `start`. `slot` is the zero-based hour offset."""
    hour_start = clock.hour_number_to_timestamp(
        col("slot") + clock.date_to_hour_number(start)
    )
    # The zone table is small enough to be read into very few partitions, so repartition before exploding it.
    repartitioned = zones.repartition(
        int(zones.sparkSession.conf.get("spark.sql.shuffle.partitions")), "zone_id"
    )
    return repartitioned.withColumn(
        "slot", explode(sequence(lit(0), lit(hours - 1)))
    ).withColumns(
        {
            "hour_start": hour_start,
            "hour_of_day": clock.hour_of_day(hour_start),
            "day_type": clock.day_type(hour_start),
            "weekday": F.weekday(hour_start.cast("date")),
        }
    )


def _count_observed_weekdays(history: DataFrame) -> list[float]:
    """Return the effective number of days observed for each weekday, starting with Monday.

    Days are weighted by ride volume, so a ride with an outlier date does not count as a whole extra day.
    """
    daily_counts = history.groupBy(clock.request_date()).agg(count("*").alias("rides"))
    effective_days = F.sum("rides") ** 2 / F.sum(col("rides") ** 2)
    days_by_weekday = dict(
        daily_counts.groupBy(F.weekday("request_date")).agg(effective_days).collect()
    )
    return [days_by_weekday.get(weekday, 0.0) for weekday in range(7)]


def train_and_forecast(
    rides: DataFrame, zones: DataFrame, cutoff: date, warehouse: str
) -> ScoringResult:
    """Forecast each zone's requests for the 168 hours from `cutoff`, returned alongside `actual_requests`.

    The baseline is a seasonal naive forecast: the zone's count for the same hour one week earlier.
    """
    hour_offset = clock.hour_number(
        col("request_timestamp")
    ) - clock.date_to_hour_number(cutoff)
    week_offset = floor(hour_offset / HOURS_PER_WEEK)
    counts = rides.groupBy(
        "zone_id", pmod(hour_offset, lit(HOURS_PER_WEEK)).cast("int").alias("slot")
    ).agg(
        count_if(week_offset < 0).alias("observed"),
        count_if(week_offset == -1).alias("week_before"),
        count_if(week_offset == 0).alias("actual_requests"),
    )
    grid = materialize(
        zone_hours(zones.select("zone_id", "zone_type"), cutoff)
        .join(counts, ["zone_id", "slot"], "left")
        .fillna(0, ["observed", "week_before", "actual_requests"])
        .withColumn(
            "observations",
            lit(_count_observed_weekdays(rides.filter(week_offset < 0)))[
                col("weekday")
            ],
        )
    )
    with model_store(rides.sparkSession, warehouse, "demand_forecast").commit(
        str(cutoff)
    ) as commit:
        model = FactorModel.fit(grid.drop("actual_requests"), TERMS, commit)
        scored = model.predict(grid).withColumnRenamed(
            "prediction", "forecast_requests"
        )
        scores = commit.write(
            "rows",
            scored.select(
                "zone_id",
                "hour_start",
                "actual_requests",
                "forecast_requests",
                "week_before",
            ),
        )
        metrics = evaluate_regression(
            scores, "actual_requests", "forecast_requests", col("week_before")
        )
        commit.write_note("quality", metrics)
    return ScoringResult(scores.drop("week_before"), metrics)

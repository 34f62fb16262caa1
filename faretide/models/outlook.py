"""Hour-ahead demand forecast per zone, using only the features available one hour in advance."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from faretide.analyses.triggers import usable_events
from faretide.concurrency import run_concurrently
from faretide.functions import clock
from faretide.functions.clock import SECONDS_PER_HOUR, HOURS_PER_WEEK
from faretide.models.demand import zone_hours
from faretide.models.factors import FactorModel, Term
from faretide.models.holdout import ScoringResult, model_store, evaluate_regression
from faretide.operators.joins import join_lookup
from faretide.sources.scratch import materialize

TERMS = (
    Term("zone", ["zone_id"], prior=1),
    Term("hour", ["zone_type", "day_type", "hour_of_day"], prior=2),
    Term("event", ["event_quarters"]),
    Term("rain", ["rain_tenths"]),
    Term("weekday", ["zone_type", "weekday"], prior=200),
    # Refit the zone factor, since the first fit absorbed event and rain effects.
    Term("zone_again", ["zone_id"], prior=50),
)
LEAD_TIME = timedelta(hours=1)
# A supply snapshot is stale once it is older than this many hours.
MAX_SNAPSHOT_AGE_HOURS = 2


def publish_outlook(
    *,
    rides: DataFrame,
    supply: DataFrame,
    zones: DataFrame,
    forecasts: DataFrame,
    calendar: DataFrame,
    start: date,
    warehouse: str,
    history_weeks: int = 5,
) -> ScoringResult:
    """Publish an hour-ahead forecast for every zone and each of the 168 hours from `start`.

    `status` is `no_city`, `no_supply` or `ready`. The model is trained on the `history_weeks` ending at the
    first hour's cutoff, using point-in-time weather forecasts. Metrics are reported for all hours, event
    hours and rain hours, against a baseline that averages the same hour of the week over those weeks.
    """
    history_start = start - timedelta(weeks=history_weeks)
    history_hours = history_weeks * HOURS_PER_WEEK
    origin_hour = clock.date_to_hour_number(history_start)
    total_hours = history_hours + HOURS_PER_WEEK
    slot = col("slot")
    request_slot = clock.hour_number(col("request_timestamp")) - origin_hour
    request_counts = materialize(
        rides.filter(request_slot.between(0, total_hours - 1))
        .groupBy("zone_id", request_slot.alias("slot"))
        .agg(count("*").alias("observed"))
    )
    grid = zone_hours(
        zones.select("zone_id", "zone_type", "city"), history_start, total_hours
    )
    grid = materialize(
        join_lookup(
            grid, materialize(_get_latest_forecasts(forecasts)), ["city", "hour_start"]
        )
        .join(request_counts, ["zone_id", "slot"], "left")
        .join(
            _compute_event_overlap(calendar, origin_hour, total_hours),
            ["zone_id", "slot"],
            "left",
        )
        .fillna(0, ["observed", "event_quarters"])
        .withColumns(
            {"rain_tenths": floor(10 * col("rain_probability")), "observations": lit(1)}
        )
    )
    first_ride_slot = request_counts.agg(F.min(slot)).first()[0] or 0
    baseline = (
        request_counts.filter(slot < history_hours)
        .groupBy("zone_id", (slot % HOURS_PER_WEEK + history_hours).alias("slot"))
        .agg((F.sum("observed") / history_weeks).alias("usual"))
    )

    status = (
        when(isnull("city"), "no_city")
        .when(isnull("drivers_idle"), "no_supply")
        .otherwise("ready")
    )
    with model_store(rides.sparkSession, warehouse, "outlook").commit(
        str(start)
    ) as commit:
        model = FactorModel.fit(
            grid.filter((slot >= first_ride_slot) & (slot < history_hours - 1)),
            TERMS,
            commit,
        )
        outlook = (
            model.predict(grid.filter(slot >= history_hours))
            .join(
                _get_latest_idle_drivers(supply, origin_hour).filter(
                    slot >= history_hours
                ),
                ["zone_id", "slot"],
                "left",
            )
            .join(baseline, ["zone_id", "slot"], "left")
            .select(
                "zone_id",
                "hour_start",
                status.alias("status"),
                "drivers_idle",
                "rain_probability",
                (col("event_quarters") > 0).alias("event_expected"),
                col("observed").alias("actual_requests"),
                col("prediction").alias("expected_requests"),
                coalesce("usual", lit(0.0)).alias("usual"),
            )
        )
        outlook = commit.write("rows", outlook)
        metrics = _evaluate_outlook(outlook)
        commit.write_note("quality", metrics)
    return ScoringResult(outlook.drop("usual"), metrics)


def _get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast per city and hour, issued at least `LEAD_TIME` in advance."""
    issued_by_cutoff = col("issued_at") <= col("valid_at") - lit(LEAD_TIME)
    valid = forecasts.filter(
        issued_by_cutoff
        & col("city").isNotNull()
        & col("rain_probability").between(0, 1)
    )
    latest = max_by("rain_probability", struct("issued_at", "forecast_id")).alias(
        "rain_probability"
    )
    return valid.groupBy("city", col("valid_at").alias("hour_start")).agg(latest)


def _get_latest_idle_drivers(supply: DataFrame, origin_hour: int) -> DataFrame:
    """Return each zone's latest valid idle driver count as of each slot's cutoff. Ties take the lowest count."""
    available_from = (
        clock.fractional_seconds_since_origin(col("snapshot_time")) + LEAD_TIME.seconds
    ) / SECONDS_PER_HOUR - origin_hour
    slots = sequence(
        ceil(available_from).cast("long"),
        floor(available_from).cast("long") + MAX_SNAPSHOT_AGE_HOURS,
    )
    latest = max_by(
        "drivers_idle", struct("snapshot_time", -col("drivers_idle"))
    ).alias("drivers_idle")
    valid = supply.filter(col("drivers_idle") >= 0).withColumn("slot", explode(slots))
    return valid.groupBy("zone_id", "slot").agg(latest)


def _compute_event_overlap(
    calendar: DataFrame, origin_hour: int, hours: int
) -> DataFrame:
    """Return the longest event overlap in quarter hours, rounded up, for each zone and slot with an event."""
    event_start, event_end = (
        clock.fractional_seconds_since_origin(col(name)) / SECONDS_PER_HOUR
        - origin_hour
        for name in ("starts_at", "ends_at")
    )
    first = greatest(floor(event_start).cast("long"), lit(0))
    last = least(ceil(event_end).cast("long"), lit(hours)) - 1
    slots = usable_events(calendar).withColumn(
        "slot", explode(when(first <= last, sequence(first, last)))
    )
    overlap = least(event_end, col("slot") + 1) - greatest(event_start, "slot")
    return slots.groupBy("zone_id", "slot").agg(
        ceil(4 * F.max(overlap)).cast("int").alias("event_quarters")
    )


def _evaluate_outlook(outlook: DataFrame) -> dict:
    def compute_metrics(df: DataFrame) -> dict:
        sums = df.agg(
            *(
                F.sum(name).alias(name)
                for name in ("actual_requests", "expected_requests")
            )
        )
        return (
            evaluate_regression(
                df, "actual_requests", "expected_requests", col("usual")
            )
            | sums.first().asDict()
        )

    overall_metrics, event_metrics, rain_metrics = run_concurrently(
        outlook.sparkSession,
        lambda: compute_metrics(outlook),
        lambda: compute_metrics(outlook.filter("event_expected")),
        lambda: compute_metrics(outlook.filter(col("rain_probability") >= 0.5)),
    )
    return {**overall_metrics, "event_hours": event_metrics, "rain_hours": rain_metrics}

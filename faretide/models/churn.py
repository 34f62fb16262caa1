"""Predict each rider's probability of churning next week from their ride history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log1p, when

from faretide.functions import clock
from faretide.functions.outcomes import is_surge_cancel
from faretide.models.holdout import (
    Features,
    ScoringResult,
    evaluate_classifier,
    fit_classifier,
    model_store,
    with_probability,
)

HORIZON = timedelta(weeks=1)
# Exponential decay time constant for recent activity: a ride this many days old has 1/e the weight of one today.
_MEMORY_DAYS = 14


def build_rider_histories(rides: DataFrame, as_of: date) -> DataFrame:
    """Return history aggregates and a `churned` label for each rider with a ride before `as_of`."""
    age_days = (clock.timestamp_literal(as_of) - col("request_timestamp")).cast(
        "long"
    ) / clock.SECONDS_PER_DAY
    past_ride_age = when(age_days > 0, age_days)
    surge_cancel_age = when(is_surge_cancel(), past_ride_age)
    return (
        rides.filter(
            col("rider_id").isNotNull()
            & (col("request_timestamp") < clock.timestamp_literal(as_of + HORIZON))
        )
        .groupBy("rider_id")
        .agg(
            count(past_ride_age).alias("past_rides"),
            (count(past_ride_age) == count("*")).alias("churned"),
            F.min(past_ride_age).alias("days_away"),
            F.sum(exp(-past_ride_age / _MEMORY_DAYS)).alias("recent_activity"),
            count(surge_cancel_age).alias("surge_cancels"),
            F.min(surge_cancel_age).alias("days_since_surge_cancel"),
        )
        .filter(col("past_rides") > 0)
    )


def features() -> Features:
    """Return features for recent rider activity and the frequency and recency of surge cancellations."""
    return {
        "activity": F.round(log1p("recent_activity"), 2),
        "absence": F.round(log1p("days_away"), 1),
        "surge cancels": F.round(log1p("surge_cancels"), 1),
        "left on a surge cancel": col("days_since_surge_cancel") == col("days_away"),
    }


def train_and_score(rides: DataFrame, cutoff: date, warehouse: str) -> ScoringResult:
    """Predict the following week's `churn_probability` for each rider with a ride before `cutoff`.

    The model is trained on a snapshot from one week earlier to avoid leaking data from after the
    cutoff. The baseline ranks riders by the time since their last request.
    """
    with model_store(rides.sparkSession, warehouse, "rider_churn").commit(
        str(cutoff)
    ) as commit:
        training_data = build_rider_histories(rides, cutoff - HORIZON)
        model = fit_classifier(
            training_data, features(), col("churned"), f"{commit.path}/model"
        )
        scored = with_probability(
            build_rider_histories(rides, cutoff), model, features(), "churn_probability"
        )
        scores = commit.write(
            "rows",
            scored.select(
                "rider_id", "past_rides", "churned", "churn_probability", "days_away"
            ),
        )
        metrics = evaluate_classifier(
            scores, "churned", "churn_probability", "days_away"
        )
        commit.write_note("quality", metrics)
    return ScoringResult(scores.drop("days_away"), metrics)

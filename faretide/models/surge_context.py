"""Predict the surge multiplier from features known in advance: location, time, weather and events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from faretide.analyses.triggers import EVENT, RAIN
from faretide.functions import clock
from faretide.models.factors import FactorModel, Term
from faretide.models.holdout import ScoringResult, model_store, evaluate_regression
from faretide.sources.scratch import materialize

TERMS = (
    Term("hour", ["zone_type", "hour_of_day"]),
    Term("conditions", ["rain", "event"]),
    Term("day_type", ["zone_type", "day_type", "hour_of_day"]),
    Term("zone", ["zone_id"]),
)


def ride_context() -> list[Column]:
    """Return the location, time, weather and event feature columns for a request."""
    return [
        col("zone_id"),
        col("zone_type"),
        clock.request_day_type(),
        clock.request_hour(),
        col("weather_flag").eqNullSafe(RAIN).alias("rain"),
        col("event_flag").eqNullSafe(EVENT).alias("event"),
    ]


def train_and_score(rides: DataFrame, cutoff: date, warehouse: str) -> ScoringResult:
    """Train on rides before `cutoff` and score the rest with a `predicted_surge` of at least 1.

    The baseline always predicts the mean multiplier of the training set.
    """
    is_train = col("request_timestamp") < clock.timestamp_literal(cutoff)
    training_data = materialize(
        rides.filter(is_train)
        .groupBy(*ride_context())
        .agg(
            count("*").alias("observations"),
            F.sum("surge_multiplier").alias("observed"),
        )
    )
    with model_store(rides.sparkSession, warehouse, "surge_context").commit(
        str(cutoff)
    ) as commit:
        model = FactorModel.fit(training_data, TERMS, commit)
        predictions = model.predict(
            rides.filter(~is_train).select(
                "ride_id", "surge_multiplier", *ride_context()
            )
        )
        predicted_surge = greatest("prediction", lit(1.0)).alias("predicted_surge")
        scores = commit.write(
            "rows", predictions.select("ride_id", "surge_multiplier", predicted_surge)
        )
        metrics = evaluate_regression(
            scores, "surge_multiplier", "predicted_surge", lit(model.mean)
        )
        commit.write_note("quality", metrics)
    return ScoringResult(scores, metrics)

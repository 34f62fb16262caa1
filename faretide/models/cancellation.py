"""Predict rider cancellations from features available at request time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, when

from faretide.analyses.triggers import EVENT, RAIN
from faretide.functions import clock
from faretide.functions.outcomes import is_rider_cancel
from faretide.functions.pricing import RECOMMENDED_CAPS
from faretide.models.holdout import (
    Features,
    ScoringResult,
    evaluate_classifier,
    fit_classifier,
    model_store,
    with_probability,
)


def features() -> Features:
    """Return features for quoted surge, its interaction with each capped zone type, wait time, rain and events."""
    # asinh is nearly linear for realistic quotes and logarithmic beyond, so outliers cannot dominate the fit.
    surge = F.round(asinh(col("surge_multiplier") - 1), 2)
    return {
        "surge": surge,
        **{
            f"surge in {zone_type}": when(col("zone_type") == zone_type, surge)
            for zone_type in RECOMMENDED_CAPS
        },
        "wait": F.round("driver_eta_min"),
        "wait unknown": col("driver_eta_min").isNull(),
        "rain": col("weather_flag") == RAIN,
        "event": col("event_flag") == EVENT,
    }


def train_and_score(rides: DataFrame, cutoff: date, warehouse: str) -> ScoringResult:
    """Train on rides before `cutoff` and predict a `cancel_probability` for each later ride.

    Rides with a null status are excluded. The baseline ranks rides by surge multiplier alone.
    """
    labelled = rides.filter(col("ride_status").isNotNull()).withColumn(
        "cancelled", is_rider_cancel()
    )
    is_training = col("request_timestamp") < clock.timestamp_literal(cutoff)
    with model_store(rides.sparkSession, warehouse, "cancellation").commit(
        str(cutoff)
    ) as commit:
        model = fit_classifier(
            labelled.filter(is_training),
            features(),
            col("cancelled"),
            f"{commit.path}/model",
        )
        scored = with_probability(
            labelled.filter(~is_training), model, features(), "cancel_probability"
        )
        scores = commit.write(
            "rows",
            scored.select(
                "ride_id", "cancelled", "cancel_probability", "surge_multiplier"
            ),
        )
        metrics = evaluate_classifier(
            scores, "cancelled", "cancel_probability", "surge_multiplier"
        )
        commit.write_note("quality", metrics)
    return ScoringResult(scores.drop("surge_multiplier"), metrics)

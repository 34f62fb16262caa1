"""Fit surge as a function of the demand-supply ratio and audit ride prices against the fitted curve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from faretide.models.holdout import model_store
from faretide.operators.isotonic import isotonic_fit
from faretide.operators.joins import join_lookup


def audit_prices(rides: DataFrame, warehouse: str) -> DataFrame:
    """Compare each ride's multiplier and fare with those expected from its demand-supply ratio and base fare.

    Each zone type's pricing curve, an isotonic regression of the multiplier on the ratio, is published
    as `pricing_curves`. `fare_gap` is `final_fare - base_fare * surge_multiplier`.
    """
    curves = isotonic_fit(rides, "zone_type", "dsr", "surge_multiplier")
    curves = curves.withColumnsRenamed(
        {"observations": "rides", "fitted": "expected_surge"}
    )
    curves = model_store(rides.sparkSession, warehouse, "pricing_curves").replace(
        curves
    )
    base_fare = col("base_fare")
    return join_lookup(rides, curves, ["zone_type", "dsr"]).select(
        "ride_id",
        "zone_type",
        "dsr",
        "surge_multiplier",
        "final_fare",
        "expected_surge",
        (base_fare * col("expected_surge")).alias("expected_fare"),
        F.round(col("final_fare") - base_fare * col("surge_multiplier"), 2).alias(
            "fare_gap"
        ),
    )

"""Model cancellation probability as a function of surge and find the revenue-optimal surge cap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, least, lit, when

from faretide.functions.outcomes import is_cancelled
from faretide.operators.logistic import fit_logistic_curves, sigmoid
from faretide.sources.scratch import materialize

MIN_RIDES = 100


class RiderResponse:
    """Cancellation curves for zone types with at least `min_rides`, fitted once and reused to evaluate caps."""

    def __init__(self, rides: DataFrame, min_rides: int = MIN_RIDES):
        # Pre-aggregate by zone type and multiplier; curve fitting and cap evaluation need no finer grain.
        self._points = materialize(
            rides.dropna(subset=["zone_type", "ride_status"])
            .filter(col("surge_multiplier") > 0)
            .groupBy("zone_type", "surge_multiplier")
            .agg(
                count("*").alias("rides"),
                count_if(is_cancelled()).alias("cancelled_rides"),
                F.sum("final_fare").cast("double").alias("quoted"),
            )
        )
        fit_kwargs = {
            "trials": "rides",
            "events": "cancelled_rides",
            "min_trials": min_rides,
        }
        self.curves = fit_logistic_curves(
            self._points, by="zone_type", x="surge_multiplier", **fit_kwargs
        )

    def expected_under(self, caps: DataFrame, label_cols: Sequence[str]) -> DataFrame:
        """Estimate revenue and cancellation rate per row of `caps`: a fitted zone type, its `cap` and `label_cols`.

        Each ride is repriced at the capped multiplier and weighted by its probability of not being
        cancelled, according to its zone type's curve.
        """
        multiplier = col("surge_multiplier").cast("double")
        capped = least(multiplier, col("cap").cast("double"))
        log_odds = col("intercept") + col("slope") * capped
        curves_with_caps = (
            self.curves.select("zone_type", "intercept", "slope")
            .dropna()
            .join(caps, "zone_type")
        )
        return (
            self._points.join(curves_with_caps, "zone_type")
            .groupBy("zone_type", *label_cols)
            .agg(
                F.sum(col("quoted") * capped / multiplier * sigmoid(-log_odds)).alias(
                    "expected_revenue"
                ),
                (100 * F.sum(col("rides") * sigmoid(log_odds)) / F.sum("rides")).alias(
                    "expected_cancel_pct"
                ),
            )
        )

    def optimal_caps(
        self, candidates: range = range(10, 31), min_revenue_ratio: float = 0.999
    ) -> DataFrame:
        """Evaluate each candidate cap, given in tenths, for each zone type.

        `is_best` marks the lowest cap whose expected revenue is at least `min_revenue_ratio` of the maximum.
        """
        cap_tenths = explode(lit(list(candidates)).cast("array<bigint>")).alias(
            "cap_tenths"
        )
        caps = self.curves.select("zone_type", cap_tenths).withColumn(
            "cap", col("cap_tenths") / 10
        )
        window = Window.partitionBy("zone_type")
        revenue = col("expected_revenue")
        near_optimal_cap = when(
            revenue >= min_revenue_ratio * F.max(revenue).over(window),
            col("cap_tenths"),
        )
        return (
            self.expected_under(caps, ["cap_tenths"])
            .withColumn("good_cap", near_optimal_cap)
            .withColumn("is_best", col("cap_tenths") == F.min("good_cap").over(window))
            .drop("good_cap")
        )

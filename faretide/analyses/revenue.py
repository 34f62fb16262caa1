"""Reports on the impact of surge pricing on revenue and cancellations.

Cancellation rates treat every status other than `Completed` as cancelled. A ride with a null
status counts as a request but not as a cancellation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_first,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from faretide.analyses.tallies import requests, with_measures
from faretide.functions.arithmetic import (
    ratio,
    round_stable,
    rounded_ratio,
    total,
    has_variation,
)
from faretide.functions.outcomes import (
    found_no_driver,
    is_cancelled,
    is_completed,
    is_rider_cancel,
    paid_fare,
)
from faretide.functions.pricing import FIVE_BANDS, SIX_BANDS, SurgeBands
from faretide.schemas import AMOUNT_SUM


def _cancel_rate() -> Column:
    return rounded_ratio(100 * requests(is_cancelled()), requests(), 1).alias(
        "cancel_rate_pct"
    )


def zone_band_evidence(rides: DataFrame, bands: SurgeBands = SIX_BANDS) -> DataFrame:
    """Compute request count, cancellation rate and revenue per zone type and band to support cap recommendations.

    Revenue is null, not 0, for a band with no completed rides.
    """
    revenue = F.round(F.sum(when(is_completed(), col("fare_sum"))))
    return (
        with_measures(rides)
        .groupBy("zone_type", bands.label())
        .agg(
            requests().alias("total_rides"),
            _cancel_rate(),
            revenue.alias("revenue_in_band"),
        )
        .orderBy(asc_nulls_last("zone_type"), bands.lower_edge())
    )


def cancel_rate_by_band(rides: DataFrame, bands: SurgeBands = FIVE_BANDS) -> DataFrame:
    """Compute request count and cancellation rate per surge band, in ascending band order."""
    per_band = (
        with_measures(rides)
        .groupBy(bands.label())
        .agg(requests().alias("total_rides"), _cancel_rate())
    )
    return per_band.orderBy(bands.lower_edge())


def revenue_lift(rides: DataFrame) -> DataFrame:
    """Compare actual revenue from completed rides with their flat-fare (no surge) revenue, per zone type.

    A ride with a multiplier of 0 has no flat fare and is excluded from both sums.
    """
    actual_revenue = F.sum("priced_sum").cast(AMOUNT_SUM)
    flat_revenue = F.sum("flat_sum")
    lift = 100 * ratio(actual_revenue - flat_revenue, flat_revenue)
    return (
        with_measures(rides)
        .filter(is_completed() & col("priced_sum").isNotNull())
        .groupBy("zone_type")
        .agg(
            F.round(actual_revenue).alias("actual_revenue"),
            round_stable(flat_revenue, 0).alias("flat_fare_revenue"),
            round_stable(lift, 1).alias("pct_lift"),
        )
        .orderBy(desc_nulls_first("pct_lift"), asc_nulls_last("zone_type"))
    )


def revenue_lift_interval(
    rides: DataFrame, min_rides: int = 100, z_score: float = 1.96
) -> DataFrame:
    """Estimate each zone's revenue lift with a confidence interval (95% by default) to separate signal from noise.

    The lift is a ratio of two sums. Its standard error is estimated with the delta method, which
    needs one pass where a bootstrap would need hundreds.
    """
    fare = col("final_fare").cast("double")
    multiplier = col("surge_multiplier").cast("double")
    flat = fare / multiplier
    premium = fare - flat
    lift = F.sum(premium) / F.sum(flat)
    squared_residuals = (
        F.sum(premium * premium)
        - 2 * lift * F.sum(premium * flat)
        + lift * lift * F.sum(flat * flat)
    )
    standard_error = sqrt(greatest(squared_residuals, lit(0.0))) / F.sum(flat)
    margin = when(
        has_variation("surge_multiplier"), z_score * standard_error
    ).otherwise(0.0)
    return (
        rides.filter(is_completed() & col("zone_id").isNotNull())
        .filter((col("final_fare") > 0) & (col("surge_multiplier") > 0))
        .groupBy("zone_id")
        .agg(
            count("*").alias("completed_rides"),
            (100 * lift).alias("pct_lift"),
            (100 * (lift - margin)).alias("lift_low"),
            (100 * (lift + margin)).alias("lift_high"),
        )
        .filter(col("completed_rides") >= min_rides)
    )


def cancel_reasons(rides: DataFrame) -> DataFrame:
    """Count rider cancellations and requests with no driver found by reason, most frequent first."""
    return (
        with_measures(rides)
        .filter(is_rider_cancel() | found_no_driver())
        .groupBy("cancel_reason")
        .agg(requests().alias("total_cancellations"))
        .orderBy(desc("total_cancellations"), asc_nulls_last("cancel_reason"))
    )


def zone_scorecard(rides: DataFrame) -> DataFrame:
    """Compute mean multiplier, cancellation rate and quoted premium per zone type, for rides with a non-null status.

    Unlike `revenue_lift`, the premium includes quotes for cancelled requests.
    """
    return (
        with_measures(rides)
        .filter(col("ride_status").isNotNull())
        .groupBy("zone_type")
        .agg(
            rounded_ratio(F.sum("surge_sum"), requests(), 2).alias("current_avg_surge"),
            _cancel_rate(),
            round_stable(total("premium_sum"), 0).alias("revenue_from_surge"),
        )
        .orderBy(desc("cancel_rate_pct"), asc_nulls_last("zone_type"))
    )


def band_tradeoff(rides: DataFrame, bands: SurgeBands = FIVE_BANDS) -> DataFrame:
    """Compute each band's revenue share, and its revenue and cancellation rate, each indexed to a maximum of 100."""
    per_band = rides.groupBy(bands.label()).agg(
        total(paid_fare()).alias("revenue"),
        (count_if(is_cancelled()) / count("*")).alias("cancel_rate"),
    )
    with_totals = per_band.agg(
        collect_list(struct(*per_band.columns)).alias("bands"),
        F.sum("revenue").alias("all_revenue"),
        F.max("revenue").alias("top_revenue"),
        F.max("cancel_rate").alias("top_cancel_rate"),
    ).select("*", inline("bands"))

    def percent(numerator: str, denominator: str) -> Column:
        return 100 * ratio(col(numerator), col(denominator))

    return with_totals.select(
        "surge_band",
        percent("revenue", "all_revenue").alias("revenue_share_pct"),
        percent("revenue", "top_revenue").alias("revenue_index"),
        percent("cancel_rate", "top_cancel_rate").alias("cancellation_index"),
    )


def ride_outcome_funnel(rides: DataFrame, bands: SurgeBands = FIVE_BANDS) -> DataFrame:
    """Compute the count and percentage of requests by ride status within each surge band."""
    band_total = F.sum("rides").over(Window.partitionBy("surge_band"))
    return (
        rides.groupBy(bands.label(), "ride_status")
        .agg(count("*").alias("rides"))
        .withColumn("pct_of_requests", 100 * col("rides") / band_total)
    )

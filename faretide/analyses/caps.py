"""Surge cap recommendations per zone type and their estimated impact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from faretide.analyses.surge import current_surge
from faretide.errors import DataQualityError
from faretide.functions.arithmetic import total
from faretide.functions.outcomes import (
    is_cancelled,
    is_completed,
    is_surge_cancel,
    paid_fare,
)
from faretide.functions.pricing import (
    RECOMMENDED_CAPS,
    SIX_BANDS,
    Caps,
    SurgeBands,
    cap_high,
    cap_low,
    fare_above_cap,
)
from faretide.operators.joins import join_lookup, join_null_safe
from faretide.schemas import AMOUNT


def validate_caps(caps_df: DataFrame) -> DataFrame:
    """Validate a caps table and return policy, zone_type, cap_low and cap_high (which defaults to cap_low).

    A null cap means uncapped. Raises `DataQualityError` on a null policy or a duplicate (policy, zone_type) key.
    """
    key_counts = caps_df.groupBy("policy", "zone_type").count()
    if invalid_row := key_counts.filter((col("count") > 1) | isnull("policy")).first():
        raise DataQualityError(
            f"caps need one row per named policy and zone type, unlike {invalid_row}"
        )
    high = col("cap_high" if "cap_high" in caps_df.columns else "cap_low")
    return caps_df.select(
        "policy",
        "zone_type",
        col("cap_low").cast(AMOUNT),
        high.cast(AMOUNT).alias("cap_high"),
    )


def policy(caps_df: DataFrame, name: str) -> DataFrame:
    """Select the named policy from a caps table, for use as the `caps` argument of an analysis."""
    policy_caps = validate_caps(caps_df).filter(col("policy") == name).drop("policy")
    if policy_caps.isEmpty():
        raise DataQualityError(f"the caps table has no policy {name!r}")
    return policy_caps


def _with_cap_columns(df: DataFrame, caps: Caps | DataFrame) -> DataFrame:
    if isinstance(caps, DataFrame):
        return join_lookup(df, caps, ["zone_type"])
    return df.withColumns({"cap_low": cap_low(caps), "cap_high": cap_high(caps)})


def surge_vs_cap(
    rides: DataFrame, caps: Caps | DataFrame = RECOMMENDED_CAPS
) -> DataFrame:
    """Compare each zone type's mean multiplier with its cap, highest first. `headroom` is negative above the cap."""
    headroom = col("cap_low") - col("current_avg_surge").cast("decimal(20,2)")
    with_caps = _with_cap_columns(current_surge(rides), caps).withColumn(
        "headroom", headroom
    )
    return with_caps.orderBy(desc("current_avg_surge"), asc_nulls_last("zone_type"))


def recommend_caps(
    rides: DataFrame,
    max_cancel_pct: float = 25,
    min_rides: int = 30,
    bands: SurgeBands = SIX_BANDS,
) -> DataFrame:
    """Recommend a surge cap for each zone type based on a cancellation rate threshold.

    The cap is the lower bound of the lowest band with at least `min_rides` requests and a
    cancellation rate above `max_cancel_pct` percent. It is null if no band qualifies.
    """
    exceeds_threshold = (col("rides") >= min_rides) & (
        100 * col("cancelled") > max_cancel_pct * col("rides")
    )
    return (
        rides.groupBy("zone_type", bands.label())
        .agg(count("*").alias("rides"), count_if(is_cancelled()).alias("cancelled"))
        .groupBy("zone_type")
        .agg(
            F.min(when(exceeds_threshold, bands.lower_edge())).alias("recommended_cap")
        )
    )


def repricing_measures() -> list[Column]:
    """Return aggregate expressions that measure the impact of capping surge. Requires a `cap` column."""
    cap = col("cap")
    over_cap = col("surge_multiplier") > cap
    revenue = total(paid_fare())
    return [
        count("*").alias("rides"),
        count_if(over_cap).alias("rides_over_cap"),
        count_if(over_cap & is_surge_cancel()).alias("surge_cancels_over_cap"),
        revenue.alias("actual_revenue"),
        (revenue - total(when(is_completed(), fare_above_cap(cap)))).alias(
            "capped_revenue"
        ),
    ]


def cap_revenue_impact(
    rides: DataFrame, caps: Caps | DataFrame = RECOMMENDED_CAPS
) -> DataFrame:
    """Reprice past rides under the caps to compare lost revenue with potentially avoidable surge cancellations."""
    with_caps = _with_cap_columns(rides, caps).withColumnRenamed("cap_low", "cap")
    return with_caps.groupBy("city", "zone_type").agg(*repricing_measures())


def recommendation_table(
    *,
    evidence: DataFrame,
    scorecard: DataFrame,
    lift: DataFrame,
    supply_response: DataFrame,
    zones: DataFrame,
    caps: Caps | DataFrame = RECOMMENDED_CAPS,
) -> DataFrame:
    """Return one row per zone type with its cap and the supporting metrics from the input reports."""
    revenue = col("revenue_in_band")
    sort_key = when(revenue.isNotNull(), struct(revenue, -SIX_BANDS.lower_edge()))
    summaries = [
        evidence.groupBy("zone_type").agg(
            F.sum("total_rides").alias("total_rides"),
            max_by("surge_band", sort_key).alias("top_revenue_band"),
        ),
        zones.groupBy("zone_type").agg(count("*").alias("zones")),
        scorecard.select("zone_type", "current_avg_surge", "cancel_rate_pct"),
        lift.select("zone_type", "pct_lift"),
        supply_response.select("zone_type", "avg_drivers_online"),
    ]
    joined = reduce(
        lambda left, right: join_null_safe(left, right, ["zone_type"]), summaries
    ).select(
        "zone_type",
        "total_rides",
        coalesce("zones", lit(0)).alias("zones"),
        "current_avg_surge",
        "cancel_rate_pct",
        "pct_lift",
        "avg_drivers_online",
        "top_revenue_band",
    )
    return _with_cap_columns(joined, caps)

"""Reports on rider response to surge and the cost of the loyalty shield (a surge cap for loyal riders).

Shared accounts can heavily skew requests by rider, so no step sorts a rider's full history.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    when,
    xxhash64,
)

from faretide.functions import clock
from faretide.functions.arithmetic import rounded_ratio, total
from faretide.functions.outcomes import is_completed, is_surge_cancel
from faretide.functions.pricing import fare_above_cap, is_surged
from faretide.operators.dedup import top_k_per_key
from faretide.operators.joins import join_lookup
from faretide.operators.temporal import asof_join
from faretide.sources.scratch import materialize

# Minimum number of surge cancellations for a rider to be considered a churn risk.
AT_RISK_CANCELS = 2
# Completed rides required to qualify for the loyalty shield, and the surge multiplier cap it applies.
SHIELD_RIDES = 50
SHIELD_CAP = Decimal("1.3")


def _with_rider(rides: DataFrame) -> DataFrame:
    return rides.filter(col("rider_id").isNotNull())


def surge_cancels_by_rider(rides: DataFrame) -> DataFrame:
    """Count `surge_cancels` per rider. Both churn reports accept this result in place of `rides`."""
    if "surge_cancels" in rides.columns:
        return rides
    return rides.groupBy("rider_id").agg(
        count_if(is_surge_cancel()).alias("surge_cancels")
    )


def churn_risk_riders(
    rides: DataFrame, min_cancels: int = AT_RISK_CANCELS
) -> DataFrame:
    """Return riders with at least `min_cancels` surge cancellations. Rides with a null `rider_id` form one group."""
    return (
        surge_cancels_by_rider(
            rides.filter(is_surge_cancel()) if "ride_status" in rides.columns else rides
        )
        .filter(col("surge_cancels") >= min_cancels)
        .orderBy(desc("surge_cancels"), asc_nulls_last("rider_id"))
    )


def churn_risk_share(rides: DataFrame, min_cancels: int = AT_RISK_CANCELS) -> DataFrame:
    """Return one row with the size of the `churn_risk_riders` cohort and its percentage of all non-null riders."""
    at_risk = count_if(col("surge_cancels") >= min_cancels)
    return surge_cancels_by_rider(rides).agg(
        at_risk.alias("at_risk_riders"),
        rounded_ratio(100 * at_risk, count("rider_id"), 2).alias("pct_of_all_riders"),
    )


def cohort_return_rate(rides: DataFrame) -> DataFrame:
    """Compute next-week retention for weekly cohorts of riders with 0, 1 or 2+ surge cancellations.

    The latest week is excluded because there is no data yet for the week after it.
    """
    rides = _with_rider(rides)
    latest_week = rides.select(clock.week_start(F.max("request_timestamp"))).scalar()
    cancel_count = count_if(is_surge_cancel())
    next_active_week = lead("week_start").over(
        Window.partitionBy("rider_id").orderBy("week_start")
    )
    return (
        rides.groupBy(
            "rider_id", clock.week_start(col("request_timestamp")).alias("week_start")
        )
        .agg(
            when(cancel_count >= 2, "2+")
            .otherwise(cancel_count.cast("string"))
            .alias("cohort")
        )
        .withColumn("came_back", next_active_week == date_add("week_start", 7))
        .groupBy("week_start", "cohort")
        .agg(count("*").alias("riders"), count_if("came_back").alias("returned"))
        .filter(col("week_start") < latest_week)
        .withColumn("return_pct", 100 * col("returned") / col("riders"))
    )


def rebooking_after_surge_cancel(
    rides: DataFrame, within_seconds: int = 30 * clock.SECONDS_PER_MINUTE
) -> DataFrame:
    """Join each surge cancellation to the same rider's next request within `within_seconds`, if any.

    This distinguishes lost demand from demand deferred until the price dropped. `recovered` is true
    if the next request was completed.
    """
    join_keys = ["rider_id", "request_timestamp"]
    cancels = (
        _with_rider(rides)
        .filter(is_surge_cancel())
        .select(*join_keys, "ride_id", "surge_multiplier")
    )
    next_requests = asof_join(
        cancels.select(*join_keys).distinct(),
        rides.select(
            *join_keys, "ride_id", "surge_multiplier", is_completed().alias("completed")
        ),
        key="rider_id",
        probe_time="request_timestamp",
        candidate_time="request_timestamp",
        min_gap=1,
        max_gap=within_seconds,
        forward=True,
        name="next",
    )
    return join_lookup(
        cancels, materialize(next_requests.filter(col("next").isNotNull())), join_keys
    ).select(
        "ride_id",
        "rider_id",
        col("next.ride_id").alias("next_ride_id"),
        (col("next.request_timestamp") - col("request_timestamp"))
        .cast("long")
        .alias("wait_seconds"),
        (col("next.surge_multiplier") - col("surge_multiplier")).alias("surge_change"),
        coalesce("next.completed", lit(False)).alias("recovered"),
    )


def loyalty_shield_cohort(
    rides: DataFrame, min_rides: int = SHIELD_RIDES, cap: Decimal = SHIELD_CAP
) -> DataFrame:
    """Return riders with at least `min_rides` completed rides, with their count of requests quoted above `cap`."""
    return (
        _with_rider(rides)
        .groupBy("rider_id")
        .agg(
            count_if(is_completed()).alias("completed_rides"),
            count_if(col("surge_multiplier") > cap).alias("requests_above_cap"),
        )
        .filter(col("completed_rides") >= min_rides)
    )


def loyalty_shield_cost(
    rides: DataFrame, min_rides: int = SHIELD_RIDES, cap: Decimal = SHIELD_CAP
) -> DataFrame:
    """Estimate the cost of capping each loyal rider's surge on requests made after they qualified.

    `shielded_surge_cancels` measures the potential benefit: cancellations that the cap might
    have prevented.
    """
    completed = (
        _with_rider(rides)
        .filter(is_completed())
        .select("rider_id", "request_timestamp")
    )
    qualified_riders = materialize(
        top_k_per_key(completed, ["rider_id"], ["request_timestamp"], min_rides)
        .filter(col("rank") == min_rides)
        .select("rider_id", col("request_timestamp").alias("qualified_at"))
    )
    above_cap = rides.filter(col("surge_multiplier") > cap)
    eligible_requests = join_lookup(
        above_cap, qualified_riders, ["rider_id"], "inner"
    ).filter(col("request_timestamp") > col("qualified_at"))
    # Union with the qualified riders so that those with no eligible requests still appear in the output.
    return (
        eligible_requests.unionByName(qualified_riders, allowMissingColumns=True)
        .groupBy("rider_id", "qualified_at")
        .agg(
            count("request_timestamp").alias("shielded_requests"),
            count_if(is_surge_cancel()).alias("shielded_surge_cancels"),
            total(when(is_completed(), fare_above_cap(lit(cap)))).alias("shield_cost"),
        )
    )


def distinct_riders(rides: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct riders and distinct surged riders per day and zone type, with subtotals and a grand total.

    Totals are computed by merging the HyperLogLog sketches for each day and zone type, so rider ids are
    never shuffled. The standard error is 0.8% at the default size. `grouping_id` adds 2 when a row
    covers all dates and 1 when it covers all zone types.
    """
    # Hash first so that empty-string ids are counted; a sketch over strings would skip them.
    rider_hash = when(col("rider_id").isNotNull(), xxhash64("rider_id"))

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)

    return (
        rides.groupBy(clock.request_date(), "zone_type")
        .agg(
            count("*").alias("rides"),
            hll_sketch_agg(rider_hash, log2_registers).alias("riders"),
            hll_sketch_agg(when(is_surged(), rider_hash), log2_registers).alias(
                "surged_riders"
            ),
        )
        .cube("request_date", "zone_type")
        .agg(
            grouping_id().alias("grouping_id"),
            F.sum("rides").alias("rides"),
            estimate_distinct("riders"),
            estimate_distinct("surged_riders"),
        )
    )

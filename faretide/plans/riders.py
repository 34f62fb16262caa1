"""Plans for rider churn risk and loyalty analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.analyses import riders
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.plans.inputs import rides

_OUTCOME_COLUMNS = ("rider_id", "ride_status", "cancel_reason")


def churn_risk_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riders who cancelled at least twice because of surge."""
    return riders.churn_risk_riders(rides(spark, data_dir, *_OUTCOME_COLUMNS))


def churn_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the churn-risk cohort and its share of all riders."""
    return riders.churn_risk_share(rides(spark, data_dir, *_OUTCOME_COLUMNS))


def churn_cohort_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether riders who cancel because of surge have a lower return rate the following week."""
    return riders.cohort_return_rate(rides(spark, data_dir, *_OUTCOME_COLUMNS))


def rebooking_after_surge_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's rebooking outcome within 30 minutes of a surge cancellation."""
    return cast_decimals_to_double(
        riders.rebooking_after_surge_cancel(
            rides(spark, data_dir, "ride_id", *_OUTCOME_COLUMNS)
        )
    )


def loyalty_shield_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loyal riders eligible for a 1.3x surge shield and how often their quotes exceeded it."""
    return riders.loyalty_shield_cohort(
        rides(spark, data_dir, "rider_id", "ride_status")
    )


def loyalty_shield_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of applying a 1.3x surge shield from each rider's 50th completed ride onward."""
    return cast_decimals_to_double(
        riders.loyalty_shield_cost(rides(spark, data_dir, *_OUTCOME_COLUMNS))
    )


def approx_distinct_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all riders and surge-exposed riders by day, by zone type and overall."""
    return riders.distinct_riders(rides(spark, data_dir, "rider_id", "zone_type"))

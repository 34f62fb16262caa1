"""Additive ride measures that let many reports be rolled up from a single scan.

Reports built on `with_measures` return the same result for individual rides and for the
pre-aggregated output of `aggregate_grouping_sets`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from faretide.functions import clock
from faretide.functions.arithmetic import total
from faretide.functions.pricing import SIX_BANDS, flat_fare, surge_premium
from faretide.sources.scratch import create_scratch_folder, write_and_read

GroupingKeys = tuple[str, ...]


def _measures(rides: DataFrame) -> dict[str, Column]:
    measures = {
        "requests": lit(1),
        "surge_sum": col("surge_multiplier"),
        "fare_sum": col("final_fare"),
        # These three exclude rides with a multiplier of 0, whose flat fare is undefined.
        "priced_sum": when(col("surge_multiplier") > 0, col("final_fare")),
        "flat_sum": flat_fare(),
        "premium_sum": surge_premium(),
    }
    if "dsr" in rides.columns:
        measures |= {
            "dsr_sum": col("dsr"),
            "dsr_count": col("dsr").isNotNull().cast("int"),
        }
    return measures


def with_measures(rides: DataFrame) -> DataFrame:
    """Add the measure columns, `hour_of_day` and `day_type`. Pre-aggregated input is returned unchanged."""
    if "surge_sum" in rides.columns:
        return rides
    time_cols = {
        "hour_of_day": clock.request_hour(),
        "day_type": clock.request_day_type(),
    }
    return rides.withColumns(_measures(rides) | time_cols)


def requests(condition: Column | None = None) -> Column:
    """Sum the `requests` measure added by `with_measures`, optionally only where `condition` is true."""
    return total("requests" if condition is None else when(condition, col("requests")))


def aggregate_grouping_sets(
    rides: DataFrame, grouping_sets: Sequence[GroupingKeys]
) -> dict[GroupingKeys, DataFrame]:
    """Sum the measures for each grouping set in a single scan, and materialize the results.

    When used as a grouping key, `surge_multiplier` is binned to the lower bound of its band in `SIX_BANDS`.
    """
    grouping_sets = list(dict.fromkeys(grouping_sets))
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    banded = with_measures(rides).withColumn("surge_band", SIX_BANDS.label())
    banded = banded.withColumn("surge_multiplier", SIX_BANDS.lower_edge())
    sum_exprs = [F.sum(name).alias(name) for name in _measures(rides)]
    # Aggregate each set separately. Grouping by all keys at once would shuffle nearly one row per ride.
    aggregated = banded.groupingSets(grouping_sets, *keys).agg(
        F.grouping_id().alias("left_out"), *sum_exprs
    )
    materialized = write_and_read(
        aggregated, f"{create_scratch_folder(rides.sparkSession)}/rows", ["left_out"]
    )

    def select_grouping_set(grouping_set: GroupingKeys) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping_set
        )
        return materialized.filter(col("left_out") == grouping_id).select(
            *grouping_set, *_measures(rides)
        )

    return {
        grouping_set: select_grouping_set(grouping_set)
        for grouping_set in grouping_sets
    }

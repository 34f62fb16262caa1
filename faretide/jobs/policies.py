"""Publish the surge cap policy table and reprice rides under each policy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    struct,
)

from faretide.analyses.caps import validate_caps, recommend_caps, repricing_measures
from faretide.analyses.surge import current_surge
from faretide.functions.pricing import cap_high, cap_low
from faretide.models.response import RiderResponse
from faretide.operators.joins import join_lookup, join_null_safe
from faretide.schemas import AMOUNT
from faretide.sources.scratch import materialize
from faretide.sources.store import CommitStore

_POLICY_KEYS = ["policy", "zone_type"]


def publish_caps(
    rides: DataFrame, response: RiderResponse, warehouse: str
) -> DataFrame:
    """Overwrite and return `surge_caps`, with one row per policy and zone type in `rides`.

    `fixed` uses the static recommendation, `band_rule` caps surge where the cancellation rate first becomes
    too high, and `optimal` maximises expected revenue under the fitted rider response model.
    """
    best_caps = (
        response.optimal_caps()
        .filter("is_best")
        .select("zone_type", (col("cap_tenths") / 10).alias("best"))
    )
    band_cap = col("recommended_cap")
    optimal_cap = col("best").cast(AMOUNT)
    policies = {
        "fixed": (cap_low(), cap_high()),
        "band_rule": (band_cap, band_cap),
        "optimal": (optimal_cap, optimal_cap),
    }
    policy_structs = (
        struct(
            lit(name).alias("policy"),
            "zone_type",
            low.alias("cap_low"),
            high.alias("cap_high"),
        )
        for name, (low, high) in policies.items()
    )
    caps = join_null_safe(recommend_caps(rides), best_caps, ["zone_type"]).select(
        inline(array(*policy_structs))
    )
    return CommitStore(rides.sparkSession, f"{warehouse}/surge_caps").replace(caps)


def compare_policies(
    rides: DataFrame, warehouse: str, caps: DataFrame | None = None
) -> DataFrame:
    """Reprice all rides under each policy in `caps`, calling `publish_caps` if no table is given.

    Returns one row per policy and zone type in `rides`. Expected metrics come from the fitted rider
    response model and are null when the cap or the fit is missing.
    """
    response = RiderResponse(rides)
    caps = validate_caps(
        publish_caps(rides, response, warehouse) if caps is None else caps
    )
    policy_names = caps.agg(collect_set("policy")).scalar()
    policy_grid = (
        current_surge(rides)
        .withColumn("policies", policy_names)
        .withColumn("policy", explode("policies"))
    )
    policy_grid = materialize(
        join_null_safe(
            policy_grid.drop("policies"),
            caps.withColumnRenamed("cap_low", "cap"),
            _POLICY_KEYS,
        )
    )

    # Each zone type has few caps, so rides are joined map-side and partially aggregated before any shuffle.
    caps_lookup = materialize(
        policy_grid.groupBy("zone_type").agg(
            collect_list(struct("policy", "cap")).alias("caps")
        )
    )
    repriced = join_lookup(rides, caps_lookup, ["zone_type"]).select(
        "*", inline("caps")
    )
    metric_dfs = [
        policy_grid,
        repriced.groupBy(*_POLICY_KEYS).agg(*repricing_measures()),
        response.expected_under(policy_grid.dropna(subset="cap"), ["policy"]),
    ]
    joined = reduce(
        lambda left, right: join_null_safe(left, right, _POLICY_KEYS), metric_dfs
    )
    headroom = F.round(
        col("cap") - col("current_avg_surge").cast("decimal(20,2)"), 2
    ).alias("headroom")
    return joined.select(
        *_POLICY_KEYS,
        "cap",
        headroom,
        *(name for name in joined.columns if name not in policy_grid.columns),
    )

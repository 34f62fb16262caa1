"""Test table-driven surge cap policies and pricing curves against hand-computed and brute-force results."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from faretide.analyses import caps
from faretide.errors import DataQualityError
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.jobs.fact import FactTable
from faretide.jobs.policies import compare_policies
from faretide.operators.isotonic import isotonic_fit
from faretide.plans.catalog import PLANS
from faretide.session import default_settings
from faretide.sources.scratch import inline_table
from tests.support import SURGE_CANCEL, assert_same_rows, rows, typed


def make_caps_table(spark, *entries):
    return inline_table(
        spark, entries, "policy string, zone_type string, cap_low double"
    )


def test_reprices_rides_with_custom_caps_table(spark, warehouse):
    high_surge = {"surge_multiplier": "2"}
    rides_df = typed(
        spark,
        {},
        high_surge,
        {**high_surge, **SURGE_CANCEL},
        {**high_surge, "zone_type": None},
    )
    caps_df = make_caps_table(
        spark,
        ("tight", "Business", 1.25),
        ("tight", None, 1.5),
        ("loose", "Airport", 3.0),
    )
    assert_same_rows(
        rows(cast_decimals_to_double(compare_policies(rides_df, warehouse, caps_df))),
        [
            ("tight", "Business", 1.25, -0.42, 3, 2, 1, 200.0, 162.5, None, None),
            ("tight", None, 1.5, -0.5, 1, 1, 0, 100.0, 75.0, None, None),
            ("loose", "Business", None, None, 3, 0, 0, 200.0, 200.0, None, None),
            ("loose", None, None, None, 1, 0, 0, 100.0, 100.0, None, None),
        ],
    )
    tight_policy = caps.policy(caps_df, "tight")
    assert rows(caps.surge_vs_cap(rides_df, tight_policy), "zone_type", "cap_high") == [
        (None, 1.5),
        ("Business", 1.25),
    ]
    assert sorted(
        rows(caps.cap_revenue_impact(rides_df, tight_policy), "capped_revenue")
    ) == [(75,), (162.5,)]


@pytest.mark.parametrize(
    "entries",
    [[("a", None, 1.0), ("a", None, 2.0)], [(None, "x", 1.0)], [("b", "x", 1.0)]],
)
def test_rejects_ambiguous_caps_table_or_missing_policy(spark, entries):
    with pytest.raises(DataQualityError):
        caps.policy(make_caps_table(spark, *entries), "a")


def test_policy_comparison_matches_individual_policy_queries(spark, awkward_dir):
    def collect_by_zone_type(name, *columns):
        return {
            zone_type: tuple(values)
            for zone_type, *values in rows(results[name], "zone_type", *columns)
        }

    plan_names = (
        "cap_policy_comparison",
        "surge_vs_cap",
        "recommend_caps",
        "optimal_surge_caps",
    )
    results = {name: PLANS[name](spark, awkward_dir) for name in plan_names}
    candidates = results["optimal_surge_caps"].collect()
    expected_caps = {
        "fixed": collect_by_zone_type("surge_vs_cap", "cap_low"),
        "band_rule": collect_by_zone_type("recommend_caps", "recommended_cap"),
        "optimal": {
            row.zone_type: (row.cap_tenths / 10,) for row in candidates if row.is_best
        },
    }
    expected_outcomes = {
        (row.zone_type, row.cap_tenths / 10): row[2:4] for row in candidates
    }
    comparison_rows = results["cap_policy_comparison"].collect()
    assert len(comparison_rows) == 3 * len(expected_caps["fixed"])
    for row in comparison_rows:
        assert (row.cap,) == expected_caps[row.policy].get(row.zone_type, (None,))
        assert row[-2:] == pytest.approx(
            expected_outcomes.get((row.zone_type, row.cap), (None, None))
        )


def min_max_fit(pairs):
    """Compute a reference isotonic fit: for each x, the max over starts of the min over ends of the interval mean."""
    xs, inverse_indices = np.unique([x for x, _ in pairs], return_inverse=True)
    sums, counts = (
        np.cumsum([0, *np.bincount(inverse_indices, weights)])
        for weights in ([y for _, y in pairs], None)
    )
    return {
        x: max(
            ((sums[n + 1 :] - sums[start]) / (counts[n + 1 :] - counts[start])).min()
            for start in range(n + 1)
        )
        for n, x in enumerate(xs)
    }


def test_isotonic_fit_merges_pools_across_arrow_batches(spark):
    rng = np.random.default_rng(0)
    pairs = [
        (x, y + x // 20 - 900 * (x == 150))
        for x, y in rng.integers(0, [200, 30], (600, 2)).tolist()
    ]
    points_df = inline_table(
        spark,
        [(group, *pair) for group in ("a", None) for pair in pairs],
        "g string, x int, y int",
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        fitted = rows(isotonic_fit(points_df, "g", "x", "y"), "g", "x", "fitted")
    assert_same_rows(
        fitted,
        [
            (group, *point)
            for group in ("a", None)
            for point in min_max_fit(pairs).items()
        ],
    )


def test_pricing_audit_matches_brute_force(spark, awkward_dir):
    rides = FactTable(spark, awkward_dir).built_rides().collect()
    pairs_by_zone_type = defaultdict(list)
    for ride in rides:
        if ride.dsr is not None:
            pairs_by_zone_type[ride.zone_type].append(
                (ride.dsr, float(ride.surge_multiplier))
            )
    curves = {
        (zone_type, x): y
        for zone_type, pairs in pairs_by_zone_type.items()
        for x, y in min_max_fit(pairs).items()
    }

    def build_expected_row(ride):
        surge = curves.get((ride.zone_type, ride.dsr))
        if ride.base_fare is None:
            return ride.ride_id, surge, None, None
        fare_gap = (ride.final_fare - ride.base_fare * ride.surge_multiplier).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        return (
            ride.ride_id,
            surge,
            surge and surge * float(ride.base_fare),
            float(fare_gap),
        )

    actual = rows(
        PLANS["pricing_audit"](spark, awkward_dir),
        "ride_id",
        "expected_surge",
        "expected_fare",
        "fare_gap",
    )
    assert_same_rows(actual, list(map(build_expected_row, rides)))

"""Test easily misread metric definitions against hand-computed results, and check report sort order."""

from decimal import Decimal

import pytest

from faretide.analyses import caps, dashboard, revenue, riders, supply, surge, triggers
from faretide.jobs.fact import FactTable
from faretide.plans.catalog import PLANS
from tests.support import (
    SURGE_CANCEL,
    collect_column,
    parse_datetime,
    physical_plan,
    rows,
    make_input_table,
    typed,
)


def ride_at(time_of_day: str, **overrides) -> dict:
    return {"request_timestamp": f"2025-03-09 {time_of_day}", **overrides}


def make_snapshots(spark, drivers_by_time: dict):
    records = [
        {
            "zone_id": "Z1",
            "snapshot_time": parse_datetime(f"2025-03-09 {time}"),
            "drivers_online": drivers,
        }
        for time, drivers in drivers_by_time.items()
    ]
    return make_input_table(spark, "driver_supply_snapshot", records)


def test_mean_rounds_half_away_from_zero(spark):
    rides = typed(
        spark,
        {"surge_multiplier": "1.00"},
        {"surge_multiplier": "1.01", "final_fare": "101"},
    )
    assert rows(surge.surge_by_zone_type(rides)) == [("Business", 1.01, 101.0, 2)]
    deviations = surge.ride_surge_deviation(rides, ordered=True)
    assert rows(deviations, "zone_avg_surge", "diff_from_zone_avg") == [
        (1.01, 0.01),
        (1.01, -0.01),
    ]


def test_flat_fare_revenue_and_lift_round_half_away_from_zero(spark):
    overrides = [{"final_fare": "1", "surge_multiplier": "3"}] * 3 + [
        {"final_fare": "0.5"}
    ]
    assert collect_column(
        revenue.revenue_lift(typed(spark, *overrides)), "flat_fare_revenue"
    ) == [2.0]
    assert collect_column(
        revenue.revenue_lift(typed(spark, {"surge_multiplier": "1.2345"})), "pct_lift"
    ) == [23.5]


def test_cancellation_definition_differs_by_report(spark):
    statuses = ["Completed", "Cancelled_By_Rider", "Cancelled_By_Driver", None]
    rides = typed(spark, *({"ride_status": status} for status in statuses))
    assert rows(revenue.cancel_rate_by_band(rides)) == [("1.0x", 4, 50.0)]
    assert collect_column(revenue.zone_scorecard(rides), "cancel_rate_pct") == [66.7]
    assert rows(revenue.cancel_reasons(rides)) == [(None, 1)]


def test_cancelled_fares_count_in_scorecard_but_not_revenue_lift(spark):
    rides = typed(
        spark,
        {"final_fare": "150", "surge_multiplier": "1.5"},
        {"final_fare": "100"},
        {"final_fare": "200", "surge_multiplier": "2", **SURGE_CANCEL},
        {"final_fare": "70", "surge_multiplier": "0"},
    )
    assert rows(revenue.revenue_lift(rides)) == [("Business", 250, 200.0, 25.0)]
    assert collect_column(revenue.zone_scorecard(rides), "revenue_from_surge") == [
        150.0
    ]


def test_band_without_completed_rides_has_null_revenue(spark):
    assert rows(revenue.zone_band_evidence(typed(spark, SURGE_CANCEL))) == [
        ("Business", "1.0x", 1, 100.0, None)
    ]


def test_null_rider_id_counts_as_churn_risk_but_not_in_denominator(spark):
    rides = typed(
        spark,
        *({"rider_id": r, **SURGE_CANCEL} for r in ("A", "A", "B", None, None)),
        {"rider_id": "C"},
    )
    assert rows(riders.churn_risk_riders(rides)) == [("A", 2), (None, 2)]
    assert rows(riders.churn_risk_share(rides)) == [(2, 66.67)]


def test_supply_response_averages_over_ride_snapshot_pairs(spark):
    rides = typed(
        spark,
        ride_at("01:15:00"),
        ride_at("02:05:00", surge_multiplier="2"),
        ride_at("03:00:00", surge_multiplier="3"),
    )
    snapshots = make_snapshots(spark, {"01:00": 10, "01:30": 20, "02:00": 60})
    assert rows(supply.supply_response(rides, snapshots)) == [("Business", 1.33, 30.0)]


def test_supply_gap_is_bounded_by_hours_with_snapshots(spark):
    rides = typed(spark, *(ride_at(f"0{hour}:30:00") for hour in range(7)))
    gaps = supply.supply_gaps(
        rides, make_snapshots(spark, {"01:59": None, "04:00": 5, "05:00": 5})
    )
    assert rows(gaps) == [("Z1", parse_datetime("2025-03-09 02:00"), 2, 2)]


def test_elasticity_is_null_when_mean_surge_is_constant(spark):
    rides = typed(
        spark,
        *(ride_at(f"0{hour}:00:00", surge_multiplier="1.1") for hour in (1, 2, 2, 2)),
    )
    panel = supply.zone_hour_panel(
        rides, make_snapshots(spark, {"01:00": 5, "02:00": 9})
    )
    assert rows(supply.supply_elasticity(panel)) == [(None, 2)]


def test_surge_episode_spans_midnight_and_ends_at_hour_without_rides(spark):
    times = ["2025-03-08 23:59:59", "2025-03-09 00:00:00", "2025-03-09 02:00:00"]
    rides = typed(
        spark,
        *({"request_timestamp": time, "surge_multiplier": "1.5"} for time in times),
    )
    episodes = rows(surge.surge_episodes(rides), "episode_start", "episode_hours")
    assert sorted(episodes) == [
        (parse_datetime("2025-03-08 23:00"), 2),
        (parse_datetime("2025-03-09 02:00"), 1),
    ]


def test_loyalty_shield_starts_strictly_after_qualifying_ride(spark):
    high_surge = {"surge_multiplier": "2.6", "final_fare": "260"}
    rides = typed(
        spark,
        ride_at("01:00:00"),
        ride_at("02:00:00", **high_surge),
        ride_at("02:00:01", **high_surge),
        ride_at("03:00:00", **high_surge, **SURGE_CANCEL),
    )
    assert rows(riders.loyalty_shield_cost(rides, min_rides=2)) == [
        ("P1", parse_datetime("2025-03-09 02:00"), 2, 1, 130)
    ]


def test_band_breach_requires_min_rides_and_cancel_rate_strictly_above_threshold(spark):
    def make_band_rides(multiplier, n_completed, n_cancelled):
        outcomes = [{}] * n_completed + [SURGE_CANCEL] * n_cancelled
        return [{"surge_multiplier": multiplier, **outcome} for outcome in outcomes]

    rides = typed(
        spark,
        *make_band_rides("1.0", 3, 1),
        *make_band_rides("1.2", 0, 3),
        *make_band_rides("1.7", 2, 2),
        *make_band_rides("2.5", 0, 4),
    )
    assert rows(caps.recommend_caps(rides, min_rides=4)) == [
        ("Business", Decimal("1.5"))
    ]


def test_fixed_row_reports_return_all_rows_for_empty_input(spark):
    empty_df = typed(spark)
    assert rows(dashboard.headline_kpis(empty_df)) == [(None, None, 0, None)]
    assert rows(dashboard.rider_wait_time(empty_df)) == [("all", 0, None)]
    assert rows(riders.churn_risk_share(empty_df)) == [(0, None)]
    assert rows(triggers.context_uplift(empty_df)) == [
        ("weather", None, None, None),
        ("event", None, None, None),
    ]
    assert (
        rows(surge.surge_variance_by_factor(empty_df), "n_groups", "explained_pct")
        == [(0, None)] * 5
    )


def nulls_last(value):
    return value is None, value


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("surge_by_zone_type", lambda row: -row.avg_surge),
        ("surge_by_city", lambda row: -row.avg_surge),
        ("supply_response", lambda row: -row.avg_surge),
        ("current_surge", lambda row: -row.current_avg_surge),
        ("surge_vs_cap", lambda row: -row.current_avg_surge),
        ("surge_by_hour", lambda row: (nulls_last(row.zone_type), row.hour_of_day)),
        ("dsr_by_day_type", lambda row: (row.day_type, row.hour_of_day)),
        ("cancel_rate_by_band", lambda row: float(row.surge_band[:3])),
        (
            "zone_band_evidence",
            lambda row: (nulls_last(row.zone_type), float(row.surge_band[:3])),
        ),
        ("revenue_lift", lambda row: -row.pct_lift),
        ("cancel_reasons", lambda row: -row.total_cancellations),
        ("zone_scorecard", lambda row: -row.cancel_rate_pct),
        ("churn_risk_riders", lambda row: -row.surge_cancels),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, name, order):
    sort_keys = [order(row) for row in PLANS[name](spark, awkward_dir).collect()]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


def test_fact_table_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = physical_plan(revenue.cancel_reasons(FactTable(spark, awkward_dir).rides()))
    assert "PushedFilters: [Or(EqualTo(ride_status" in plan
    assert "ReadSchema: struct<ride_status:string,cancel_reason:string>" in plan


def test_surge_deviation_avoids_window_and_shuffle(spark, awkward_dir):
    plan = physical_plan(
        surge.ride_surge_deviation(FactTable(spark, awkward_dir).rides())
    )
    assert "Window" not in plan and "partitioning" not in plan

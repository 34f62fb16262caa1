"""Test reports on small synthetic datasets against values calculated by hand from the metric definitions."""

from datetime import date
from decimal import Decimal

import pytest

from faretide.analyses import caps, dashboard, quality, revenue, riders, supply, surge
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.operators import profiling
from faretide.operators.outliers import Limits
from faretide.plans.catalog import PLANS
from faretide.schemas import RIDE_COLUMNS
from tests.support import (
    SURGE_CANCEL,
    assert_same_rows,
    collect_column,
    parse_datetime,
    physical_plan,
    make_ride_records,
    rows,
    make_staged_rides,
    make_input_table,
    typed,
    write_parquet,
)

NO_DRIVER = {"ride_status": "No_Driver_Found"}


def ride(multiplier="1.0", hour=10, day=3, **overrides) -> dict:
    return {
        "surge_multiplier": multiplier,
        "request_timestamp": f"2025-03-{day:02d} {hour:02d}:30:00",
        **overrides,
    }


def create_supply_snapshots(spark, *snapshots):
    records = [
        {
            "zone_id": zone,
            "snapshot_time": parse_datetime(f"2025-03-03 {hour}:00"),
            "drivers_online": drivers,
        }
        for zone, hour, drivers in snapshots
    ]
    return make_input_table(spark, "driver_supply_snapshot", records)


def assert_report_rows(report_df, *expected):
    assert_same_rows(rows(cast_decimals_to_double(report_df)), expected)


def test_column_profile_and_numeric_range(spark):
    raw_df = make_staged_rides(
        spark,
        *(
            {"distance_km": distance}
            for distance in ("1.3", "1.30", "1.3", "10", "0", "-2", " ", "", None)
        ),
    )
    assert_report_rows(
        profiling.column_profile(raw_df).filter("column_name = 'distance_km'"),
        ("distance_km", 2, 7, 0.0, 10.0),
    )
    assert_report_rows(profiling.numeric_range(raw_df, "distance_km"), (0.0, 10.0))
    assert_report_rows(
        profiling.column_profile(make_staged_rides(spark)),
        *((name, 0, 0, None, None) for name in RIDE_COLUMNS),
    )


def test_preview_rows_pushes_filter_down_to_scan(spark, tmp_path):
    ride_ids = ["b", None, "a", "c", "b"]
    write_parquet(
        tmp_path / "raw.parquet",
        "stg_rides_raw",
        make_ride_records({"ride_id": ride_id} for ride_id in ride_ids),
    )
    raw_df = spark.read.parquet(str(tmp_path / "raw.parquet"))
    assert "LessThanOrEqual(ride_id,b)" in physical_plan(
        quality.preview_rows(raw_df, 2)
    )
    assert collect_column(quality.preview_rows(raw_df, 2), "ride_id") == ["a", "b"]
    assert collect_column(quality.preview_rows(raw_df, 5), "ride_id") == [
        "a",
        "b",
        "b",
        "c",
        None,
    ]


def test_imputed_median_preserves_seventh_decimal_place(spark, tmp_path):
    records = make_ride_records(
        {"distance_km": distance} for distance in ("1.000001", "1.000002", None)
    )
    write_parquet(tmp_path / "stg_rides_raw.parquet", "stg_rides_raw", records)
    imputed_df = PLANS["impute_group_median"](spark, str(tmp_path)).filter(
        "distance_filled"
    )
    assert rows(imputed_df, "ride_id", "distance_km") == [("R2", 1.0000015)]


def test_daily_defect_counts(spark):
    defects = [
        {"payment_mode": ""},
        {"drivers_online_zone": "1.5"},
        {"final_fare": "3000.01"},
        {"distance_km": "60"},
    ]
    raw_df = make_staged_rides(
        spark,
        *defects,
        {"ride_id": "R0", "payment_mode": ""},
        {"request_timestamp": "soon", "city": None},
    )
    counts_df = quality.daily_defect_counts(raw_df)
    assert_report_rows(
        counts_df,
        ("Alder", date(2025, 3, 3), 5, 1, 2, 1, 1),
        (None, None, 1, 0, 0, 0, 0),
    )


def test_zone_reference_check_and_zone_comparison(spark):
    zone_records = [
        {"zone_id": "Z1", "zone_name": "Old Town", "city": "Alder"},
        {"zone_id": "Z2"},
    ]
    zones_df = make_input_table(spark, "zones_dim", zone_records)
    rides_df = typed(
        spark,
        ride("1.5", city="alder"),
        ride("1.2", zone_type=None),
        ride(zone_id="Z3"),
    )
    assert_report_rows(
        quality.zone_reference_check(
            rides_df,
            create_supply_snapshots(spark, ("Z1", 10, 1), ("Z1", 10, 1), (None, 10, 1)),
            zones_df,
        ),
        ("Z1", True, 2, 2, 0, 1, 1),
        ("Z2", True, 0, 0, 0, 0, 0),
        ("Z3", False, 1, 0, None, None, None),
        (None, False, 0, 1, None, None, None),
    )
    comparison_df = surge.zone_comparison(rides_df, zones_df)
    assert_report_rows(
        comparison_df,
        ("Z1", "Old Town", "Alder", None, 2, 1.35),
        ("Z2", None, None, None, 0, None),
    )


def test_fare_rule_comparison(spark):
    surge_rides = [
        ride("2.2", final_fare=fare) for fare in ("500", "500.5", "3000", "3001")
    ]
    rides_df = typed(
        spark,
        *surge_rides,
        ride("2.2", final_fare="900", **NO_DRIVER),
        ride(final_fare="9"),
        ride(final_fare=""),
    )
    comparison_df = quality.fare_rule_comparison(
        rides_df, Limits(Decimal(0), Decimal(500))
    )
    assert_report_rows(
        comparison_df,
        ("Business", "2.2x+", 5, 4, 1, 3500.5),
        ("Business", "1.0x", 1, 0, 1, 0.0),
    )


def test_surge_heatmap_and_peak_hours(spark):
    rides_df = typed(
        spark,
        ride("1.00", 0),
        ride("1.01", 0),
        ride("1.504", 23),
        ride("1.5", 5),
        ride("2", 9),
    )
    expected_by_hour = {0: 1.01, 5: 1.5, 9: 2.0, 23: 1.5}
    assert_report_rows(
        surge.surge_heatmap(rides_df),
        ("Business", *map(expected_by_hour.get, range(24))),
    )
    assert_report_rows(
        surge.peak_surge_hours(rides_df).drop("zone_type"),
        (9, 2.0, 1),
        (5, 1.5, 2),
        (23, 1.5, 3),
    )


def test_sliced_kpis_distinguish_null_city_from_grand_total(spark):
    kpis_df = dashboard.sliced_kpis(
        typed(spark, ride("2", dsr="3"), ride("1", dsr="", city=None))
    )
    assert kpis_df.count() == 12
    assert_report_rows(
        kpis_df.filter("grouping_id IN (5, 7)"),
        (None, "Alder", None, 5, 2.0, 100.0, 50.0, 3.0),
        (None, None, None, 5, 1.0, 0.0, 0.0, None),
        (None, None, None, 7, 1.5, 50.0, 50.0, 3.0),
    )


def test_band_tradeoff_and_funnel(spark):
    non_surge_rides = [
        ride(final_fare="200"),
        ride(),
        ride(ride_status=None),
        ride(**NO_DRIVER),
    ]
    rides_df = typed(spark, *non_surge_rides, ride("1.8"), ride("3", **NO_DRIVER))
    assert_report_rows(
        revenue.band_tradeoff(rides_df),
        ("1.0x", 75.0, 100.0, 50.0),
        ("1.8x+", 25.0, 100 / 3, 100.0),
    )
    assert_report_rows(
        revenue.ride_outcome_funnel(rides_df),
        *(
            ("1.0x", "Completed", 2, 50.0),
            ("1.0x", None, 1, 25.0),
            ("1.0x", "No_Driver_Found", 1, 25.0),
        ),
        *(("1.8x+", "Completed", 1, 50.0), ("1.8x+", "No_Driver_Found", 1, 50.0)),
    )


def test_revenue_lift_interval(spark):
    # All flat fares are 100 and the revenue ratio is 1.5, so residuals are +/-50 and the standard error is 100 * 500 / 10,000.
    rides_df = typed(
        spark,
        *[ride("1"), ride("2", final_fare="200")] * 50,
        ride("0"),
        *[ride(zone_id="Z2")] * 99,
    )
    assert_report_rows(
        revenue.revenue_lift_interval(rides_df),
        ("Z1", 100, 50.0, 50 - 1.96 * 5, 50 + 1.96 * 5),
    )


def test_cap_revenue_impact(spark):
    rides_df = typed(
        spark,
        ride("1.6"),
        ride("2"),
        ride("3", **SURGE_CANCEL),
        ride("3", zone_type="Transit hub"),
    )
    assert_report_rows(
        caps.cap_revenue_impact(rides_df).drop("city"),
        ("Business", 3, 2, 1, 200.0, 180.0),
        ("Transit hub", 1, 0, 0, 100.0, 100.0),
    )


def test_cohort_return_rate(spark):
    first_week_rides = [
        ride(rider_id="A"),
        ride(rider_id="B", day=9),
        *[ride(rider_id="C", **SURGE_CANCEL)] * 3,
    ]
    later_rides = [
        ride(rider_id="A", day=10, **SURGE_CANCEL),
        ride(rider_id="C", day=17),
        ride(rider_id=None, day=24),
    ]
    assert_report_rows(
        riders.cohort_return_rate(typed(spark, *first_week_rides, *later_rides)),
        (date(2025, 3, 3), "0", 2, 1, 50.0),
        (date(2025, 3, 3), "2+", 1, 0, 0.0),
        (date(2025, 3, 10), "1", 1, 0, 0.0),
    )


def test_loyalty_shield_cohort(spark):
    cohort_rides = [*[ride("1.3")] * 49, ride("1.31"), ride("2", ride_status=None)]
    non_cohort_rides = [
        *[ride(rider_id="P2")] * 49,
        ride(rider_id="P2", **NO_DRIVER),
        *[ride(rider_id=None)] * 50,
    ]
    assert_report_rows(
        riders.loyalty_shield_cohort(typed(spark, *cohort_rides, *non_cohort_rides)),
        ("P1", 50, 2),
    )


@pytest.fixture(scope="module")
def panel(spark):
    """Build a zone-hour panel where Z1 has 10, 20 and 40 drivers in hours 10-12, with 1, 2 and 0 requests (mean surge 1 and 4)."""
    snapshots = [
        ("Z1", 10, 5),
        ("Z1", 10, 15),
        ("Z1", 11, 20),
        ("Z1", 12, 40),
        ("Z2", 10, None),
        ("Z2", 12, 2),
    ]
    rides_df = typed(spark, ride("1", 10), ride("3", 11), ride("5", 11), ride("2", 13))
    return supply.zone_hour_panel(rides_df, create_supply_snapshots(spark, *snapshots))


def test_supply_demand_hourly(panel):
    assert_report_rows(
        supply.supply_demand_hourly(panel),
        (10, 10.0, 0.5),
        (11, 20.0, 2.0),
        (12, 21.0, 0.0),
    )


def test_supply_demand_correlation(spark, panel):
    zones_df = make_input_table(
        spark,
        "zones_dim",
        [{"zone_id": "Z1", "zone_type": "Airport"}, {"zone_id": "Z2"}],
    )
    assert_report_rows(
        supply.supply_demand_correlation(panel, zones_df),
        ("Airport", -20 / (2800 / 3) ** 0.5),
        (None, None),
    )


def test_supply_lag_response(panel):
    assert_report_rows(
        supply.supply_lag_response(panel),
        ("Z1", 0, 2, 0.5),
        ("Z1", 1, 2, 0.5),
        ("Z1", 2, 1, None),
    )


def test_driver_bonus_windows(spark):
    time_slots = [(3, 9), (3, 20), (4, 20), (8, 1), (8, 2)]
    rides_df = typed(
        spark,
        *(ride("2", hour, day, **NO_DRIVER) for day, hour in time_slots),
        ride("1", 9),
        ride("1", 8),
    )
    assert_report_rows(
        supply.driver_bonus_windows(rides_df).drop("zone_id"),
        (1, "Weekday", 20, 2, 2, 2.0),
        (2, "Weekday", 9, 2, 1, 1.5),
        (3, "Weekend", 1, 1, 1, 2.0),
    )

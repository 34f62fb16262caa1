"""Test that approximate reports match exact results within their documented error bounds."""

import math

import pytest

from faretide.cleaning import OUTLIER_COLUMNS, deduplicate_and_parse_rides
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.jobs.fact import FactTable
from faretide.plans.catalog import PLANS
from faretide.sources.tables import read_table


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rides(spark, data_dir):
    return cast_decimals_to_double(FactTable(spark, data_dir).rides()).collect()


def is_near_quantile(estimate, values, p, rank_error) -> bool:
    values = sorted(value for value in values if value is not None)
    if not values:
        return estimate is None
    min_rank = max(math.floor((p - rank_error) * len(values)), 1)
    max_rank = min(math.ceil((p + rank_error) * len(values)) + 1, len(values))
    return values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approximate_iqr_bounds(spark, data_dir):
    parsed_rides = cast_decimals_to_double(
        deduplicate_and_parse_rides(
            read_table(spark, data_dir, "stg_rides_raw"), OUTLIER_COLUMNS
        )
    ).collect()
    report = PLANS["approx_iqr_bounds"](spark, data_dir).collect()
    assert tuple(row.column_name for row in report) == OUTLIER_COLUMNS
    for name, n_values, q1, q3, lower, upper in report:
        values = [ride[name] for ride in parsed_rides if ride[name] is not None]
        floor = 0 if name == "driver_eta_min" else -math.inf
        assert is_near_quantile(q1, values, 0.25, 0.001) and is_near_quantile(
            q3, values, 0.75, 0.001
        )
        assert (n_values, lower, upper) == (
            len(values),
            max(q1 - 1.5 * (q3 - q1), floor),
            q3 + 1.5 * (q3 - q1),
        )


def test_approximate_zone_quantiles(spark, data_dir, rides):
    zones = PLANS["approx_zone_quantiles"](spark, data_dir).collect()
    assert sum(zone.rides for zone in zones) == len(rides)
    for zone in zones:
        zone_rides = [ride for ride in rides if ride.zone_id == zone.zone_id]
        for prefix, name in (("eta", "driver_eta_min"), ("surge", "surge_multiplier")):
            for percentile in (50, 95):
                assert is_near_quantile(
                    zone[f"{prefix}_p{percentile}"],
                    [r[name] for r in zone_rides],
                    percentile / 100,
                    0.005,
                )


def test_approximate_distinct_riders(spark, data_dir, rides):
    groups = {}
    for ride in rides:
        day = ride.request_timestamp.date()
        zone_type = ride.zone_type
        for key in (
            (day, zone_type, 0),
            (day, None, 1),
            (None, zone_type, 2),
            (None, None, 3),
        ):
            groups.setdefault(key, []).append(ride)
    actual = {
        row[:3]: row
        for row in PLANS["approx_distinct_riders"](spark, data_dir).collect()
    }
    assert {key: row.rides for key, row in actual.items()} == {
        key: len(group) for key, group in groups.items()
    }
    for key, group in groups.items():
        for name, subset in (
            ("riders", group),
            ("surged_riders", [r for r in group if r.surge_multiplier > 1]),
        ):
            exact_count = len({ride.rider_id for ride in subset} - {None})
            assert actual[key][name] == pytest.approx(exact_count, rel=0.05)


def test_weighted_stratified_sample_estimates_population_totals(spark, data_dir, rides):
    sample = PLANS["stratified_ride_sample"](spark, data_dir).collect()
    fares = {ride.ride_id: ride.final_fare for ride in rides}
    assert len({row.ride_id for row in sample}) == len(sample)
    assert all(fares[row.ride_id] == row.final_fare for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(rides))
    assert sum(row.weight * row.final_fare for row in sample) == pytest.approx(
        sum(fares.values()), rel=0.03
    )

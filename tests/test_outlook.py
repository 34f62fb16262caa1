"""Test the hour-ahead outlook's point-in-time features against plain Python, and its accuracy on a holdout week."""

from collections import Counter
from datetime import timedelta

import pytest

from faretide.jobs.fact import FactTable
from faretide.plans.catalog import PLANS
from tests import awkward_data
from tests.support import parse_datetime, rows

HOUR = timedelta(hours=1)


def count_requests_by_hour(spark, data_dir) -> Counter:
    requests = rows(
        FactTable(spark, data_dir).built_rides(), "zone_id", "request_timestamp"
    )
    return Counter(
        (zone_id, time.replace(minute=0, second=0)) for zone_id, time in requests
    )


def expected_point_in_time_features(tables, zone, hour):
    cutoff = hour - HOUR
    snapshots = [
        (row["snapshot_time"], -row["drivers_idle"])
        for row in tables["driver_supply_snapshot"]
        if row["zone_id"] == zone["zone_id"]
        and row["snapshot_time"]
        and row["drivers_idle"] is not None
        if cutoff - 2 * HOUR <= row["snapshot_time"] <= cutoff
        and row["drivers_idle"] >= 0
    ]
    forecasts = [
        (row["issued_at"], row["forecast_id"], row["rain_probability"])
        for row in tables["weather_forecasts"]
        if None not in row.values()
        and (row["city"], row["valid_at"]) == (zone["city"], hour)
        if row["issued_at"] <= cutoff and 0 <= row["rain_probability"] <= 1
    ]
    has_event = any(
        max(row["starts_at"], hour) < min(row["ends_at"], hour + HOUR)
        for row in tables["event_calendar"]
        if row["zone_id"] == zone["zone_id"] and row["ends_at"]
    )
    status = (
        "no_city" if zone["city"] is None else "ready" if snapshots else "no_supply"
    )
    return (
        status,
        -max(snapshots)[1] if snapshots else None,
        max(forecasts)[2] if forecasts else None,
        has_event,
    )


def test_every_zone_hour_has_point_in_time_correct_features(spark, awkward_dir):
    tables = awkward_data.make_tables()
    request_counts = count_requests_by_hour(spark, awkward_dir)
    expected = [
        (
            zone["zone_id"],
            hour,
            *expected_point_in_time_features(tables, zone, hour),
            request_counts[zone["zone_id"], hour],
        )
        for zone in tables["zones_dim"]
        for hour in (parse_datetime("2025-04-07") + n * HOUR for n in range(168))
    ]
    actual = rows(PLANS["preposition_outlook"](spark, awkward_dir))
    assert sorted(row[:-1] for row in actual) == sorted(expected) and all(
        row[-1] >= 0 for row in actual
    )


def test_demand_forecast_beats_historical_average_baseline(spark, sample_dir):
    request_counts = count_requests_by_hour(spark, sample_dir)
    outlook = PLANS["preposition_outlook"](spark, sample_dir).collect()

    def predict_baseline(row):
        return (
            sum(
                request_counts[row.zone_id, row.hour_start - timedelta(weeks=n)]
                for n in range(1, 6)
            )
            / 5
        )

    model_error = sum(
        (row.actual_requests - row.expected_requests) ** 2 for row in outlook
    )
    assert model_error < sum(
        (row.actual_requests - predict_baseline(row)) ** 2 for row in outlook
    )
    assert sum(row.expected_requests for row in outlook) == pytest.approx(
        sum(row[-2] for row in outlook), rel=0.1
    )

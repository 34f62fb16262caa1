"""Test that prepositioning moves only available drivers, using only demand signals known in advance."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from faretide.jobs.fact import FactTable
from faretide.models.holdout import model_store
from faretide.models.prepositioning import (
    backtest,
    compute_supply_balance,
    match_drivers,
    plan_moves,
)
from faretide.plans.catalog import PLANS
from faretide.sources.scratch import inline_table
from faretide.sources.tables import read_table
from tests.support import (
    SURGE_CANCEL,
    collect_column,
    parse_datetime,
    rows,
    make_input_table,
    typed,
)

START = date(2025, 4, 7)


def test_events_and_rain_reported_before_cutoff_trigger_moves(spark, warehouse):
    history = [
        {"zone_id": zone, "open_requests_zone": "20"}
        for zone in ("short", "flush", "elsewhere")
    ]
    supply_by_zone = {"short": (10, 0), "flush": (30, 7), "elsewhere": (90, 90)}
    snapshots = [
        {
            "zone_id": zone,
            "snapshot_time": parse_datetime(f"2025-04-07 0{h}:00"),
            "drivers_online": online,
            "drivers_idle": idle,
        }
        for zone, (online, idle) in supply_by_zone.items()
        for h in range(9)
    ]
    zones = [
        {"zone_id": zone, "city": "Birch" if zone == "elsewhere" else "Alder"}
        for zone in supply_by_zone
    ]
    rain_report = {
        "city": "Alder",
        "observed_at": parse_datetime("2025-04-07 05:30"),
        "weather_flag": "Rain",
    }
    event = {
        "zone_id": "short",
        "starts_at": parse_datetime("2025-04-07 03:00"),
        "ends_at": parse_datetime("2025-04-07 04:00"),
    }
    moves_df = plan_moves(
        rides=typed(spark, *history),
        supply=make_input_table(spark, "driver_supply_snapshot", snapshots),
        zones=make_input_table(spark, "zones_dim", zones),
        weather=make_input_table(spark, "weather_reports", [rain_report]),
        calendar=make_input_table(spark, "event_calendar", [event, event]),
        start=START,
        warehouse=warehouse,
    )
    assert sorted(
        rows(
            moves_df, "dispatch_at", "from_zone_id", "to_zone_id", "drivers", "trigger"
        )
    ) == [
        (parse_datetime("2025-04-07 01:15"), "flush", "short", 7, "event"),
        (parse_datetime("2025-04-07 02:15"), "flush", "short", 7, "event"),
        (parse_datetime("2025-04-07 06:15"), "flush", "short", 7, "rain"),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_drivers_moved_equals_min_of_surplus_and_deficit(
    spark, request, warehouse, folder
):
    data_dir = request.getfixturevalue(folder)
    moves = plan_moves(
        rides=FactTable(spark, data_dir).rides(),
        supply=read_table(spark, data_dir, "driver_supply_snapshot"),
        zones=read_table(spark, data_dir, "zones_dim"),
        weather=read_table(spark, data_dir, "weather_reports"),
        calendar=read_table(spark, data_dir, "event_calendar"),
        start=START,
        warehouse=warehouse,
    ).collect()
    sent, received, moved, surplus, deficit = (Counter() for _ in range(5))
    for move in moves:
        assert (
            move.drivers > 0
            and move.trigger
            and move.hour_start - move.dispatch_at == timedelta(minutes=45)
        )
        sent[move.city, move.hour_start, move.from_zone_id] += move.drivers
        received[move.city, move.hour_start, move.to_zone_id] += move.drivers
        moved[move.city, move.hour_start] += move.drivers

    latest_commit = model_store(spark, warehouse, "driver_prepositioning").latest()
    status_counts = Counter(collect_column(latest_commit.read("outlook"), "status"))
    assert (
        status_counts.total() == 168 * read_table(spark, data_dir, "zones_dim").count()
    )
    assert (
        sum(collect_column(latest_commit.read("unplanned"), "zone_hours"))
        == status_counts["no_city"] + status_counts["no_supply"]
        > 0
    )

    for zone in compute_supply_balance(latest_commit.read("outlook")).collect():
        assert sent.pop(zone[:3], 0) <= zone.spare <= zone.drivers_idle
        assert received.pop(zone[:3], 0) <= zone.needs
        surplus[zone[:2]] += zone.spare
        deficit[zone[:2]] += zone.needs
    assert moves and not sent and not received and moved == surplus & deficit


def test_match_drivers_pairs_largest_imbalances_first_at_any_scale(spark):
    zones = [
        ("A", 5, 0),
        ("B", 3, 0),
        ("C", 2, 0),
        ("D", 1, 0),
        ("X", 0, 8),
        ("Y", 0, 1),
        ("even", 0, 0),
    ]
    records = [("Alder", *zone) for zone in zones] + [
        ("Birch", "E", 10**9, 0),
        ("Birch", "Z", 0, 2 * 10**9),
    ]
    balance_df = inline_table(
        spark, records, "city string, zone_id string, needs bigint, spare bigint"
    ).withColumns(
        dict.fromkeys(
            ["hour_start", "trigger", "predicted_requests", "drivers_online"], lit(0)
        )
    )
    moves = rows(match_drivers(balance_df), "from_zone_id", "to_zone_id", "drivers")
    assert sorted(moves) == [
        ("X", "A", 5),
        ("X", "B", 3),
        ("Y", "C", 1),
        ("Z", "E", 10**9),
    ]


def test_backtest_counts_each_zone_hour_once_per_role(spark):
    hour = parse_datetime("2025-03-03 10:00")
    moves_df = inline_table(
        spark,
        [(hour, "Z2", "Z1", "rain", 3), (hour, "Z3", "Z1", "rain", 4)],
        "hour_start timestamp_ntz, from_zone_id string, to_zone_id string, trigger string, drivers bigint",
    )
    rides_df = typed(
        spark,
        {},
        {"surge_multiplier": "2", **SURGE_CANCEL},
        {"request_timestamp": "2025-03-03 11:00:00"},
    )
    assert sorted(rows(backtest(moves_df, rides_df))) == [
        ("rain", "receiving", 1, 7, 2, 1.5, 50.0),
        ("rain", "sending", 2, 7, 0, None, None),
    ]


def test_holdout_moves_target_higher_surge_zones_for_every_trigger(spark, sample_dir):
    results = PLANS["preposition_backtest"](spark, sample_dir).collect()
    avg_surge = {(row.trigger, row.role): row.avg_surge for row in results}
    for trigger in ("event", "rain", "rush_hour"):
        assert avg_surge[trigger, "receiving"] > avg_surge[trigger, "sending"]

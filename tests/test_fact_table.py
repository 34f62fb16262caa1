"""Tests for building the fact table, merging updates into it, and restating the daily totals."""

from datetime import date
from decimal import Decimal

import pytest

from faretide.errors import DataQualityError, SchemaError, StorageError
from faretide.jobs.fact import FactTable
from faretide.jobs.totals import DailyTotals
from faretide.schemas import RIDES_SCHEMA
from tests.support import (
    DEFAULT_RIDE,
    collect_column,
    parse_datetime,
    rows,
    make_staged_rides,
    make_input_table,
)


def make_updates(spark, *messages):
    records = [
        {**DEFAULT_RIDE, "received_at": parse_datetime("2025-04-01"), **message}
        for message in messages
    ]
    return make_input_table(spark, "ride_updates", records)


def test_build_reports_stage_metrics_and_stores_exact_decimals(spark, warehouse):
    fares = [{"final_fare": fare} for fare in ("1", "2", "3", "4", "100", "")]
    fact = FactTable(spark, warehouse)
    fact.build(
        make_staged_rides(
            spark, *fares, {"ride_id": None}, {"ride_id": "R0", "final_fare": "1"}
        ),
        strict=True,
    )
    report = fact.report()
    assert report["stage_rows"] == {
        "raw": 8,
        "typed": 6,
        "outliers_nulled": 6,
        "clean": 4,
    }
    assert [
        Decimal(report["fences"]["final_fare"][stat])
        for stat in ("lower", "q1", "q3", "upper")
    ] == [-1, 2, 4, 7]
    assert report["null_audit"]["null_fare"] == 2
    assert fact.store.latest().read("rows").drop("part").schema == RIDES_SCHEMA


@pytest.mark.parametrize(
    "junk", [{"dsr": ""}, {"request_timestamp": "2025-02-30 10:00:00", "ride_id": None}]
)
def test_strict_build_fails_on_malformed_values_and_writes_nothing(
    spark, tmp_path, junk
):
    fact = FactTable(spark, str(tmp_path))
    with pytest.raises(DataQualityError, match=next(iter(junk))):
        fact.build(make_staged_rides(spark, {}, junk), strict=True)
    assert list(tmp_path.iterdir()) == []
    with pytest.raises(StorageError):
        fact.rides()


def test_build_clustered_by_time_sorts_rides_by_request_timestamp(spark, warehouse):
    fact = FactTable(spark, warehouse)
    raw_df = make_staged_rides(
        spark, *({"request_timestamp": f"2025-03-03 0{hour}:00:00"} for hour in "5381")
    )
    fact.build(raw_df, cluster_by_time=True)
    assert collect_column(fact.rides(), "ride_id") == ["R3", "R1", "R0", "R2"]


def test_build_requires_all_staging_columns(spark, warehouse):
    with pytest.raises(SchemaError):
        FactTable(spark, warehouse).build(
            make_staged_rides(spark, {}).drop("payment_mode")
        )


def test_totals_reflect_merges_and_rebuilds_and_rewrite_only_changed_dates(
    spark, warehouse
):
    def on(day, **overrides):
        return {"request_timestamp": f"2025-03-0{day} 10:00:00", **overrides}

    def collect_by_day(df):
        return sorted(((day.day, *values) for day, *values in rows(df)), key=str)

    totals = DailyTotals(spark, warehouse)
    totals.fact.build(make_staged_rides(spark, on(3), on(4), on(5)))
    totals.restate()

    totals.fact.merge(
        make_updates(
            spark,
            on(6, ride_id="R0", update_id=1),
            on(5, ride_id="R2", update_id=2, city="Birch"),
        )
    )
    totals.fact.merge(
        make_updates(
            spark, on(4, ride_id="R0", update_id=3, zone_id=None, ride_status=None)
        )
    )
    expected_changes = [(3, "Z1", 1, 0, 100, 0), (4, None, 0, 1, 0, 0)]
    assert collect_by_day(totals.restate()) == expected_changes
    assert totals.store.latest().read_note("changed") == {
        "dates": ["2025-03-03", "2025-03-04"]
    }

    commits = totals.store.commits()
    assert (
        collect_by_day(totals.restate()) == expected_changes
        and totals.store.commits() == commits
    )
    assert collect_by_day(totals.read()) == [
        (4, "Z1", 1, 100),
        (4, None, 1, 0),
        (5, "Z1", 1, 100),
    ]

    # The updates to R0 and R2 are preserved across the rebuild.
    totals.fact.build(make_staged_rides(spark, on(5), on(7)))
    totals.restate()
    assert collect_by_day(totals.read()) == [
        (4, None, 1, 0),
        (5, "Z1", 1, 100),
        (7, "Z1", 1, 100),
    ]
    assert "2025-03-05" not in totals.store.latest().read_note("changed")["dates"]

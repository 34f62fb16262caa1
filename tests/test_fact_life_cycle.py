"""Fact table lifecycle tests: imports after merges, slices, fixed limits, and the data each step reads and writes."""

from datetime import date
from decimal import Decimal

import pytest

from faretide.cleaning import BUSINESS_LIMITS
from faretide.errors import StorageError
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.jobs import reports
from faretide.jobs.fact import FactTable
from faretide.jobs.imports import RIDE_FEED, FileImport
from faretide.operators.outliers import Limits
from faretide.plans.catalog import PLANS
from faretide.slicers import Slice
from faretide.sources.tables import stream_table
from tests.support import (
    DEFAULT_RIDE,
    assert_same_rows,
    collect_column,
    failing_write,
    parse_datetime,
    make_ride_records,
    rows,
    make_staged_rides,
    make_input_table,
    write_parquet,
)


def ride_on_day(day: int, **overrides) -> dict:
    return {"request_timestamp": f"2025-03-0{day} 10:00:00", **overrides}


def make_update_records(*overrides: dict) -> list[dict]:
    return [
        {
            **DEFAULT_RIDE,
            "update_id": n,
            "received_at": parse_datetime("2025-04-01"),
            **fields,
        }
        for n, fields in enumerate(overrides)
    ]


def test_import_after_merge_updates_queries_and_reports_and_preserves_merged_rows(
    spark, tmp_path
):
    data_dir = str(tmp_path)
    fact = FactTable(spark, str(tmp_path))
    write_parquet(
        tmp_path / "stg_rides_raw.parquet", "stg_rides_raw", make_ride_records([{}] * 4)
    )
    updates = make_update_records(
        {"ride_id": "late"}, {"ride_id": "dear", "final_fare": "150"}
    )
    write_parquet(tmp_path / "ride_updates.parquet", "ride_updates", updates)
    fact.refresh(data_dir)
    fact.merge_from(data_dir)
    assert rows(fact.quarantined_updates(), "ride_id", "reason") == [
        ("dear", "fare_outlier")
    ]
    assert collect_column(
        PLANS["surge_by_zone_type"](spark, data_dir), "total_rides"
    ) == [4]

    new_records = make_ride_records(
        {"ride_id": f"N{n}", "final_fare": "140"} for n in range(6)
    )
    lines = [
        "header",
        *(",".join(value or "" for value in record.values()) for record in new_records),
    ]
    line_records = [
        {"file_name": "a.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    FileImport(spark, data_dir, RIDE_FEED).import_lines(
        make_input_table(spark, "ride_csv_lines", line_records)
    )
    assert collect_column(
        PLANS["surge_by_zone_type"](spark, data_dir), "total_rides"
    ) == [10]
    with pytest.raises(StorageError, match="would miss"):
        stream_table(spark, data_dir, "stg_rides_raw")

    with failing_write("gained_and_lost"):
        fact.refresh(data_dir)
    assert fact.rides().count() == 5
    for merged, expected_total in [(False, 10), (True, 12)]:
        published = reports.publish_reports(
            spark, data_dir, data_dir, ["surge_by_city"], merged=merged
        )
        assert collect_column(published["surge_by_city"], "total_rides") == [
            expected_total
        ]
    report = fact.report()
    assert [commit.label for commit in fact.store.commits()] == [
        "build",
        "upsert",
        "build",
    ]
    assert [
        Decimal(report[key]["final_fare"]["upper"])
        for key in ("previous_fences", "fences")
    ] == [100, 200]
    assert (report["rides_gained"], report["rides_lost"]) == (
        7,
        0,
    ) and fact.quarantined_updates().isEmpty()


def test_slice_and_merge_touch_only_matching_date_partitions(
    spark, tmp_path, warehouse
):
    def get_input_files(day: int) -> list[str]:
        return fact.rides(Slice(date(2025, 3, day), date(2025, 3, day))).inputFiles()

    fact = FactTable(spark, warehouse)
    fact.build(
        make_staged_rides(
            spark,
            ride_on_day(3),
            ride_on_day(4),
            ride_on_day(4, city=None),
            ride_on_day(5),
        )
    )
    (unchanged_file,) = get_input_files(3)
    assert "2025-03-03" in unchanged_file

    for name, update in {
        "first": ride_on_day(6, ride_id="R3"),
        "second": ride_on_day(4, ride_id="R1", city="Birch"),
    }.items():
        write_parquet(
            tmp_path / "ride_updates.parquet" / f"{name}.parquet",
            "ride_updates",
            make_update_records(update),
        )
        fact.merge_from(str(tmp_path))
        assert collect_column(fact.store.latest().read("updates"), "ride_id") == [
            update["ride_id"]
        ]
    fact.merge_from(str(tmp_path))
    assert len(fact.store.commits()) == 3

    for _ in range(2):
        assert get_input_files(3) == [unchanged_file] and fact.rides().count() == 4
        assert sorted(
            collect_column(
                fact.rides(Slice(date(2025, 3, 4), date(2025, 3, 5))), "ride_id"
            )
        ) == ["R1", "R2"]
        assert collect_column(
            fact.rides(Slice(date(2025, 3, 4), cities=["Alder"])), "ride_id"
        ) == ["R3"]
        assert collect_column(
            fact.built_rides(Slice(date(2025, 3, 5), date(2025, 3, 5))), "ride_id"
        ) == ["R3"]
        fact.compact()


def test_fixed_limits_build_is_isolated_from_default_build(spark, tmp_path):
    values = [
        ("0.1", "10", "0"),
        ("60.01", "3000", "9999"),
        ("60", "3000.01", "3"),
        ("0.09", "100", ""),
    ]
    records = make_ride_records(
        dict(zip(["distance_km", "final_fare", "driver_eta_min"], row))
        for row in values
    )
    write_parquet(tmp_path / "stg_rides_raw.parquet", "stg_rides_raw", records)
    fact = FactTable(spark, data_dir := str(tmp_path), BUSINESS_LIMITS)
    fact.refresh(data_dir)
    assert sorted(
        rows(fact.rides(), "ride_id", "distance_km", "final_fare", "driver_eta_min")
    ) == [
        ("R0", Decimal("0.1"), 10, 0),
        ("R1", Decimal("30.05"), 3000, 9999),
        ("R3", Decimal("30.05"), 100, 3),
    ]
    assert fact.report()["rule"]["final_fare"] == "10 to 3000" and fact.is_built_from(
        data_dir
    )
    assert not any(
        FactTable(spark, data_dir, rule).is_built_from(data_dir)
        for rule in (None, {"final_fare": Limits()})
    )


@pytest.mark.parametrize(
    ("changes", "typed"), [([], 0), ([{"ride_id": None}], 0), ([{"final_fare": ""}], 1)]
)
def test_build_with_empty_output_reports_stage_row_counts(
    spark, tmp_path, changes, typed
):
    write_parquet(
        tmp_path / "stg_rides_raw.parquet", "stg_rides_raw", make_ride_records(changes)
    )
    fact = FactTable(spark, str(tmp_path))
    fact.refresh(str(tmp_path))
    assert (
        list(fact.report()["stage_rows"].values()) == [len(changes), typed, typed, 0]
        and fact.rides().isEmpty()
    )


def test_single_scan_rollups_match_reports_computed_from_rides(
    spark, awkward_dir, warehouse
):
    ride_slice = Slice(last_date=date(2025, 4, 6), cities=["Alder", "Birch", ""])
    published = reports.publish_reports(spark, awkward_dir, warehouse, only=ride_slice)
    rides = ride_slice.of(FactTable(spark, awkward_dir).rides())
    for name, report in reports.REPORTS.items():
        assert_same_rows(
            rows(published[name]),
            rows(cast_decimals_to_double(report.run(rides, awkward_dir))),
        )
    assert all(
        measure.run(rides, awkward_dir).columns
        for measure in reports.DASHBOARD_MEASURES.values()
    )

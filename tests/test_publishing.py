"""Test audits, exports, the dashboard model and restartable report runs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import upper

from faretide.errors import DataQualityError
from faretide.jobs import audits, handoff, reports
from faretide.schemas import RIDE_COLUMNS
from faretide.sources.csv_files import write_csv
from faretide.sources.store import CommitStore
from faretide.sources.tables import read_table
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    collect_column,
    failing_write,
    make_ride_records,
    rows,
    make_staged_rides,
    make_input_table,
    typed,
    write_parquet,
)


def count_commits(warehouse) -> dict[str, int]:
    """Return the number of commits in each store."""
    return {
        commits_dir.parent.name: len(list(commits_dir.glob("0*")))
        for commits_dir in Path(warehouse).rglob("_commits")
    }


@pytest.fixture
def data_dir(tmp_path) -> str:
    awkward_data.write_tables(tmp_path / "data")
    return str(tmp_path / "data")


def test_raw_profile_publishes_side_outputs(spark, warehouse):
    malformed_rides = [{"surge_multiplier": f"x{n}"} for n in range(25)]
    raw_df = make_staged_rides(
        spark, *malformed_rides, {"ride_id": "R0", "surge_multiplier": "x9"}
    )
    summary = audits.publish_raw_profile(raw_df, warehouse).first()
    profile = CommitStore(spark, f"{warehouse}/raw_profile").latest()
    assert (summary.duplicate_keys, summary.invalid_surge_values) == (1, 25)
    assert (
        profile.read("preview").count() == 10
        and profile.read("preview").exceptAll(raw_df).isEmpty()
    )
    assert rows(profile.read("repeated_ids")) == [("R0", 2)]
    malformed_values = collect_column(
        profile.read("malformed_multipliers"), "raw_value"
    )
    assert len(set(malformed_values)) == 20 and "x9" in malformed_values


def test_rejected_rows_keep_all_columns_and_source_row_index(
    spark, tmp_path, warehouse
):
    records = make_ride_records([{}, {"ride_id": "R0"}, {"request_timestamp": "soon"}])
    write_parquet(tmp_path / "stg_rides_raw.parquet", "stg_rides_raw", records)
    rejected_df = audits.publish_rejected_rides(
        read_table(spark, str(tmp_path), "stg_rides_raw"), warehouse
    )
    assert_same_rows(
        rows(rejected_df, *RIDE_COLUMNS, "source_row", "reason"),
        [
            (*records[1].values(), 1, "duplicate"),
            (*records[2].values(), 2, "bad_timestamp"),
        ],
    )


def test_export_overwrites_previous_export_unless_validation_fails(
    spark, warehouse, monkeypatch
):
    handoff.export_rides_csv(typed(spark, {}), warehouse)
    updated_df = typed(
        spark, {"request_timestamp": "2025-03-09 02:30:00", "cancel_reason": ' a,"b"\n'}
    )
    handoff.export_rides_csv(updated_df, warehouse)

    def write_corrupted_csv(df, *args):
        write_csv(df.withColumn("city", upper("city")), *args)

    monkeypatch.setattr(handoff, "write_csv", write_corrupted_csv)
    with pytest.raises(DataQualityError):
        handoff.export_rides_csv(updated_df, warehouse)

    (csv_path,) = Path(warehouse, "fact_export").rglob("*.csv")
    with csv_path.open(newline="") as csv_file:
        (record,) = csv.DictReader(csv_file)
    assert (
        csv_path.parent.name == "request_date=2025-03-09"
        and tuple(record) == RIDE_COLUMNS
    )
    assert [
        record[name] for name in ("city", "request_timestamp", "cancel_reason")
    ] == [
        "Alder",
        "2025-03-09 02:30:00",
        ' a,"b"\n',
    ]


def test_dashboard_model_is_replaced_only_if_totals_reconcile(spark, warehouse, caplog):
    rides_df = typed(
        spark,
        {},
        {"zone_id": "Z7"},
        {"zone_id": None, "request_timestamp": "2025-03-01 00:00:00"},
    )
    zones_df = make_input_table(spark, "zones_dim", [{"zone_id": "Z1"}])
    handoff.refresh_dashboard_model(rides_df, zones_df, warehouse)
    with pytest.raises(DataQualityError):
        handoff.refresh_dashboard_model(rides_df, zones_df.union(zones_df), warehouse)

    model = CommitStore(spark, f"{warehouse}/dashboard_model").latest()
    assert rows(model.read("dim_zone")) == rows(zones_df)
    assert collect_column(
        model.read("dim_date").orderBy("request_date"), "day_type"
    ) == ["Weekend", "Weekend", "Weekday"]
    assert_same_rows(rows(model.read("unknown_zones")), [("Z7", 1), (None, 1)])
    assert "2 rides have no known zone" in caplog.text


def test_restart_publishes_only_missing_reports(spark, data_dir, warehouse):
    report_names = ["current_surge", "revenue_lift", "cancel_reasons"]
    with failing_write("revenue_lift"):
        reports.publish_reports(spark, data_dir, warehouse, report_names)
    assert count_commits(warehouse) == {
        "rides_fact": 1,
        "current_surge": 1,
        "cancel_reasons": 1,
    }

    published_reports = reports.publish_reports(
        spark, data_dir, warehouse, report_names
    )
    assert count_commits(warehouse) == dict.fromkeys(["rides_fact", *report_names], 1)
    assert rows(reports.read_report(spark, warehouse, "revenue_lift")) == rows(
        published_reports["revenue_lift"]
    )


def test_unknown_report_fails_fast(spark, data_dir, warehouse):
    with pytest.raises(ValueError, match="surge_by_moon"):
        reports.publish_reports(spark, data_dir, warehouse, ["surge_by_moon"])
    assert count_commits(warehouse) == {}


def test_study_resumes_and_reruns_only_stages_with_changed_inputs(
    spark, data_dir, warehouse
):
    with failing_write("recommendations"):
        reports.run_study(spark, data_dir, warehouse)
    first_result = rows(reports.run_study(spark, data_dir, warehouse))
    assert_same_rows(rows(reports.run_study(spark, data_dir, warehouse)), first_result)
    commit_counts = count_commits(warehouse)
    assert {"raw_profile", "rides_fact", "zone_band_evidence"} < set(
        commit_counts
    ) and set(commit_counts.values()) == {1}

    write_parquet(
        Path(data_dir, "driver_supply_snapshot.parquet"), "driver_supply_snapshot", []
    )
    assert set(
        collect_column(
            reports.run_study(spark, data_dir, warehouse), "avg_drivers_online"
        )
    ) == {None}
    assert count_commits(warehouse) == {
        **commit_counts,
        "supply_response": 2,
        "recommendations": 2,
    }


def test_study_fails_on_duplicate_zone_id(spark, data_dir, warehouse):
    write_parquet(
        Path(data_dir, "zones_dim.parquet"), "zones_dim", [{"zone_id": "Z1"}] * 2
    )
    with pytest.raises(DataQualityError):
        reports.run_study(spark, data_dir, warehouse)
    assert count_commits(warehouse) == {}

"""Test streaming jobs across multiple micro-batches, including crash recovery and restarts."""

import pytest

from faretide.cleaning import has_required_values, parse_columns
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.plans.catalog import PLANS, expected_sql
from faretide.sources.tables import read_table, stream_table
from faretide.streaming import jobs
from faretide.streaming.live import STATE_STORE_CONF, LiveFolder
from tests import awkward_data
from tests.support import (
    SURGE_CANCEL,
    assert_matches_sql,
    failing_write,
    parse_datetime,
    make_ride_records,
    rows,
    write_parquet,
)


class FileStreamHarness:
    """Test harness that writes files to source directories and runs streaming jobs over them."""

    def __init__(self, spark, base_dir, interval=None):
        self.spark = spark
        self.folder = base_dir
        self.deliveries = 0
        self.live = LiveFolder(
            spark, str(base_dir / "warehouse"), interval, max_overlays=2
        )

    def deliver(self, table, records):
        self.deliveries += 1
        temp_file = self.folder / f"{table}.parquet" / f"_{self.deliveries}.parquet"
        write_parquet(temp_file, table, records)
        temp_file.rename(temp_file.with_name(temp_file.name[1:]))

    def start(self, job):
        for table in jobs.JOB_INPUTS[job]:
            (self.folder / f"{table}.parquet").mkdir(exist_ok=True)
        return job(
            self.live,
            *(
                stream_table(self.spark, str(self.folder), table)
                for table in jobs.JOB_INPUTS[job]
            ),
        )


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOB_INPUTS if job is not jobs.ingest_rides]
)
def test_streaming_output_matches_batch_result_after_crash_recovery(
    spark, tmp_path, awkward_dir, job
):
    tables = awkward_data.make_tables()
    harness = FileStreamHarness(spark, tmp_path)
    for batch_index in range(3):
        for table in jobs.JOB_INPUTS[job]:
            harness.deliver(table, tables[table][batch_index::3])
        if batch_index == 1:
            with failing_write(f"live/{job.__name__}"):
                harness.start(job).wait()
        else:
            result_df = harness.start(job).wait()
    assert_matches_sql(
        cast_decimals_to_double(result_df),
        expected_sql()[f"stream_{job.__name__}"],
        awkward_dir,
    )


def test_ingestion_deduplicates_valid_rides_and_quarantines_invalid_rows(
    spark, tmp_path, awkward_dir
):
    records = awkward_data.make_tables()["stg_rides_raw"]
    harness = FileStreamHarness(spark, tmp_path)
    for batch_index in range(2):
        harness.deliver("stg_rides_raw", records[batch_index::2])
        accepted_rows = rows(harness.start(jobs.ingest_rides).wait())

    parsed_df = parse_columns(read_table(spark, awkward_dir, "stg_rides_raw"))
    valid_rows = rows(parsed_df.dropna(subset="ride_id").filter(has_required_values()))
    assert sorted(row[0] for row in accepted_rows) == sorted(
        {row[0] for row in valid_rows}
    )
    assert set(accepted_rows) <= set(valid_rows)
    quarantined_df = spark.read.parquet(f"{harness.live.warehouse}/live/rides").filter(
        "quarantined = 'true'"
    )
    assert quarantined_df.dropna(subset=["reason", "as_received"]).count() == len(
        records
    ) - len(valid_rows)
    assert PLANS["stream_ingest_rides"](spark, awkward_dir).count() == len(
        accepted_rows
    )


def test_running_stream_alerts_on_second_cancellation_and_updates_for_late_data(
    spark, tmp_path
):
    def process_cancellation(ride_id, hour):
        cancellation = {
            "ride_id": ride_id,
            "request_timestamp": f"2025-03-03 {hour}:00:00",
            **SURGE_CANCEL,
        }
        harness.deliver("stg_rides_raw", make_ride_records([cancellation]))
        alerts.queries[0].processAllAvailable()
        return [
            (count, alert_start.hour, last_cancel.hour)
            for _, count, alert_start, last_cancel in rows(alerts.read())
        ]

    harness = FileStreamHarness(spark, tmp_path, interval="100 milliseconds")
    alerts = harness.start(jobs.churn_alerts)
    try:
        assert [spark.conf.get(key, None) for key in STATE_STORE_CONF] == [None] * len(
            STATE_STORE_CONF
        )
        assert process_cancellation("A", 15) == []
        assert process_cancellation("B", 18) == [(2, 18, 18)]
        assert process_cancellation("B", 12) == [(2, 15, 15)]
        assert process_cancellation("C", 10) == [(3, 12, 15)]
    finally:
        alerts.stop()


def test_supply_pressure_joins_late_arriving_supply_snapshots(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    hour = parse_datetime("2025-03-03 10:00")
    harness.deliver("stg_rides_raw", make_ride_records([{}, {}]))
    assert rows(harness.start(jobs.supply_pressure).wait()) == []
    harness.deliver(
        "driver_supply_snapshot",
        [{"zone_id": "Z1", "snapshot_time": hour, "drivers_idle": 4}],
    )
    assert rows(harness.start(jobs.supply_pressure).wait()) == [("Z1", hour, 2, 4, 0.5)]

"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from faretide.cleaning import parse_columns
from faretide.schemas import TABLE_SCHEMAS
from faretide.sources.scratch import inline_table
from faretide.sources.store import Commit

# Synthetic staging record for a typical valid ride.
DEFAULT_RIDE = {
    "ride_id": "R0",
    "city": "Alder",
    "zone_id": "Z1",
    "zone_name": "Old Town",
    "zone_type": "Business",
    "request_timestamp": "2025-03-03 10:00:00",
    "vehicle_type": "Mini",
    "distance_km": "5",
    "duration_min": "15",
    "drivers_online_zone": "10",
    "open_requests_zone": "12",
    "dsr": "1.2",
    "surge_multiplier": "1.0",
    "base_fare": "100",
    "final_fare": "100",
    "driver_eta_min": "6",
    "weather_flag": "Clear",
    "event_flag": "None",
    "ride_status": "Completed",
    "cancel_reason": None,
    "rider_id": "P1",
    "driver_id": "D1",
    "payment_mode": "Card",
}
SURGE_CANCEL = {"ride_status": "Cancelled_By_Rider", "cancel_reason": "High_Surge_Fare"}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

parse_datetime = datetime.fromisoformat


def make_ride_records(overrides: Iterable[dict]) -> list[dict]:
    """Build one record per override dict, based on `DEFAULT_RIDE` with default IDs R0, R1, ..."""
    return [
        {**DEFAULT_RIDE, "ride_id": f"R{n}", **override}
        for n, override in enumerate(overrides)
    ]


def make_input_table(spark, table: str, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the table's declared schema, filling missing fields with null."""
    columns = TABLE_SCHEMAS[table].names
    return inline_table(
        spark,
        [[record.get(name) for name in columns] for record in records],
        TABLE_SCHEMAS[table],
    )


def make_staged_rides(spark, *overrides: dict) -> DataFrame:
    """Build a staging DataFrame of default rides with the given overrides."""
    return make_input_table(spark, "stg_rides_raw", make_ride_records(overrides))


def typed(spark, *overrides: dict) -> DataFrame:
    """Build staged rides and parse them into typed columns, as a substitute for cleaned rides."""
    return parse_columns(make_staged_rides(spark, *overrides))


def write_parquet(path: Path, table: str, records: Iterable[dict]) -> None:
    """Write records as one Parquet file with the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, optionally selecting only `columns`."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def collect_column(frame: DataFrame, column: str) -> list:
    """Collect one column's values in result order."""
    return [value for (value,) in rows(frame, column)]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    float_indices = {
        i
        for row in [*actual, *expected]
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        values = [v for i, v in enumerate(row) if i not in float_indices] + [
            row[i] and round(row[i], 6) for i in float_indices
        ]
        return [(value is None, value) for value in values]

    def values_match(a, b) -> bool:
        return a == b or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"


def run_reference_sql(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB over the Parquet tables in `data_dir` and return the column types and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = connection.execute(sql)
        dtypes = [
            (name, _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        return dtypes, cursor.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the columns, types and rows returned by `run_reference_sql`."""
    expected_dtypes, expected_rows = run_reference_sql(sql, data_dir)
    assert result.dtypes == expected_dtypes
    assert_same_rows(rows(result), expected_rows)


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written inside the block, including intermediate tables."""
    written_dfs = []
    get_writer = ClassicDataFrame.write.fget
    with patch.object(
        ClassicDataFrame,
        "write",
        property(lambda frame: written_dfs.append(frame) or get_writer(frame)),
    ):
        yield written_dfs


@contextmanager
def failing_write(path_part: str) -> Iterator[None]:
    """Inject a failure right after writing a table whose path contains `path_part`, and expect the block to raise."""
    original_write = Commit.write

    def write_then_crash(commit: Commit, table: str, *args) -> DataFrame:
        written_df = original_write(commit, table, *args)
        if f"/{path_part}/" in f"{commit.path}/{table}/":
            raise InterruptedError("planned crash")
        return written_df

    with patch.object(Commit, "write", write_then_crash), pytest.raises(
        Exception, match="planned crash"
    ):
        yield


def physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()

"""Schema definitions for every table that the library reads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from faretide.errors import SchemaError

TEXT = StringType()
COUNT = IntegerType()
# Fares, multipliers, distances and durations: exact to six decimal places, with magnitude below 10^12.
AMOUNT = DecimalType(18, 6)
# Sums of amounts. A higher precision would make Spark reduce the scale in subsequent arithmetic.
AMOUNT_SUM = DecimalType(28, 6)
# Timestamps are local wall-clock times, never adjusted for time zone or daylight saving.
TIMESTAMP_NTZ = TimestampNTZType()


def _table(columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _text_columns(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


# The 23 fields of a ride record, in source file order, with their types in the fact table.
RIDES_SCHEMA = _table(
    {
        "ride_id": TEXT,
        "city": TEXT,
        "zone_id": TEXT,
        "zone_name": TEXT,
        "zone_type": TEXT,
        "request_timestamp": TIMESTAMP_NTZ,
        "vehicle_type": TEXT,
        "distance_km": AMOUNT,
        "duration_min": AMOUNT,
        "drivers_online_zone": COUNT,
        "open_requests_zone": COUNT,
        "dsr": AMOUNT,
        "surge_multiplier": AMOUNT,
        "base_fare": AMOUNT,
        "final_fare": AMOUNT,
        "driver_eta_min": AMOUNT,
        "weather_flag": TEXT,
        "event_flag": TEXT,
        "ride_status": TEXT,
        "cancel_reason": TEXT,
        "rider_id": TEXT,
        "driver_id": TEXT,
        "payment_mode": TEXT,
    }
)
RIDE_COLUMNS = tuple(RIDES_SCHEMA.names)

RAW_RIDES_SCHEMA = _table(_text_columns(RIDE_COLUMNS))
RIDE_UPDATES_SCHEMA = _table(
    {
        "update_id": LongType(),
        "received_at": TIMESTAMP_NTZ,
        **_text_columns(RIDE_COLUMNS),
    }
)
ZONES_SCHEMA = _table(_text_columns(["zone_id", "zone_name", "city", "zone_type"]))
SUPPLY_SCHEMA = _table(
    {
        "zone_id": TEXT,
        "snapshot_time": TIMESTAMP_NTZ,
        "drivers_online": COUNT,
        "drivers_on_trip": COUNT,
        "drivers_idle": COUNT,
    }
)
CSV_LINES_SCHEMA = _table({"file_name": TEXT, "line_no": LongType(), "line_text": TEXT})
WEATHER_SCHEMA = _table(
    {
        "city": TEXT,
        "observed_at": TIMESTAMP_NTZ,
        "weather_flag": TEXT,
        "rain_mm": DoubleType(),
    }
)
EVENTS_SCHEMA = _table(
    {
        "calendar_id": LongType(),
        "zone_id": TEXT,
        "title": TEXT,
        "starts_at": TIMESTAMP_NTZ,
        "ends_at": TIMESTAMP_NTZ,
        "expected_crowd": COUNT,
    }
)
FORECASTS_SCHEMA = _table(
    {
        "forecast_id": LongType(),
        "city": TEXT,
        "issued_at": TIMESTAMP_NTZ,
        "valid_at": TIMESTAMP_NTZ,
        "rain_probability": DoubleType(),
    }
)

TABLE_SCHEMAS = {
    "stg_rides_raw": RAW_RIDES_SCHEMA,
    "ride_updates": RIDE_UPDATES_SCHEMA,
    "zones_dim": ZONES_SCHEMA,
    "driver_supply_snapshot": SUPPLY_SCHEMA,
    "ride_csv_lines": CSV_LINES_SCHEMA,
    "supply_csv_lines": CSV_LINES_SCHEMA,
    "weather_reports": WEATHER_SCHEMA,
    "weather_forecasts": FORECASTS_SCHEMA,
    "event_calendar": EVENTS_SCHEMA,
}


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate `df` against the schema for `table_name` and select its columns in schema order.

    Raises `SchemaError` if a column is missing or has the wrong type. Extra columns are dropped.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is "
        f"{actual_types[field.name].simpleString() if field.name in actual_types else 'missing'}"
        for field in TABLE_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    expected_columns = TABLE_SCHEMAS[table_name].names
    return (
        df if list(actual_types) == expected_columns else df.select(*expected_columns)
    )

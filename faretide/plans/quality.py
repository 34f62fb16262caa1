"""Data profiling and integrity checks for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.analyses import quality
from faretide.jobs import audits
from faretide.operators import profiling
from faretide.plans.inputs import rides, staged_rides, supply_snapshots, zones
from faretide.sources.scratch import create_scratch_folder
from faretide.sources.tables import read_table


def profile_raw_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row staging profile: size, missing values, duplicate IDs, malformed multipliers, distance range."""
    return audits.publish_raw_profile(
        staged_rides(spark, data_dir), create_scratch_folder(spark)
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten staged rows with all columns."""
    return quality.preview_rows(staged_rides(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or empty distances, ETAs, weather flags, payment modes and vehicle types in staging."""
    return quality.missing_value_profile(staged_rides(spark, data_dir))


def numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum distance in staging, ignoring malformed values."""
    return profiling.numeric_range(staged_rides(spark, data_dir), "distance_km")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct values and numeric range of each staging column."""
    return profiling.column_profile(staged_rides(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride IDs in staging, distinguishing exact duplicates from conflicting versions."""
    return profiling.duplicate_keys(staged_rides(spark, data_dir), "ride_id")


def invalid_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each malformed value in the validated numeric columns."""
    return quality.invalid_numeric_values(staged_rides(spark, data_dir))


def daily_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, malformed and implausible rows by city and day to help trace their source."""
    return quality.daily_defect_counts(staged_rides(spark, data_dir))


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source table's primary key for nulls and duplicates."""
    return quality.key_check(
        {name: read_table(spark, data_dir, name) for name in quality.PRIMARY_KEYS}
    )


def _run_strict_load_check(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("stg_rides_raw", "ride_updates")
    }
    return audits.publish_strict_load_check(tables, create_scratch_folder(spark))


def strict_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in staging and the update feed that would fail a strictly typed load."""
    violations_df, _ = _run_strict_load_check(spark, data_dir)
    return violations_df


def strict_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether staging and the update feed would each pass a strictly typed load."""
    _, results_df = _run_strict_load_check(spark, data_dir)
    return results_df


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that rides and snapshots reference known zones and that ride zone attributes match the dimension."""
    rides_df = rides(spark, data_dir, "zone_id", "zone_name", "city", "zone_type")
    return quality.zone_reference_check(
        rides_df, supply_snapshots(spark, data_dir), zones(spark, data_dir)
    )

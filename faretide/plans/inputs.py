"""Input table readers for plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.cleaning import REQUIRED_COLUMNS, RideCleaning
from faretide.jobs.fact import FactTable
from faretide.sources.tables import read_table


def staged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rides from staging, as strings."""
    return read_table(spark, data_dir, "stg_rides_raw")


def supply_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roughly hourly snapshots of driver counts per zone."""
    return read_table(spark, data_dir, "driver_supply_snapshot")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone dimension table."""
    return read_table(spark, data_dir, "zones_dim")


def rides(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the cleaned rides with request time, multiplier, fare and the given `columns`.

    If the data directory has a fact table built from the current staging files, read that build's rows,
    excluding merged updates. Otherwise clean staging for this plan alone, running only the steps that
    these columns require. Both paths return the same rides.
    """
    fact_table = FactTable(spark, data_dir)
    if fact_table.is_built_from(data_dir):
        clean_df = fact_table.built_rides()
    else:
        clean_df = RideCleaning(staged_rides(spark, data_dir), columns).clean
    return clean_df.select(*dict.fromkeys([*columns, *REQUIRED_COLUMNS]))

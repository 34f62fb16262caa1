"""Plans that import source files, provided as tables with one row per line."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faretide.concurrency import run_concurrently
from faretide.jobs.imports import RIDE_FEED, SUPPLY_FEED, FileImport
from faretide.sources.scratch import create_scratch_folder
from faretide.sources.tables import read_table

_FEEDS_BY_TABLE = {"ride_csv_lines": RIDE_FEED, "supply_csv_lines": SUPPLY_FEED}


def _import(
    spark: SparkSession,
    data_dir: str,
    table: str,
    warehouse: str,
    max_files: int | None = None,
) -> FileImport:
    importer = FileImport(spark, warehouse, _FEEDS_BY_TABLE[table])
    importer.import_lines(read_table(spark, data_dir, table), max_files)
    return importer


def _import_feeds(
    spark: SparkSession, data_dir: str, warehouse: str, max_files: int | None = None
) -> list[FileImport]:
    import_tasks = [
        partial(_import, spark, data_dir, table, warehouse, max_files)
        for table in _FEEDS_BY_TABLE
    ]
    return run_concurrently(spark, *import_tasks)


def load_raw_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ride files into staging as strings. A file with a malformed record is rejected entirely."""
    return _import(
        spark, data_dir, "ride_csv_lines", create_scratch_folder(spark)
    ).rows()


def load_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supply files into typed columns. A file with an invalid value is rejected entirely."""
    return _import(
        spark, data_dir, "supply_csv_lines", create_scratch_folder(spark)
    ).rows()


def resumable_import(
    spark: SparkSession, data_dir: str, files_before_stop: int = 2
) -> DataFrame:
    """Import all ride and supply files in a run that stops partway and resumes, then return the import ledger."""
    warehouse = create_scratch_folder(spark)
    _import_feeds(spark, data_dir, warehouse, files_before_stop)
    ride_importer, supply_importer = _import_feeds(spark, data_dir, warehouse)
    return ride_importer.ledger().unionByName(supply_importer.ledger())


def import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines that caused a file to be rejected, with the reason for each."""
    ride_importer, supply_importer = _import_feeds(
        spark, data_dir, create_scratch_folder(spark)
    )
    return ride_importer.quarantine().unionByName(supply_importer.quarantine())

"""Publish the cleaned rides for reporting as a CSV export, a star schema or a supply and demand panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    isnull,
    length,
    xxhash64,
)
from pyspark.sql.types import StructType

from faretide.analyses.dashboard import additive_measures, date_dimension, ride_measures
from faretide.analyses.supply import zone_hour_panel
from faretide.errors import DataQualityError, StorageError
from faretide.functions import clock
from faretide.functions.arithmetic import total
from faretide.schemas import RIDE_COLUMNS, RIDES_SCHEMA
from faretide.sources.csv_files import read_csv, write_csv
from faretide.sources.files import SharedPath
from faretide.sources.partitioned import arranged_by
from faretide.sources.store import CommitStore

log = logging.getLogger(__name__)


def _control_totals(rides: DataFrame) -> DataFrame:
    # `xxhash64` skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*RIDE_COLUMNS, *map(isnull, RIDE_COLUMNS))
    return rides.groupBy("request_date").agg(
        count("*").alias("rides"),
        F.sum("final_fare").alias("total_fare"),
        F.min("request_timestamp").alias("first_request"),
        F.max("request_timestamp").alias("last_request"),
        count_if(col("payment_mode").isNull()).alias("null_payment"),
        count_if(col("payment_mode") == "").alias("empty_payment"),
        total(length("cancel_reason")).alias("reason_chars"),
        bit_xor(row_hash).alias("checksum"),
    )


def export_rides_csv(rides: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite `fact_export` with the rides as CSV, partitioned by request date, and return its manifest.

    The manifest contains per-date control totals computed from the written files. The export is only
    published if these totals and a checksum over all values match the source rides.

    `fact_export` contains only the CSV data, so any tool can read it. Each manifest is stored in
    `fact_export_history`, with the previous export archived under `replaced`.
    """
    spark = rides.sparkSession
    rides_with_date = rides.select(*RIDE_COLUMNS, clock.request_date())
    with CommitStore(spark, f"{warehouse}/fact_export_history").commit(
        "export"
    ) as commit:
        staging_dir = f"{commit.path}/csv"
        with arranged_by(rides_with_date, "request_date") as partitioned:
            write_csv(partitioned, staging_dir, ["request_date"])
        exported = read_csv(
            spark,
            staging_dir,
            StructType([*RIDES_SCHEMA, rides_with_date.schema["request_date"]]),
        )
        manifest = commit.write("manifest", _control_totals(exported))
        reconciliation = (
            manifest.unionByName(_control_totals(rides_with_date))
            .groupBy(*manifest.columns)
            .count()
        )
        if mismatch := reconciliation.filter(col("count") != 2).first():
            raise DataQualityError(
                f"the export of {mismatch.request_date} does not match the fact table"
            )
        export_path = SharedPath(spark, f"{warehouse}/fact_export")
        if export_path.exists():
            export_path.rename(SharedPath(spark, f"{commit.path}/replaced"))
        if not SharedPath(spark, staging_dir).rename(export_path):
            raise StorageError(
                f"{staging_dir} could not take the place of the last export"
            )
    return manifest.drop("checksum")


def refresh_dashboard_model(
    rides: DataFrame, zones: DataFrame, warehouse: str
) -> DataFrame:
    """Overwrite `dashboard_model` and return its measure table.

    The star schema consists of `ride_measures` and the dimensions `dim_zone` and `dim_date`. `unknown_zones`
    counts rides with no match in `dim_zone`, which zone filters cannot select. The model is only
    published if every measure's total reconciles with the source rides.
    """
    with CommitStore(rides.sparkSession, f"{warehouse}/dashboard_model").commit(
        "refresh"
    ) as commit:
        zones = commit.write("dim_zone", zones)
        measures = commit.write("ride_measures", ride_measures(rides, zones))
        commit.write("dim_date", date_dimension(measures))
        rides_per_zone = measures.groupBy("zone_id").agg(F.sum("rides").alias("rides"))
        unknown_zones = commit.write(
            "unknown_zones", rides_per_zone.join(zones, "zone_id", "left_anti")
        )
        if unmatched_count := unknown_zones.select(total("rides")).first()[0]:
            log.warning(
                "%d rides have no known zone; see unknown_zones in %s",
                unmatched_count,
                commit.path,
            )

        measure_exprs = additive_measures()
        expected = rides.agg(
            *(measure.alias(name) for name, measure in measure_exprs.items())
        ).first()
        actual = measures.agg(
            *(total(name).alias(name) for name in measure_exprs)
        ).first()
        if actual != expected:
            raise DataQualityError(
                f"the model adds up to {actual}, but the fact table to {expected}"
            )
    return measures


def publish_zone_hour_panel(
    rides: DataFrame, supply: DataFrame, warehouse: str
) -> DataFrame:
    """Overwrite and return `zone_hour_panel`, which supply analyses can read instead of both source tables."""
    return CommitStore(rides.sparkSession, f"{warehouse}/zone_hour_panel").replace(
        zone_hour_panel(rides, supply)
    )

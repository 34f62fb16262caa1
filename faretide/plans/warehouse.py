"""Jobs that build, maintain and export the fact table, each run in an isolated warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faretide.cleaning import BUSINESS_LIMITS
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.jobs import handoff, reports
from faretide.jobs.fact import FactTable
from faretide.jobs.imports import RIDE_FEED, FileImport
from faretide.jobs.totals import DailyTotals
from faretide.operators.sifting import bloom_filter_join
from faretide.plans.inputs import rides, staged_rides, supply_snapshots, zones
from faretide.schemas import RIDE_COLUMNS
from faretide.slicers import ALL_RIDES, Slice
from faretide.sources.scratch import create_scratch_folder
from faretide.sources.tables import read_table

# The saved views of the pricing dashboard.
SAVED_SLICES = {
    "all": ALL_RIDES,
    "one_day": Slice(date(2025, 3, 30), date(2025, 3, 30)),
    "april_offices": Slice(date(2025, 4, 1), zone_types=["Business", "Tech park"]),
    "two_cities": Slice(cities=["Irveskvor", "Gaumarnish"]),
    "airport_week": Slice(
        date(2025, 3, 10), date(2025, 3, 16), ["Irveskvor"], ["Airport"]
    ),
}


def clean_rides(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build the fact table from staging: deduplicate, cast, nullify outliers, impute medians, drop incomplete rows."""
    fact = FactTable(spark, create_scratch_folder(spark))
    fact.build(staged_rides(spark, data_dir), strict=strict)
    return cast_decimals_to_double(fact.rides())


def write_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by date and sorted by request time for data skipping, then read it back."""
    fact = FactTable(spark, create_scratch_folder(spark))
    fact.build(staged_rides(spark, data_dir), cluster_by_time=True)
    return cast_decimals_to_double(fact.rides())


def build_fact_fixed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table using the fixed business limits, which retain plausible high-fare rides."""
    fact = FactTable(spark, create_scratch_folder(spark), BUSINESS_LIMITS)
    fact.build(staged_rides(spark, data_dir))
    return cast_decimals_to_double(fact.rides())


def upsert_rides_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving rides and corrections into the fact table and return all rides with their change type."""
    fact = FactTable(spark, create_scratch_folder(spark))
    fact.build(staged_rides(spark, data_dir))
    fact.merge(read_table(spark, data_dir, "ride_updates"))
    return cast_decimals_to_double(fact.rides_with_changes())


def refresh_fact_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the delivered ride files, refresh the merged fact table and return all rides with an `is_new` flag."""
    warehouse = create_scratch_folder(spark)
    fact = FactTable(spark, warehouse)
    staging_dirs = [data_dir, warehouse]
    fact.refresh(staging_dirs)
    fact.merge_from(data_dir)
    FileImport(spark, warehouse, RIDE_FEED).import_lines(
        read_table(spark, data_dir, "ride_csv_lines")
    )
    fact.refresh(staging_dirs)
    refreshed_df = bloom_filter_join(
        fact.rides_with_changes().drop("change_type"),
        fact.gained_and_lost(),
        ["ride_id"],
        "left",
    )
    return cast_decimals_to_double(refreshed_df.fillna({"is_new": False}))


def restate_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of published daily zone totals changed by merging the update feed."""
    totals = DailyTotals(spark, create_scratch_folder(spark))
    totals.fact.build(staged_rides(spark, data_dir))
    totals.restate()
    totals.fact.merge(read_table(spark, data_dir, "ride_updates"))
    return cast_decimals_to_double(totals.restate())


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned rides as CSV by day and return control totals computed from the exported files."""
    return cast_decimals_to_double(
        handoff.export_rides_csv(
            rides(spark, data_dir, *RIDE_COLUMNS), create_scratch_folder(spark)
        )
    )


def refresh_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's star schema and return its additive measures by zone, date and hour."""
    rides_df = rides(spark, data_dir, "zone_id", "ride_status")
    return cast_decimals_to_double(
        handoff.refresh_dashboard_model(
            rides_df, zones(spark, data_dir), create_scratch_folder(spark)
        )
    )


def publish_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 14 standard reports from a single fact table build and return their row counts."""
    return reports.row_counts(
        reports.publish_reports(spark, data_dir, create_scratch_folder(spark))
    )


def sliced_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key metrics per zone type for each saved slice of dates, cities and zone types."""
    fact = FactTable(spark, create_scratch_folder(spark))
    fact.build(staged_rides(spark, data_dir))
    return reports.compare_slices(fact, supply_snapshots(spark, data_dir), SAVED_SLICES)


def surge_cap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end, from the raw sources to each zone type's surge cap and supporting metrics."""
    return reports.run_study(spark, data_dir, create_scratch_folder(spark))

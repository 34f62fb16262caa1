"""Plans for the individual cleaning stages and their audits. All read from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faretide.analyses import quality
from faretide.cleaning import (
    REQUIRED_COLUMNS,
    MIN_LOWER_BOUNDS,
    OUTLIER_COLUMNS,
    IMPUTED_COLUMNS,
    GUARDED_PARSERS,
    UNGUARDED_PARSERS,
    RideCleaning,
    validate_strict_types,
    parse_columns,
    deduplicate_and_parse_rides,
)
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.functions.parsing import plain_decimal
from faretide.jobs.audits import publish_rejected_rides
from faretide.operators import dedup, imputation, outliers
from faretide.plans.inputs import staged_rides
from faretide.sources.scratch import materialize, create_scratch_folder


def _build_cleaning(spark: SparkSession, data_dir: str, *columns: str) -> RideCleaning:
    return RideCleaning(staged_rides(spark, data_dir), columns)


def _parse_staged_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cast_decimals_to_double(
        parse_columns(staged_rides(spark, data_dir).select("ride_id", *columns))
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging to one full row per ride ID, dropping rows without an ID."""
    return dedup.dedup_by_key(staged_rides(spark, data_dir), "ride_id")


def parse_guarded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged row's request time and dirty numeric columns; malformed values become null."""
    return _parse_staged_columns(spark, data_dir, *GUARDED_PARSERS)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged row's request time; anything but a valid `yyyy-MM-dd HH:mm:ss` becomes null."""
    return _parse_staged_columns(spark, data_dir, "request_timestamp")


def parse_guarded_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged distance, drivers online, multiplier, fare and ETA; anything but a plain number becomes null."""
    return _parse_staged_columns(
        spark,
        data_dir,
        *(name for name in GUARDED_PARSERS if name != "request_timestamp"),
    )


def cast_strict_numbers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast staged unguarded numbers in any literal format. Invalid values become null, or raise if `strict`."""
    if strict:
        validate_strict_types(staged_rides(spark, data_dir))
    return _parse_staged_columns(spark, data_dir, *UNGUARDED_PARSERS)


def null_zero_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's distance both as recorded and with zeros (sensor faults) set to null."""
    distance = plain_decimal(col("distance_km"))
    df = staged_rides(spark, data_dir).select(
        "ride_id", distance.alias("recorded_km"), distance.alias("distance_km")
    )
    return cast_decimals_to_double(outliers.nullify_zeros(df, ["distance_km"]))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for distance, fare and ETA."""
    parsed_df = materialize(
        deduplicate_and_parse_rides(staged_rides(spark, data_dir), OUTLIER_COLUMNS)
    )
    return outliers.fence_report(
        spark, outliers.iqr_fences(parsed_df, OUTLIER_COLUMNS, MIN_LOWER_BOUNDS)
    )


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles in one pass, without materializing anything."""
    parsed_df = deduplicate_and_parse_rides(
        staged_rides(spark, data_dir), OUTLIER_COLUMNS
    )
    return outliers.approx_fence_report(parsed_df, OUTLIER_COLUMNS, MIN_LOWER_BOUNDS)


def iterated_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat IQR outlier removal until it converges, showing what re-cleaning clean data would remove."""
    parsed_df = deduplicate_and_parse_rides(
        staged_rides(spark, data_dir), OUTLIER_COLUMNS
    )
    return outliers.iterated_fences(parsed_df, OUTLIER_COLUMNS, MIN_LOWER_BOUNDS)


def null_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's distance, fare and ETA with IQR outliers set to null and flagged."""
    cleaning = _build_cleaning(spark, data_dir, "ride_id", *OUTLIER_COLUMNS)
    return cast_decimals_to_double(
        quality.flag_outliers(cleaning.typed, cleaning.fences)
    )


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's distance, fare and ETA with values outside the fixed business limits set to null."""
    parsed_df = deduplicate_and_parse_rides(
        staged_rides(spark, data_dir), ["ride_id", *OUTLIER_COLUMNS]
    )
    return cast_decimals_to_double(quality.apply_business_limits(parsed_df))


def post_outlier_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nulls remaining after outlier removal, which will be imputed or dropped."""
    return quality.null_audit(_build_cleaning(spark, data_dir, *OUTLIER_COLUMNS).fenced)


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing distance and ETA with the median for the ride's zone type, and flag the imputed values."""
    cleaning = _build_cleaning(spark, data_dir, "ride_id", *IMPUTED_COLUMNS)
    exact_medians = imputation.group_medians(
        cleaning.fenced, IMPUTED_COLUMNS, "zone_type", places=7
    )
    return cast_decimals_to_double(
        quality.flag_filled_values(cleaning.fenced, exact_medians)
    )


def drop_missing_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request time, multiplier and fare of rides that still have all three after outlier removal."""
    return cast_decimals_to_double(_build_cleaning(spark, data_dir, "ride_id").clean)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in staging and after each cleaning stage."""
    return quality.stage_row_counts(_build_cleaning(spark, data_dir))


def rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged row rejected by cleaning, with its raw required columns and the rejection reason."""
    rejected_df = publish_rejected_rides(
        staged_rides(spark, data_dir), create_scratch_folder(spark)
    )
    return rejected_df.select("ride_id", "zone_id", *REQUIRED_COLUMNS, "reason")


def fare_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rides and revenue removed in each band by the global fare fence and by fixed limits."""
    cleaning = _build_cleaning(spark, data_dir, "zone_type", "ride_status")
    return cast_decimals_to_double(
        quality.fare_rule_comparison(cleaning.typed, cleaning.fences["final_fare"])
    )

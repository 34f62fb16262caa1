"""Data quality reports that profile the source data and audit the cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from faretide.cleaning import (
    BUSINESS_LIMITS,
    REQUIRED_COLUMNS,
    OUTLIER_COLUMNS,
    RideCleaning,
    has_required_values,
    rejection_reason,
    strict_offenders,
    parse_columns,
)
from faretide.functions import parsing
from faretide.functions.arithmetic import total
from faretide.functions.outcomes import paid_fare
from faretide.functions.pricing import SIX_BANDS
from faretide.operators import profiling
from faretide.operators.dedup import dedup_by_key
from faretide.operators.imputation import fill_from_groups
from faretide.operators.joins import join_lookup
from faretide.operators.outliers import Limits, iqr_fences, nullify_out_of_range
from faretide.sources.scratch import materialize

PREVIEW_ROWS = 10
# Columns expected to have missing values, keyed by their metric name in the profile.
MISSING_VALUE_COLUMNS = {
    "null_distance": "distance_km",
    "null_eta": "driver_eta_min",
    "null_weather": "weather_flag",
    "null_payment": "payment_mode",
    "null_vehicle": "vehicle_type",
}
# Columns whose nulls are imputed or dropped during cleaning, keyed by their metric name in the audit.
NULL_AUDIT_COLUMNS = {
    "null_distance": "distance_km",
    "null_fare": "final_fare",
    "null_surge": "surge_multiplier",
    "null_eta": "driver_eta_min",
    "null_timestamp": "request_timestamp",
}
NUMERIC_PATTERNS = {
    "distance_km": parsing.PLAIN_DECIMAL_PATTERN,
    "drivers_online_zone": parsing.DIGITS_PATTERN,
    "surge_multiplier": parsing.PLAIN_DECIMAL_PATTERN,
    "final_fare": parsing.PLAIN_DECIMAL_PATTERN,
    "driver_eta_min": parsing.PLAIN_DECIMAL_PATTERN,
}
PRIMARY_KEYS = {
    "stg_rides_raw": ["ride_id"],
    "ride_updates": ["update_id"],
    "zones_dim": ["zone_id"],
    "driver_supply_snapshot": ["zone_id", "snapshot_time"],
}


def _is_malformed(column: str) -> Column:
    return ~col(column).rlike(NUMERIC_PATTERNS[column])


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    labelled = (
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def preview_rows(raw: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview: the first `n` rows when sorted by all columns."""
    # The first column alone gives an upper bound on the result, which lets the scan skip nearly all other rows.
    first_col = col(raw.columns[0])
    smallest = raw.select(first_col).dropna().orderBy(first_col).take(n)
    candidates = (
        raw.filter(first_col <= smallest[-1][0]) if 0 < n == len(smallest) else raw
    )
    return candidates.orderBy(*map(asc_nulls_last, raw.columns)).limit(n)


def _missing_counts() -> list[Column]:
    return [
        count_if(parsing.is_missing(col(column))).alias(name)
        for name, column in MISSING_VALUE_COLUMNS.items()
    ]


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Return one row with the count of null or empty values for each column in `MISSING_VALUE_COLUMNS`."""
    return raw.agg(*_missing_counts())


def invalid_numeric_values(
    raw: DataFrame, columns: Sequence[str] = tuple(NUMERIC_PATTERNS)
) -> DataFrame:
    """Return each distinct malformed value in the given numeric columns, with its frequency."""
    return profiling.find_invalid_values(
        raw, {column: _is_malformed(column) for column in columns}
    )


def profile_summary(
    raw: DataFrame, duplicate_ids: DataFrame, invalid_multipliers: DataFrame
) -> DataFrame:
    """Summarize the staging table in one row, given the full lists of its duplicate ids and malformed multipliers."""
    distance = parsing.plain_double(col("distance_km"))
    distance_range = F.min(distance).alias("min_distance"), F.max(distance).alias(
        "max_distance"
    )
    return raw.agg(
        count("*").alias("total_rows"), *_missing_counts(), *distance_range
    ).select(
        "total_rows",
        *MISSING_VALUE_COLUMNS,
        duplicate_ids.select(count("*")).scalar().alias("duplicate_keys"),
        invalid_multipliers.select(count("*")).scalar().alias("invalid_surge_values"),
        "min_distance",
        "max_distance",
    )


def key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, rows with an incomplete primary key, and duplicate keys for each source table."""
    return _union_table_reports(
        {
            name: profiling.key_check(df, PRIMARY_KEYS[name])
            for name, df in tables.items()
        }
    )


def strict_load_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each value that would fail a strict load, with its frequency, per raw rides table and column."""
    return _union_table_reports(
        {name: strict_offenders(df) for name, df in tables.items()}
    )


def strict_load_verdicts(
    violations: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Return `pass` or `fail` for each table checked by `strict_load_check`."""
    counts = [
        total(when(col("table_name") == name, col("occurrences"))).alias(name)
        for name in table_names
    ]
    return (
        violations.agg(*counts)
        .unpivot([], None, "table_name", "offending_values")
        .withColumn(
            "verdict", when(col("offending_values") == 0, "pass").otherwise("fail")
        )
    )


def daily_defect_counts(raw: DataFrame) -> DataFrame:
    """Count total, duplicate, incomplete, malformed and out-of-range staging rows per city and day."""

    def is_out_of_range(column: str) -> Column:
        limits = BUSINESS_LIMITS[column]
        return ~parsing.plain_double(col(column)).between(
            float(limits.lower), float(limits.upper)
        )

    numeric_cols = ("surge_multiplier", "final_fare", "drivers_online_zone")
    defects = {
        "missing_rows": [
            parsing.is_missing(col(column)) for column in MISSING_VALUE_COLUMNS.values()
        ],
        "malformed_rows": [
            (col(column) != "") & _is_malformed(column) for column in numeric_cols
        ],
        "out_of_range_rows": [
            is_out_of_range("distance_km"),
            is_out_of_range("final_fare"),
        ],
    }
    flags = [reduce(or_, checks).alias(name) for name, checks in defects.items()]
    request_date = (
        parsing.wall_clock(col("request_timestamp")).cast("date").alias("request_date")
    )
    return (
        profiling.distinct_rows(raw, "city", request_date, *flags)
        .groupBy("city", "request_date")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            *(total(when(col(name), col("copies"))).alias(name) for name in defects),
        )
    )


def null_counts() -> list[Column]:
    """Return aggregate expressions for the total row count and the null count of each audited column."""
    counts = (
        count_if(col(column).isNull()).alias(name)
        for name, column in NULL_AUDIT_COLUMNS.items()
    )
    return [count("*").alias("total_rows"), *counts]


def null_audit(outliers_nulled: DataFrame) -> DataFrame:
    """Return one row of null counts, taken after outliers are nulled and before nulls are imputed or dropped."""
    return outliers_nulled.agg(*null_counts())


def stage_row_counts(cleaning: RideCleaning) -> DataFrame:
    """Count the rows in staging and after each cleaning stage."""
    counts = cleaning.fenced.agg(
        count("*").alias("fenced"), count_if(has_required_values()).alias("clean")
    )
    return counts.select(
        cleaning.raw.select(count("*")).scalar().alias("raw"),
        cleaning.typed.select(count("*")).scalar().alias("typed"),
        col("fenced").alias("outliers_nulled"),
        "clean",
    ).unpivot([], None, "stage", "row_count")


def flag_outliers(typed: DataFrame, fences: Mapping[str, Limits]) -> DataFrame:
    """Return each ride's distance, fare and ETA, with values outside the IQR fences nulled and flagged."""
    names = ("distance_outlier", "fare_outlier", "eta_outlier")
    flags = [
        fences[column].exclude(col(column)).alias(name)
        for column, name in zip(OUTLIER_COLUMNS, names)
    ]
    return nullify_out_of_range(
        typed.select("ride_id", *OUTLIER_COLUMNS, *flags), fences
    )


def flag_filled_values(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Return each ride's distance and ETA after median imputation, with flags marking the imputed values."""
    flags = {"distance_filled": "distance_km", "eta_filled": "driver_eta_min"}
    null_flags = [col(column).isNull().alias(flag) for flag, column in flags.items()]
    imputed = fill_from_groups(
        df.select("ride_id", "zone_type", *flags.values(), *null_flags),
        medians,
        "zone_type",
    )
    return imputed.withColumns(
        {flag: col(flag) & col(column).isNotNull() for flag, column in flags.items()}
    )


def apply_business_limits(
    typed: DataFrame, limits: Mapping[str, Limits] = BUSINESS_LIMITS
) -> DataFrame:
    """Set values outside the fixed limits to null, and record the count per ride in `values_nulled`."""
    nulled_count = reduce(
        add,
        (bounds.exclude(col(column)).cast("long") for column, bounds in limits.items()),
    )
    return nullify_out_of_range(typed.withColumn("values_nulled", nulled_count), limits)


def fare_rule_comparison(
    typed: DataFrame, fences: Limits, limits: Limits = BUSINESS_LIMITS["final_fare"]
) -> DataFrame:
    """Count the fares that each outlier rule removes, per zone type and surge band.

    A global IQR fence misclassifies valid high-surge fares as outliers. `plausible_revenue_lost` is
    the revenue from fares that are outside the fences but within the business limits.
    """
    fare = col("final_fare")
    return (
        typed.filter(has_required_values())
        .groupBy("zone_type", SIX_BANDS.label())
        .agg(
            count("*").alias("rides"),
            count_if(fences.exclude(fare)).alias("outside_fences"),
            count_if(limits.exclude(fare)).alias("outside_limits"),
            total(when(fences.exclude(fare) & limits.contain(fare), paid_fare())).alias(
                "plausible_revenue_lost"
            ),
        )
    )


def rejected_rows(raw: DataFrame, position_cols: Sequence[str]) -> DataFrame:
    """Return every staging row rejected by cleaning, with all its columns and the rejection `reason`.

    The last columns of `raw` must be `position_cols`, which uniquely identify a row. Rows with a unique id
    are validated directly. Only rows with duplicate ids are ranked, and the results are joined back on
    `position_cols` to avoid skew by distributing the duplicates of one id across all tasks.
    """
    id_aggs = count("*").alias("copies"), F.max(
        parsing.plain_decimal(col("final_fare"))
    ).alias("final_fare")
    id_stats = materialize(
        raw.dropna(subset="ride_id").groupBy("ride_id").agg(*id_aggs)
    )
    dup_ids = materialize(id_stats.filter(col("copies") > 1).select("ride_id"))
    dup_rows = materialize(join_lookup(raw, dup_ids, ["ride_id"], "left_semi"))
    deduped = materialize(
        dedup_by_key(dup_rows, "ride_id").select(
            "ride_id", *REQUIRED_COLUMNS, *position_cols
        )
    )

    fares = (
        id_stats.filter(col("copies") == 1)
        .select("final_fare")
        .union(parse_columns(deduped.select("final_fare")))
    )
    reason = rejection_reason(iqr_fences(fares, ["final_fare"])["final_fare"])
    unique_rejects = join_lookup(
        raw.withColumn("reason", reason).dropna(subset="reason"),
        dup_ids,
        ["ride_id"],
        "left_anti",
    )
    deduped_reasons = deduped.select(
        *position_cols, coalesce(reason, lit("clean")).alias("reason")
    )
    labelled_dups = dup_rows.join(deduped_reasons, list(position_cols), "left").fillna(
        {"reason": "duplicate"}
    )
    return unique_rejects.unionByName(labelled_dups.filter(col("reason") != "clean"))


def zone_reference_check(
    rides: DataFrame, supply: DataFrame, zones: DataFrame
) -> DataFrame:
    """Check each zone id in any input against the zone dimension, and count rides with mismatched zone attributes."""
    attributes = {
        "name_mismatches": "zone_name",
        "city_mismatches": "city",
        "type_mismatches": "zone_type",
    }
    zone_lookup = zones.select("zone_id", struct(*attributes.values()).alias("listed"))
    mismatches = [
        when(~col(column).eqNullSafe(col("listed")[column]), col("rides")).alias(name)
        for name, column in attributes.items()
    ]
    zone_refs = [
        rides.groupBy("zone_id", *attributes.values())
        .agg(count("*").alias("rides"))
        .join(zone_lookup, "zone_id", "left")
        .select("zone_id", "rides", *mismatches),
        supply.select("zone_id", lit(1).alias("snapshots")),
        zones.select("zone_id", lit(True).alias("is_listed")),
    ]
    is_known = count("is_listed") > 0
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            zone_refs,
        )
        .groupBy("zone_id")
        .agg(
            is_known.alias("known_zone"),
            total("rides").alias("rides"),
            total("snapshots").alias("snapshots"),
            *(when(is_known, total(name)).alias(name) for name in attributes),
        )
    )

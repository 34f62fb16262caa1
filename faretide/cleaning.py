"""Transform raw staging strings into clean ride records.

The result depends on the order of the stages:

1. `typed`: deduplicate by ride id and parse the columns. Unparseable values become null.
2. `fenced`: nullify distances, fares and ETAs outside their IQR fences or fixed limits.
3. `filled`: impute missing distances and ETAs with the median of their zone type.
4. `clean`: drop rides without a fare, multiplier or request time. These are the variables
   being analysed, so they are never imputed.

Quartiles and medians both include the rides that the last stage drops.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from faretide.errors import DataQualityError
from faretide.functions import parsing
from faretide.operators.dedup import dedup_by_key
from faretide.operators.imputation import fill_from_groups, group_medians
from faretide.operators.outliers import Limits, iqr_fences, nullify_out_of_range
from faretide.operators.profiling import find_invalid_values
from faretide.schemas import RIDE_COLUMNS
from faretide.sources.scratch import materialize

ColumnParser = Callable[[Column], Column]

# Columns that are known to arrive dirty. Values that do not match the expected format are parsed as null.
GUARDED_PARSERS: Mapping[str, ColumnParser] = {
    "request_timestamp": parsing.wall_clock,
    "distance_km": parsing.positive_decimal,
    "drivers_online_zone": parsing.plain_count,
    "surge_multiplier": parsing.plain_decimal,
    "final_fare": parsing.plain_decimal,
    "driver_eta_min": parsing.plain_decimal,
}
# Columns that should always be numeric. A malformed value indicates a broken feed and fails a strict load.
UNGUARDED_PARSERS: Mapping[str, ColumnParser] = {
    "duration_min": parsing.number_literal,
    "open_requests_zone": parsing.integer_literal,
    "dsr": parsing.number_literal,
    "base_fare": parsing.number_literal,
}
RIDE_PARSERS: Mapping[str, ColumnParser] = {**GUARDED_PARSERS, **UNGUARDED_PARSERS}

OUTLIER_COLUMNS = ("distance_km", "final_fare", "driver_eta_min")
IMPUTED_COLUMNS = ("distance_km", "driver_eta_min")
REQUIRED_COLUMNS = ("request_timestamp", "surge_multiplier", "final_fare")
# An ETA cannot be negative, even if the lower IQR fence is.
MIN_LOWER_BOUNDS = {"driver_eta_min": Decimal(0)}
# Valid ranges defined by business rules, as an alternative to IQR fences.
BUSINESS_LIMITS = {
    "distance_km": Limits(Decimal("0.1"), Decimal(60)),
    "final_fare": Limits(Decimal(10), Decimal(3000)),
    "driver_eta_min": Limits(Decimal(0)),
}
# Parquet row groups are not splittable, so keep the typed ride files small enough for a task to sort several.
TYPED_ROWS_PER_FILE = 250_000


def parse_columns(
    raw: DataFrame, parsers: Mapping[str, ColumnParser] = RIDE_PARSERS
) -> DataFrame:
    """Parse each column of `raw` that has a parser. Unparseable values become null."""
    return raw.withColumns(
        {name: parsers[name](col(name)) for name in raw.columns if name in parsers}
    )


def has_required_values() -> Column:
    """Return whether a parsed ride has a non-null request time, multiplier and fare."""
    return reduce(and_, (col(name).isNotNull() for name in REQUIRED_COLUMNS))


def rejection_reason(fare_limits: Limits = Limits()) -> Column:
    """Return the reason code of the first check that a raw row fails, or null if the row is valid."""
    timestamp, multiplier, fare = (
        GUARDED_PARSERS[name](col(name)) for name in REQUIRED_COLUMNS
    )
    return (
        when(col("ride_id").isNull(), "null_key")
        .when(timestamp.isNull(), "bad_timestamp")
        .when(multiplier.isNull(), "bad_multiplier")
        .when(fare.isNull(), "bad_fare")
        .when(~fare_limits.contain(fare), "fare_outlier")
    )


def strict_offenders(raw: DataFrame) -> DataFrame:
    """Find values that fail a strict load: malformed unguarded numbers, and well-formed but invalid timestamps."""
    timestamp = col("request_timestamp")
    invalid_conditions = {
        name: parse(col(name)).isNull() for name, parse in UNGUARDED_PARSERS.items()
    }
    invalid_conditions["request_timestamp"] = parsing.wall_clock(
        timestamp
    ).isNull() & timestamp.rlike(parsing.TIMESTAMP_PATTERN)
    return find_invalid_values(raw, invalid_conditions)


def validate_strict_types(raw: DataFrame) -> None:
    """Raise `DataQualityError` listing the most frequent invalid values, if there are any."""
    top_violations = (
        strict_offenders(raw)
        .orderBy(desc("occurrences"), "column_name", "raw_value")
        .take(5)
    )
    if top_violations:
        examples = ", ".join(
            f"{row.column_name}={row.raw_value!r} ({row.occurrences} rows)"
            for row in top_violations
        )
        raise DataQualityError(
            f"staging holds values that a strict load refuses: {examples}"
        )


class RideCleaning:
    """Cleaning pipeline for one staging table. Each stage is built on first access and then reused.

    `columns` lists the columns needed in addition to the request time, multiplier and fare. Column
    pruning does not change the resulting rides or their values, but skips parsing, materialization,
    outlier removal and imputation for the omitted columns. Fixed `limits`, if given, replace all
    IQR fences.
    """

    def __init__(
        self,
        raw: DataFrame,
        columns: Sequence[str] = RIDE_COLUMNS,
        limits: Mapping[str, Limits] | None = None,
    ):
        selected_columns = {*columns, *REQUIRED_COLUMNS}
        self.filled_columns = [
            name for name in IMPUTED_COLUMNS if name in selected_columns
        ]
        if self.filled_columns:
            selected_columns.add("zone_type")
        self.raw, self.limits = raw, limits
        self.columns = sorted(selected_columns, key=RIDE_COLUMNS.index)

    @cached_property
    def typed(self) -> DataFrame:
        """The deduplicated, parsed rides, materialized because the fences, medians and result all read them."""
        return materialize(
            deduplicate_and_parse_rides(self.raw, self.columns),
            maxRecordsPerFile=TYPED_ROWS_PER_FILE,
        )

    @cached_property
    def fences(self) -> Mapping[str, Limits]:
        """The IQR fences computed over all typed rides, or the fixed limits if given."""
        columns = [name for name in OUTLIER_COLUMNS if name in self.columns]
        if self.limits is None:
            return iqr_fences(self.typed, columns, MIN_LOWER_BOUNDS)
        return {name: self.limits.get(name, Limits()) for name in columns}

    @cached_property
    def fenced(self) -> DataFrame:
        """The typed rides with outliers set to null."""
        return nullify_out_of_range(self.typed, self.fences)

    @cached_property
    def medians(self) -> DataFrame:
        """Each zone type's median distance and ETA, computed after outlier removal."""
        return group_medians(self.fenced, self.filled_columns, "zone_type")

    @cached_property
    def filled(self) -> DataFrame:
        """The `fenced` rides with missing distances and ETAs imputed."""
        return (
            fill_from_groups(self.fenced, self.medians, "zone_type")
            if self.filled_columns
            else self.fenced
        )

    @cached_property
    def clean(self) -> DataFrame:
        """The `filled` rides that have all required values."""
        return self.filled.filter(has_required_values())


def deduplicate_and_parse_rides(
    raw: DataFrame, columns: Sequence[str] = RIDE_COLUMNS
) -> DataFrame:
    """Keep the lexicographically smallest raw row per ride id, then select and parse `columns`."""
    # Rows are compared from left to right, so columns after the last selected one cannot change the result.
    comparison_columns = RIDE_COLUMNS[: max(map(RIDE_COLUMNS.index, columns)) + 1]
    return parse_columns(
        dedup_by_key(raw.select(*comparison_columns), "ride_id").select(*columns)
    )

"""Outlier handling with IQR fences and fixed limits. Outliers are set to null, not clamped, and rows are kept."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    nullif,
    percentile_approx,
    struct,
    when,
)

from faretide.operators.quantiles import exact_quantiles, stack_columns
from faretide.sources.scratch import inline, inline_table, materialize

QUARTILES = (Decimal("0.25"), Decimal("0.75"))
# Fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = Decimal("1.5")
_SIX_PLACES = Decimal("0.000001")

Floors = Mapping[str, Decimal]


@dataclass(frozen=True)
class Limits:
    """An inclusive range of decimal(18,6) values. A bound of None leaves that side unbounded."""

    lower: Decimal | None = None
    upper: Decimal | None = None

    def contain(self, value: Column) -> Column:
        """Return whether the value is non-null and within the bounds."""
        # Values have a scale of 6, so rounding each bound inward to that scale gives the same result and
        # lets Spark compare in the column's own 64-bit type.
        in_range = value.isNotNull()
        if self.lower is not None:
            in_range &= value >= self.lower.quantize(_SIX_PLACES, ROUND_CEILING)
        if self.upper is not None:
            in_range &= value <= self.upper.quantize(_SIX_PLACES, ROUND_FLOOR)
        return in_range

    def exclude(self, value: Column) -> Column:
        """Return whether the value is non-null and strictly outside the bounds."""
        return value.isNotNull() & ~self.contain(value)

    def intersect(self, other: Limits) -> Limits:
        """Return the intersection of the two ranges."""
        lower_bounds = [
            bound for bound in (self.lower, other.lower) if bound is not None
        ]
        upper_bounds = [
            bound for bound in (self.upper, other.upper) if bound is not None
        ]
        return Limits(max(lower_bounds, default=None), min(upper_bounds, default=None))


@dataclass(frozen=True)
class Fences(Limits):
    """IQR bounds and the quartiles they were derived from. Both are None for a column with no values."""

    q1: Decimal | None = None
    q3: Decimal | None = None
    n_values: int = 0


def nullify_out_of_range(df: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Set values strictly outside their column's limits to null."""
    return df.withColumns(
        {
            name: when(bounds.contain(col(name)), col(name))
            for name, bounds in limits.items()
        }
    )


def nullify_zeros(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set zeros to null, for columns where zero can only mean a failed measurement."""
    return df.withColumns({name: nullif(col(name), lit(0)) for name in columns})


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    floors: Floors | None = None,
    iqr_multiplier: Decimal = IQR_MULTIPLIER,
) -> dict[str, Fences]:
    """Compute exact IQR fences for several columns in a shared scan. `floors` sets minimum lower bounds."""
    fences = _compute_fences(stack_columns(df, columns), floors or {}, iqr_multiplier)
    return {name: fences.get(name, Fences()) for name in columns}


def _compute_fences(
    df: DataFrame, floors: Floors, iqr_multiplier: Decimal, weight: str | None = None
) -> dict[str, Fences]:
    # Collects only two rows per column.
    quartiles = sorted(
        exact_quantiles(df, ["column_name"], QUARTILES, weight, keep=inline).collect()
    )
    fences = {}
    for q1_row, q3_row in zip(quartiles[::2], quartiles[1::2]):
        name = q1_row.column_name
        q1 = q1_row.quantile
        q3 = q3_row.quantile
        lower = q1 - iqr_multiplier * (q3 - q1)
        upper = q3 + iqr_multiplier * (q3 - q1)
        fences[name] = Fences(
            max(lower, floors.get(name, lower)), upper, q1, q3, q1_row.n_values
        )
    return fences


def fence_report(spark: SparkSession, fences: Mapping[str, Fences]) -> DataFrame:
    """Return the quartiles and fences as a DataFrame, for review before they are applied."""
    rows = [
        (
            (name, *map(float, (f.q1, f.q3, f.q3 - f.q1, f.lower, f.upper)))
            if f.n_values
            else (name,)
        )
        for name, f in fences.items()
    ]
    schema = "column_name string, q1 double, q3 double, iqr double, lower_bound double, upper_bound double"
    return inline_table(spark, rows, schema)


def iterated_fences(
    df: DataFrame,
    columns: Sequence[str],
    floors: Floors | None = None,
    iqr_multiplier: Decimal = IQR_MULTIPLIER,
) -> DataFrame:
    """Repeat IQR outlier removal until a pass removes nothing, and return one row per column and pass.

    The input is scanned once. All passes run on the aggregated value counts.
    """
    value_counts = materialize(
        stack_columns(df, columns).groupBy("column_name", "value").count()
    )

    def compute_fences_within(limits: Mapping[str, Limits]) -> dict[str, Fences]:
        in_range = [
            (col("column_name") == name) & bounds.contain(col("value"))
            for name, bounds in limits.items()
        ]
        return _compute_fences(
            value_counts.filter(reduce(or_, in_range)),
            floors or {},
            iqr_multiplier,
            "count",
        )

    limits = dict.fromkeys(columns, Limits())
    pending = compute_fences_within(limits)
    report_rows, pass_no = [], 0
    while pending:
        pass_no += 1
        # A later fence can be wider than an earlier one, so intersect them to keep removed values excluded.
        limits = {
            name: limits[name].intersect(fences) for name, fences in pending.items()
        }
        next_fences = compute_fences_within(limits)
        for name, fences in pending.items():
            n_removed = fences.n_values - next_fences.get(name, Fences()).n_values
            report_rows.append(
                (
                    name,
                    pass_no,
                    fences.n_values,
                    float(fences.lower),
                    float(fences.upper),
                    n_removed,
                )
            )
        pending = {
            name: fences
            for name, fences in next_fences.items()
            if fences.n_values < pending[name].n_values
        }
    schema = (
        "column_name string, pass_no bigint, values_in bigint, "
        "lower_bound double, upper_bound double, values_removed bigint"
    )
    return inline_table(df.sparkSession, sorted(report_rows), schema)


def approx_fence_report(
    df: DataFrame,
    columns: Sequence[str],
    floors: Floors | None = None,
    iqr_multiplier: Decimal = IQR_MULTIPLIER,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate IQR fences in one pass using mergeable sketches, with a rank error of about `1 / accuracy`."""
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            percentile_approx(col(name).cast("double"), [0.25, 0.75], accuracy).alias(
                "quartiles"
            ),
            lit((floors or {}).get(name)).cast("double").alias("floor"),
        )
        for name in columns
    ]
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = float(iqr_multiplier) * (q3 - q1)
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "column_name",
            "n_values",
            q1.alias("q1"),
            q3.alias("q3"),
            when(col("n_values") > 0, greatest(q1 - margin, "floor")).alias(
                "lower_bound"
            ),
            (q3 + margin).alias("upper_bound"),
        )
    )

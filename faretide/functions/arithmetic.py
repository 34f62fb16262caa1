"""Exact aggregation and rounding helpers that keep report results independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType


def rounded_ratio(numerator: Column, count: Column, scale: int) -> Column:
    """Return `numerator / count` rounded half away from zero, or null if `count` is 0.

    Uses integer division to determine the last digit, which avoids double-rounding errors
    near a tie.
    """
    scale_factor = 10**scale
    scaled_quotient = call_function(
        "div", F.abs(numerator) * (2 * scale_factor) + count, when(count > 0, count * 2)
    )
    return (
        when(numerator < 0, -scaled_quotient).otherwise(scaled_quotient) / scale_factor
    )


def round_stable(value: Column, scale: int) -> Column:
    """Round a value derived from division, compensating for precision loss.

    Summed quotients can fall just short of the exact result (e.g. 1/3 + 1/3 + 1/3). Rounding to
    ten decimal places first restores exact ties so that they round in the right direction.
    """
    return F.round(value.cast("decimal(38,10)"), scale).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0.

    Dividing two high-precision decimals, such as sums of sums, would keep only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: Column | str) -> Column:
    """Return the group's unrounded mean as a double. Equal means always produce equal doubles.

    Spark's `avg` would limit a decimal mean to ten decimal places.
    """
    return try_divide(F.sum(column), F.count(column)).cast("double")


def total(column: Column | str) -> Column:
    """Return the group's sum, or 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def has_variation(column: Column | str) -> Column:
    """Return whether the group's values differ. Avoids variance, which rounding error can make nonzero."""
    return F.min(column) < F.max(column)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Use as the last step before presenting a result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})

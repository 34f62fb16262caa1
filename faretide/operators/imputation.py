"""Impute missing values with the group median."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import DecimalType

from faretide.operators.joins import join_lookup
from faretide.operators.quantiles import exact_quantiles, stack_columns
from faretide.schemas import AMOUNT
from faretide.sources.scratch import materialize


def group_medians(
    df: DataFrame, columns: Sequence[str], by: str, places: int = AMOUNT.scale
) -> DataFrame:
    """Return each column's median, one row per non-null group that has a value. `places=7` avoids rounding."""
    values = stack_columns(df.filter(col(by).isNotNull()), columns, keep=[by])
    medians = exact_quantiles(values, [by, "column_name"], [Decimal("0.5")])
    median = col("quantile").cast(
        DecimalType(AMOUNT.precision - AMOUNT.scale + places, places)
    )
    pivot_exprs = [
        F.max(when(col("column_name") == name, median)).alias(name) for name in columns
    ]
    return materialize(medians.groupBy(by).agg(*pivot_exprs))


def fill_from_groups(df: DataFrame, fill_values: DataFrame, by: str) -> DataFrame:
    """Replace nulls with the group's value from the matching column of `fill_values`."""
    aliases = {name: f"_filler_{name}" for name in fill_values.columns if name != by}
    joined = join_lookup(df, fill_values.withColumnsRenamed(aliases), [by])
    filled = joined.withColumns(
        {name: coalesce(name, alias) for name, alias in aliases.items()}
    )
    return filled.drop(*aliases.values())


def impute_group_median(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Fill nulls with their group's median. They stay null if the group is null or has no value."""
    return fill_from_groups(df, group_medians(df, columns, by), by)

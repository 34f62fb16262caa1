"""Data profiling for raw string tables, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from faretide.errors import DataQualityError
from faretide.functions.arithmetic import total
from faretide.functions.identity import row_digest
from faretide.functions.parsing import is_missing, plain_double
from faretide.sources.scratch import inline_table

_VALUE_COUNTS_SCHEMA = "column_name string, value string, count long"


def numeric_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the `min` and `max` of a string column's plain decimals, or nulls if it has none."""
    parsed = plain_double(col(column))
    return df.agg(F.min(parsed).alias("min"), F.max(parsed).alias("max"))


def find_invalid_values(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each distinct non-null value that its column's condition flags as invalid, with its `occurrences`."""
    invalid_df = df.select(
        *(
            when(is_invalid, col(name)).alias(name)
            for name, is_invalid in conditions.items()
        )
    )
    return (
        invalid_df.unpivot([], None, "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("occurrences"))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: missing count, exact distinct count, and the range of its plain decimals."""
    # Aggregate first so that each distinct value is parsed once rather than once per row.
    value_counts = (
        df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholder rows ensure every column appears in the output, even for an empty table.
    placeholders = inline_table(
        df.sparkSession, [(name, None, 0) for name in df.columns], _VALUE_COUNTS_SCHEMA
    )
    value = col("value")
    return (
        value_counts.union(placeholders)
        .withColumn("number", plain_double(value))
        .groupBy("column_name")
        .agg(
            total(when(is_missing(value), col("count"))).alias("missing"),
            count(value).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def distinct_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on the full row, returning the given `columns` and each row's number of `copies`."""
    return (
        df.groupBy(row_digest(df.columns), *columns)
        .agg(count("*").alias("copies"))
        .drop("digest")
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their row `count` and number of distinct `versions`. Null counts as a key."""
    return (
        distinct_rows(df, key)
        .groupBy(key)
        .agg(F.sum("copies").alias("count"), count("*").alias("versions"))
        .filter(col("count") > 1)
    )


def key_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting all rows, rows with a null in any key column, and duplicate non-null keys."""
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .agg(
            total("_rows").alias("total_rows"),
            total(when(has_null_key, col("_rows"))).alias("null_keys"),
            count_if(~has_null_key & (col("_rows") > 1)).alias("duplicate_keys"),
        )
    )


def validate_primary_key(df: DataFrame, keys: Sequence[str]) -> int:
    """Check that the key is non-null and unique, which file formats cannot enforce. Return the row count."""
    key_stats = key_check(df, keys).first()
    if key_stats.null_keys or key_stats.duplicate_keys:
        raise DataQualityError(
            f"{', '.join(keys)} must be filled and unique, but {key_stats.null_keys} rows lack it "
            f"and {key_stats.duplicate_keys} values repeat"
        )
    return key_stats.total_rows

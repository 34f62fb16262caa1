"""Helpers for row keys and temporary columns that tolerate null or duplicate ids and arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

# Word delimiters, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def row_key(id_col: str = "doc_id", *content_cols: str) -> Column:
    """Build a non-null key that sorts by id, nulls last, with a content hash to distinguish rows that share an id.

    `content_cols` defaults to the `text` column.
    """
    row_id = col(id_col).cast("long")
    return struct(
        row_id.isNull().alias("unnumbered"),
        coalesce(row_id, lit(0)).alias("number"),
        xxhash64(*(content_cols or ["text"])).alias("content"),
    )


def id_from_row_key(key_col: str) -> Column:
    """Extract the original id from a `row_key` column."""
    return when(~col(key_col)["unnumbered"], col(key_col)["number"])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)

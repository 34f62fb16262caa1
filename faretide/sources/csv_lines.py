"""Read delivered CSV files as numbered text records.

Spark's CSV reader tolerates unescaped and unclosed quotes and does not report line numbers for errors.
Imports must reject such files and identify the malformed line, so files are read as numbered lines of
text and validated with a regex.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    url_decode,
    when,
)

from faretide.sources.scratch import inline_table, materialize
from faretide.sources.tables import escape_glob

# Matches one field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def is_valid_record(line: Column, n_fields: int) -> Column:
    """Check whether the line consists of exactly `n_fields` fields with valid quoting."""
    return line.rlike(
        rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{n_fields - 1}}}\z"
    )


def has_unquoted_carriage_return(record: Column) -> Column:
    """Check whether the record contains a carriage return outside quotes."""
    return record.rlike(r'\A(?:[^"\r]++|"[^"]*+")*+\r')


def with_fields(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse `line_text` and add its fields as string columns. Unquoted empty fields become null.

    The parsed values are only meaningful for lines that pass `is_valid_record`.
    """
    line = col("line_text")
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({FIELD_PATTERN}),")
    )
    values = transform(
        when(line.contains('"'), quote_aware_split).otherwise(split(line, ",")),
        _parse_field,
    )
    # Explode a single-element array so each line is split only once. With a plain column, Spark would
    # inline the split expression into every field reference in a downstream filter.
    parsed_df = lines_df.withColumn("_values", explode(array(values)))
    return parsed_df.select(
        *lines_df.columns,
        *(get("_values", index).alias(name) for index, name in enumerate(column_names)),
    )


def _parse_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _file_name() -> Column:
    # File metadata is percent-encoded like a URL path, so a plus sign is literal and must not decode to a space.
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` and `path` of each file in a folder, including empty files, without reading contents."""
    # A scan would skip empty files, so use the file listing from Spark's scan planning instead.
    paths = map(
        unquote, spark.read.format("binaryFile").load(escape_glob(folder)).inputFiles()
    )
    return inline_table(
        spark,
        [(path.rpartition("/")[2], path) for path in paths],
        "file_name string, path string",
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files like `read_lines`, but allow line breaks in quoted fields. `line_no` is the record number.

    Record boundaries depend on all preceding quotes, so each file is read in full by a single task.
    """
    files_df = spark.read.format("binaryFile").load(
        [escape_glob(path) for path in paths]
    )
    # The first line is matched verbatim. An unclosed quote extends to the end of the file.
    record_pattern = r'\G(?!\z)(?:\A[^\n]*+|(?:[^"\n]++|"[^"]*+"?+)*+)\n?'
    records = regexp_extract_all(col("content").cast("string"), lit(record_pattern), 0)
    return materialize(
        files_df.select(
            _file_name(), posexplode(records).alias("place", "record")
        ).select(
            "file_name",
            (col("place") + 1).cast("long").alias("line_no"),
            regexp_replace("record", r"\r?\n\z", "").alias("line_text"),
        )
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `file_name`, `line_no` and `line_text` of every line. File names must be unique.

    Large files are read in parallel splits. Lines are numbered within each split, then offset
    by the total line count of the preceding splits.
    """
    text_df = spark.read.text([escape_glob(path) for path in paths], lineSep="\n")
    lines_df = materialize(
        text_df.select(
            _file_name(),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.max("serial").alias("last"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets_df = splits_df.select(
        "file_name", "split", (last_line_no - col("last")).alias("offset")
    )
    return lines_df.join(materialize(offsets_df), ["file_name", "split"]).select(
        "file_name", (col("serial") + col("offset")).alias("line_no"), "line_text"
    )

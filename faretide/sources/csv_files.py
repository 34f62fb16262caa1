"""Lossless CSV I/O that preserves whitespace, line breaks and the distinction between null and empty strings."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Limit file size because multiline CSV files are not splittable: each is read by a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new folder. Nulls are written as empty fields and empty strings as `""`."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).save(path, "csv", partitionBy=list(partition_by) or None)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose headers match `schema`, failing on malformed records."""
    # Spark reads both an empty field and `""` as null unless `nullValue` is set to a distinct sentinel.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
        unescapedQuoteHandling="RAISE_ERROR",
    )

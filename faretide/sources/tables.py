"""Locate and read the input tables in a data directory.

A table consists of a Parquet file or directory named `<table>.parquet`, plus the rows that import jobs
have committed to the store named `<table>`. A full-refresh import, such as the zone import, supersedes
all earlier data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, xxhash64

from faretide.errors import StorageError
from faretide.schemas import TABLE_SCHEMAS, enforce_schema
from faretide.sources.files import SharedPath
from faretide.sources.store import CommitStore

# The label of a commit that appends rows to an input table. Any other commit replaces the table.
APPEND = "append"
# A row's source file and row index. Together they uniquely identify a row, even among exact duplicates.
POSITION_COLUMNS = ("source_file", "source_row")
FILE_LISTING_SCHEMA = "path string, length long, modificationTime timestamp"

# One data directory, or several whose tables are read together.
Folders = str | Sequence[str]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_glob_pattern(path: str) -> str:
    """Return a glob that matches only this path. Streaming file sources require a directory unless given a glob."""
    path = path.rstrip("/")
    return f"{escape_glob(path[:-1])}{{{escape_glob(path[-1])}}}"


def _resolve_table_paths(
    spark: SparkSession, data_dir: Folders, table: str
) -> tuple[list[str], list[str]]:
    """Return the table's plain Parquet paths and the paths of its committed imports."""
    parquet_paths, import_paths = [], []
    for folder in dict.fromkeys([data_dir] if isinstance(data_dir, str) else data_dir):
        if SharedPath(spark, f"{folder}/{table}.parquet").exists():
            parquet_paths.append(f"{folder}/{table}.parquet")
        for commit in CommitStore(spark, f"{folder}/{table}").commits():
            if commit.label != APPEND:
                parquet_paths, import_paths = [], []
            import_paths.append(f"{commit.path}/rows")
    if not parquet_paths and not import_paths:
        raise StorageError(f"{data_dir} holds no table {table}")
    return parquet_paths, import_paths


def read_paths(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """Read Parquet files or directories and enforce the declared schema of `table`."""
    return enforce_schema(spark.read.parquet(*map(escape_glob, paths)), table)


def read_table(spark: SparkSession, data_dir: Folders, table: str) -> DataFrame:
    """Read an input table and enforce its declared schema."""
    parquet_paths, import_paths = _resolve_table_paths(spark, data_dir, table)
    return read_paths(spark, parquet_paths + import_paths, table)


def with_source_position(table: DataFrame) -> DataFrame:
    """Add the `POSITION_COLUMNS` to a DataFrame read from Parquet."""
    file_col, row_col = POSITION_COLUMNS
    return table.withColumns(
        {file_col: col("_metadata.file_path"), row_col: col("_metadata.row_index")}
    )


def list_table_files(spark: SparkSession, data_dir: Folders, table: str) -> DataFrame:
    """List a table's files as `FILE_LISTING_SCHEMA` rows, without reading their contents."""
    parquet_paths, import_paths = _resolve_table_paths(spark, data_dir, table)
    df = spark.read.load(
        list(map(escape_glob, parquet_paths + import_paths)),
        "binaryFile",
        recursiveFileLookup=True,
    )
    return df.select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, data_dir: Folders, table: str) -> str:
    """Return a short hash of a table's file metadata for change detection."""
    digest = coalesce(bit_xor(xxhash64("path", "length", "modificationTime")), lit(0))
    return list_table_files(spark, data_dir, table).select(F.hex(digest)).first()[0]


def stream_table(
    spark: SparkSession, data_dir: Folders, table: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read `<table>.parquet` as a file stream, in micro-batches of up to about `batch_bytes`.

    A file stream cannot distinguish committed imports from uncommitted ones, so tables with imports are rejected.
    """
    parquet_paths, import_paths = _resolve_table_paths(spark, data_dir, table)
    if import_paths or len(parquet_paths) > 1:
        raise StorageError(
            f"a stream follows one {table}.parquet, and would miss the other rows in {data_dir}"
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(to_glob_pattern(parquet_paths[0]))

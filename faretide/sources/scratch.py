"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that several steps read is written once as Parquet. Unlike a cache, it survives executor
loss, supports column pruning in later steps, and gives Spark size statistics for
join planning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faretide.errors import StorageError
from faretide.sources.files import TemporaryFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# A StructType or a DDL string.
Schema = StructType | str

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate tables, which is the session's checkpoint directory.

    In local mode, fall back to the SQL warehouse directory if no checkpoint directory is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise StorageError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary directory that lasts until the enclosing `scratch_scope` or the application ends."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Long-running applications should wrap each unit of work in a scope. DataFrames built inside the
    block must be written or collected before it exits.
    """
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def write_and_read(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int
) -> DataFrame:
    """Write a new Parquet table with the given writer `options` and return a DataFrame over the written files."""
    frame.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.select(*frame.columns) if partition_by else stored_df


def materialize(frame: DataFrame, **options: int) -> DataFrame:
    """Eagerly compute `frame` and truncate its lineage. `options` are passed to the Parquet writer."""
    return write_and_read(
        frame, f"{create_scratch_folder(frame.sparkSession)}/rows", **options
    )


def inline(frame: DataFrame) -> DataFrame:
    """Collect a DataFrame with a small, fixed row count and embed its rows in the query plan."""
    return inline_table(frame.sparkSession, frame.collect(), frame.schema)


def get_observed_metrics(
    observation: Observation, recompute: Callable[[], DataFrame]
) -> dict:
    """Return the metrics observed during a completed action.

    Spark loses them when it eliminates an empty stage. In that case, fall back to `recompute`.
    """
    if observation._jo.getRow().length():
        return observation.get
    return recompute().first().asDict()


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few flat rows. Using Arrow keeps Python workers out of the plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

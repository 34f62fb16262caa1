"""Prepare a DataFrame for a write partitioned by one column."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from faretide.session import default_settings

# Each task sorts its rows by the partition column before writing. This many rides take about 250 MB.
ROWS_PER_TASK = 750_000
# Shuffle if the output files would average fewer rows than this. A full task can therefore write a few
# months of date partitions without a shuffle, regardless of input order.
LEAST_ROWS_PER_FILE = 5_000


@contextmanager
def arranged_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield the rows of a file scan, ready for a write partitioned by `column` inside the block.

    Input splits are sized to sort without spilling. The shuffle is skipped if the output files are large enough
    without it, as when the input is roughly sorted or the column has low cardinality. Otherwise the rows are
    rebalanced, which keeps the file count per value low and splits a skewed value across tasks.
    """
    spark, row_count = rows.sparkSession, rows.count()
    splits = max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    with default_settings(
        spark,
        (
            {"spark.sql.files.minPartitionNum": str(splits)}
            if row_count > ROWS_PER_TASK
            else {}
        ),
    ):
        output_files_df = rows.select(spark_partition_id(), column).distinct()
        skip_shuffle = (
            row_count >= LEAST_ROWS_PER_FILE
            and row_count >= LEAST_ROWS_PER_FILE * output_files_df.count()
        )
        yield rows if skip_shuffle else rows.hint("rebalance", column)

"""Deduplicate a stream whose keys may be heavily skewed within a micro-batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one complete row per key, in the micro-batch where the key first appears.

    A streaming `dropDuplicates` has no map-side step, so it would shuffle a burst of redeliveries to
    the single task that owns their key. To avoid this skew, each Arrow batch is deduplicated
    locally before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(batch.num_rows)}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )

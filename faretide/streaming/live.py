"""Write streams to tables under `live/` in a warehouse.

Each query resumes from its checkpoint on restart. Aggregations emit the new value of every key
updated in a micro-batch, so replays are idempotent: they upsert the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from faretide.schemas import TIMESTAMP_NTZ
from faretide.session import default_settings
from faretide.sources.keyed import KeyedTable
from faretide.sources.store import CommitStore

# The number of hash buckets for a live table that has no timestamp key.
NUM_BUCKETS = 64
# Defaults that the session can override. State that never expires must be kept off the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """Running streaming queries and the table they maintain."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the queries terminate, then return the table. If one fails, all are stopped."""
        try:
            # Poll each query in turn so that a failure is raised while the others are still running.
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. They resume from their checkpoints when restarted."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class LiveFolder:
    """Table and checkpoint locations and trigger settings for streaming queries.

    With an `interval` such as "1 minute", queries run until stopped. Without one, they process the
    available input and terminate, which suits scheduled runs. A table's overlays are compacted whenever
    a reader would have to merge `max_overlays` of them.
    """

    spark: SparkSession
    warehouse: str
    interval: str | None = None
    max_overlays: int = 50

    def table(self, name: str, keys: Sequence[str], schema: StructType) -> KeyedTable:
        """Return a keyed table, partitioned by date if a key is a timestamp, otherwise by a hash of the first key."""
        date_exprs = [
            col(key).cast("date")
            for key in keys
            if schema[key].dataType == TIMESTAMP_NTZ
        ]
        partition_expr = (
            date_exprs[0] if date_exprs else pmod(xxhash64(keys[0]), lit(NUM_BUCKETS))
        )
        return KeyedTable(
            CommitStore(self.spark, f"{self.warehouse}/live/{name}"),
            keys,
            schema,
            partition_expr,
        )

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> LiveTable:
        """Append a stream to a Parquet table with exactly-once semantics."""
        path = f"{self.warehouse}/live/{name}"
        writer = stream_df.writeStream.format("parquet").option("path", path)
        query = self.start(name, writer.partitionBy(list(partition_by)))
        return LiveTable(
            [query], lambda: self.spark.read.schema(stream_df.schema).parquet(path)
        )

    def upsert(
        self,
        name: str,
        stream_df: DataFrame,
        keys: Sequence[str],
        then: Callable[[DataFrame], None] | None = None,
    ) -> LiveTable:
        """Upsert a streaming aggregation into a table. `then` is called with each micro-batch after it is committed."""
        table = self.table(name, keys, stream_df.schema)

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            stored_df = table.upsert(batch_df)
            table.fold(self.max_overlays)
            if then:
                then(stored_df)

        query = self.start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return LiveTable([query], table.read)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from its checkpoint, using the RocksDB state store by default."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.warehouse}/checkpoints/{name}"
        )
        # A query copies the session config when it starts, so the config can be restored right afterwards.
        with default_settings(self.spark, STATE_STORE_CONF):
            return writer.start()

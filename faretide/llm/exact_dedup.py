"""Incremental exact deduplication of a document folder, using stateful streaming and built-in functions.

1. A stateless stream logs each incoming row's id, SHA-256 digest and locator (file and row index).
2. A stateful stream over that log stores the id and locator of the first row seen for each digest,
   called the anchor. The state is in RocksDB, never expires and holds no text.
3. Any other row with the same digest is a duplicate candidate. Its text and the anchor's are fetched by
   locator and compared in full, so a hash collision never merges different texts.

Both streams are checkpointed. Later runs read only new files and the existing files that contain
the anchors of new candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StructType

from faretide.llm.rows import WHITESPACE
from faretide.llm.stages import salted_join, store
from faretide.session import default_settings
from faretide.sources.scratch import create_scratch_folder, scratch_scope
from faretide.sources.store import CommitStore
from faretide.sources.tables import to_glob_pattern, escape_glob
from faretide.streaming.live import LiveFolder

# `variant` is null when the text matches the anchor's. On a hash collision it holds the text itself.
_DEDUP_RESULT_SCHEMA = "doc_id long, digest string, locator struct<file: string, row: long>, variant string"
# By default, RocksDB preallocates megabytes of disk per partition, regardless of state size.
_NO_PREALLOCATION_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes an empty string."""
    # The pattern skips single spaces, which are by far the most common case.
    return regexp_replace(
        coalesce(text, lit("")), rf"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))", " "
    )


def sha256(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded text."""
    return sha2(text, 256)


def _row_locator() -> Column:
    # Normalise local file URIs, which have one or three slashes depending on the reader.
    file = regexp_replace("_metadata.file_path", "^file:/+", "file:/")
    return struct(file.alias("file"), col("_metadata.row_index").alias("row")).alias(
        "locator"
    )


def _dedup_sort_keys() -> list[Column]:
    return [col("doc_id").isNull().alias("unnumbered"), col("doc_id"), col("locator")]


@dataclass(frozen=True)
class ExactDedup:
    """Finds exact duplicate texts in the Parquet files at `source`, storing its state in the shared `folder`.

    Files may be added to the source but must not change. Texts are compared after `collapse_whitespace`,
    so null and empty texts are equal. Each duplicate group keeps the row with the smallest id, with nulls
    last and ties broken by file and row order. Extra columns are not read.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> None:
        """Deduplicate the documents added since the last call. Call it again to recover from a crash."""
        live = LiveFolder(self.spark, self.folder)
        source_stream = self.spark.readStream.schema(self._schema).parquet(
            to_glob_pattern(self.source)
        )
        digest = self.digest(collapse_whitespace(col("text"))).alias("digest")
        new_docs = source_stream.select(
            col("doc_id").cast("long"), digest, _row_locator()
        )
        live.append("arrivals", new_docs).wait()

        log_stream = self.spark.readStream.schema(new_docs.schema).parquet(
            f"{self.folder}/live/arrivals"
        )
        # This is the micro-batch timestamp, which is stable across replays, so an anchor never changes.
        timestamped = log_stream.withColumn("arrived", current_timestamp())
        anchors = timestamped.groupBy("digest").agg(
            F.min(struct("arrived", *_dedup_sort_keys())).alias("anchor")
        )
        updates = log_stream.unionByName(anchors, allowMissingColumns=True)
        with default_settings(self.spark, _NO_PREALLOCATION_CONF):
            query = live.start(
                "anchors",
                updates.writeStream.outputMode("update").foreachBatch(self._judge),
            )
        query.awaitTermination()

    def groups(self) -> DataFrame:
        """Return one row per processed document: doc_id, keep_id, group_size, kept and digest."""
        results = self._verdicts.read_all("rows", _DEDUP_RESULT_SCHEMA).withColumn(
            "content", struct("digest", "variant")
        )
        duplicate_groups = store(
            results.groupBy("content")
            .agg(
                count("*").alias("group_size"),
                F.min(struct(*_dedup_sort_keys())).alias("keeper"),
            )
            .filter(col("group_size") > 1)
        )
        is_unique = col("keeper").isNull()
        return salted_join(
            results, duplicate_groups, ["content"], "locator", "left"
        ).select(
            "doc_id",
            when(is_unique, col("doc_id"))
            .otherwise(col("keeper.doc_id"))
            .alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (is_unique | (col("keeper.locator") == col("locator"))).alias("kept"),
            "digest",
        )

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self.source).select("doc_id", "text").schema

    @property
    def _verdicts(self) -> CommitStore:
        return CommitStore(self.spark, f"{self.folder}/verdicts")

    def _judge(self, updates: DataFrame, batch_id: int) -> None:
        """Commit a deduplication result for each document in a micro-batch, using the anchor for its digest."""
        with scratch_scope():
            # State is only committed when the batch is consumed, so replayed batches must be read too.
            path = f"{create_scratch_folder(self.spark)}/updates"
            updates.write.parquet(path)
            if self._verdicts.is_at(f"batch-{batch_id}"):
                return
            updates = self.spark.read.schema(updates.schema).parquet(path)
            new_docs = updates.filter(col("anchor").isNull()).drop("anchor")
            results = new_docs.join(
                self._collisions(updates, new_docs), "locator", "left"
            )
            self._verdicts.replace(
                results.select("doc_id", "digest", "locator", "variant"),
                f"batch-{batch_id}",
            )

    def _collisions(self, updates: DataFrame, new_docs: DataFrame) -> DataFrame:
        """Return the locator and normalised text of each duplicate candidate whose text differs from its anchor's."""
        candidate_digests = store(
            updates.groupBy("digest")
            .agg(
                count("locator").alias("group_size"),
                F.max("locator").alias("last_arrival"),
                F.max("anchor.locator").alias("anchor"),
            )
            .filter((col("group_size") > 1) | (col("last_arrival") != col("anchor")))
            .drop("last_arrival")
        )
        candidates = salted_join(
            new_docs, candidate_digests, ["digest"], "locator"
        ).filter(col("locator") != col("anchor"))
        anchors = candidate_digests.select(
            col("anchor").alias("locator"), "digest", "group_size"
        )
        fetched = self._fetch(
            store(
                anchors.unionByName(
                    candidates.select("locator", "digest"), allowMissingColumns=True
                )
            )
        )

        is_anchor = col("group_size").isNotNull()
        anchor_texts = fetched.filter(is_anchor).select(
            "digest", "group_size", col("text").alias("original")
        )
        text_pairs = salted_join(
            fetched.filter(~is_anchor).drop("group_size"),
            anchor_texts,
            ["digest"],
            "locator",
        )
        collisions = text_pairs.filter(col("text") != col("original"))
        return store(collisions.select("locator", col("text").alias("variant")))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the normalised text for each locator, reading only the referenced files."""
        files = [
            escape_glob(unquote(file))
            for (file,) in locators.select("locator.file").distinct().collect()
        ]
        if not files:
            return locators.withColumn("text", lit(""))
        docs = self.spark.read.schema(self._schema).parquet(*files)
        texts = docs.select(_row_locator(), coalesce("text", lit("")).alias("text"))
        missing_doc_error = raise_error(
            concat(lit("a document has gone from "), col("locator.file"))
        )
        fetched = locators.join(texts.hint("merge"), "locator", "left")
        return store(
            fetched.withColumn(
                "text", collapse_whitespace(coalesce("text", missing_doc_error))
            )
        )

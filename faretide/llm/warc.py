"""Write pages as a sharded, reproducible set of WARC files, and read them back.

Pages are range-partitioned into shards and sorted by id. One task writes each shard, rolling to a new file
when the compressed size would exceed a limit. Ids, headers and digests are derived from the pages, and range
boundaries from their hashes, so the same pages and settings always produce byte-identical output,
regardless of input partitioning or task retries.

Files are written under temporary names and then renamed. The manifest is committed last, also by a
rename. Readers only open files listed in the manifest, so the archive becomes visible atomically.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc_nulls_last,
    length,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faretide.errors import DataQualityError, StorageError
from faretide.llm.rows import row_key
from faretide.llm.stages import eager_shuffle_cleanup, salted_join, store
from faretide.llm.task_files import StagedFile, open_file
from faretide.llm.warc_records import RESPONSE, format_record, parse_records
from faretide.llm.workers import MAX_BATCH_BYTES, prepare_workers
from faretide.session import shuffle_partitions
from faretide.sources.files import SharedPath

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(
            ["url", "record_id", "record_type", "refers_to", "payload_digest"],
            pa.string(),
        ),
        "payload": pa.binary(),
    }
)

# Approximate number of keys sampled per shard to choose range boundaries. Sampling is weighted by record size.
_KEYS_PER_SHARD = 40
_HEADER_BYTES = 500


@dataclass(frozen=True)
class WarcWriter:
    """Writes a WARC archive whose bytes are fully determined by the pages and these settings.

    `shards` defaults to the session's shuffle partitions. A file exceeds `max_file_bytes` only if it holds a
    single record. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records. All records are timestamped with `date`.
    """

    shards: int | None = None
    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6

    def write(self, pages: DataFrame, folder: str) -> DataFrame:
        """Write one record per row to `folder`, which must not already contain an archive, and return the manifest.

        The payload is the UTF-8 encoded html, or empty if it is null. Duplicate rows each get a record. A page
        with a null id becomes the response only if no page with the same payload has an id. Empty input produces
        an archive with no data files, and extra columns are ignored.
        """
        spark = pages.sparkSession
        prepare_workers(spark)
        manifest = SharedPath(spark, f"{folder}/manifest")
        staging_path = f"{folder}/_temporary/manifest-{uuid.uuid4().hex}"
        if manifest.exists():
            raise StorageError(f"{folder} already holds an archive")
        payload = coalesce("html", lit("")).cast("binary").alias("payload")
        records = pages.select(
            row_key("page_id", "url", "html").alias("key"), "url", payload
        )
        index = store(
            records.select(
                "key",
                length("payload").alias("bytes"),
                sha2("payload", 256).alias("digest"),
            )
        )
        boundaries = _compute_shard_boundaries(
            index, self.shards or shuffle_partitions(spark)
        )

        @arrow_udf("int")
        def assign_shard(keys: pa.Array) -> pa.Array:
            return pa.array(
                [
                    bisect_right(boundaries, tuple(key.values()))
                    for key in keys.to_pylist()
                ],
                pa.int32(),
            )

        # A marker row referencing the original record sorts just before its page, so payloads are shuffled only once.
        rows = records.unionByName(self._originals(index), allowMissingColumns=True)
        sharded = rows.withColumn("shard", assign_shard("key")).repartitionById(
            len(boundaries) + 1, "shard"
        )
        sorted_rows = sharded.sortWithinPartitions("key", desc_nulls_last("original"))
        write_shards = partial(
            self._write_shards, SharedPath(spark, folder).qualified()
        )
        with eager_shuffle_cleanup(spark):
            sorted_rows.mapInArrow(
                write_shards, from_arrow_schema(MANIFEST_SCHEMA)
            ).write.json(staging_path)
        if not SharedPath(spark, staging_path).rename(manifest):
            raise StorageError(
                f"another job wrote an archive to {folder} in the meantime"
            )
        return read_manifest(spark, folder)

    def _originals(self, index: DataFrame) -> DataFrame:
        """Map each page with a duplicate payload of at least `min_revisit_bytes` to its response record's key."""
        candidates = index.where(col("bytes") >= self.min_revisit_bytes)
        original_key = F.max(struct(~col("key.unnumbered"), "key"))["key"].alias(
            "original"
        )
        payload_groups = candidates.groupBy("digest").agg(
            F.count("*").alias("group_size"), original_key
        )
        duplicate_groups = store(payload_groups.where(col("group_size") > 1))
        return salted_join(candidates, duplicate_groups, ["digest"], "key").select(
            "key", "original"
        )

    def _write_shards(
        self, folder: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            file, entries = _ArchiveFile(folder), []
            for member in self._members(shard_rows):
                if file.records and file.bytes + len(member) > self.max_file_bytes:
                    entries.append(file.commit(shard, len(entries)))
                    file = _ArchiveFile(folder)
                file.append(member)
            yield pa.RecordBatch.from_pylist(
                [*entries, file.commit(shard, len(entries))], MANIFEST_SCHEMA
            )

    def _members(self, rows: Iterable[dict]) -> Iterator[bytes]:
        """Yield each page's record as a separate gzip member, so readers can seek to any record."""
        for key, key_rows in groupby(rows, itemgetter("key")):
            page_id = None if key["unnumbered"] else key["number"]
            original_id = None
            occurrence_counter = count()
            for row in key_rows:
                if row["original"]:
                    original_id = _record_id(row["original"], 0)
                    continue
                record_id = _record_id(key, next(occurrence_counter))
                refers_to = None if original_id == record_id else original_id
                record = format_record(
                    record_id, self.date, page_id, row["url"], row["payload"], refers_to
                )
                yield gzip.compress(record, self.compression_level, mtime=0)


class _ArchiveFile:
    def __init__(self, folder: str):
        self._file = StagedFile(folder)
        self._hash = hashlib.sha256()
        self.records = self.bytes = 0

    def append(self, member: bytes) -> None:
        self._file.stream.write(member)
        self._hash.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def commit(self, shard: int, file_index: int) -> dict:
        """Publish the file with its content hash in the name, so it never overwrites different content."""
        name = f"{shard:06d}-{file_index:05d}-{self._hash.hexdigest()[:16]}.warc.gz"
        self._file.commit(name)
        return {
            "file": name,
            "records": self.records,
            "bytes": self.bytes,
            "sha256": self._hash.hexdigest(),
        }


def _record_id(key: dict, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, [*key.values(), occurrence]))).urn}>"


def _compute_shard_boundaries(index: DataFrame, n_shards: int) -> list[tuple]:
    """Return the lower-bound key of every shard after the first, chosen to roughly balance bytes per shard."""
    weight = col("bytes") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    hash_fraction = pmod(xxhash64("key"), lit(1 << 52)) / (1 << 52)
    sample = (
        index.where(hash_fraction < weight * (_KEYS_PER_SHARD * n_shards / total_bytes))
        .select("key.*")
        .distinct()
    )
    keys = sorted(map(tuple, sample.collect()))
    return (
        sorted({keys[len(keys) * shard // n_shards] for shard in range(1, n_shards)})
        if keys
        else []
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's manifest, which lists each file with its record count, size and SHA-256."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{folder}/manifest"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as `RECORD_SCHEMA` rows, verifying digests and manifest counts. Revisits have no payload."""
    prepare_workers(spark)
    read_files = partial(_read_files, SharedPath(spark, folder).qualified())
    files = read_manifest(spark, folder).repartitionByRange(
        shuffle_partitions(spark), "file"
    )
    return files.mapInArrow(read_files, from_arrow_schema(RECORD_SCHEMA))


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, buffered_bytes, n_records = [], 0, 0
        with open_file(f"{folder}/{entry['file']}") as raw, gzip.open(raw) as stream:
            for n_records, record in enumerate(parse_records(stream), 1):
                buffer.append(record)
                buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
                if buffered_bytes >= MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        if n_records != entry["records"]:
            raise DataQualityError(
                f"{entry['file']} holds {n_records} records, not the manifest's {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a `response` struct of `columns`, taken from the record itself or, for a revisit, the referenced response.

    `records` is scanned several times, so it should be materialized.
    """
    responses = records.where(col("record_type") == RESPONSE).withColumn(
        "response", struct(*columns)
    )
    revisits = records.where(col("record_type") != RESPONSE)
    group_sizes = store(
        revisits.groupBy("refers_to").agg(F.count("*").alias("group_size"))
    )
    originals = group_sizes.join(
        responses.select(col("record_id").alias("refers_to"), "response"), "refers_to"
    )
    resolved = salted_join(
        revisits, originals, ["refers_to"], "record_id", "left", group_sizes
    )
    return responses.unionByName(resolved.drop("group_size"))

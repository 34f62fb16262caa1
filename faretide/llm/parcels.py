"""Shuffle columns of small integers as one compressed binary payload per destination.

Shuffling one Spark row per token would take several times as many bytes.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faretide.llm.words import lengths_to_offsets, run_start_mask

PAYLOAD_SCHEMA = "shard int, parcel binary"

_CODEC = "zstd"
# Payload header: column count and row count. Column header: minimum value, sorted flag and byte width.
_HEADER = struct.Struct("<BI")
_COLUMN_HEADER = struct.Struct("<q?B")


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialise equal-length columns of non-negative integers into a compressed payload.

    Sorted columns are delta-encoded. Each byte plane of a column is compressed separately.
    """
    parts = [_HEADER.pack(len(columns), len(columns[0]))]
    for column in columns:
        min_value = int(column.min()) if len(column) else 0
        values = column - min_value
        is_sorted = bool((column[1:] >= column[:-1]).all())
        if is_sorted:
            np.subtract(column[1:], column[:-1], out=values[1:])
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        parts.append(_COLUMN_HEADER.pack(min_value, is_sorted, width))
        for shift in range(0, 8 * width, 8):
            compressed = pa.compress(
                (values >> shift).astype(np.uint8), _CODEC, asbytes=True
            )
            parts += [len(compressed).to_bytes(4, "little"), compressed]
    return b"".join(parts)


def unpack(payload: bytes) -> np.ndarray:
    """Deserialise a payload from `pack` into a matrix with one row per packed column."""
    return _unpack_into(np.zeros(_HEADER.unpack_from(payload), "<i8"), payload)


def _unpack_into(columns: np.ndarray, payload: bytes) -> np.ndarray:
    """Deserialise a payload into `columns`, which must be zero-filled and match the payload's shape."""
    read = io.BytesIO(payload[_HEADER.size :]).read
    for column in columns:
        min_value, is_sorted, width = _COLUMN_HEADER.unpack(read(_COLUMN_HEADER.size))
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            compressed = read(int.from_bytes(read(4), "little"))
            plane[:] = np.frombuffer(
                pa.decompress(compressed, len(column), _CODEC), np.uint8
            )
        if is_sorted and width:
            np.cumsum(column, out=column)
        if min_value:
            column += min_value
    return columns


@dataclass(frozen=True)
class ShardRouter:
    """Routes values to shards by hash partitioning.

    A batch is split at most `fan_out` ways, which keeps payloads large regardless of the shard count.
    With more shards than that, each payload covers a shard range and is merged and split again in later shuffles.
    """

    shards: int
    fan_out: int = 512

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to a shard id."""
        hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return (hashes >> np.uint64(32)).astype(np.int64) % self.shards

    def send(self, keys: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Partition rows by key and pack them into a `PAYLOAD_SCHEMA` batch for the first routing stage."""
        return _pack_by_shard_range(self.shard_of(keys), columns, self._spans()[0])

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Run the remaining routing stages until each payload targets a single shard."""
        for span in self._spans()[1:]:
            payloads = repartition_by_shard(payloads).mapInArrow(
                partial(_reroute_payloads, span), PAYLOAD_SCHEMA
            )
        return payloads

    def _spans(self) -> list[int]:
        """Return the number of shards a payload covers at each routing stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def repartition_by_shard(payloads: DataFrame) -> DataFrame:
    """Rebalance payloads by shard and sort within partitions. Spark splits a skewed shard across tasks."""
    return payloads.hint("rebalance", "shard").sortWithinPartitions("shard")


def iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by shard and yield (shard id, payloads) pairs."""
    for batch in batches:
        for shard in pc.unique(batch["shard"]):
            yield shard.as_py(), batch.filter(pc.equal(batch["shard"], shard))


def decode_payloads(payloads: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Decode and concatenate fully routed payloads, dropping the shard offset column."""
    return _unpack_payloads(payloads)[1:]


def empty_payload(n_columns: int) -> bytes:
    """Return a payload with no rows, in the format `decode_payloads` expects."""
    return pack([np.zeros(0, np.int64)] * (n_columns + 1))


def _unpack_payloads(payloads: pa.RecordBatch | pa.Table) -> np.ndarray:
    packed = payloads["parcel"].to_pylist()
    n_columns, lengths = zip(*map(_HEADER.unpack_from, packed))
    columns = np.zeros((n_columns[0], sum(lengths)), "<i8")
    for payload, start, length in zip(packed, lengths_to_offsets(lengths), lengths):
        _unpack_into(columns[:, start : start + length], payload)
    return columns


def _reroute_payloads(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_shard, payloads in iter_shard_batches(batches):
        shard_offsets, *columns = _unpack_payloads(payloads)
        yield _pack_by_shard_range(first_shard + shard_offsets, columns, span)


def _pack_by_shard_range(
    shards: np.ndarray, columns: Sequence[np.ndarray], span: int
) -> pa.RecordBatch:
    """Pack one payload per range of `span` shards. Its first column holds each row's shard offset in the range."""
    range_ids, shard_offsets = map(_downcast, np.divmod(shards, span))
    order = np.argsort(range_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(range_ids[order]))
    columns = [_downcast(column).take(order) for column in (shard_offsets, *columns)]
    payloads = [
        pack([column[start:end] for column in columns])
        for start, end in pairwise([*starts, len(order)])
    ]
    first_shards = range_ids[order[starts]].astype(np.int32) * span
    return pa.record_batch(
        {"shard": first_shards, "parcel": pa.array(payloads, pa.binary())}
    )


def _downcast(column: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them, so more fit in the CPU cache."""
    return column.astype(np.min_scalar_type(column.max(initial=0)))

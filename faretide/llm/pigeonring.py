"""Match near-duplicate 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints are within Hamming distance d,
then from some starting segment every chain of l segments contains at most l * d / m differing bits.
With m = 2d + 1 the first two segments of that chain are equal, so they serve as a bucket key. Within a
bucket, the longer chains prune candidate pairs before their full Hamming distance is computed.

The members of a bucket can differ only in its non-key bits. An oversized bucket is therefore
split recursively with a new ring over those bits, without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    collect_list,
    count,
    from_json,
    lit,
    map_from_arrays,
    posexplode,
    struct,
)

from faretide.llm.stages import salted_join, store
from faretide.llm.workers import prepare_workers

_ALL_BITS = -1
# Bucket key: ring bitmask (`free`), chain `start`, non-key bitmask (`rest`) and values of all other bits (`shared`).
_BUCKET_KEYS = ["free", "start", "rest", "shared"]


@cache
def chain_masks(free: int, start: int, segments: int) -> tuple[int, ...]:
    """Return signed bitmasks for the chains of length 1 to `segments` from `start` in the ring over `free`."""
    bits = [
        bit for bit in [*(1 << shift for shift in range(63)), -(1 << 63)] if free & bit
    ]
    ring = [
        sum(bits[n * len(bits) // segments : (n + 1) * len(bits) // segments])
        for n in range(segments)
    ]
    return tuple(accumulate(ring[start:] + ring[:start], or_))


@dataclass(frozen=True)
class Pigeonring:
    """Finds all fingerprints within `max_distance` bits of each other, comparing at most `max_bucket` at a time."""

    max_distance: int = 2
    max_bucket: int = 1024

    @property
    def segments(self) -> int:
        """The number of segments in a ring."""
        return 2 * self.max_distance + 1

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return edges that span the near-duplicate components, given one `node` per distinct `fingerprint`.

        Each task emits a spanning forest of its matches rather than every matching pair.
        """
        prepare_workers(nodes.sparkSession)
        node_type = nodes.schema["node"].dataType.simpleString()
        members = nodes.select(
            "node", "fingerprint", lit(_ALL_BITS).cast("long").alias("free")
        )
        rings = [_ALL_BITS]
        # A ring needs at least one free bit per segment. Buckets with fewer are small anyway.
        is_oversized = (col("group_size") > self.max_bucket) & (
            bit_count("rest") >= self.segments
        )
        forests = []
        while rings:
            entries = self._entries(members, rings)
            sizes = store(
                entries.groupBy(*_BUCKET_KEYS)
                .agg(count("*").alias("group_size"))
                .filter("group_size > 1")
            )
            entries = salted_join(entries, sizes, _BUCKET_KEYS, "fingerprint")
            members_agg = collect_list(struct("node", "fingerprint")).alias("members")
            buckets = (
                entries.filter(~is_oversized).groupBy(*_BUCKET_KEYS).agg(members_agg)
            )
            forests.append(
                buckets.mapInArrow(
                    self._forests, f"node {node_type}, leader {node_type}"
                )
            )
            # The possible ring masks do not depend on the data, so this collect is bounded.
            rings = [
                mask
                for (mask,) in sizes.filter(is_oversized)
                .select("rest")
                .distinct()
                .collect()
            ]
            if rings:
                oversized_df = entries.filter(is_oversized).select(
                    "node", "fingerprint", col("rest").alias("free")
                )
                members = store(oversized_df.distinct())
        return reduce(DataFrame.unionByName, forests)

    def _entries(self, members: DataFrame, rings: list[int]) -> DataFrame:
        """Explode each member into one row per starting segment of its ring, adding the bucket key columns."""
        starts = range(self.segments)
        key_len = min(2, self.segments)
        masks = [
            [
                free & ~chain_masks(free, start, self.segments)[key_len - 1]
                for start in starts
            ]
            for free in rings
        ]
        masks_by_ring = map_from_arrays(
            from_json(lit(str(rings)), "array<long>"),
            from_json(lit(str(masks)), "array<array<long>>"),
        )
        entries = members.select(
            "*", posexplode(masks_by_ring[col("free")]).alias("start", "rest")
        )
        return entries.withColumn(
            "shared", col("fingerprint").bitwiseAND(bitwise_not("rest"))
        )

    def _forests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            bucket_ids = pc.list_parent_indices(batch["members"]).to_numpy()
            rings = zip(
                batch["free"].to_numpy().tolist(), batch["start"].to_numpy().tolist()
            )
            chains = np.array(
                [chain_masks(free, start, self.segments) for free, start in rings],
                np.int64,
            )
            roots = np.arange(len(members))
            for left, right in self._linked_pairs(
                members.field("fingerprint").to_numpy(), bucket_ids, chains
            ):
                _union_sets(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(members)))
            nodes = members.field("node")
            yield pa.record_batch(
                {"node": nodes.take(non_roots), "leader": nodes.take(roots[non_roots])}
            )

    def _linked_pairs(
        self, fingerprints: np.ndarray, bucket_ids: np.ndarray, chains: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching index pairs by comparing bucket members at increasing offsets, vectorised across buckets."""
        max_offsets = (
            np.searchsorted(bucket_ids, bucket_ids, "right")
            - np.arange(len(bucket_ids))
            - 1
        )
        active = np.arange(len(bucket_ids))
        for offset in range(1, max_offsets.max(initial=0) + 1):
            left = active = active[max_offsets[active] >= offset]
            diff_bits = fingerprints[left] ^ fingerprints[left + offset]
            for length in range(3, self.segments):
                threshold = length * self.max_distance // self.segments
                is_candidate = (
                    _bit_count(diff_bits & chains[bucket_ids[left], length - 1])
                    <= threshold
                )
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            left = left[_bit_count(diff_bits) <= self.max_distance]
            yield left, left + offset


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every member points to its set's smallest index."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents

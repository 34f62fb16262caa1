"""A keyed table that applies upserts with merge-on-read instead of rewriting its data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from faretide.operators.dedup import first_per_key
from faretide.operators.sifting import bloom_filter_join
from faretide.sources.files import SharedPath
from faretide.sources.partitioned import arranged_by
from faretide.sources.scratch import Schema, inline_table
from faretide.sources.store import Commit, CommitStore

UPSERT = "upsert"
_PARTITION_COLUMN = "part"
# `fold` rewrites a layer only if the newer layers total at least this fraction of its size.
_COMPACTION_THRESHOLD = 0.5
# Spark broadcasts the keys of overlays up to this size. Larger ones could trigger a shuffle of all base rows.
SMALL_OVERLAY_BYTES = 2 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as base files partitioned by `part` plus overlays of later upserts.

    The cost of an upsert is proportional to the rows it changes. Reads need an anti join over the affected
    partitions until `compact` rewrites them. Keys and partition values must be non-null, and partitions
    must be few enough to list, such as dates or hash buckets.
    """

    store: CommitStore
    keys: Sequence[str]
    schema: Schema
    part: Column

    def version(self, commit: Commit | None = None) -> TableVersion:
        """Return the table snapshot as of `commit`, which defaults to the latest commit."""
        commit = commit or next(self.store.newest_first(), None)
        return (
            TableVersion(self, **commit.read_note("layout"))
            if commit
            else TableVersion(self)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.version().read()

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert `rows` and return them as stored. Keys must be unique and must not change partition."""
        with self.store.commit(UPSERT) as commit:
            self.version().with_overlay(commit, rows).save(commit)
        return commit.read("changes", self.schema)

    def compact(self) -> None:
        """Merge all overlays into the base files by rewriting the affected partitions."""
        if self.version().overlays:
            with self.store.commit("compact") as commit:
                self.version().compacted(commit).save(commit)

    def fold(self, max_overlays: int) -> None:
        """Run size-tiered compaction once there are `max_overlays` overlays, at a cost proportional to the changes.

        Layers are merged from newest to oldest, stopping at one that is much larger than all newer ones combined.
        The affected base partitions form the last layer. Each row is therefore rewritten a logarithmic number
        of times, even if every upsert affects every partition.
        """
        if len(self.version().overlays) >= max_overlays:
            with self.store.commit("fold") as commit:
                current = self.version()
                sizes = current.layer_sizes()
                cutoffs = (
                    n
                    for n in range(2, len(sizes))
                    if sum(sizes[:n]) < _COMPACTION_THRESHOLD * sizes[n]
                )
                num_overlays = next(cutoffs, None)
                (
                    current.folded(commit, num_overlays)
                    if num_overlays
                    else current.compacted(commit)
                ).save(commit)

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        return {
            partition
            for (partition,) in rows.select(self.part.cast("string"))
            .distinct()
            .collect()
        }


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the commit holding each base partition, the overlay commits, and the partitions they affect."""

    table: KeyedTable
    parts: Mapping[str, str] = field(default_factory=dict)
    overlays: Sequence[str] = ()
    touched: Sequence[str] = ()

    def read(
        self,
        only: Callable[[DataFrame], DataFrame] = _all_rows,
        parts: Callable[[str], bool] = lambda _: True,
    ) -> DataFrame:
        """Read the partitions that match the `parts` predicate. Other partitions are pruned.

        `only` filters rows by key. It is applied before the overlays are merged, so looking up a few
        keys does not shuffle the rest of the table.
        """
        keys = list(self.table.keys)
        affected_parts = set(filter(parts, self.touched))
        unaffected_df = only(
            self._scan(set(filter(parts, self.parts)) - affected_parts)
        )
        if not affected_parts:
            return unaffected_df
        overlay_df = only(self._changes(self.overlays))
        latest_df = (
            first_per_key(overlay_df, keys, ["_age"])
            if len(self.overlays) > 1
            else overlay_df
        )
        changed_df = latest_df.drop("_age").filter(
            self.table.part.cast("string").isin(affected_parts)
        )
        base_df = only(self._scan(affected_parts & set(self.parts)))
        changed_keys_df = overlay_df.select(*keys)
        if only is _all_rows and sum(self._overlay_sizes()) > SMALL_OVERLAY_BYTES:
            unchanged_df = bloom_filter_join(
                base_df, changed_keys_df, keys, "left_anti"
            )
        else:
            unchanged_df = base_df.join(changed_keys_df, keys, "left_anti")
        return unaffected_df.unionByName(changed_df).unionByName(unchanged_df)

    def with_parts(
        self,
        commit: Commit,
        rows: DataFrame,
        sort_by: Sequence[str] = (),
        scanned: bool = False,
    ) -> TableVersion:
        """Write complete partitions to a commit, with each file sorted by `sort_by`.

        Set `scanned` if `rows` come directly from a file scan. They are then shuffled only to avoid small files.
        """
        df = rows.withColumn(_PARTITION_COLUMN, self.table.part.cast("string"))
        path = f"{commit.path}/rows"
        # Rebalancing keeps the file count per partition low and splits a skewed partition across tasks.
        with (
            arranged_by(df, _PARTITION_COLUMN)
            if scanned
            else nullcontext(df.hint("rebalance", _PARTITION_COLUMN))
        ) as output_df:
            output_df.sortWithinPartitions(_PARTITION_COLUMN, *sort_by).write.parquet(
                path, partitionBy=_PARTITION_COLUMN
            )
        written_parts = [
            name.partition("=")[2]
            for name in SharedPath(commit.spark, path).names()
            if "=" in name
        ]
        return replace(
            self, parts={**self.parts, **dict.fromkeys(written_parts, commit.name)}
        )

    def with_overlay(
        self, commit: Commit, rows: DataFrame, previous_parts: Iterable[str] = ()
    ) -> TableVersion:
        """Write changed rows to a commit as an overlay. `previous_parts` lists the partitions any rows moved out of."""
        affected_parts = {
            *self.touched,
            *previous_parts,
            *self.table.parts_of(commit.write("changes", rows)),
        }
        return replace(
            self, overlays=[*self.overlays, commit.name], touched=sorted(affected_parts)
        )

    def compacted(self, commit: Commit) -> TableVersion:
        """Rewrite the affected partitions to a commit with all overlays applied."""
        unaffected_parts = {
            part: commit_name
            for part, commit_name in self.parts.items()
            if part not in self.touched
        }
        return TableVersion(self.table, unaffected_parts).with_parts(
            commit, self.read(parts=self.touched.__contains__)
        )

    def folded(self, commit: Commit, num_overlays: int) -> TableVersion:
        """Merge the latest `num_overlays` overlays into one and write it to a commit."""
        changes_df = self._changes(self.overlays[-num_overlays:])
        commit.write(
            "changes", first_per_key(changes_df, self.table.keys, ["_age"]).drop("_age")
        )
        return replace(self, overlays=[*self.overlays[:-num_overlays], commit.name])

    def layer_sizes(self) -> list[int]:
        """Return each overlay's size in bytes, newest first, then the total size of the affected base partitions."""
        paths = self._folders(set(self.touched) & set(self.parts))
        return [
            *self._overlay_sizes(),
            sum(SharedPath(self.table.store.spark, path).size() for path in paths),
        ]

    def save(self, commit: Commit) -> None:
        """Write this snapshot's layout to the commit's metadata."""
        commit.write_note(
            "layout",
            {"parts": self.parts, "overlays": self.overlays, "touched": self.touched},
        )

    def _overlay_sizes(self) -> list[int]:
        store = self.table.store
        return [
            SharedPath(store.spark, f"{store.path}/{name}/changes").size()
            for name in reversed(self.overlays)
        ]

    def _changes(self, overlays: Sequence[str]) -> DataFrame:
        overlay_dfs = (
            self.table.store.named(name).read("changes", self.table.schema)
            for name in overlays
        )
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", lit(-i)) for i, df in enumerate(overlay_dfs)),
        )

    def _folders(self, parts: set[str]) -> list[str]:
        return [
            f"{self.table.store.path}/{self.parts[part]}/rows/{_PARTITION_COLUMN}={part}"
            for part in sorted(parts)
        ]

    def _scan(self, parts: set[str]) -> DataFrame:
        store = self.table.store
        schema = self.table.schema
        paths = self._folders(parts)
        return (
            store.spark.read.schema(schema).parquet(*paths)
            if paths
            else inline_table(store.spark, [], schema)
        )

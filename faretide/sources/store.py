"""Publish Parquet results atomically.

A job writes its tables to a new directory, validates them, and then creates a commit marker.
Readers only see directories that have a marker. A failed or stopped job therefore leaves earlier
commits intact, readers never see partial results, and nothing is ever overwritten.

    <store>/_commits/00000001/00000001.build.<token>
    <store>/00000001.build.<token>/<table>/part-*.parquet

The marker directory is created by a rename that only one writer can win. Of two concurrent writers, the slower fails.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from faretide.errors import StorageError
from faretide.sources.files import SharedPath
from faretide.sources.scratch import Schema, inline_table, write_and_read

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A directory of tables and JSON metadata files that are published together."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        """The directory name, `<number>.<label>.<token>`, which is unique across stores."""
        return self.path.rpartition("/")[2]

    @property
    def number(self) -> int:
        """The commit's 1-based sequence number within its store."""
        return int(self.name.partition(".")[0])

    @property
    def label(self) -> str:
        """The label assigned by the writer."""
        return self.name.partition(".")[2].rpartition(".")[0]

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back for validation or further processing."""
        return write_and_read(df, f"{self.path}/{table}", partition_by)

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table. Passing `schema` skips schema inference."""
        return read_commits(self.spark, [self], table, schema)

    def write_note(self, name: str, metadata: dict) -> None:
        """Write `metadata` to a JSON file and log it. Decimals and dates are serialized as strings."""
        path = f"{self.path}/{name}.json"
        payload = json.dumps(metadata, indent=2, default=str)
        SharedPath(self.spark, path).create(payload)
        log.info("%s: %s", path, payload)

    def read_note(self, name: str) -> dict:
        """Read the JSON metadata written by `write_note`."""
        return json.loads(
            SharedPath(self.spark, f"{self.path}/{name}.json").read_text()
        )


def read_commits(
    spark: SparkSession,
    commits: Sequence[Commit],
    table: str,
    schema: Schema | None = None,
) -> DataFrame:
    """Read a table from several commits in one scan. Given a schema but no commits, return an empty DataFrame."""
    if not commits:
        if schema is None:
            raise StorageError(f"nothing has been published as {table}")
        return inline_table(spark, [], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*(f"{commit.path}/{table}" for commit in commits))


@dataclass(frozen=True)
class CommitStore:
    """A directory of sequentially numbered commits.

    Read full-refresh tables from `latest()`. Read append-only tables across
    all commits with `read_all()`.
    """

    spark: SparkSession
    path: str

    def named(self, name: str) -> Commit:
        """Return the commit with the given name."""
        return Commit(self.spark, f"{self.path}/{name}")

    def newest_first(self) -> Iterator[Commit]:
        """Lazily yield the published commits, newest first. Finding the latest does not list older ones."""
        for number in range(self._count(), 0, -1):
            # A conflicting writer's marker may have been moved inside; it starts with an underscore and sorts last.
            yield self.named(self._marker(number).names()[0])

    def commits(self) -> list[Commit]:
        """Return the published commits, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self) -> Commit:
        """Return the latest published commit."""
        if not (commit := next(self.newest_first(), None)):
            raise StorageError(f"nothing has been published in {self.path}")
        return commit

    def is_at(self, label: str) -> bool:
        """Return whether the latest commit has this label, so a restarted job can skip completed work."""
        return any(commit.label == label for commit in islice(self.newest_first(), 1))

    def read_all(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read the union of a table's rows across all commits."""
        return read_commits(self.spark, self.commits(), table, schema)

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Open a new commit, which is published only if the block exits without an exception."""
        number = self._count() + 1
        commit = self.named(f"{number:08d}.{label}.{uuid.uuid4().hex[:12]}")
        yield commit
        staging_path = f"{commit.path}/_{commit.name}"
        SharedPath(self.spark, f"{staging_path}/{commit.name}").create()
        marker = self._marker(number)
        if (
            not SharedPath(self.spark, staging_path).rename(marker)
            or commit.name not in marker.names()
        ):
            raise StorageError(f"another job published to {self.path} in the meantime")
        log.info("published %s", commit.path)

    def replace(self, df: DataFrame, label: str = "replace") -> DataFrame:
        """Publish `df` as `rows`, the only table of a new commit, and return it as stored."""
        with self.commit(label) as commit:
            return commit.write("rows", df)

    def _marker(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_commits/{number:08d}")

    def _count(self) -> int:
        """Count the commits by exponential search, which relies on commit numbers having no gaps."""
        upper = 1
        while self._marker(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._marker(n).exists(),
            )
            - 1
        )

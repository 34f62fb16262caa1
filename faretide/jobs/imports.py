"""Import delivered CSV files, loading each file atomically and exactly once."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from faretide.cleaning import ColumnParser, parse_columns
from faretide.concurrency import run_concurrently
from faretide.functions import parsing
from faretide.functions.arithmetic import total
from faretide.operators.dedup import first_per_key
from faretide.operators.joins import join_lookup
from faretide.operators.profiling import validate_primary_key
from faretide.schemas import CSV_LINES_SCHEMA, TABLE_SCHEMAS, TEXT, ZONES_SCHEMA
from faretide.sources import csv_lines
from faretide.sources.csv_files import read_csv
from faretide.sources.files import SharedPath
from faretide.sources.scratch import inline_table, materialize, scratch_scope
from faretide.sources.store import Commit, CommitStore, read_commits
from faretide.sources.tables import APPEND

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "source string, file_name string, records bigint, bad_records bigint, "
    "first_bad_line bigint, status string, loaded_rows bigint"
)
_QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, line_text string, problem string"
)
# Commit label for an import that overwrites a keyed table with a new snapshot.
_OVERRIDE = "override"


@dataclass(frozen=True)
class Feed:
    """Configuration for a file feed: its target table and the parsers for its typed columns.

    If `key` is set, it must be non-null and unique within each file. When a key appears in several
    files, the table keeps the row from the file whose name sorts last.
    """

    source: str
    table: str
    readers: Mapping[str, ColumnParser] = field(default_factory=dict)
    key: str | None = None


# Rides are loaded as strings, deferring value validation to the cleaning step.
RIDE_FEED = Feed("rides", "stg_rides_raw")
SUPPLY_FEED = Feed(
    "supply",
    "driver_supply_snapshot",
    {
        "snapshot_time": parsing.wall_clock,
        "drivers_online": parsing.integer_literal,
        "drivers_on_trip": parsing.integer_literal,
        "drivers_idle": parsing.integer_literal,
    },
)
ZONE_FEED = Feed("zones", "zones_dim", key="zone_id")
FEEDS = {feed.source: feed for feed in (RIDE_FEED, SUPPLY_FEED, ZONE_FEED)}


class FileImport:
    """Import a feed into its target table, tracking files in a ledger and quarantining bad records.

    Each batch publishes its rows, ledger entries and bad records in one commit. Files in the
    ledger are never reprocessed, so a corrected file must be delivered under a new name.
    """

    def __init__(self, spark: SparkSession, warehouse: str, feed: Feed):
        self.spark = spark
        self.feed = feed
        self.columns = TABLE_SCHEMAS[feed.table].names
        self.store = CommitStore(spark, f"{warehouse}/{feed.table}")

    def rows(self) -> DataFrame:
        """Return the loaded records with their source `file_name`."""
        commits = self.store.commits()[-1:] if self.feed.key else self._imports()
        return read_commits(
            self.spark,
            commits,
            "rows",
            StructType(
                [CSV_LINES_SCHEMA["file_name"], *TABLE_SCHEMAS[self.feed.table]]
            ),
        )

    def ledger(self) -> DataFrame:
        """Return one row per file with its total and bad record counts and status (`loaded`, `refused` or `empty`)."""
        return read_commits(self.spark, self._imports(), "ledger", _LEDGER_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the bad records with their source, file, line and `problem`."""
        bad_records = read_commits(
            self.spark, self._imports(), "quarantine", _QUARANTINE_SCHEMA
        )
        return bad_records.select(lit(self.feed.source).alias("source"), "*")

    def account(self) -> DataFrame:
        """Return each file's status and the control totals of its stored rows, for reconciliation by the sender."""
        concatenated_text = concat_ws(
            "",
            *(
                column.name
                for column in TABLE_SCHEMAS[self.feed.table]
                if column.dataType == TEXT
            ),
        )
        control_totals = (
            count("*").alias("stored_rows"),
            F.sum(
                reduce(add, (isnull(name).cast("int") for name in self.columns))
            ).alias("null_fields"),
            F.sum(length(concatenated_text)).alias("text_chars"),
            count_if(concatenated_text.contains("\n")).alias("multiline_rows"),
        )
        files = self.ledger().select("file_name", "source", "status")
        return files.join(
            self.rows().groupBy("file_name").agg(*control_totals), "file_name", "left"
        ).fillna(0)

    def import_folder(
        self, folder: str, files_per_batch: int = 1000, quoted_line_breaks: bool = False
    ) -> None:
        """Import the files in `folder` that are not yet in the ledger, in batches.

        By default every line is a record, and large files are read in parallel splits. With
        `quoted_line_breaks`, records may span multiple lines, and each file must fit in a task's memory.
        """
        reader = csv_lines.read_records if quoted_line_breaks else csv_lines.read_lines
        with scratch_scope():
            pending_files = materialize(
                self._not_in_ledger(csv_lines.list_files(self.spark, folder))
            )
            remaining_files = pending_files
            while batch := remaining_files.orderBy("file_name").take(files_per_batch):
                is_after_batch = col("file_name") > batch[-1].file_name
                with scratch_scope():
                    lines = reader(self.spark, [file.path for file in batch])
                    files = (
                        remaining_files.filter(~is_after_batch)
                        .drop("path")
                        .join(_record_counts(lines), "file_name", "left")
                    )
                    self._import(materialize(files), lines, quoted_line_breaks)
                remaining_files = pending_files.filter(is_after_batch)

    def import_lines(self, lines: DataFrame, max_files: int | None = None) -> None:
        """Import new files from a DataFrame of `file_name`, `line_no` and `line_text`. Line 1 is the header.

        `max_files` limits the batch size; the next call resumes with the remaining files.
        """
        files = self._not_in_ledger(_record_counts(lines))
        files = materialize(
            files if max_files is None else files.orderBy("file_name").limit(max_files)
        )
        if not files.isEmpty():
            self._import(files, lines)

    def _import(
        self, files: DataFrame, lines: DataFrame, quoted_line_breaks: bool = False
    ) -> None:
        """Validate and commit a batch of files. `records` is null for an empty file with no header."""

        def select_records(selected_files: DataFrame) -> DataFrame:
            return join_lookup(
                lines.filter(col("line_no") != 1),
                selected_files.select("file_name"),
                ["file_name"],
                "left_semi",
            )

        with self.store.commit(_OVERRIDE if self.feed.key else APPEND) as commit:
            bad_records = commit.write(
                "quarantine",
                self._bad_records(select_records(files), quoted_line_breaks),
            )
            valid_files = materialize(
                files.join(
                    bad_records.select("file_name").distinct(), "file_name", "left_anti"
                )
            )
            rows = self._typed(select_records(valid_files))
            if self.feed.key:
                rows = first_per_key(
                    self.rows().unionByName(rows),
                    [self.feed.key],
                    [desc_nulls_last("file_name")],
                )
            entries = commit.write(
                "ledger",
                self._ledger_entries(files, bad_records, commit.write("rows", rows)),
            )
        status_counts = dict(entries.groupBy("status").count().collect())
        if rejected_count := status_counts.get("refused"):
            log.warning(
                "refused %d %s files; see ledger and quarantine in %s",
                rejected_count,
                self.feed.source,
                commit.path,
            )
        if empty_count := status_counts.get("empty"):
            log.warning(
                "%d %s files are empty, as after a failed upload; see %s",
                empty_count,
                self.feed.source,
                commit.path,
            )

    def _not_in_ledger(self, files: DataFrame) -> DataFrame:
        return files.join(self.ledger(), "file_name", "left_anti")

    def _imports(self) -> list[Commit]:
        return [
            commit
            for commit in self.store.commits()
            if commit.label in (APPEND, _OVERRIDE)
        ]

    def _bad_records(self, records: DataFrame, quoted_line_breaks: bool) -> DataFrame:
        if self.feed.readers or self.feed.key:
            records = csv_lines.with_fields(records, self.columns)
        problem = when(
            ~csv_lines.is_valid_record(col("line_text"), len(self.columns)),
            "bad_fields_or_quotes",
        )
        if quoted_line_breaks:
            problem = problem.when(
                csv_lines.has_unquoted_carriage_return(col("line_text")),
                "unquoted_line_break",
            )
        for name, parser in self.feed.readers.items():
            problem = problem.when(
                col(name).isNotNull() & parser(col(name)).isNull(), f"bad_{name}"
            )
        if key := self.feed.key:
            first_occurrences = materialize(
                records.groupBy("file_name", key).agg(
                    F.min("line_no").alias("first_line")
                )
            )
            records = join_lookup(records, first_occurrences, ["file_name", key])
            is_duplicate = col("line_no") > col("first_line")
            problem = problem.when(isnull(key), "null_key").when(
                is_duplicate, "repeated_key"
            )
        return records.select(*CSV_LINES_SCHEMA.names, problem.alias("problem")).filter(
            col("problem").isNotNull()
        )

    def _typed(self, records: DataFrame) -> DataFrame:
        fields = csv_lines.with_fields(records, self.columns).select(
            "file_name", *self.columns
        )
        return parse_columns(fields, self.feed.readers)

    def _ledger_entries(
        self, files: DataFrame, bad_records: DataFrame, loaded_rows: DataFrame
    ) -> DataFrame:
        combined = files.unionByName(
            bad_records.select("file_name", "line_no"), allowMissingColumns=True
        ).unionByName(
            loaded_rows.select("file_name", lit(1).alias("loaded")),
            allowMissingColumns=True,
        )
        status = (
            when(count("records") == 0, "empty")
            .when(count("line_no") > 0, "refused")
            .otherwise("loaded")
        )
        entries = combined.groupBy(
            lit(self.feed.source).alias("source"), "file_name"
        ).agg(
            total("records").alias("records"),
            count("line_no").alias("bad_records"),
            F.min("line_no").alias("first_bad_line"),
            status.alias("status"),
            total("loaded").alias("loaded_rows"),
        )
        # A keyed table's snapshot includes rows from earlier files, which already have ledger entries.
        return (
            self._not_in_ledger(entries).select(*entries.columns)
            if self.feed.key
            else entries
        )


def _record_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        count_if(col("line_no") != 1).alias("records")
    )


def import_delivery(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Import new files from a delivery (one subfolder per source) and return every file's status and control totals.

    Quoted line breaks are preserved. Files from sources not in `FEEDS` are recorded in the
    `unknown_files` ledger as `refused` or `empty` without being read.
    """
    sources = SharedPath(spark, folder).names()

    def import_feed(feed: Feed) -> DataFrame:
        importer = FileImport(spark, warehouse, feed)
        if feed.source in sources:
            importer.import_folder(f"{folder}/{feed.source}", quoted_line_breaks=True)
        return importer.account()

    def record_unknown_files() -> DataFrame:
        store = CommitStore(spark, f"{warehouse}/unknown_files")
        schema = "file_name string, source string, status string"
        entries = [
            (
                name,
                source,
                (
                    "refused"
                    if SharedPath(spark, f"{folder}/{source}/{name}").size()
                    else "empty"
                ),
            )
            for source in sources
            if source not in FEEDS
            and SharedPath(spark, f"{folder}/{source}").is_folder()
            for name in SharedPath(spark, f"{folder}/{source}").names()
        ]
        new_entries = inline_table(spark, entries, schema).join(
            store.read_all("rows", schema), ["file_name", "source"], "anti"
        )
        if not new_entries.isEmpty():
            store.replace(new_entries, APPEND)
        return store.read_all("rows", schema)

    summaries = run_concurrently(
        spark,
        *(partial(import_feed, feed) for feed in FEEDS.values()),
        record_unknown_files,
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    ).fillna(0)


def load_zones(spark: SparkSession, csv_path: str, warehouse: str) -> DataFrame:
    """Overwrite the zone dimension from a CSV file or a directory of CSV files, and return it.

    A null or duplicate `zone_id` raises `DataQualityError` and leaves the stored dimension unchanged.
    """
    with CommitStore(spark, f"{warehouse}/zones_dim").commit("load") as commit:
        zones = commit.write("rows", read_csv(spark, csv_path, ZONES_SCHEMA))
        validate_primary_key(zones, ["zone_id"])
    return zones

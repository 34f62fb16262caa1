"""The ride fact table: full builds from staging and incremental upserts from the update feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from faretide.analyses.quality import null_audit, null_counts
from faretide.cleaning import (
    RideCleaning,
    has_required_values,
    rejection_reason,
    validate_strict_types,
    parse_columns,
)
from faretide.concurrency import run_concurrently
from faretide.errors import StorageError
from faretide.functions import clock
from faretide.operators.dedup import first_per_key
from faretide.operators.imputation import fill_from_groups
from faretide.operators.outliers import Limits, nullify_out_of_range
from faretide.operators.profiling import validate_primary_key
from faretide.operators.sifting import bloom_filter_join
from faretide.schemas import (
    RIDE_COLUMNS,
    RIDE_UPDATES_SCHEMA,
    RIDES_SCHEMA,
    TEXT,
    enforce_schema,
)
from faretide.slicers import ALL_RIDES, Slice
from faretide.sources.keyed import UPSERT, KeyedTable, TableVersion
from faretide.sources.scratch import (
    inline_table,
    materialize,
    get_observed_metrics,
    scratch_scope,
)
from faretide.sources.store import Commit, CommitStore, read_commits
from faretide.sources.tables import (
    FILE_LISTING_SCHEMA,
    Folders,
    fingerprint,
    list_table_files,
    read_paths,
    read_table,
)

BUILD = "build"
_FACT_SCHEMA = StructType(
    [
        *RIDES_SCHEMA,
        RIDE_UPDATES_SCHEMA["update_id"],
        RIDE_UPDATES_SCHEMA["received_at"],
        StructField("change_type", TEXT),
    ]
)
_QUARANTINE_SCHEMA = StructType([*RIDE_UPDATES_SCHEMA, StructField("reason", TEXT)])
# Columns saved for each ride a merge replaces, so aggregates can be updated without scanning the fact table.
SUPERSEDED_COLUMNS = (
    "ride_id",
    "zone_id",
    "request_timestamp",
    "ride_status",
    "final_fare",
)


class FactTable:
    """The `rides_fact` table in a warehouse directory, partitioned by request date.

    A build publishes the cleaned rides along with the outlier fences and medians used to clean them. A merge
    publishes only the changed rides, cleaned with those same saved statistics, and retains the raw updates
    so that a later build can revalidate and replay them.

    If `limits` is set, outliers are detected with those fixed ranges instead of statistical fences. The
    table is then named `rides_fact_fixed_limits`, so it is not mistaken for the standard fact table.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        limits: Mapping[str, Limits] | None = None,
    ):
        self.spark, self.limits = spark, limits
        self.store = CommitStore(
            spark,
            f"{warehouse}/{'rides_fact' if limits is None else 'rides_fact_fixed_limits'}",
        )
        self._table = KeyedTable(
            self.store, ["ride_id"], _FACT_SCHEMA, clock.request_date()
        )

    def latest_build(self) -> Commit:
        """Return the most recent commit that built the table from staging."""
        if not (builds := self._commits(BUILD)):
            raise StorageError(f"{self.store.path} has not been built")
        return builds[-1]

    def report(self) -> dict:
        """Return the latest build's `source`, `rule`, `stage_rows`, `fences` and pre-imputation `null_audit`.

        A rebuild also reports `previous_fences`, `rides_gained` and `rides_lost`.
        """
        return self.latest_build().read_note("report")

    def built_rides(self, ride_filter: Slice = ALL_RIDES) -> DataFrame:
        """Return the latest build's rides without updates applied. Reads only the filter's date partitions."""
        base_version = TableVersion(
            self._table, self._table.version(self.latest_build()).parts
        )
        return ride_filter.of(base_version.read(parts=ride_filter.covers)).select(
            *RIDE_COLUMNS
        )

    def rides(self, ride_filter: Slice = ALL_RIDES) -> DataFrame:
        """Return the current rides with merged updates and exact decimals. Reads only the filter's date partitions."""
        return self.rides_with_changes(ride_filter).select(*RIDE_COLUMNS)

    def rides_with_changes(self, ride_filter: Slice = ALL_RIDES) -> DataFrame:
        """Return the current rides with the applied `update_id` and the `change_type` relative to staging."""
        self.latest_build()
        change_type = coalesce("change_type", lit("unchanged")).alias("change_type")
        return ride_filter.of(
            self._table.version().read(parts=ride_filter.covers)
        ).select(*RIDE_COLUMNS, "update_id", change_type)

    def gained_and_lost(self) -> DataFrame:
        """Return each `ride_id` the latest build added (`is_new`) or removed relative to the previous version."""
        rebuilds = self._commits(BUILD)[1:]
        return read_commits(
            self.spark,
            rebuilds[-1:],
            "gained_and_lost",
            "ride_id string, is_new boolean",
        )

    def quarantined_updates(self) -> DataFrame:
        """Return the distinct raw updates that are invalid under the latest build, with their `reason`."""
        build = self.latest_build()
        merges = self._commits(UPSERT)
        later_merges = [merge for merge in merges if merge.number > build.number]
        return read_commits(
            self.spark,
            later_merges if later_merges == merges else [build, *later_merges],
            "quarantine",
            _QUARANTINE_SCHEMA,
        )

    def build(
        self,
        raw: DataFrame,
        *,
        strict: bool = False,
        cluster_by_time: bool = False,
        source: str = "",
    ) -> None:
        """Clean the staged rides, replay all updates received so far, and atomically replace the table.

        `strict` fails the build on a malformed value in an unguarded numeric column or an invalid date.
        `cluster_by_time` sorts each date partition's files to enable data skipping when filtering by hour.
        `source` identifies the staging snapshot so that jobs can check whether the build is up to date.
        """
        raw = enforce_schema(raw, "stg_rides_raw")
        if strict:
            validate_strict_types(raw)
        with scratch_scope(), self.store.commit(BUILD) as commit:
            # Observe the row and null counts during the first pass over the data to avoid extra scans.
            raw_observation = Observation()
            null_observation = Observation()
            row_count = count("*").alias("rows")
            cleaning = RideCleaning(
                raw.observe(raw_observation, row_count), limits=self.limits
            )
            imputed = fill_from_groups(
                cleaning.fenced.observe(null_observation, *null_counts()),
                cleaning.medians,
                "zone_type",
            )
            sort_columns = ["request_timestamp", "ride_id"] if cluster_by_time else []
            new_version = TableVersion(self._table).with_parts(
                commit,
                imputed.filter(has_required_values()),
                sort_columns,
                scanned=True,
            )
            clean_count, medians = run_concurrently(
                self.spark,
                lambda: validate_primary_key(new_version.read(), ["ride_id"]),
                lambda: commit.write("medians", cleaning.medians),
            )
            audit = get_observed_metrics(
                null_observation, lambda: null_audit(cleaning.fenced)
            )
            raw_count = get_observed_metrics(
                raw_observation, lambda: raw.agg(row_count)
            )["rows"]
            typed_count = audit["total_rows"]
            report = {
                "source": source,
                "rule": self._rule(),
                "stage_rows": dict(
                    raw=raw_count,
                    typed=typed_count,
                    outliers_nulled=typed_count,
                    clean=clean_count,
                ),
                "fences": {
                    name: asdict(bounds) for name, bounds in cleaning.fences.items()
                },
                "null_audit": audit,
            }
            if merges := self._commits(UPSERT):
                updates = read_commits(
                    self.spark, merges, "updates", RIDE_UPDATES_SCHEMA
                )
                new_version = self._overlay(
                    commit, new_version, updates, cleaning.fences, medians
                )
                commit.write(
                    "quarantine", _get_rejected_updates(updates, cleaning.fences)
                )
            if self._commits(BUILD):
                report |= self._compare(commit, new_version)
            new_version.save(commit)
            commit.write_note("report", report)

    def build_from(self, data_dir: Folders, **options: bool) -> None:
        """Run `build` on the staging table in `data_dir`, recording a fingerprint of its files."""
        source = fingerprint(self.spark, data_dir, "stg_rides_raw")
        self.build(
            read_table(self.spark, data_dir, "stg_rides_raw"), source=source, **options
        )

    def is_built_from(self, data_dir: Folders) -> bool:
        """Return whether the latest build used this table's outlier rule and the current staging files in `data_dir`."""
        if not self._commits(BUILD):
            return False
        report = self.report()
        return (report["rule"], report["source"]) == (
            self._rule(),
            fingerprint(self.spark, data_dir, "stg_rides_raw"),
        )

    def refresh(self, data_dir: Folders) -> None:
        """Rebuild the table from staging unless the latest build is up to date."""
        if not self.is_built_from(data_dir):
            self.build_from(data_dir)

    def merge(self, updates: DataFrame, source_files: DataFrame | None = None) -> None:
        """Upsert late-arriving and corrected rides. `source_files` lists the feed files the updates came from.

        Each ride takes the valid update with the latest `received_at`, breaking ties by the highest `update_id`.
        Previously merged updates are also compared, so order, batching and redelivery do not affect the result.
        """
        fences = {
            name: _parse_limits(bounds)
            for name, bounds in self.report()["fences"].items()
        }
        with scratch_scope(), self.store.commit(UPSERT) as commit:
            updates = commit.write("updates", enforce_schema(updates, "ride_updates"))
            rejected_updates = _get_rejected_updates(updates, fences).join(
                self.quarantined_updates(), "update_id", "left_anti"
            )
            medians = self.latest_build().read("medians")
            run_concurrently(
                self.spark,
                lambda: self._overlay(
                    commit, self._table.version(), updates, fences, medians
                ).save(commit),
                lambda: commit.write("quarantine", rejected_updates),
                lambda: commit.write(
                    "files",
                    (
                        inline_table(self.spark, [], FILE_LISTING_SCHEMA)
                        if source_files is None
                        else source_files
                    ),
                ),
            )

    def merge_from(self, data_dir: Folders) -> None:
        """Run `merge` on the update feed files in `data_dir` that have not been merged yet."""
        merged_files = read_commits(
            self.spark, self._commits(UPSERT), "files", FILE_LISTING_SCHEMA
        )
        with scratch_scope():
            new_files = materialize(
                list_table_files(self.spark, data_dir, "ride_updates").subtract(
                    merged_files
                )
            )
            if paths := [path for (path,) in new_files.select("path").collect()]:
                self.merge(read_paths(self.spark, paths, "ride_updates"), new_files)

    def compact(self) -> None:
        """Rewrite the date partitions changed by merges to remove the merge-on-read overhead."""
        self._table.compact()

    def _overlay(
        self,
        commit: Commit,
        base_version: TableVersion,
        updates: DataFrame,
        fences: Mapping[str, Limits],
        medians: DataFrame,
    ) -> TableVersion:
        """Write the upserted rides and the rows they supersede, and return the new table version."""
        valid_updates = updates.filter(rejection_reason(fences["final_fare"]).isNull())
        latest_updates = first_per_key(
            valid_updates, ["ride_id"], [desc("received_at"), desc("update_id")]
        )
        candidates = materialize(
            fill_from_groups(
                nullify_out_of_range(parse_columns(latest_updates), fences),
                medians,
                "zone_type",
            )
        )
        upserts = materialize(_select_upserts(candidates, base_version))
        superseded = (
            upserts.filter(col("stored").isNotNull())
            .select("stored.*")
            .select(*SUPERSEDED_COLUMNS)
        )
        superseded_partitions = self._table.parts_of(
            commit.write("superseded", superseded)
        )
        return base_version.with_overlay(
            commit, upserts.select(*_FACT_SCHEMA.names), superseded_partitions
        )

    def _compare(self, commit: Commit, new_version: TableVersion) -> dict:
        """Write the ride IDs added or removed relative to the published table, and return the report fields."""
        snapshots = {False: self._table.read(), True: new_version.read()}
        before, after = (
            rides.select("ride_id", lit(is_new).alias("is_new"))
            for is_new, rides in snapshots.items()
        )
        id_counts = (
            before.union(after)
            .groupBy("ride_id")
            .agg(F.max("is_new").alias("is_new"), count("*").alias("sides"))
        )
        diff = commit.write(
            "gained_and_lost", id_counts.filter(col("sides") == 1).drop("sides")
        )
        count_exprs = count_if("is_new").alias("rides_gained"), count_if(
            ~col("is_new")
        ).alias("rides_lost")
        return {
            "previous_fences": self.report()["fences"],
            **diff.agg(*count_exprs).first().asDict(),
        }

    def _rule(self) -> str | dict[str, str]:
        if self.limits is None:
            return "fences"
        return {
            name: f"{bounds.lower} to {bounds.upper}"
            for name, bounds in self.limits.items()
        }

    def _commits(self, label: str) -> list[Commit]:
        return [commit for commit in self.store.commits() if commit.label == label]


def _get_rejected_updates(
    updates: DataFrame, fences: Mapping[str, Limits]
) -> DataFrame:
    return (
        updates.withColumn("reason", rejection_reason(fences["final_fare"]))
        .dropna(subset="reason")
        .distinct()
    )


def _select_upserts(candidates: DataFrame, table: TableVersion) -> DataFrame:
    """Return the candidates that are new rides or newer than the `stored` row, with their `change_type`."""
    # An update can change a ride's date, so scan all partitions, but read only the columns below.
    matched_rides = table.read(
        lambda rides: bloom_filter_join(
            rides, candidates.select("ride_id"), ["ride_id"], "left_semi"
        )
    )
    stored_row = struct(
        *SUPERSEDED_COLUMNS, "received_at", "update_id", "change_type"
    ).alias("stored")
    is_newer = struct("received_at", "update_id") > struct(
        "stored.received_at", "stored.update_id"
    )
    is_absent_from_build = col("stored").isNull() | (
        col("stored.change_type") == "inserted"
    )
    return (
        candidates.join(matched_rides.select("ride_id", stored_row), "ride_id", "left")
        .filter(col("stored.update_id").isNull() | is_newer)
        .withColumn(
            "change_type", when(is_absent_from_build, "inserted").otherwise("updated")
        )
    )


def _parse_limits(bounds: dict) -> Limits:
    return Limits(
        *(
            None if bounds[key] is None else Decimal(bounds[key])
            for key in ("lower", "upper")
        )
    )

"""Published daily totals per zone, restated when the fact table changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from faretide.functions import clock
from faretide.functions.arithmetic import total
from faretide.functions.outcomes import paid_fare
from faretide.jobs.fact import BUILD, FactTable
from faretide.operators.joins import join_null_safe
from faretide.sources.keyed import UPSERT
from faretide.sources.scratch import inline_table
from faretide.sources.store import Commit, CommitStore, read_commits

_MONEY_TYPE = "decimal(28,6)"
_TOTALS_SCHEMA = (
    f"zone_id string, rides bigint, revenue {_MONEY_TYPE}, request_date date"
)
_RIDE_INPUT_SCHEMA = "zone_id string, request_timestamp timestamp_ntz, ride_status string, final_fare decimal(18,6)"
_DATE_ZONE_KEYS = ["request_date", "zone_id"]


def _entries(rides: DataFrame, sign: int = 1) -> DataFrame:
    """Return each ride's signed contribution to the totals for its date and zone."""
    revenue = (sign * paid_fare()).alias("revenue")
    return rides.select(
        clock.request_date(), "zone_id", lit(sign).alias("rides"), revenue
    )


def _aggregate_totals(*entries: DataFrame) -> DataFrame:
    agg_exprs = F.sum("rides").alias("rides"), total("revenue").cast(_MONEY_TYPE).alias(
        "revenue"
    )
    return (
        reduce(DataFrame.unionByName, entries).groupBy(*_DATE_ZONE_KEYS).agg(*agg_exprs)
    )


class DailyTotals:
    """The `daily_zone_totals` warehouse table: request counts and completed-ride revenue per date and zone.

    Each commit holds one partition per changed date and is labelled with the number of the last
    fact table commit it processed.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.fact = FactTable(spark, warehouse)
        self.store = CommitStore(spark, f"{warehouse}/daily_zone_totals")

    def read(self) -> DataFrame:
        """Return the current totals, reading each date from the latest commit that changed it."""
        dfs = [inline_table(self.spark, [], _TOTALS_SCHEMA)]
        seen_dates = set()
        for commit in reversed(self.store.commits()):
            if dates := set(commit.read_note("changed")["dates"]) - seen_dates:
                dfs.append(
                    commit.read("rows", _TOTALS_SCHEMA).filter(
                        col("request_date").cast("string").isin(dates)
                    )
                )
                seen_dates |= dates
        return reduce(DataFrame.unionByName, dfs).select(
            *_DATE_ZONE_KEYS, "rides", "revenue"
        )

    def restate(self) -> DataFrame:
        """Update the totals and return the before and after values of those that changed.

        Upserts are applied incrementally, reading only the changed rides. If the totals are already
        up to date, nothing is written and the previous restatement is returned.
        """
        last_processed = max(
            (int(commit.label) for commit in self.store.commits()), default=0
        )
        pending_commits = [
            commit
            for commit in self.fact.store.commits()
            if commit.number > last_processed
        ]
        if not pending_commits:
            return self.store.latest().read("changes")

        old_totals = self.read()
        with self.store.commit(str(pending_commits[-1].number)) as commit:
            changes = commit.write(
                "changes",
                _build_restatement_report(
                    old_totals, self._differences(old_totals, pending_commits)
                ),
            )
            # Safe to collect: there is at most one row per calendar date.
            dates = [
                row[0]
                for row in changes.select(col("request_date").cast("string"))
                .distinct()
                .collect()
            ]
            deltas = changes.select(
                *_DATE_ZONE_KEYS,
                *(
                    (col(f"{m}_after") - col(f"{m}_before")).alias(m)
                    for m in ("rides", "revenue")
                ),
            )
            new_totals = _aggregate_totals(
                old_totals.filter(col("request_date").cast("string").isin(dates)),
                deltas,
            )
            commit.write(
                "rows",
                new_totals.filter(col("rides") > 0).hint("rebalance", "request_date"),
                ["request_date"],
            )
            commit.write_note("changed", {"dates": sorted(dates)})
        return changes

    def _differences(
        self, old_totals: DataFrame, pending_commits: list[Commit]
    ) -> DataFrame:
        if any(commit.label == BUILD for commit in pending_commits):
            negated_totals = old_totals.withColumns(
                {"rides": -col("rides"), "revenue": -col("revenue")}
            )
            return _aggregate_totals(_entries(self.fact.rides()), negated_totals)
        upserts = [commit for commit in pending_commits if commit.label == UPSERT]
        added, removed = (
            read_commits(self.spark, upserts, table, _RIDE_INPUT_SCHEMA)
            for table in ("changes", "superseded")
        )
        return _aggregate_totals(_entries(added), _entries(removed, -1))


def _build_restatement_report(old_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    nonzero_deltas = deltas.filter((col("rides") != 0) | (col("revenue") != 0))
    baseline = old_totals.select(
        *_DATE_ZONE_KEYS,
        col("rides").alias("old_rides"),
        col("revenue").alias("old_revenue"),
    )
    old_rides = coalesce("old_rides", lit(0))
    old_revenue = coalesce("old_revenue", lit(0))
    return join_null_safe(nonzero_deltas, baseline, _DATE_ZONE_KEYS).select(
        *_DATE_ZONE_KEYS,
        old_rides.alias("rides_before"),
        (old_rides + col("rides")).alias("rides_after"),
        old_revenue.alias("revenue_before"),
        (old_revenue + col("revenue")).alias("revenue_after"),
    )

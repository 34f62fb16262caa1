"""Jobs that publish data quality audits of the raw data: profiling, strict load checks and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from faretide.analyses import quality
from faretide.analyses.quality import PREVIEW_ROWS
from faretide.concurrency import run_concurrently
from faretide.sources.scratch import inline_table, materialize, scratch_scope
from faretide.sources.store import CommitStore
from faretide.sources.tables import POSITION_COLUMNS, with_source_position

RAW_PROFILE = "raw_profile"


def publish_raw_profile(
    raw: DataFrame, warehouse: str, label: str = "profile", max_examples: int = 20
) -> DataFrame:
    """Write a profile of the staging table to `raw_profile` and return the one-row summary.

    Also writes a ten-row `preview`, all duplicate ride IDs with their counts (`repeated_ids`), and up to
    `max_examples` of the most frequent `malformed_multipliers`.
    """
    spark = raw.sparkSession
    with scratch_scope(), CommitStore(spark, f"{warehouse}/{RAW_PROFILE}").commit(
        label
    ) as commit:
        _, duplicate_ids, malformed = run_concurrently(
            spark,
            lambda: commit.write(
                "preview", inline_table(spark, raw.take(PREVIEW_ROWS), raw.schema)
            ),
            lambda: commit.write(
                "repeated_ids", raw.groupBy("ride_id").count().filter(col("count") > 1)
            ),
            lambda: materialize(
                quality.invalid_numeric_values(raw, ["surge_multiplier"])
            ),
        )
        commit.write(
            "malformed_multipliers",
            malformed.orderBy(desc("occurrences"), "raw_value").limit(max_examples),
        )
        return commit.write(
            "rows", quality.profile_summary(raw, duplicate_ids, malformed)
        )


def publish_strict_load_check(
    tables: Mapping[str, DataFrame], warehouse: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the values that would fail a strict load, and the check result for each table."""
    violations = quality.strict_load_check(tables)
    with CommitStore(violations.sparkSession, f"{warehouse}/strict_load_check").commit(
        "check"
    ) as commit:
        violations = commit.write("rows", violations)
        return violations, commit.write(
            "verdicts", quality.strict_load_verdicts(violations, list(tables))
        )


def publish_rejected_rides(raw: DataFrame, warehouse: str) -> DataFrame:
    """Quarantine the staged rows that cleaning rejects in `rejected_rides`, and return them.

    Each row keeps all its columns, plus the rejection `reason` and its source Parquet file and row position.
    """
    with scratch_scope():
        rejected = quality.rejected_rows(with_source_position(raw), POSITION_COLUMNS)
        return CommitStore(raw.sparkSession, f"{warehouse}/rejected_rides").replace(
            rejected
        )

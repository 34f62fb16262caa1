"""Tests for shuffles and sorts on large tables. The size thresholds are scaled down to fit the test data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from faretide import cleaning
from faretide.analyses.tallies import aggregate_grouping_sets
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.jobs import handoff
from faretide.jobs.fact import FactTable
from faretide.operators import dedup, sifting
from faretide.plans.catalog import PLANS, expected_sql
from faretide.session import default_settings
from faretide.sources import keyed, partitioned
from faretide.sources.scratch import inline_table, materialize
from faretide.sources.store import CommitStore
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    physical_plan,
    recorded_writes,
    rows,
    make_staged_rides,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def staging_dir(tmp_path, monkeypatch) -> str:
    """Write the edge-case tables without building a fact table, and force the large-table deduplication path."""
    monkeypatch.setattr(dedup, "SORTED_WHOLE", 0)
    awkward_data.write_tables(tmp_path, seed=3)
    return str(tmp_path)


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame that has not run yet and count its shuffled rows, excluding Bloom filter bitmap shuffles."""
    with default_settings(
        df.sparkSession, {"spark.sql.adaptive.enabled": "false", **NO_BROADCASTS}
    ):
        df.collect()
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    shuffled_rows = 0
    for node in plan_nodes:
        plan_nodes += [node.children().apply(n) for n in range(node.children().size())]
        if (
            node.nodeName() == "Exchange"
            and "partial_bit_or" not in node.child().toString().splitlines()[0]
        ):
            shuffled_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return shuffled_rows


def test_dedup_shuffles_only_rows_with_duplicate_keys(spark):
    n_rows = dedup.SORTED_WHOLE + 100
    df = spark.range(n_rows).select(
        (col("id") % dedup.SORTED_WHOLE).alias("key"), col("id").alias("version")
    )
    dedup_summary = dedup.dedup_by_key(df, "key").agg(count("*"), F.max("version"))
    assert count_shuffled_rows(dedup_summary) < 250
    assert rows(dedup_summary) == [(dedup.SORTED_WHOLE, dedup.SORTED_WHOLE - 1)]


@pytest.mark.parametrize("slots", [1, sifting.SLOTS])
def test_dedup_is_exact_despite_bloom_filter_false_positives(spark, monkeypatch, slots):
    monkeypatch.setattr(dedup, "SORTED_WHOLE", 0)
    monkeypatch.setattr(sifting, "SLOTS", slots)
    unique_rows = [(f"s{n}", None) for n in range(200)]
    retained_rows = [(f"r{n}", "a") for n in range(30)]
    dropped_rows = [
        (key, value) for key, _ in retained_rows for value in ("a", "b", None)
    ] + [(None, "a")]
    df = inline_table(
        spark, dropped_rows + unique_rows + retained_rows, "id string, value string"
    )
    assert_same_rows(rows(dedup.dedup_by_key(df, "id")), unique_rows + retained_rows)


@pytest.mark.parametrize("name", ["cancel_reasons", "driver_zone_moves"])
def test_analyses_on_large_staging_tables_match_reference_sql(spark, staging_dir, name):
    assert_matches_sql(
        PLANS[name](spark, staging_dir), expected_sql()[name], staging_dir
    )


def make_rides_on_days(spark, days):
    return make_staged_rides(
        spark, *({"request_timestamp": f"2025-03-{day:02d} 10:00:00"} for day in days)
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_build_repartitions_by_date_only_to_avoid_small_files(
    spark, warehouse, monkeypatch, in_order
):
    monkeypatch.setattr(dedup, "SORTED_WHOLE", 0)
    monkeypatch.setattr(cleaning, "TYPED_ROWS_PER_FILE", 50)
    monkeypatch.setattr(partitioned, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(partitioned, "LEAST_ROWS_PER_FILE", 30)
    fact = FactTable(spark, warehouse)
    days = list(range(1, 9)) * 50
    with recorded_writes() as written_dfs:
        fact.build(make_rides_on_days(spark, sorted(days) if in_order else days))
    (partitioned_df,) = (df for df in written_dfs if "part" in df.columns)
    assert bool(re.search(r"\bExchange", physical_plan(partitioned_df))) != in_order
    assert len(fact.rides().inputFiles()) == 8
    assert fact.report()["stage_rows"] == {
        "raw": 400,
        "typed": 400,
        "outliers_nulled": 400,
        "clean": 400,
    }


def test_partitioned_write_limits_rows_sorted_per_task(spark, monkeypatch):
    monkeypatch.setattr(partitioned, "ROWS_PER_TASK", 20_000)
    materialized_df = materialize(
        spark.range(240_000).withColumn("day", lit(1)), maxRecordsPerFile=10_000
    )
    with partitioned.arranged_by(materialized_df, "day") as partitioned_df:
        rows_per_task = collect_column(
            partitioned_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_task) == 240_000 and max(rows_per_task) <= 20_000
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_export_skips_shuffle_when_output_files_are_large_enough(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(partitioned, "LEAST_ROWS_PER_FILE", 30)
    rides = materialize(
        cleaning.parse_columns(make_rides_on_days(spark, [1] * 150 + [2] * 50))
    )
    with recorded_writes() as written_dfs:
        manifest = cast_decimals_to_double(handoff.export_rides_csv(rides, warehouse))
    assert "Exchange" not in physical_plan(written_dfs[0])
    assert sorted(rows(manifest, "rides", "total_fare")) == [(50, 5_000), (150, 15_000)]


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi"])
def test_bloom_filter_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(sifting, "SLOTS", 1)
    left = inline_table(
        spark,
        [(n, f"k{n % 90}") for n in range(120)] + [(0, None), (0, "")],
        "a int, id string",
    )
    right = inline_table(
        spark,
        [(f"k{n % 20}", n) for n in range(25)] + [(None, 1), ("", 2)],
        "id string, b int",
    )
    actual_df = sifting.bloom_filter_join(left, right, ["id"], how)
    expected_df = left.join(right, "id", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(rows(actual_df), rows(expected_df))


def test_read_with_large_overlay_shuffles_only_replaced_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "SMALL_OVERLAY_BYTES", 0)
    table = keyed.KeyedTable(
        CommitStore(spark, warehouse), ["id"], "id long, batch int", col("id") % 2
    )
    table.upsert(spark.range(5_000).withColumn("batch", lit(0)))
    table.compact()
    table.upsert(spark.range(4_950, 5_050).withColumn("batch", lit(1)))
    totals = table.read().agg(count("*"), F.sum("batch"))
    assert count_shuffled_rows(totals) < 200
    assert rows(totals) == [(5_050, 100)]


def test_grouping_sets_do_not_shuffle_cross_product_of_keys(spark):
    timestamps = [f"2025-03-03 {hour:02d}:00:00" for hour in range(20)]
    raw_df = make_staged_rides(
        spark,
        *(
            {"city": f"City {n}", "request_timestamp": ts}
            for n in range(20)
            for ts in timestamps
        ),
    )
    rides = materialize(cleaning.parse_columns(raw_df).coalesce(1))
    with recorded_writes() as written_dfs:
        aggregates = aggregate_grouping_sets(rides, [("city",), ("hour_of_day",)])
    assert count_shuffled_rows(written_dfs[0].select("*")) == 40
    assert [rows(df, "requests", "fare_sum") for df in aggregates.values()] == [
        [(20, 2_000)] * 20
    ] * 2

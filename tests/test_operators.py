"""Test skew-safe operators against brute-force results, with at least a third of the rows on one hot key."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, desc, when

from faretide.errors import DataQualityError
from faretide.operators import joins, profiling
from faretide.operators.dedup import dedup_by_key
from faretide.operators.ordered import with_previous_row, with_running_totals
from faretide.operators.sampling import stratified_sample
from faretide.operators.temporal import asof_join, with_prior_totals
from faretide.sources.scratch import inline_table
from tests.support import (
    assert_same_rows,
    collect_column,
    parse_datetime,
    physical_plan,
    rows,
)

KEYS = ["hot", "hot", "hot", "a", "b", "", None]


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def random_time_near_midnight(rng, jitter_seconds=(0, 0, 1, -1)):
    return parse_datetime("2025-03-09") + timedelta(
        minutes=10 * rng.randrange(-20, 20), seconds=rng.choice(jitter_seconds)
    )


def test_dedup_keeps_smallest_row_with_nulls_last(spark):
    records = [
        ("k", None, "a"),
        ("k", "b", "z"),
        ("k", "c", "a"),
        (None, "a", "a"),
        ("", "🚕", None),
        ("", "￮", "x"),
    ]
    deduped_df = dedup_by_key(
        inline_table(spark, records * 2, "id string, a string, b string").repartition(
            3
        ),
        "id",
    )
    assert_same_rows(rows(deduped_df), [("k", "b", "z"), ("", "￮", "x")])
    assert_same_rows(rows(dedup_by_key(deduped_df, "id")), rows(deduped_df))


def test_dedup_partially_deduplicates_before_shuffle(spark):
    plan = physical_plan(
        dedup_by_key(spark.range(100).select((col("id") % 3).alias("key"), "id"), "key")
    )
    assert "Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("keys", [["a", None], ["a", "a"]])
def test_validate_primary_key_rejects_nulls_and_duplicates(spark, keys):
    with pytest.raises(DataQualityError):
        profiling.validate_primary_key(
            inline_table(spark, [(key,) for key in keys], "id string"), ["id"]
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_join_lookup_returns_same_rows_regardless_of_broadcast_threshold(
    spark, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    facts = [(key, n) for n, key in enumerate(KEYS + [None, "unlisted"])]
    lookup = {"hot": 1, "a": 2, None: 3, "unused": 4}
    expected = {
        "left": [(*fact, lookup.get(fact[0])) for fact in facts],
        "inner": [(*fact, lookup[fact[0]]) for fact in facts if fact[0] in lookup],
        "left_semi": [fact for fact in facts if fact[0] in lookup],
        "left_anti": [fact for fact in facts if fact[0] not in lookup],
    }
    facts_df = inline_table(spark, facts, "k string, n int")
    lookup_df = inline_table(spark, lookup.items(), "k string, v int")
    assert_same_rows(
        rows(joins.join_lookup(facts_df, lookup_df, ["k"], how)), expected[how]
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("size", [0, 3, 200])
def test_lags_and_running_totals_span_partition_boundaries(spark, size):
    rng = Random(size)
    records = [(rng.choice(KEYS), n, rng.randrange(-9, 10)) for n in range(size)]
    df = inline_table(spark, rng.sample(records, size), "k string, n int, v int")
    groups = [[record for record in records if record[0] == key] for key in set(KEYS)]

    expected_lags = [
        (*record, previous[2])
        for group in groups
        for record, previous in zip(group, [[None] * 3, *group])
    ]
    assert_same_rows(
        rows(with_previous_row(df, ["k"], ["n"], ["v"]), "k", "n", "v", "previous.v"),
        expected_lags,
    )
    expected_totals = [
        (*record, total)
        for group in groups
        for record, total in zip(group, accumulate(r[2] for r in group))
    ]
    assert_same_rows(
        rows(with_running_totals(df, ["k"], ["n"], ["v"])), expected_totals
    )


@pytest.mark.parametrize(
    ("forward", "min_gap", "max_gap"),
    [(False, 600, 1800), (True, 1, 1200), (False, 0, 200_000)],
)
def test_asof_join_matches_brute_force(spark, forward, min_gap, max_gap):
    rng = Random(min_gap)
    probes = [
        (rng.choice(KEYS), random_time_near_midnight(rng)) for _ in range(300)
    ] + [("hot", None)]
    candidates = [
        (rng.choice(KEYS), random_time_near_midnight(rng, (0, 0, 0.5, -0.5, 1)), n % 7)
        for n in range(120)
    ]

    def find_nearest_match(key, time):
        gaps = [
            (c, (time - c[1]).total_seconds())
            for c in candidates
            if key is not None and c[0] == key and time
        ]
        eligible = [
            c[1:] for c, gap in gaps if min_gap <= (-gap if forward else gap) <= max_gap
        ]
        return (min if forward else max)(eligible, default=(None, None))

    joined_df = asof_join(
        inline_table(spark, probes, "k string, asked timestamp_ntz"),
        inline_table(
            spark,
            [*candidates, ("hot", None, 0)],
            "k string, seen timestamp_ntz, v int",
        ),
        key="k",
        probe_time="asked",
        candidate_time="seen",
        min_gap=min_gap,
        max_gap=max_gap,
        forward=forward,
    )
    assert_same_rows(
        rows(joined_df, "k", "asked", "match.*"),
        [(*probe, *find_nearest_match(*probe)) for probe in probes],
    )


def test_prior_totals_match_sum_of_earlier_points(spark):
    rng = Random(2)
    probes = [
        (
            rng.choice(["hot", "a", "quiet"]),
            random_time_near_midnight(rng, (0, 0.5, -0.5, 9e5)),
        )
        for _ in range(150)
    ]
    points = [
        (rng.choice(KEYS), random_time_near_midnight(rng), rng.randrange(10))
        for _ in range(400)
    ]
    totals_df = with_prior_totals(
        inline_table(spark, probes, "k string, asked timestamp_ntz"),
        inline_table(spark, points, "k string, seen timestamp_ntz, v int"),
        key="k",
        probe_time="asked",
        point_time="seen",
        measures=["v"],
    )
    expected = [
        (
            key,
            time,
            sum(v for k, point_time, v in points if k == key and point_time < time),
        )
        for key, time in probes
    ]
    assert_same_rows(rows(totals_df), expected)


def test_stratified_sample_is_exact_size_weighted_uniform_and_deterministic(spark):
    stratum = when(col("id") < 7, "small").when(col("id") >= 1000, "large")
    population_df = spark.range(21_000).select("id", stratum.alias("stratum"))
    sample = rows(stratified_sample(population_df, ["stratum"], "id", 100, seed=1))
    assert Counter(row[1:] for row in sample) == {
        ("small", 1.0): 7,
        (None, 9.93): 100,
        ("large", 200.0): 100,
    }

    large_ids = [
        row_id for row_id, stratum_name, _ in sample if stratum_name == "large"
    ]
    standard_error = 20_000 / 12**0.5 / 10
    assert (
        len(set(large_ids)) == 100
        and abs(sum(large_ids) / 100 - 11_000) < 4 * standard_error
    )

    shuffled_df = population_df.orderBy(desc("id")).repartition(5)
    assert_same_rows(
        rows(stratified_sample(shuffled_df, ["stratum"], "id", 100, seed=1)), sample
    )
    assert not set(large_ids) <= set(
        collect_column(
            stratified_sample(population_df, ["stratum"], "id", 100, seed=2), "id"
        )
    )

"""Test input tables, scratch storage, commit stores and CSV I/O."""

import os
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sha2

from faretide.errors import SchemaError, StorageError
from faretide.schemas import ZONES_SCHEMA, enforce_schema
from faretide.sources import csv_lines, scratch
from faretide.sources.csv_files import read_csv, write_csv
from faretide.sources.files import SharedPath
from faretide.sources.keyed import KeyedTable
from faretide.sources.scratch import inline_table
from faretide.sources.store import CommitStore
from faretide.sources.tables import fingerprint, read_table, stream_table
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    collect_column,
    rows,
    make_staged_rides,
    write_parquet,
)

SPECIAL_CHARACTERS = 'a ,"\\#\t\r\n\0é🚕\N{ZERO WIDTH NO-BREAK SPACE}'
FIELD_STRATEGY = st.none() | st.text(st.sampled_from(SPECIAL_CHARACTERS), max_size=5)


def test_enforce_schema_requires_declared_columns_and_types(spark):
    raw_df = make_staged_rides(spark, {})
    assert (
        enforce_schema(
            raw_df.select(lit(1), *reversed(raw_df.columns)), "stg_rides_raw"
        ).columns
        == raw_df.columns
    )
    with pytest.raises(
        SchemaError,
        match="city must be string but is missing; dsr must be string but is double",
    ):
        enforce_schema(raw_df.drop("city").withColumn("dsr", lit(1.0)), "stg_rides_raw")


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_table_error_includes_table_name(spark, tmp_path, read):
    with pytest.raises(StorageError, match="zones_dim"):
        read(spark, str(tmp_path), "zones_dim")


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    write_parquet(
        tmp_path / "zones_dim.parquet" / "a.parquet", "zones_dim", [{"zone_id": "Z1"}]
    )
    initial_fingerprint = fingerprint(spark, str(tmp_path), "zones_dim")
    assert fingerprint(spark, str(tmp_path), "zones_dim") == initial_fingerprint
    write_parquet(
        tmp_path / "zones_dim.parquet" / "b.parquet", "zones_dim", [{"zone_id": "Z2"}]
    )
    assert fingerprint(spark, str(tmp_path), "zones_dim") != initial_fingerprint


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def files_exist(df):
        return all(os.path.exists(urlparse(uri).path) for uri in df.inputFiles())

    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_df = scratch.materialize(unscoped_df)
        assert files_exist(scoped_df)
    assert files_exist(unscoped_df) and not files_exist(scoped_df)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match=scratch.CHECKPOINT_DIR_CONF_KEY):
        scratch.create_scratch_folder(cluster_session)


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        scratch.get_scratch_root(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "w"}, sparkContext=spark_context
            )
        )
        == "w"
    )


@pytest.mark.parametrize("size", [0, 1005])
def test_materialize_evaluates_once_and_preserves_all_rows(spark, size):
    row_counter = spark.sparkContext.accumulator(0)
    instrumented_df = spark.range(size).mapInArrow(
        lambda batches: (row_counter.add(len(b)) or b for b in batches), "id long"
    )
    assert (
        sorted(collect_column(scratch.materialize(instrumented_df), "id"))
        == list(range(size))
        and row_counter.value == size
    )


def test_failed_commit_is_not_visible_to_readers(spark, warehouse):
    store = CommitStore(spark, warehouse)
    store.replace(spark.range(1), "first")
    with pytest.raises(InterruptedError), store.commit("second") as commit:
        commit.write("rows", spark.range(2))
        raise InterruptedError
    assert store.is_at("first") and store.latest().read("rows").count() == 1
    store.replace(spark.range(3), "v1.2")
    assert [(commit.number, commit.label) for commit in store.commits()] == [
        (1, "first"),
        (2, "v1.2"),
    ]


def test_concurrent_commit_fails_for_slower_writer(spark, warehouse):
    store = CommitStore(spark, warehouse)
    with pytest.raises(StorageError), store.commit("slow"):
        store.replace(spark.range(1), "fast")
    assert store.is_at("fast")


def test_commit_conflict_is_detected_despite_stale_existence_check(
    spark, warehouse, monkeypatch
):
    store = CommitStore(spark, warehouse)
    original_rename = SharedPath.rename

    def rename_unchecked(source, target):
        return original_rename(
            source, SimpleNamespace(exists=lambda: False, _path=target._path)
        )

    with pytest.raises(StorageError), store.commit("slow"):
        store.replace(spark.range(1), "winner")
        monkeypatch.setattr(SharedPath, "rename", rename_unchecked)
    assert [commit.label for commit in store.commits()] == ["winner"]


def test_path_lookups_per_batch_do_not_grow_with_commit_history(
    spark, warehouse, monkeypatch
):
    schema = "day int, v int"
    checked_paths = []
    original_exists = SharedPath.exists
    table = KeyedTable(CommitStore(spark, warehouse), ["day"], schema, col("day"))
    table.upsert(inline_table(spark, [(1, 1), (2, 1)], schema))
    table.compact()
    compacted_version = table.version()
    for _ in range(200):
        with table.store.commit("idle") as commit:
            compacted_version.save(commit)

    monkeypatch.setattr(
        SharedPath,
        "exists",
        lambda path: checked_paths.append(path.qualified()) or original_exists(path),
    )
    table.upsert(inline_table(spark, [(2, 2)], schema))
    table.compact()
    assert len(set(checked_paths)) < 25 and sorted(rows(table.read())) == [
        (1, 1),
        (2, 2),
    ]
    assert table.version().parts == {
        **compacted_version.parts,
        "2": table.store.latest().name,
    }


def test_keyed_table_returns_latest_row_before_and_after_compaction(spark, warehouse):
    schema = "k string, v int"
    table = KeyedTable(CommitStore(spark, warehouse), ["k"], schema, F.ascii("k") % 2)
    expected = {}
    assert rows(table.read()) == []
    for changes in [
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {},
        {"a": None},
        {"a": 5, "": 5},
    ]:
        table.upsert(inline_table(spark, changes.items(), schema))
        table.fold(max_overlays=3)
        expected |= changes
        assert_same_rows(rows(table.read()), list(expected.items()))
        assert rows(table.version().read(lambda df: df.filter("k = 'a'"))) == [
            ("a", expected["a"])
        ]
    assert [commit.label for commit in table.store.commits()].count("fold") == 1


def test_upserts_to_all_partitions_trigger_full_rewrite_only_when_large(
    spark, warehouse
):
    table = KeyedTable(
        CommitStore(spark, warehouse),
        ["id"],
        "id long, batch int, filler string",
        col("id") % 4,
    )
    expected = {}

    def upsert(batch_id, keys):
        filler = sha2(concat_ws("/", "id", lit(batch_id)), 256)
        table.upsert(
            spark.range(keys.start, keys.stop).withColumns(
                {"batch": lit(batch_id), "filler": filler}
            )
        )
        table.fold(max_overlays=3)
        expected.update(dict.fromkeys(keys, batch_id))
        assert len(table.version().overlays) < 3

    upsert(0, range(20_000))
    table.compact()
    base_partitions = table.version().parts
    upsert(1, range(4_000))
    [medium_overlay] = table.version().overlays
    for batch_id in range(2, 6):
        upsert(batch_id, range(4 * batch_id, 4 * batch_id + 8))
    assert (table.version().parts, table.version().overlays[0]) == (
        base_partitions,
        medium_overlay,
    )
    assert sorted(rows(table.read(), "id", "batch")) == sorted(expected.items())

    upsert(6, range(15_000, 25_000))
    assert not table.version().overlays and set(table.version().parts.values()) == {
        table.store.latest().name
    }
    assert sorted(rows(table.read(), "id", "batch")) == sorted(expected.items())


def test_compaction_preserves_upsert_committed_just_before_it_starts(
    spark, warehouse, monkeypatch
):
    schema = "day int, v int"
    table = KeyedTable(CommitStore(spark, warehouse), ["day"], schema, col("day"))
    table.upsert(inline_table(spark, [(1, 1)], schema))

    def commit_after_concurrent_upsert(store, label):
        monkeypatch.undo()
        table.upsert(inline_table(spark, [(2, 2)], schema))
        return store.commit(label)

    monkeypatch.setattr(CommitStore, "commit", commit_after_concurrent_upsert)
    table.compact()
    assert sorted(rows(table.read())) == [(1, 1), (2, 2)]


def test_csv_round_trip_preserves_special_characters(spark, warehouse):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    records = [(text,) * 4 for text in texts + EDGE_CASE_STRINGS] + [
        tuple(ZONES_SCHEMA.names)
    ]
    write_csv(inline_table(spark, records, ZONES_SCHEMA), warehouse)
    assert_same_rows(rows(read_csv(spark, warehouse, ZONES_SCHEMA)), records)


@settings(max_examples=10)
@given(st.lists(st.tuples(*[FIELD_STRATEGY] * 3), min_size=1, max_size=30))
@example([('"' * 20_000, "a," * 20_000, None)])
def test_csv_line_parsing_preserves_arbitrary_field_values(spark, records):
    def encode_field(value):
        return (
            value or ""
            if value is None or value.isalpha()
            else '"' + value.replace('"', '""') + '"'
        )

    lines_df = inline_table(
        spark,
        [(",".join(map(encode_field, record)),) for record in records],
        "line_text string",
    )
    parsed_df = csv_lines.with_fields(
        lines_df.filter(csv_lines.is_valid_record(col("line_text"), 3)), ["a", "b", "c"]
    )
    assert rows(parsed_df, "a", "b", "c") == records


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "big 100%+[1].csv": [f"line {n}" * (n % 4) for n in range(1, 900)],
        "windows.csv": ["a\rb", "é"],
    }
    for name, lines in files.items():
        Path(tmp_path, name).write_bytes(
            ("\r\n" if name == "windows.csv" else "\n").join([*lines, ""]).encode()
        )
    listed_files = dict(rows(csv_lines.list_files(spark, str(tmp_path))))
    assert set(listed_files) == set(files)

    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        actual = rows(csv_lines.read_lines(spark, list(listed_files.values())))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        actual,
        [(name, n, text) for name in files for n, text in enumerate(files[name], 1)],
    )

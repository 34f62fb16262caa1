"""Test streaming exact deduplication against SQL and brute force, covering restarts, crashes and hash collisions."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from faretide.llm import queries, statements
from faretide.llm.exact_dedup import ExactDedup
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, query_duckdb
from tests.support import assert_same_rows, failing_write, rows


def deliver(source_dir, file_name, records):
    source_dir.mkdir(exist_ok=True)
    ids = [record[0] for record in records]
    texts = [record[1] for record in records]
    clashing_columns = dict.fromkeys(
        ["digest", "locator", "_metadata"], pa.array(texts, pa.string())
    )
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **clashing_columns,
        }
    )
    pq.write_table(table, source_dir / file_name)


def brute_force_dedup(records):
    groups = {}
    for doc_id, text in sorted(
        records, key=lambda record: (record[0] is None, record[0])
    ):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return [
        (doc_id, ids[0], len(ids), index == 0)
        for ids in groups.values()
        for index, doc_id in enumerate(ids)
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        rows(queries.exact_dedup(spark, corpus_dir)),
        query_duckdb(statements.EXACT_DEDUP_SQL, corpus_dir),
    )


def test_handles_hash_collisions_late_smaller_ids_and_failed_write(spark, tmp_path):
    long_text = generate_text(1, 60_000)
    first_batch = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (7, "a  b"),
        (7, "a  b"),
        (7, "x y"),
        (None, "a\tb"),
        (50, long_text),
    ]
    second_batch = [
        (3, "a b"),
        (4, "a b "),
        (None, "only"),
        (40, long_text),
        (41, long_text[:-1] + "!"),
        (2, "x\ny"),
    ]
    second_batch += [(1000 + n, "a hot text") for n in range(400)]
    source_dir = tmp_path / "new docs"
    dedup = ExactDedup(
        spark,
        str(source_dir),
        str(tmp_path / "state"),
        lambda text: (length(text) % 3).cast("string"),
    )

    deliver(source_dir, "100% [1].parquet", first_batch)
    dedup.catch_up()
    assert Counter(rows(dedup.groups().drop("digest"))) == Counter(
        brute_force_dedup(first_batch)
    )

    deliver(source_dir, "2.parquet", second_batch)
    with failing_write("verdicts"):
        dedup.catch_up()
    for _ in range(2):
        dedup.catch_up()
    assert Counter(rows(dedup.groups().drop("digest"))) == Counter(
        brute_force_dedup(first_batch + second_batch)
    )


@pytest.mark.parametrize("records", [[], [(1, "alone")]])
def test_handles_source_without_duplicates(spark, tmp_path, records):
    deliver(tmp_path / "docs", "1.parquet", records)
    dedup = ExactDedup(spark, str(tmp_path / "docs"), str(tmp_path / "state"))
    dedup.catch_up()
    assert rows(dedup.groups().drop("digest")) == brute_force_dedup(records)

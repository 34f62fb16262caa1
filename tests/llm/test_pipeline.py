"""Test which documents each corpus pipeline stage removes and which it preserves."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

import corpus_pipeline
from faretide.llm.stages import salted_join, store
from faretide.sources.scratch import inline_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import collect_column, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_documents(spark):
    clean_texts = {seed: generate_text(seed, 200) for seed in range(30)}
    single_line_text = generate_text(40, 4000).replace("\n", " ")
    shared_passage = generate_text(41, 64)
    injected_texts = {
        50: " | ".join(generate_text(50, 100).split()),
        51: f"{generate_text(51, 80)}\n{shared_passage}",
        52: f"{shared_passage}\n{generate_text(52, 80)}",
        53: clean_texts[0],
        54: single_line_text,
        55: single_line_text + " Tari.",
        None: generate_text(56, 200),
    }
    texts = [
        *clean_texts.items(),
        (1, clean_texts[1]),
        *injected_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    records = [
        (doc_id, text, None if doc_id == 2 else "xx", None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    docs = with_clashing_columns(inline_table(spark, records, SCHEMA))

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = store(stage(spark, docs, "unused"))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids[name], docs = (
            sorted(
                Counter(collect_column(docs, "doc_id"))
                - Counter(collect_column(filtered_df, "doc_id"))
            ),
            filtered_df,
        )
    assert removed_ids == {
        "quality_rules": [50, *range(100, 100 + len(EDGE_CASE_TEXTS))],
        "language_id": [],
        "line_dedup": [53],
        "simhash_near_dedup": [1, 55],
    }
    expected = {**clean_texts, **injected_texts, 52: generate_text(52, 80)}
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in docs.collect()
    )
    assert set(
        collect_column(corpus_pipeline.pack_sequences(spark, docs, "unused"), "doc_id")
    ) == set(collect_column(docs, "doc_id"))


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("language_id", 1), ("line_dedup", 4), ("simhash_near_dedup", 2)],
)
def test_downstream_stage_handles_unfiltered_input(spark, name, n_rows):
    docs = inline_table(
        spark,
        [(None,) * 5, (None,) * 5, (1, "", "xx", "", 0), (2, "word", "xx", None, None)],
        SCHEMA,
    )
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").count() == n_rows


def test_empty_input_returns_no_rows(spark, tmp_path):
    inline_table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    group_sizes_df = (
        skewed_df.groupBy("key").agg(count("*").alias("group_size")).hint("merge")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = (
            salted_join(skewed_df, group_sizes_df, ["key"], "id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(joined) == 30_000
        and max(Counter(row.task for row in joined if row.key == -1).values()) < 3_500
    )

"""Test sliding-window line deduplication against a sequential brute-force implementation."""

from collections import Counter
from random import Random

import pytest

from faretide.llm import queries
from faretide.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    query_duckdb,
    with_clashing_columns,
    split_words,
)
from tests.support import physical_plan, rows


def brute_force_line_dedup(records, width=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(records), key=lambda record: (record[0] is None, record[0])
    ):
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        for indices in zip(*(non_blank_indices[offset:] for offset in range(width))):
            if (window := tuple(lines[index] for index in indices)) in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        results[doc_id] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)
    return [(doc_id, *results[doc_id]) for doc_id, _ in records]


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    docs = make_documents(
        spark,
        [
            (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"),
            (1, "a\nb\nc\nd"),
            (3, "a\nb\nc"),
            (4, "a\nb"),
        ],
    )
    assert sorted(rows(remove_repeated_lines(docs))) == [
        (1, "a\nb\nc\nd", []),
        (2, "x\ny", [(1, 5), (7, 9)]),
        (3, "", [(0, 2)]),
        (4, "a\nb", []),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force_on_edge_cases_skew_and_long_text(spark, width):
    rng = Random(width)
    lines = ["a", "b", "c", "a ", "", " \r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)),
    ]
    texts += ["hot\nhot\nhot\nhot"] * 150 + [
        f"{generate_text(1, 80_000)}\n{generate_text(1, 40_000)}"
    ]
    records = [
        *enumerate(texts),
        (None, "hot\nhot\nhot\nend"),
        (-1, "p\nq\nr"),
        (-1, "p\nq\nr"),
    ]
    deduped_df = remove_repeated_lines(
        with_clashing_columns(make_documents(spark, records)), width
    )
    expected = [
        (doc_id, text, "document", "Lines", "spans")
        for doc_id, text, _ in brute_force_line_dedup(records, width)
    ]
    assert Counter(
        rows(deduped_df, "doc_id", "text", "document", "Lines", "spans")
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(make_documents(spark, []))) == []


def test_query_matches_brute_force_without_python_udfs(spark, corpus_dir):
    result = queries.line_dedup(spark, corpus_dir)
    expected = brute_force_line_dedup(
        query_duckdb("SELECT doc_id, text FROM documents", corpus_dir)
    )
    assert sorted(rows(result, "doc_id", "text", "n_removed_lines")) == sorted(expected)
    assert "Python" not in physical_plan(result)

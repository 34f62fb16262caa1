"""Test text metrics against a Python reference, and the label model against known accuracies and held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from faretide.llm import queries
from faretide.llm.quality import (
    RULES,
    LabelModel,
    score_quality,
    filter_quality_documents,
)
from faretide.llm.text_measures import measure_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    query_duckdb,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_column, rows

FRAGMENTS = ["a ", "a ", "b", "É", "#", "7", "\n", ".\n", "\t", "a b c d e "]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_closed_lines": sum(split_words(line)[-1].endswith(".") for line in lines),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_upper_words": sum(map(str.isupper, words)),
        "n_stutter_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@given(st.lists(TEXTS, max_size=6))
@example(EDGE_CASE_TEXTS)
def test_text_metrics_match_brute_force(texts):
    for text, actual in zip(
        texts, measure_texts(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert brute_force_metrics(text).items() <= actual.items()


def test_label_model_recovers_accuracies_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    good_accuracy = [0.95, 0.9, 0.7, 0.6]
    bad_accuracy = [0.8, 0.9, 0.95, 0.55]
    labels = np.where(rng.random((200_000, 1)) < 0.75, 1, -1)
    votes = np.where(
        rng.random((200_000, 4)) < np.where(labels > 0, good_accuracy, bad_accuracy),
        labels,
        -labels,
    )
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.8), axis=0, return_counts=True
    )
    model = LabelModel.from_patterns(RULES[:4], patterns, counts)
    estimates = [model.good_share, *model.right_on_good, *model.right_on_bad]
    assert estimates == pytest.approx([0.75, *good_accuracy, *bad_accuracy], abs=0.015)


def test_single_conflicting_rule_is_outvoted(spark):
    good_texts = [
        generate_text(seed, 120).replace(".", "" if seed % 3 == 0 else ".")
        for seed in range(90)
    ]
    bad_texts = [" | ".join(generate_text(seed, 120).split()) for seed in range(20)]
    docs = with_clashing_columns(
        make_documents(spark, enumerate(good_texts + bad_texts))
    )
    filtered_df = filter_quality_documents(docs)
    assert filtered_df.columns == docs.columns and collect_column(
        filtered_df, "doc_id"
    ) == list(range(90))


def test_quality_scoring_handles_edge_cases_and_empty_input(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 150_000)),
        (50, generate_text(2, 40)),
        (50, generate_text(2, 40)),
    ]
    scored_df = score_quality(with_clashing_columns(make_documents(spark, records)))
    expected = [
        (doc_id, len(split_words(text)) < 10, len(split_words(text)) >= 10)
        for doc_id, text in records
    ]
    assert Counter(rows(scored_df, "doc_id", "base_failed", "kept")) == Counter(
        expected
    )
    assert (
        rows(score_quality(make_documents(spark, [])))
        == rows(filter_quality_documents(make_documents(spark, [])))
        == []
    )


def test_query_matches_brute_force_metrics_and_held_out_labels(spark, corpus_dir):
    records = query_duckdb(
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)",
        corpus_dir,
    )
    actual = {
        row.doc_id: row for row in queries.quality_rules(spark, corpus_dir).collect()
    }
    label_matches = []
    for doc_id, text, label in records:
        row, counts = actual[doc_id], list(brute_force_metrics(text).values())[:5]
        assert list(row[1:6]) == counts and row.base_failed == (
            counts[0] < 10 or 5 * counts[4] > counts[0]
        )
        assert not (row.base_failed and row.kept)
        label_matches += (
            [row.kept == label] if label is not None and not row.base_failed else []
        )
    assert sum(label_matches) >= 0.99 * len(label_matches)

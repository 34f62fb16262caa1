"""Test language identification: held-out accuracy, backoff order and undetermined languages."""

import math

import pyarrow as pa
import pytest

from faretide.llm import queries
from faretide.llm.language import LanguageIdentifier, character_ngrams
from faretide.sources.scratch import inline_table
from tests.llm.support import (
    make_documents,
    generate_text,
    query_duckdb,
    with_clashing_columns,
)
from tests.support import collect_column, rows

SOFT, HARD = "la li lo mé na", "krz pft sch grü"


def make_labelled_texts(spark, records):
    return inline_table(spark, records, "text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    examples = [
        (generate_text(1, 900, SOFT) + " krzkrzkrzkrz", "soft"),
        (generate_text(2, 600, HARD), "hard"),
    ]
    return LanguageIdentifier.train(
        make_labelled_texts(
            spark, [*examples, (None, "mute"), ("unlabelled words", None)]
        )
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    labels = dict(query_duckdb("SELECT doc_id, lang FROM documents", corpus_dir))
    predictions = queries.language_id(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert 0.2 < len(is_correct) / len(predictions) < 0.3 and sum(
        is_correct
    ) >= 0.98 * len(is_correct)


def test_ngrams_are_padded_and_use_characters_not_bytes():
    ngrams = character_ngrams(pa.array(["é雨", "a"]), 3)
    assert list(zip(ngrams.owners, ngrams.values.to_pylist())) == [
        (0, " é雨"),
        (0, "é雨 "),
        (1, " a "),
    ]


def test_backs_off_to_ngrams_only_for_unknown_words(identifier):
    texts = ["KRZKRZKRZKRZ!", "krzkrzkrzkrzkrz", "lalilomélalilo", "xüx"]
    assert identifier.predict(pa.array(texts)).field("lang_pred").to_pylist() == [
        "soft",
        "hard",
        "soft",
        "hard",
    ]


def test_score_is_computed_from_word_frequencies(spark):
    model = LanguageIdentifier.train(
        make_labelled_texts(spark, [("a a a b", "x"), ("a b b b", "y")])
    )
    (prediction,) = model.predict(pa.array(["a a a b"])).to_pylist()
    assert prediction == {
        "lang_pred": "x",
        "score": pytest.approx(1 / (1 + math.exp(-2 * math.log(3) / 2))),
    }


def test_rare_words_and_ngrams_are_scored_regardless_of_broadcast_limit(spark):
    train_df = make_labelled_texts(
        spark,
        [
            ("lala " * 90 + "krz " * 3 + "krzkrz", "soft"),
            ("krz " * 60 + "quvwy", "hard"),
        ],
    )
    # A rare word, a word that is frequent in one language only, an unknown word with rare n-grams, and all three.
    texts = pa.array(["krzkrz", "krz", "quvwyla", "krzkrz-quvwyla krz krzkrz"])
    limited_preds, full_preds = (
        LanguageIdentifier.train(train_df, max_features=n).predict(texts)
        for n in (10, 10**6)
    )
    assert limited_preds.field("lang_pred").to_pylist() == [
        "soft",
        "hard",
        "hard",
        "soft",
    ]
    assert limited_preds.field("score")[1].as_py() == pytest.approx(
        (60 / 61) / (60 / 61 + 3 / 94)
    )
    assert limited_preds.field("lang_pred") == full_preds.field("lang_pred")
    assert limited_preds.field("score").to_pylist() == pytest.approx(
        full_preds.field("score").to_pylist()
    )


def test_handles_edge_case_rows(spark, identifier):
    records = [
        (1, None),
        (2, ""),
        (3, "12 + 3\n"),
        (4, "雨が降る"),
        (None, "pft"),
        (None, "pft"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*records, (5, generate_text(3, 200_000, HARD))])
    )
    predictions = rows(identifier.identify(docs), "lang_pred", "score", "record")
    assert predictions[:4] == [*[("und", 0, "record")] * 3, ("soft", 0.5, "record")]
    assert [language for language, *_ in predictions[4:]] == ["hard"] * 3

    filtered_df = identifier.keep_identified(docs, min_score=0.6)
    assert filtered_df.columns == docs.columns and collect_column(
        filtered_df, "doc_id"
    ) == [None, None, 5]
    assert identifier.keep_identified(docs, 0.6, ["soft"]).isEmpty()


def test_empty_model_predicts_undetermined_and_keeps_documents_with_words(spark):
    model = LanguageIdentifier.train(make_labelled_texts(spark, []))
    docs = make_documents(spark, [(1, "word"), (2, "12")])
    assert rows(model.identify(docs), "lang_pred", "score") == [("und", 0)] * 2
    assert collect_column(model.keep_identified(docs), "doc_id") == [1]
    assert rows(model.identify(make_documents(spark, []))) == []

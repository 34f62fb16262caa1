"""Test Elias-Fano sequences, tries and shard payloads against NumPy, and the trigram model against a reference model."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from faretide.llm import queries, trigram_shards
from faretide.llm.elias_fano import EliasFano, TrieLevel
from faretide.llm.language_model import TrigramModel
from faretide.llm.parcels import ShardRouter, decode_payloads, pack, unpack
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    query_duckdb,
    with_clashing_columns,
    split_words,
)
from tests.support import rows

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**62), max_size=200
)
# Sentinel tokens contain a space, so they cannot collide with a real word.
START = "< s >"
END = "< /s >"
UNSEEN = "< unseen >"


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


class ReferenceModel:
    """Dictionary-based trigram model with interpolated absolute discounting and no quantisation."""

    def __init__(self, texts):
        self.unigrams = Counter(token for text in texts for token in tokenize(text))
        self.total = self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)
        self.grams = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.trigrams(text)
            for start in (0, 1)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.grams)
        self.contexts = Counter()
        for ngram, count in self.grams.items():
            self.contexts[ngram[:-1]] += count

    def trigrams(self, text):
        tokens = [START, START, *tokenize(text)]
        return zip(tokens, tokens[1:], tokens[2:])

    def probability(self, u, v, w):
        prob = (self.unigrams[w] + 0.5) / self.total
        for context, discount in [((v,), 0.75), ((u, v), 0.9)][
            : 1 if v == START else 2
        ]:
            if context_count := self.contexts[context]:
                backoff_mass = discount * self.followers[context]
                prob = (
                    max(self.grams[(*context, w)] - discount, 0) + backoff_mass * prob
                ) / context_count
        return prob

    def check(self, row, text):
        tokens = tokenize(text)
        smoothed_counts = [self.unigrams[token] + 0.5 for token in tokens]
        expected_score = sum(
            math.log10(self.probability(*ngram)) for ngram in self.trigrams(text)
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(count > 1 for count in smoothed_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(count / self.total) for count in smoothed_counts), rel=1e-9
        )
        assert row.score == pytest.approx(
            expected_score, abs=0.02 + 0.002 * len(tokens)
        )


@given(NUMBERS, NUMBERS)
def test_elias_fano_indexing_and_successor_match_numpy(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        extra_targets + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    assert 8 * len(EliasFano.encode(np.arange(100_000) * 64)) < 100_000 * 8.05


@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_finds_only_children_of_given_parent(nodes):
    nodes = sorted(nodes)
    parents, words = np.array(nodes, np.int64).reshape(-1, 2).T
    level = TrieLevel(TrieLevel.encode(parents, 6, words, words / 10))
    lookup_keys = [(parent, word) for parent in range(-1, 6) for word in range(12)]
    indices = level.find(*np.array(lookup_keys).T)
    assert indices.tolist() == [
        nodes.index(node) if node in nodes else -1 for node in lookup_keys
    ]
    assert level.value(0, indices, -1.0) == pytest.approx(
        [node[1] / 10 if node in nodes else -1 for node in lookup_keys]
    )


@given(NUMBERS)
def test_pack_unpack_round_trip(values):
    columns = [values, [0] * len(values), [value % 300 for value in values]]
    assert (
        unpack(pack([np.array(column, np.int64) for column in columns])).tolist()
        == columns
    )


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel([generate_text(1, 300), None])
    for context in [(START, START), (START, UNSEEN), (UNSEEN, "ta"), ("no", "no")]:
        assert sum(
            reference.probability(*context, word)
            for word in [*reference.unigrams, UNSEEN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("max_words", "shard_tokens", "fan_out"),
    [(10**6, 3000, 3), (40, 10**6, 2), (0, 2000, 99)],
)
def test_scores_match_reference_regardless_of_sharding(
    spark, tmp_path, max_words, shard_tokens, fan_out
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200) for seed in range(20)),
        *["hot pair " * 50] * 30,
        generate_text(0, 30_000),
    ]
    TrigramModel.train(
        make_documents(spark, enumerate(train_texts)),
        str(tmp_path),
        max_words,
        shard_tokens,
        fan_out=fan_out,
    )
    model = TrigramModel.load(spark, str(tmp_path))
    reference = ReferenceModel(train_texts)
    texts = {
        **dict(enumerate([*train_texts, generate_text(99, 500), "never seen"])),
        None: "Hot pair",
    }
    scored = model.score(
        with_clashing_columns(make_documents(spark, [*texts.items(), (5, texts[5])]))
    ).collect()
    assert len(model.vocabulary.words) <= max_words and len(scored) == len(texts) + 1
    for row in scored:
        reference.check(row, texts[row.doc_id])


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, tmp_path):
    train_texts = [
        *(generate_text(seed, 300) for seed in range(10)),
        "alpha beta gamma",
        "delta epsilon zeta",
    ]
    docs = make_documents(
        spark, enumerate(["alpha beta gamma", "alpha epsilon gamma", *train_texts])
    )
    scores = []
    for max_words in (40, 1 << 22):
        model = TrigramModel.train(
            make_documents(spark, enumerate(train_texts)),
            f"{tmp_path}/{max_words}",
            max_words,
            1000,
        )
        scores.append(dict(rows(model.score(docs), "doc_id", "score")))
        assert scores[-1][0] > scores[-1][1] + 1
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


@pytest.mark.parametrize("bits", [21, 31, 62])
def test_trigrams_with_large_ids_do_not_collide(bits):
    ids = np.random.default_rng(1).choice(
        [trigram_shards.END, 5, 6, (1 << bits) + 5, (1 << bits) + 6], 500
    )
    *words, counts = decode_payloads(
        trigram_shards.TrigramShards("", ShardRouter(3), 0.75, 0.9).count_trigrams(ids)
    )
    assert sorted(zip(zip(*words), counts)) == sorted(
        Counter(zip(*trigram_shards.trigrams(ids))).items()
    )


def test_handles_empty_training_set(spark, tmp_path):
    model = TrigramModel.train(make_documents(spark, []), str(tmp_path))
    assert rows(model.score(make_documents(spark, [(1, "a b")]))) == [(1, 3, 0, 0, 0)]
    assert rows(model.score(make_documents(spark, []))) == []


def test_query_matches_reference_and_outperforms_unigrams_on_held_out_texts(
    spark, corpus_dir
):
    texts = dict(query_duckdb("SELECT doc_id, text FROM documents", corpus_dir))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    scored = queries.language_model_scores(spark, corpus_dir).collect()
    for row in scored:
        reference.check(row, texts.pop(row.doc_id))
    assert not texts and {row.doc_id for row in scored if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored} == {reference.unigrams.total()}
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_shard_scorer_bounds_memory_and_results_are_independent_of_batch_size(
    tmp_path, monkeypatch
):
    n_tokens, n_ids = 400_000, 5_000
    ids = np.random.default_rng(0).integers(trigram_shards.FIRST_WORD, n_ids, n_tokens)
    ids[199::200] = trigram_shards.END
    shards = trigram_shards.TrigramShards(tmp_path.as_uri(), ShardRouter(1), 0.75, 0.9)
    shards.write_trie(shards.count_followers(shards.count_trigrams(ids)))
    counts = np.bincount(ids)
    follower_counts = np.ones(trigram_shards.COMMON_ID_LIMIT**2 + n_ids, np.int64)
    scorer = trigram_shards.ShardScorer(
        shards, counts, counts + 0.5, n_tokens + n_ids / 2, follower_counts
    )
    block = pa.record_batch(
        {"block": [7], "ids": [pack([ids])], "rare": [pack([ids[:0]] * 3)]}
    )
    requests = list(shards.requests([block]))

    tracemalloc.start()
    try:
        responses = list(scorer.answer(requests))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 170 * n_tokens

    monkeypatch.setattr(trigram_shards, "WALK_TOKENS", n_tokens)
    assert list(scorer.answer(requests)) == responses


def test_dense_lookup_searches_bit_vector_twice_per_parent_not_per_node(monkeypatch):
    parents, words = np.divmod(np.arange(0, 60_000, 3), 100)
    level = TrieLevel(TrieLevel.encode(parents, 600, words))
    target_counts = []
    original_searchsorted = np.searchsorted

    def spy_searchsorted(values, targets, *args):
        target_counts.append(len(targets))
        return original_searchsorted(values, targets, *args)

    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    assert level.find(parents, words).tolist() == list(range(len(words)))
    assert sum(target_counts) < 2 * 600 + 20


@pytest.mark.parametrize("n_targets", [3, 30_000])
def test_sparse_and_dense_searches_return_indices_and_membership(n_targets):
    rng = np.random.default_rng(2)
    values = np.sort(
        np.append(rng.integers(0, 1 << 30, 5_000), rng.integers(0, 4_000, 3_000))
    )
    targets = rng.choice(values, n_targets) + rng.integers(0, 2, n_targets)
    indices, is_found = EliasFano(EliasFano.encode(values)).search(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_found.tolist() == np.isin(targets, values).tolist()


@given(NUMBERS)
def test_argsort_rows_is_stable_for_any_bit_width(values):
    wide_column = np.array(values, np.int64)
    columns = [wide_column % 3, wide_column, wide_column[::-1]]
    assert (
        trigram_shards._argsort_rows(*columns).tolist()
        == np.lexsort(columns[::-1]).tolist()
    )


@given(NUMBERS)
def test_shard_router_preserves_values_and_order_for_any_bit_width(numbers):
    keys = np.arange(len(numbers) + 1)
    router = ShardRouter(300)
    values = np.array([0, *numbers], np.int64)
    order = np.argsort(router.shard_of(keys), kind="stable")
    payloads = router.send(keys, [keys, values])
    assert payloads["shard"].to_pylist() == np.unique(router.shard_of(keys)).tolist()
    assert decode_payloads(payloads).tolist() == [
        keys[order].tolist(),
        values[order].tolist(),
    ]

"""Executor-side steps for building and querying a sharded trigram model, orchestrated by `language_model`.

The model is smoothed with interpolated absolute discounting. For discounts D and counts c:

    P(w | u v) = backoff(u v) * (boost(u v w) + P(w | v))
    P(w | v)   = (c(v w) - D2) / c(v) + backoff(v) * P(w)

    backoff(context) = D * followers(context) / c(context)
    boost(u v w)     = (c(u v w) - D3) / (D3 * followers(u v))

where followers is the number of distinct words seen after a context. Trigrams are sharded by their last
two words and stored in a trie with levels v, w and u. The same shard stores backoff(v w) and applies it
in advance for the next token, so scoring a token takes a single trie lookup in a single shard.

Contexts of two common words can be hot keys. Their trigram counting is spread across the cluster, and the
division by their follower count is deferred to query time, when it is read from a small broadcast table.

c(v), followers(v) and P(w) are broadcast for frequent words. For rare words they are sent with the request.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from faretide.llm.elias_fano import TrieLevel, pack_sections, unpack_sections
from faretide.llm.parcels import (
    ShardRouter,
    iter_shard_batches,
    decode_payloads,
    unpack,
)
from faretide.llm.task_files import StagedFile, memory_map_file
from faretide.llm.words import lengths_to_offsets, run_start_mask

# Reserved ids for start of text, end of text and out-of-vocabulary words. Word ids follow by descending frequency.
START, END, UNSEEN, FIRST_WORD = range(4)
# Ids below this are common. A context with any other word covers less than 1 / COMMON_ID_LIMIT of the tokens.
COMMON_ID_LIMIT = 512
# Tokens per batched trie lookup. Each lookup allocates about 30 arrays of this length.
WALK_TOKENS = 1 << 15


def trigrams(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trigram (u, v, w) ending at each token of concatenated, END-terminated texts."""
    v = np.where(np.roll(ids, 1) == END, START, np.roll(ids, 1))
    return np.where(v == START, START, np.roll(v, 1)), v, ids


def lookup_rare_word_stats(ids: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """Return the count and follower count for each rare-word token, and zeros for all other tokens.

    `rare` has three rows describing the block's rare words: ids in ascending order, counts and follower counts.
    """
    stats = np.zeros((2, len(ids)), np.int64)
    if rare.size:
        rare_idx = np.flatnonzero(ids >= rare[0, 0])
        stats[:, rare_idx] = rare[1:, np.searchsorted(rare[0], ids[rare_idx])]
    return stats


def _ngram_sort_key(keys: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Pack each n-gram's ids, of any bit width, into one sort key. Keys are not comparable across calls."""
    for words in other_columns:
        if _max_bit_length(keys) + _max_bit_length(words) > 63:
            keys = _dense_ranks(keys)
        if _max_bit_length(keys) + _max_bit_length(words) > 63:
            words = _dense_ranks(words)
        keys = keys << _max_bit_length(words) | words
    return keys


def _argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by non-negative integer columns of any bit width.

    NumPy's sort is much faster than its argsort, so the row index is packed into the low bits of each key.
    Column bits that do not fit in the key are handled in additional radix sort passes, least significant first.
    """
    row_idx = np.arange(len(columns[0]))
    index_bits, order = _max_bit_length(row_idx), None
    for keys in _radix_digits(columns, 63 - index_bits):
        keys = (keys if order is None else keys.take(order)) << index_bits | row_idx
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = keys if order is None else order.take(keys)
    return order


def _radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Concatenate the bits of each row's values and yield digits of `digit_bits` bits, least significant first."""
    digit = np.zeros(len(columns[0]), np.int64)
    used_bits = 0
    for column in reversed(columns):
        column_bits = _max_bit_length(column)
        while column_bits > (free_bits := digit_bits - used_bits):
            yield digit | (column & (1 << free_bits) - 1) << used_bits
            digit = np.zeros_like(digit)
            used_bits = 0
            column = column >> free_bits
            column_bits = column_bits - free_bits
        digit |= column << used_bits
        used_bits += column_bits
    yield digit


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _collapse_runs(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the columns with consecutive duplicate rows removed, followed by the run index of each input row."""
    is_run_start = run_start_mask(*columns)
    return [*(column[is_run_start] for column in columns), np.cumsum(is_run_start) - 1]


def _shard_hash(*words: np.ndarray) -> np.ndarray:
    """Hash each n-gram deterministically across tasks. The hash only selects a shard, so collisions are harmless."""
    hashes = np.zeros(len(words[0]), np.uint64)
    for word in words:
        hashes = hashes * np.uint64(0x100000001B3) + word.astype(np.uint64)
    return hashes


def _sum_trigram_counts(
    u: np.ndarray, v: np.ndarray, w: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted distinct trigrams and their total counts."""
    order = _argsort_rows(u, v, w)
    words = [word.take(order) for word in (u, v, w)]
    starts = np.flatnonzero(run_start_mask(*words))
    return [
        *(word[starts] for word in words),
        np.add.reduceat(counts.take(order), starts),
    ]


def _both_common(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return (u < COMMON_ID_LIMIT) & (v < COMMON_ID_LIMIT)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = _argsort_rows(keys)
    distinct_keys, group_idx = _collapse_runs(keys.take(order))
    return distinct_keys, np.bincount(group_idx, values.take(order)).astype(
        values.dtype
    )


@dataclass(frozen=True)
class TrigramShards:
    """A trigram model's shard directory, shard router and the discounts used to build the shards."""

    folder: str
    post: ShardRouter
    bigram_discount: float
    trigram_discount: float

    def count_trigrams(self, ids: np.ndarray) -> pa.RecordBatch:
        """Step 1: count the trigrams in a batch and partition the counts by context."""
        u, v, w, counts = _sum_trigram_counts(*trigrams(ids), np.ones_like(ids))
        return self.post.send(
            np.where(_both_common(u, v), _shard_hash(u, v, w), _shard_hash(u, v)),
            [u, v, w, counts],
        )

    def count_followers(self, payloads: pa.Table) -> pa.Table:
        """Step 2: sum the partial counts, count each context's followers, and route both to their trie shards.

        Trigram rows are (u, v, w, count, divisor), and context rows are (u, v, 0, 0, followers).
        """
        u, v, w, counts = _sum_trigram_counts(*decode_payloads(payloads))
        starts = np.flatnonzero(run_start_mask(u, v))
        followers = np.diff(starts, append=len(counts))
        zeros = np.zeros_like(starts)
        contexts = self.post.send(
            _shard_hash(u[starts], v[starts]),
            [u[starts], v[starts], zeros, zeros, followers],
        )
        divisors = np.where(_both_common(u, v), 1, np.repeat(followers, followers))
        return pa.Table.from_batches(
            [contexts, self.post.send(_shard_hash(v, w), [u, v, w, counts, divisors])]
        )

    def write_trie(self, payloads: pa.Table) -> pa.Table:
        """Step 3: write one shard's trie file and return its partial follower counts for words and common bigrams.

        The context id is `COMMON_ID_LIMIT * u + v` for a common bigram and `COMMON_ID_LIMIT ** 2 + v` for a word.
        """
        columns = decode_payloads(payloads)
        *context, context_followers = (columns[i][columns[3] == 0] for i in (0, 1, 4))
        trigram_idx = np.flatnonzero(columns[3])
        trigram_idx = trigram_idx[
            _argsort_rows(*(columns[i][trigram_idx] for i in (1, 2, 0)))
        ]
        u, v, w, counts, divisors = columns = columns.take(trigram_idx, axis=1)
        is_new_word = run_start_mask(v)
        is_new_bigram = run_start_mask(v, w)
        bigram_idx = np.cumsum(is_new_bigram) - 1
        bigram_v = v[is_new_bigram]
        bigram_w = w[is_new_bigram]
        bigram_counts = np.bincount(bigram_idx, counts)

        # Every context also occurs as a bigram, except the context of a text's first token.
        is_bigram = context[1] != START
        keys = _ngram_sort_key(
            np.append(bigram_v, context[0][is_bigram]),
            np.append(bigram_w, context[1][is_bigram]),
        )
        followers = np.bincount(
            np.searchsorted(*np.split(keys, [len(bigram_v)])),
            context_followers[is_bigram],
            len(bigram_v),
        )
        backoffs = np.where(
            followers > 0, self.trigram_discount * followers / bigram_counts, 1
        )
        boosts = (counts - self.trigram_discount) / (self.trigram_discount * divisors)

        words = v[is_new_word]
        word_idx = np.cumsum(is_new_word)[is_new_bigram] - 1
        bigram_values = np.log10(bigram_counts - self.bigram_discount), np.log10(
            backoffs
        )
        levels = [
            TrieLevel.encode(np.zeros_like(words), 1, words),
            TrieLevel.encode(word_idx, len(words), bigram_w, *bigram_values),
            TrieLevel.encode(bigram_idx, len(bigram_w), u, np.log10(boosts)),
        ]
        file = StagedFile(self.folder)
        file.stream.write(pack_sections(levels))
        file.commit(self.file_name(payloads["shard"][0].as_py()))

        is_common = _both_common(bigram_v, bigram_w)
        context_ids = np.append(
            COMMON_ID_LIMIT * bigram_v[is_common] + bigram_w[is_common],
            COMMON_ID_LIMIT**2 + words,
        )
        partial_followers = np.append(
            followers[is_common], np.bincount(word_idx)
        ).astype(np.int64)
        return pa.table({"context": context_ids, "followers": partial_followers})

    def requests(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build a scoring request for each token, tagged with its text index and block, and route it to its shard."""
        for batch in blocks:
            for block_id, ids, rare in zip(
                *(batch[name].to_pylist() for name in ("block", "ids", "rare"))
            ):
                (u, v, w), rare = trigrams(unpack(ids)[0]), unpack(rare)
                text_idx, order = lengths_to_offsets(w == END)[:-1], _argsort_rows(
                    v, w, u
                )
                u, v, w, text_idx = (
                    column.take(order) for column in (u, v, w, text_idx)
                )
                rare_stats = (
                    *lookup_rare_word_stats(v, rare),
                    lookup_rare_word_stats(w, rare)[0],
                )
                yield self.post.send(
                    _shard_hash(v, w),
                    [u, v, w, *rare_stats, text_idx, np.full(len(w), block_id)],
                )

    @staticmethod
    def file_name(shard: int) -> str:
        """Return the trie file name for a shard."""
        return f"{shard:08d}.trie"


@dataclass(frozen=True)
class ShardScorer:
    """Scores token requests using the shard files and the broadcast tables of frequent words."""

    shards: TrigramShards
    counts: np.ndarray
    masses: np.ndarray
    total_mass: float
    followers: np.ndarray

    def answer(self, requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one batch per shard with the text indices and partial scores of each block that has tokens in it."""
        for shard, payloads in iter_shard_batches(requests):
            yield self._answer_from(shard, decode_payloads(payloads))

    def _answer_from(self, shard: int, tokens: np.ndarray) -> pa.RecordBatch:
        sections = unpack_sections(
            memory_map_file(f"{self.shards.folder}/{self.shards.file_name(shard)}")
        )
        levels, (u, v, w, *rare_stats, text_idx, token_block_ids) = (
            list(map(TrieLevel, sections)),
            tokens,
        )
        # Sort in trie order so shared paths are traversed once and each batched lookup has good memory locality.
        order = _argsort_rows(v, w)
        log_terms = np.empty(len(w))
        for idx in np.split(order, range(WALK_TOKENS, len(order), WALK_TOKENS)):
            log_terms[idx] = self._log_terms(
                levels, u[idx], v[idx], w[idx], [stat[idx] for stat in rare_stats]
            )
        block_ids = np.unique(_collapse_runs(token_block_ids)[0])
        keys, scores = _sum_by_key(
            np.searchsorted(block_ids, token_block_ids) << 32 | text_idx, log_terms
        )
        offsets = np.searchsorted(keys, np.arange(len(block_ids) + 1) << 32).astype(
            np.int32
        )
        text_idx = pa.ListArray.from_arrays(offsets, keys.astype(np.int32))
        scores = pa.ListArray.from_arrays(offsets, scores.astype(np.float32))
        return pa.record_batch(
            {"block": block_ids, "texts": text_idx, "scores": scores}
        )

    def _log_terms(
        self,
        levels: list,
        u: np.ndarray,
        v: np.ndarray,
        w: np.ndarray,
        rare_stats: list,
    ) -> np.ndarray:
        v_level, w_level, u_level = levels
        bigram_v, bigram_w, bigram_idx = _collapse_runs(v, w)
        words, word_idx = _collapse_runs(bigram_v)
        bigram_nodes = w_level.find(
            v_level.find(np.zeros_like(words), words)[word_idx], bigram_w
        )
        discounted = (10 ** w_level.value(0, bigram_nodes, -np.inf))[bigram_idx]
        log_backoffs = w_level.value(
            1, np.where(bigram_w == END, -1, bigram_nodes), 0.0
        )[bigram_idx]
        boosts = 10 ** u_level.value(
            0,
            u_level.find(np.where(bigram_v == START, -1, bigram_nodes)[bigram_idx], u),
            -np.inf,
        )
        is_common = _both_common(u, v)
        boosts[is_common] /= np.maximum(
            self.followers[COMMON_ID_LIMIT * u[is_common] + v[is_common]], 1
        )

        # Rare words use the UNSEEN statistics plus those sent with the request.
        v_counts, v_followers, w_counts = rare_stats
        v, w = (np.where(word < len(self.counts), word, UNSEEN) for word in (v, w))
        backoff_mass = self.shards.bigram_discount * (
            self.followers[COMMON_ID_LIMIT**2 + v] + v_followers
        )
        p_unigram = (self.masses[w] + w_counts) / self.total_mass
        context_counts = self.counts[v] + v_counts
        p_bigram = np.where(
            context_counts > 0,
            (discounted + backoff_mass * p_unigram) / np.maximum(context_counts, 1),
            p_unigram,
        )
        return np.log10(boosts + p_bigram) + log_backoffs

"""Test token chunking against the tokenizers library, and sequence packing against sequential best-fit decreasing."""

import zlib
from bisect import bisect_left, insort
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faretide.errors import DataQualityError
from faretide.llm import queries
from faretide.llm.packing import assemble_sequences, pack_best_fit
from faretide.llm.token_pieces import TokenEncoder, token_pieces
from faretide.llm.words import WordCache
from faretide.sources.scratch import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    query_duckdb,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import rows


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    end_offsets = Counter()
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def expected_pieces(records, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(
                piece_tokens := ids[start : start + capacity]
            ), piece_tokens.tobytes()


@pytest.fixture(scope="module")
def encoders():
    return [
        TokenEncoder.from_file(tokenizer_file(queries.TRAINING_TOKENIZER), by_word)
        for by_word in (True, False)
    ]


@given(st.lists(st.none() | st.text() | st.text("aAé́Σ's1.< \n "), max_size=5))
@example([*EDGE_CASE_TEXTS, "a<|endoftext|>b <|endoftext|>"])
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    by_word, by_text = (
        [part.tolist() for part in encoder.encode(pa.array(texts, pa.string()))]
        for encoder in encoders
    )
    assert by_word == by_text


def test_word_cache_returns_correct_values_when_full():
    cache = WordCache(
        lambda words: (word.upper().encode() for word in words), capacity=2
    )
    for words in (["a", "b", "c"], ["c", "d", "a", "long" * 20], ["b"], []):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper().encode() for word in words
        ]


def test_assigns_each_piece_to_best_fitting_sequence(spark):
    packed = pack_best_fit(
        inline_table(spark, [(n,) for n in (6, 7, 8, 4, 3, 2)], "length int"), 10
    ).collect()
    sequence_by_length = {piece.length: piece.sequence_id for piece in packed}
    assert count_sequences(packed, 10) == 3 and all(
        sequence_by_length[n] == sequence_by_length[10 - n] for n in (6, 7, 8)
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [],
        [1] * 3000,
        [64] * 50 + [33] * 50,
        Random(1).choices(range(1, 65), k=2000),
        [1, 22, 9] * 700,
    ],
    ids=["none", "tiny", "long", "any", "ties"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, lengths):
    pieces = inline_table(
        spark,
        [(n, -1, -1) for n in lengths],
        "length long, offset long, sequence_id long",
    )
    packed = pack_best_fit(with_clashing_columns(pieces), 64).collect()
    assert sorted((piece.length, piece.ticket) for piece in packed) == [
        (n, "ticket") for n in sorted(lengths)
    ]
    assert count_sequences(packed, 64) <= 1.01 * sequential_best_fit(lengths, 64)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(DataQualityError):
        pack_best_fit(inline_table(spark, [(length,)], "length int"), 10)


def test_edge_case_rows_round_trip_through_packing(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (70, "twice"),
        (70, "twice"),
        (80, generate_text(1, 30_000)),
    ]
    encoder = TokenEncoder.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = token_pieces(
        with_clashing_columns(make_documents(spark, records)), encoder, 32, 0
    )
    expected = list(expected_pieces(records, "byte_bpe_50k.json", 32))
    assert (
        rows(pieces) == expected
        and rows(token_pieces(make_documents(spark, []), encoder, 32, 0)) == []
    )

    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(pack_best_fit(pieces, 32)).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert Counter(unpacked) == Counter((piece[0], piece[-1]) for piece in expected)


def test_query_packs_all_tokens_efficiently(spark, corpus_dir):
    packed = queries.best_fit_packing(spark, corpus_dir).collect()
    records = query_duckdb("SELECT doc_id, text FROM documents", corpus_dir)
    expected = expected_pieces(records, queries.TRAINING_TOKENIZER, 2048)
    assert sorted(piece[:5] for piece in packed) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert count_sequences(packed, 2048) <= 1.005 * sequential_best_fit(
        [piece.length for piece in packed], 2048
    )

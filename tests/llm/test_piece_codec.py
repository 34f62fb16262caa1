"""Test the max-plus scan against SentencePiece, using a public BPE model and a synthetic unigram model."""

import struct
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from faretide.llm import queries
from faretide.llm.piece_codec import PieceCodec, viterbi_states
from faretide.llm.piece_lattice import (
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceLattice,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    query_duckdb,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import rows


def make_unigram_model(*extra_pieces):
    """Serialise a synthetic unigram model containing every string of 1-3 characters over a small alphabet."""

    def encode_proto_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = Random(1)
    pieces = [
        ("".join(chars), NORMAL)
        for n in (1, 2, 3)
        for chars in product("abe▁", repeat=n)
    ]
    entries = (
        encode_proto_field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", rng.uniform(-9, -2))
        + bytes([0x18, piece_type])
        for piece, piece_type in [
            ("<unk>", UNKNOWN),
            ("<s>", CONTROL),
            ("</s>", CONTROL),
            *pieces,
            *extra_pieces,
        ]
    )
    return b"".join(encode_proto_field(1, entry) for entry in entries)


@pytest.fixture(scope="module")
def bpe_codec():
    return PieceCodec.from_file(tokenizer_file(queries.SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def bpe(bpe_codec):
    return bpe_codec.lattice


def scan(codec, text):
    chunks = list(codec.cut(codec.lattice.processor.normalize(text)))
    states = viterbi_states(
        [np.array(codec.transfer_matrix(**chunk)) for chunk in chunks]
    )
    encoded_chunks = (
        codec.backtrace(*chunk.values(), *state_pair)
        for chunk, *state_pair in zip(chunks, states, states[1:])
    )
    return np.frombuffer(b"".join(encoded_chunks), np.int32).tolist()


@given(st.integers(1, 6), st.integers(0, 99))
def test_viterbi_states_match_exhaustive_search(n_matrices, seed):
    rng = np.random.default_rng(seed)
    sizes = [1, *rng.integers(1, 4, n_matrices - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            m[state_pair] for m, state_pair in zip(matrices, zip(path, path[1:]))
        ),
    )
    assert tuple(viterbi_states(matrices)) == best_path


@given(
    st.text() | st.text("aeinrst  =-é\n雨", max_size=90),
    st.sampled_from([1, 2, 3, 7, 20, 1000]),
)
@example("a" * 301 + " " * 70 + "=" * 99 + "internationalisation" * 9, 11)
def test_bpe_ids_match_sentencepiece_for_any_chunk_size(bpe, text, chunk_chars):
    assert scan(PieceCodec(bpe, chunk_chars), text) == bpe.processor.encode(text)


@given(st.text("abe ", max_size=60), st.sampled_from([1, 2, 5, 1000]))
def test_unigram_path_is_optimal_for_any_chunk_size(text, chunk_chars):
    codec = PieceCodec(PieceLattice(make_unigram_model()), chunk_chars)
    processor = codec.lattice.processor
    ids = scan(codec, text)
    assert "".join(map(processor.id_to_piece, ids)) == processor.normalize(text)
    assert sum(map(processor.get_score, ids)) == pytest.approx(
        sum(map(processor.get_score, processor.encode(text)))
    )


@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8
        ),
        max_size=4,
    )
)
def test_decoding_matches_sentencepiece(bpe_codec, id_lists):
    texts = bpe_codec.texts_of(pa.array(id_lists, pa.list_(pa.int32())))
    assert texts.to_pylist() == [
        bpe_codec.lattice.processor.decode(ids) for ids in id_lists
    ]


def test_edge_case_rows_and_long_texts_round_trip(spark, bpe):
    long_records = [
        (70, generate_text(1, 40_000)),
        (71, "ab" * 900),
        (71, "ab" * 900),
        (None, " " * 700 + "🚕" * 300),
    ]
    records = [*enumerate(EDGE_CASE_TEXTS), *long_records]
    codec = PieceCodec(bpe, chunk_chars=257)
    decoded_df = codec.decode(
        codec.encode(with_clashing_columns(make_documents(spark, records)))
    )
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.text, row.others, row["a.b"])
        for row in decoded_df.collect()
    )
    expected = (
        (n, tuple(bpe.processor.encode(text or "")), text or "", "others", "a.b")
        for n, text in records
    )
    assert actual == Counter(expected)
    assert rows(codec.decode(codec.encode(make_documents(spark, [])))) == []


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback(spark):
    codec = PieceCodec(PieceLattice(make_unigram_model()), chunk_chars=4)
    texts = ["xyz", "a xyzxyzxyz b", " " * 9]
    actual = sorted(rows(codec.encode(make_documents(spark, enumerate(texts)))))
    assert actual == list(enumerate(codec.lattice.processor.encode(texts)))


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceLattice(make_unigram_model(("<tag>", USER_DEFINED)))


def test_query_matches_sentencepiece(spark, corpus_dir, bpe):
    records = query_duckdb(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", corpus_dir
    )
    expected = [
        (doc_id, ids := bpe.processor.encode(text), len(ids), True)
        for doc_id, text in records
    ]
    assert sorted(rows(queries.sentencepiece_round_trip(spark, corpus_dir))) == expected

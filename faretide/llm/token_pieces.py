"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from faretide.llm.words import (
    WordCache,
    WordBatch,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
)
from faretide.llm.workers import prepare_workers

ID_TYPE = np.dtype("<u4")
# The tokenizer uses about 1 KB of memory per text in a call.
_TEXTS_PER_CALL = 2000


@dataclass(frozen=True)
class TokenEncoder:
    """Wraps a Hugging Face `tokenizers` tokenizer built from its JSON `definition`.

    Set `drops_whitespace` if whitespace only separates tokens and never appears in them. Each distinct
    word is then encoded once and cached, which gives the same result.
    """

    definition: str
    drops_whitespace: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, drops_whitespace: bool = False
    ) -> TokenEncoder:
        """Load a tokenizer definition. The file only needs to exist on the driver."""
        return cls(Path(path).read_text("utf-8"), drops_whitespace)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch without adding special tokens. Return the concatenated token ids and per-text offsets."""
        if self.drops_whitespace:
            words = WordBatch.of(texts)
            data, offsets = flatten_strings(
                self._memo(words.distinct).take(words.codes)
            )
            offsets = offsets[lengths_to_offsets(words.count())]
        else:
            data, offsets = flatten_strings(
                pa.array(
                    self._encode_each(texts.fill_null("").to_pylist()),
                    pa.large_binary(),
                )
            )
        return data.view(np.uint32), offsets // ID_TYPE.itemsize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_each)

    def _encode_each(self, texts: Sequence[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


def token_pieces(
    docs: DataFrame, encoder: TokenEncoder, max_length: int, eos_id: int
) -> DataFrame:
    """Encode each text, append `eos_id`, and split the ids into pieces of `max_length`; the last may be shorter.

    Output columns are doc_id, piece (zero-based), start (token offset in the document), length, and `ids`
    as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing `eos_id`.
    Duplicate rows and rows with a null id are encoded as usual, and extra columns are not read.
    """
    prepare_workers(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE, copy=False)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": piece_lengths,
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )

"""Tokenize a batch of texts into words without allocating a Python object per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts (`values`) and the index of each word's source text (`owners`)."""

    values: pa.Array
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> WordBatch:
        """Build a batch from one word list per text, dropping empty strings."""
        values = word_lists.flatten()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        non_empty = pc.binary_length(values).to_numpy() > 0
        if not non_empty.all():
            values = values.filter(non_empty)
            text_indices = text_indices[non_empty]
        return cls(values, text_indices, len(word_lists))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._encoded.indices.to_numpy()

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally restricted to `selection`."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each text's words, given one weight per distinct word."""
        return np.bincount(self.owners, weights[self.codes], self.n_texts).astype(
            np.float64
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive words within a single text."""
        return np.flatnonzero(
            self.owners[: max(len(self.owners) - width + 1, 0)]
            == self.owners[width - 1 :]
        )


class WordCache:
    """Memoizes an expensive word-to-bytes function for roughly `capacity` words."""

    def __init__(
        self,
        compute: Callable[[Sequence[str]], Iterable[bytes]],
        capacity: int = 600_000,
    ):
        self._compute, self._capacity = compute, capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        results = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(results, None))
        results[misses] = np.fromiter(
            self._compute(words[misses].tolist()), object, len(misses)
        )
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        # Skip long strings: they rarely recur, and caching them would leave memory use unbounded.
        cacheable = misses[pc.binary_length(distinct_words).to_numpy()[misses] <= 48]
        self._known.update(zip(words[cacheable], results[cacheable]))
        return pa.array(results, pa.large_binary())


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`. This is the inverse of `flatten_strings`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(sorted_columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in sorted_columns]
    )
    return is_start

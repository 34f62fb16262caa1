"""Elias-Fano sequences and trie levels built on them (Pibiri and Venturini, 2017).

Both are views of a byte buffer, typically a memory-mapped file, and support vectorised lookups
without decoding the whole buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from faretide.llm.words import lengths_to_offsets

_WORD = np.dtype("<u8")
# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    ~np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    1,
    "stable",
)
# At this many queries per bit vector word, enumerating the set bits is cheaper than searching per query.
_DENSE_QUERIES = 2


def pack_sections(sections: Sequence[np.ndarray]) -> np.ndarray:
    """Pack arrays into one buffer with 8-byte alignment, after a header holding their count and sizes."""
    parts = [np.ascontiguousarray(section).view(np.uint8) for section in sections]
    header = np.array([len(parts), *map(len, parts)], "<i8").view(np.uint8)
    return np.concatenate(
        [header, *(np.pad(part, (0, -len(part) % 8)) for part in parts)]
    )


def unpack_sections(buffer: np.ndarray) -> list[np.ndarray]:
    """Return a zero-copy byte view of each array packed by `pack_sections`."""
    count = int(buffer[:8].view("<i8")[0])
    sizes = buffer[8 : 8 + 8 * count].view("<i8")
    starts = 8 + 8 * count + lengths_to_offsets(sizes + -sizes % 8)
    return [buffer[start : start + size] for start, size in zip(starts, sizes)]


class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: the i-th value
    sets bit `high + i` of a bit vector.
    """

    def __init__(self, buffer: np.ndarray):
        header, low, high = unpack_sections(buffer)
        self._length, self._low_bits, self._last = header.view("<i8").tolist()
        self._low_mask = (1 << self._low_bits) - 1
        # View overlapping 64-bit words at a one-byte stride, so a single read fetches any value's low bits.
        self._low = np.ndarray(len(low) - 7, "<i8", low, strides=1)
        self._high = high.view(_WORD)
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._high))[:-1]
        self._zeros_before = 64 * np.arange(len(self._high)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-decreasing array of non-negative integers as a byte buffer."""
        values = np.ascontiguousarray(values, "<i8")
        length = len(values)
        max_value = int(values.max(initial=0))
        low_bits = min(max((max_value // max(length, 1)).bit_length() - 1, 0), 56)
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        high = np.zeros(((length + (max_value >> low_bits)) // 64 + 1) * 64, bool)
        high[(values >> low_bits) + np.arange(length)] = True
        low, high = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return pack_sections(
            [np.array([length, low_bits, max_value], "<i8"), np.pad(low, (0, 8)), high]
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (
            self._select(places, ones=True) - places
        ) << self._low_bits | self._low_part(places)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        return self.search(targets)[0]

    def search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's `successor` index and whether it is an exact match."""
        clamped = np.minimum(targets, self._last)
        high = clamped >> self._low_bits
        low = clamped & self._low_mask
        # Values with the same high bits lie between two consecutive zeros. Binary search their low bits.
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        end = self._select(high, ones=False) - high
        indices = np.where(
            targets > self._last, self._length, self._bisect(start, end, low)
        )
        return indices, (indices < end) & (self._low_part(indices) == low)

    def _bisect(
        self, start: np.ndarray, end: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose low bits are >= `low`, or `end` if there is none."""
        # Sort the longest ranges first, so the active ranges at each step size form a prefix.
        n_steps = np.frexp(end - start)[1].astype(np.int8)
        order = np.argsort(-n_steps, kind="stable")
        left = start[order] - 1
        right = end[order] - 1
        low = low[order]
        for step in reversed(range(n_steps.max(initial=0))):
            active = slice(np.count_nonzero(n_steps > step))
            probes = np.minimum(left[active] + (1 << step), right[active])
            left[active] += (probes - left[active]) * (
                self._low_part(probes) < low[active]
            )
        indices = np.empty_like(left)
        indices[order] = left + 1
        return indices

    def _low_part(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._low_bits
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & self._low_mask

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit vector position for each rank: select1 if `ones` is true, otherwise select0."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        if len(ranks):
            first, last = (
                np.searchsorted(prefix_counts, [ranks.min(), ranks.max()], "right") - 1
            )
            if len(ranks) >= _DENSE_QUERIES * (last - first + 1):
                words = self._high[first : last + 1]
                bits = np.unpackbits(
                    (words if ones else ~words).view(np.uint8), bitorder="little"
                )
                return 64 * first + np.flatnonzero(bits.view(bool)).take(
                    ranks - prefix_counts[first]
                )
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._high[word_index] if ones else ~self._high[word_index]
        ranks = (ranks - prefix_counts[word_index]).astype(np.uint8)
        bit_offsets = np.zeros(len(word_index), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(words.astype(half_dtype))
            in_upper = ranks >= lower_popcount
            shift = in_upper * np.uint8(np.iinfo(half_dtype).bits)
            words = (words >> shift).astype(half_dtype)
            ranks = ranks - in_upper * lower_popcount
            bit_offsets = bit_offsets + shift
        return 64 * word_index + bit_offsets + _SET_BIT_POSITIONS[words, ranks]


class TrieLevel:
    """The nodes at one depth of a trie, ordered by parent and word, with values quantised to a byte each.

    `pointers` holds the start index of each parent's children. Their word ids are offset by the last
    encoded value of the previous parent, which makes the whole level one increasing sequence.
    """

    def __init__(self, buffer: np.ndarray):
        pointers, words, *values = unpack_sections(buffer)
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)
        self._values = [
            (centres.view("<f8"), codes)
            for centres, codes in zip(values[::2], values[1::2])
        ]

    @staticmethod
    def encode(
        parents: np.ndarray, n_parents: int, words: np.ndarray, *values: np.ndarray
    ) -> np.ndarray:
        """Encode nodes as a byte buffer. They must be sorted by parent and word."""
        pointers = lengths_to_offsets(np.bincount(parents, minlength=n_parents))
        spans = np.zeros(n_parents, np.int64)
        np.maximum.at(spans, parents, words + 1)
        offset_words = np.append(0, lengths_to_offsets(spans)[parents] + words + 1)
        quantised = [part for column in values for part in quantise(column)]
        return pack_sections(
            [EliasFano.encode(pointers), EliasFano.encode(offset_words), *quantised]
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word) pair, or -1 if there is no match or the parent is -1."""
        nodes = np.full(len(parents), -1)
        query_indices = np.flatnonzero(parents >= 0)
        unique_parents, inverse = np.unique(parents[query_indices], return_inverse=True)
        base, last = (
            self._words[self._pointers[unique_parents + offset]][inverse]
            for offset in (0, 1)
        )
        targets = base + words[query_indices] + 1
        query_indices = query_indices[targets <= last]
        targets = targets[targets <= last]
        indices, is_found = self._words.search(targets)
        nodes[query_indices] = np.where(is_found, indices - 1, -1)
        return nodes

    def value(self, column: int, nodes: np.ndarray, default: float) -> np.ndarray:
        """Return each node's dequantised value in `column`, or `default` where the node is -1."""
        centres, codes = self._values[column]
        values = np.full(len(nodes), default)
        values[nodes >= 0] = centres[codes[nodes[nodes >= 0]]]
        return values


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise values into 256 bins and return each bin's mean and each value's bin index.

    Half of the bins are evenly spaced to bound the quantisation error. The rest are placed at the most frequent values.
    """
    unique_values, counts = np.unique(values, return_counts=True)
    uniform_levels = (
        np.linspace(unique_values[0], unique_values[-1], 128)
        if len(unique_values)
        else []
    )
    levels = np.union1d(
        uniform_levels, unique_values[np.argsort(-counts, kind="stable")[:128]]
    )
    codes = np.searchsorted((levels[:-1] + levels[1:]) / 2, values).astype(np.uint8)
    centres = np.bincount(codes, values, 256) / np.maximum(
        np.bincount(codes, minlength=256), 1
    )
    return centres.astype("<f8"), codes

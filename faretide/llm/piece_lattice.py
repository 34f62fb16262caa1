"""Represent a SentencePiece model as a lattice over normalised text, where the best path is the text's encoding.

An arc is a span of text matching a piece or one unknown character. Paths are scored in the max-plus
semiring. In a unigram model, an arc's weight is its piece's score. A BPE model has no such scores, but
its encoding is the only path on which every adjacent pair of pieces is also the BPE encoding of that pair's
own characters (Berglund and van der Merwe, 2023). A transition therefore has weight 0 where that holds,
and negative infinity otherwise. In both cases, only one path to each position needs to be extended.

The states at a position are the arcs through which a path can cross it. A split point (`seams` in the API) is a
position that no piece spans. It has a single state, so segments between split points can be encoded independently.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from faretide.llm.words import (
    WordCache,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
)

# Piece type and model type enum values from the SentencePiece model protobuf.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# A unigram model scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# Hash table sizes for character pairs and piece pairs.
_PAIR_SLOTS, _STEP_SLOTS = 1 << 22, 1_048_573
_CODE_POINT_BITS = 21
_WORDS_PER_SWEEP = 10_000

# An arc's (start, end) character offsets in a text.
Arc = tuple[int, int]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    data = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 + (read_varint(next(data)) << 7)

    for byte in data:
        field, wire_type = divmod(read_varint(byte), 8)
        value = {1: 8, 5: 4}.get(wire_type) or read_varint(next(data))
        yield field, bytes(next(data) for _ in range(value)) if wire_type else value


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pair_slots(text: str) -> np.ndarray:
    code_points = _code_points(text)
    return (code_points[:-1] * np.uint32(40_503) + code_points[1:]) % np.uint32(
        _PAIR_SLOTS
    )


class PieceLattice:
    """The lattice of a unigram or BPE model without user-defined or unused pieces, given the bytes of its file."""

    def __init__(self, model: bytes):
        self.model = model
        fields = list(_iter_protobuf_fields(model))
        entries = [
            dict(_iter_protobuf_fields(entry)) for field, entry in fields if field == 1
        ]
        self.pieces = [entry[1].decode() for entry in entries]
        self.kinds = np.array([entry.get(3, NORMAL) for entry in entries])
        self._method = dict(_iter_protobuf_fields(dict(fields).get(2, b""))).get(
            3, UNIGRAM
        )
        if (
            self._method not in (UNIGRAM, BPE)
            or np.isin(self.kinds, [USER_DEFINED, UNUSED]).any()
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )

        self._ids = {
            self.pieces[n]: n for n in np.flatnonzero(self.kinds == NORMAL).tolist()
        }
        self._scores = {
            p: struct.unpack("<f", entries[n].get(2, bytes(4)))[0]
            for p, n in self._ids.items()
        }
        self.longest = max(map(len, self._ids))
        self.unknown_id = int(np.flatnonzero(self.kinds == UNKNOWN)[0])
        self.byte_ids = {
            int(self.pieces[n][3:5], 16): n
            for n in np.flatnonzero(self.kinds == BYTE).tolist()
        }

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The `sentencepiece` processor, used for the model's normalisation rules."""
        return SentencePieceProcessor(model_proto=self.model)

    def seams(self, text: str) -> np.ndarray:
        """Return a boolean mask of the split points among positions 0 to `len(text)` inclusive."""
        is_split = np.ones(len(text) + 1, bool)
        is_split[1:-1] = ~self._inside_a_piece[_pair_slots(text)]
        return is_split

    def states(self, text: str, position: int) -> list[Arc]:
        """Return the arcs through which a path can reach a position. Needs `longest` characters on either side."""
        if (
            position in (0, len(text))
            or self.seams(text[position - 1 : position + 1])[1]
        ):
            return [(position, position)]
        window_start = max(position - self.longest, 0)
        matches = np.argwhere(
            self.arcs(text[window_start : position + self.longest])[
                : position - window_start
            ]
            >= 0
        ).tolist()
        arcs = (
            (window_start + start, window_start + start + depth + 1)
            for start, depth in matches
        )
        return [arc for arc in arcs if arc[1] >= position]

    def arcs(self, text: str) -> np.ndarray:
        """Return a table of piece ids indexed by [start position, length - 1], with -1 where no piece matches."""
        edges, edge_piece_ids = self._trie
        code_points = _code_points(text)
        table = np.full((len(code_points), self.longest), -1, np.int32)
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        for depth in range(self.longest):
            limit = np.searchsorted(starts, len(code_points) - depth)
            starts, keys = (
                starts[:limit],
                nodes[:limit] << _CODE_POINT_BITS | code_points[starts[:limit] + depth],
            )
            edge_idx = np.searchsorted(edges, keys, "right") - 1
            starts = starts[edges[edge_idx] == keys]
            edge_idx = edge_idx[edges[edge_idx] == keys]
            table[starts, depth], nodes = edge_piece_ids[edge_idx], edge_idx + 1
        table[table[:, 0] < 0, 0] = self.unknown_id
        return table

    def step_weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the transition weight of each piece pair. At a split point, the previous id is `unknown_id`."""
        if self._method == UNIGRAM:
            return self._unigram_scores[piece_ids]
        cached_pairs, cached_weights = self._steps
        pairs = prev_ids.astype(np.int64) * len(self.pieces) + piece_ids
        weights = cached_weights[pairs % _STEP_SLOTS]
        missing = cached_pairs[pairs % _STEP_SLOTS] != pairs
        if missing.any():
            new_pairs, inverse = np.unique(pairs[missing], return_inverse=True)
            new_weights = np.array(
                [
                    self._merge_weight(*divmod(pair, len(self.pieces)))
                    for pair in new_pairs.tolist()
                ]
            )
            (
                cached_pairs[new_pairs % _STEP_SLOTS],
                cached_weights[new_pairs % _STEP_SLOTS],
            ) = (new_pairs, new_weights)
            weights[missing] = new_weights[inverse]
        return weights

    def between_seams(self, texts: list[str]) -> pa.Array:
        """Encode texts that begin and end at split points, returning each best path as packed int32 ids.

        Identical segments between split points (mostly words) share a best path, so they are deduplicated first.
        """
        joined = "".join(texts)
        text_starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        is_split = self.seams(joined)
        is_split[text_starts] = True
        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[
            is_split
        ]
        segments = (
            to_binary_array(data, byte_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, offsets = flatten_strings(
            self._memo(segments.dictionary).take(segments.indices)
        )
        return to_binary_array(
            ids, offsets[np.searchsorted(np.flatnonzero(is_split), text_starts)]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words, capacity=300_000)

    def _encode_words(self, words: Sequence[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_SWEEP):
            batch = words[start : start + _WORDS_PER_SWEEP]
            offsets = lengths_to_offsets(np.fromiter(map(len, batch), np.int64))
            yield from BatchedViterbi(
                self, "".join(batch), offsets[:-1], offsets[:-1], offsets[1:]
            ).backtrace().to_numpy(False)

    @cached_property
    def _inside_a_piece(self) -> np.ndarray:
        """Hash table marking the character bigrams that occur in pieces. A collision only hides a split point."""
        table = np.zeros(_PAIR_SLOTS, bool)
        bigrams = {
            piece[n : n + 2] for piece in self._ids for n in range(len(piece) - 1)
        }
        table[_pair_slots("".join(bigrams))[::2]] = True
        return table

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted trie edges, each packing a parent node and a code point, and the id of the piece each completes.

        The root is node 0, and edge n leads to node n + 1.
        """
        prefixes = sorted(
            {piece[:end] for piece in self._ids for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes, key=len))}
        edges = [
            nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in nodes
            if prefix
        ]
        return np.array(edges), np.array(
            [self._ids.get(prefix, -1) for prefix in nodes if prefix]
        )

    @cached_property
    def _unigram_scores(self) -> np.ndarray:
        unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        return np.array(
            [self._scores.get(piece, unknown_score) for piece in self.pieces]
        )

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache of piece pairs and their transition weights. A collision evicts the older pair."""
        return np.full(_STEP_SLOTS, -1), np.zeros(_STEP_SLOTS, np.float32)

    def _merge_weight(self, prev_id: int, piece_id: int) -> float:
        if piece_id == self.unknown_id:
            return 0.0
        left = "" if prev_id == self.unknown_id else self.pieces[prev_id]
        right = self.pieces[piece_id]
        symbols = list(left + right)
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [get_score(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return 0.0 if symbols == ([left, right] if left else [right]) else -math.inf


class BatchedViterbi:
    """Runs a vectorised batch of Viterbi searches over one text, advancing them one position at a time.

    Search i enters through the arc from `entry_starts[i]` to `entry_ends[i]` and runs up to `ends[i]`.
    """

    def __init__(
        self,
        lattice: PieceLattice,
        text: str,
        entry_starts: np.ndarray,
        entry_ends: np.ndarray,
        ends: np.ndarray,
    ):
        self._lattice, self._text = lattice, text
        self._arcs = np.empty((len(text), lattice.longest), np.int32)
        window = slice(entry_starts.min(), ends.max())
        self._arcs[window] = lattice.arcs(text[window])
        self._origins = entry_starts
        self._entered = entry_ends
        self._ends = ends
        # One DP cell per search and position from `entry_ends` to `ends` stores the best path's weight and last arc.
        offsets = lengths_to_offsets(ends - entry_ends + 1)
        self._first_cell = offsets[:-1]
        self._weight = np.full(offsets[-1], -np.inf)
        self._piece = np.full(offsets[-1], lattice.unknown_id, np.int32)
        self._length = np.zeros(offsets[-1], np.int16)
        self._weight[self._first_cell] = 0
        has_arc = entry_starts < entry_ends
        self._piece[self._first_cell[has_arc]] = self._arcs[
            entry_starts[has_arc], (entry_ends - entry_starts - 1)[has_arc]
        ]

        active = np.arange(len(ends))
        spans = ends - entry_ends
        for step in range(spans.max(initial=0)):
            active = active[spans[active] > step]
            reachable = active[self._weight[self._first_cell[active] + step] > -np.inf]
            row, depth = np.nonzero(self._arcs[entry_ends[reachable] + step] >= 0)
            in_bounds = step + depth < spans[reachable[row]]
            searches = reachable[row[in_bounds]]
            depth = depth[in_bounds]
            source = self._first_cell[searches] + step
            piece_ids = self._arcs[entry_ends[searches] + step, depth]
            weights = self._extended(source, piece_ids)
            target = source + depth + 1
            improved = weights > self._weight[target]
            target = target[improved]
            self._weight[target], self._piece[target] = (
                weights[improved],
                piece_ids[improved],
            )
            self._length[target] = depth[improved] + 1

    @classmethod
    def between(
        cls,
        lattice: PieceLattice,
        text: str,
        entries: Sequence[Arc],
        exits: Sequence[Arc],
    ) -> BatchedViterbi:
        """Run one search from each entry arc, far enough to cover all exit arcs."""
        return cls(
            lattice,
            text,
            *np.array(entries).T,
            np.full(len(entries), max(end for _, end in exits)),
        )

    def weights_to(self, arc: Arc) -> np.ndarray:
        """Return the weight of each search's best path ending in `arc`. An empty arc denotes a split point."""
        start, end = arc
        cells = self._first_cell + np.maximum(start - self._entered, 0)
        weights = self._weight[cells]
        if start < end:
            weights = self._extended(
                cells, np.full(len(cells), self._arcs[start, end - start - 1])
            )
        is_entry = (self._origins == start) & (self._entered == end)
        return np.select([is_entry, start >= self._entered], [0.0, weights], -np.inf)

    def backtrace(self, last_arc: Arc = (0, 0)) -> pa.Array:
        """Return each search's best path, excluding its entry arc, as packed int32 ids.

        The paths end in `last_arc` if it is non-empty. Unknown characters use byte fallback if the model supports it.
        """
        start, end = last_arc
        cursors = self._first_cell + self._ends - self._entered
        first_cells = self._first_cell
        if start < end:
            self._piece[cursors], self._length[cursors] = (
                self._arcs[start, end - start - 1],
                end - start,
            )
        on_path = np.zeros(len(self._piece), bool)
        while (active := cursors > first_cells).any():
            cursors = cursors[active]
            first_cells = first_cells[active]
            on_path[cursors] = True
            cursors = cursors - self._length[cursors]

        cells = np.flatnonzero(on_path)
        ids = self._piece[cells]
        counts = np.ones(len(cells), np.int64)
        if self._lattice.byte_ids:
            unknown_idx = np.flatnonzero(ids == self._lattice.unknown_id)
            searches = np.searchsorted(self._first_cell, cells[unknown_idx]) - 1
            positions = (
                cells[unknown_idx]
                - self._first_cell[searches]
                + self._entered[searches]
                - 1
            )
            utf8_chars = [
                self._text[position].encode() for position in positions.tolist()
            ]
            counts[unknown_idx] = list(map(len, utf8_chars))
            ids = np.repeat(ids, counts)
            ids[ids == self._lattice.unknown_id] = [
                self._lattice.byte_ids[byte] for byte in b"".join(utf8_chars)
            ]
        return to_binary_array(
            ids,
            4
            * lengths_to_offsets(counts)[
                np.append(np.searchsorted(cells, self._first_cell), len(cells))
            ],
        )

    def _extended(self, cells: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._weight[cells] + self._lattice.step_weights(
            self._piece[cells], piece_ids
        )

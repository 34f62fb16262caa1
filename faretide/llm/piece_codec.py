"""SentencePiece encoding and decoding for texts of any length. Encoding uses a max-plus parallel scan.

Long texts are split into chunks at fixed offsets, even mid-word, and the chunks are distributed across the cluster:

1. Compute each chunk's transfer matrix: the best path weight from each entry state to each
   exit state (see `piece_lattice`).
2. Multiply each text's matrices in the max-plus semiring. The product is associative, so it is computed
   as a balanced tree reduction; a down-sweep then determines the state at every chunk boundary.
3. Backtrace each chunk independently between its entry and exit states.

A single-chunk text has only one state at each end, so it skips to step 3 and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from faretide.llm.piece_lattice import (
    CONTROL,
    NORMAL,
    Arc,
    PieceLattice,
    BatchedViterbi,
)
from faretide.llm.stages import store
from faretide.llm.words import (
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    run_start_mask,
)
from faretide.llm.workers import prepare_workers

# A chunk covers `text[begin:end]`. The rest of `text` is context that overlaps the adjacent chunks.
_CHUNK_TYPE = "struct<text: string, begin: int, end: int>"
_SPACE_MARK = "▁"


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def viterbi_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state before each matrix, and after the last, on the best path from state 0 to state 0."""
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [*map(max_plus, level[::2], level[1::2]), *level[len(level) & ~1 :]]
        )
    entries = [0]
    for level in reversed(levels[:-1]):
        parent_entries, entries = entries, []
        for parent, (entry, exit_) in enumerate(
            zip(parent_entries, [*parent_entries[1:], 0])
        ):
            entries.append(entry)
            if 2 * parent + 1 < len(level):
                entries.append(
                    int(
                        np.argmax(
                            level[2 * parent][entry] + level[2 * parent + 1][:, exit_]
                        )
                    )
                )
    return [*entries, 0]


@dataclass(frozen=True)
class PieceCodec:
    """Encoder and decoder that matches the `sentencepiece` library, except for tie-breaking in unigram models."""

    lattice: PieceLattice
    chunk_chars: int = 32_768

    @classmethod
    def from_file(cls, path: str | Path, chunk_chars: int = 32_768) -> PieceCodec:
        """Load a SentencePiece model. The file only needs to exist on the driver."""
        return cls(PieceLattice(Path(path).read_bytes()), chunk_chars)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `ids`, an array of token ids without BOS or EOS. Null or empty text has no ids.

        Every row, including duplicates, is encoded independently and keeps its other columns.
        """
        codec = self._share(docs.sparkSession)
        passthrough_cols = docs.drop("text", "ids").columns
        df = docs.select(
            "text",
            struct(*(docs[f"`{name}`"] for name in passthrough_cols)).alias("others"),
        )
        is_long = coalesce(length("text"), lit(0)) > self.chunk_chars

        @arrow_udf("array<int>")
        def encode_unchunked(texts: pa.Array) -> pa.Array:
            return _unpack_ids(
                codec.value.lattice.between_seams(codec.value.normalise(texts))
            )

        short_df = df.filter(~is_long).select(
            "others", encode_unchunked("text").alias("ids")
        )
        encoded_df = short_df.unionByName(_scan(df.filter(is_long), codec))
        return encoded_df.select(
            "others.*", self._fuse_unknowns(col("ids")).alias("ids")
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids` into a `text` column. Null and control ids are skipped, and invalid UTF-8 becomes U+FFFD.

        The model represents a space as U+2581, so a literal U+2581 decodes to a space.
        """
        codec = self._share(encoded_df.sparkSession)

        @arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return codec.value.texts_of(ids)

        return encoded_df.withColumn("text", decode_ids("ids"))

    def normalise(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalisation rules, treating nulls as empty strings."""
        return [
            self.lattice.processor.normalize(text)
            for text in texts.fill_null("").to_pylist()
        ]

    def cut(self, text: str) -> Iterator[dict]:
        """Split a normalised text into chunks, always yielding at least one."""
        overlap = self.lattice.longest
        for begin in range(0, max(len(text), 1), self.chunk_chars):
            start = max(begin - overlap, 0)
            end = min(begin + self.chunk_chars, len(text))
            yield {
                "text": text[start : end + overlap],
                "begin": begin - start,
                "end": end - start,
            }

    def transfer_matrix(self, text: str, begin: int, end: int) -> list[list[float]]:
        """Compute a chunk's transfer matrix, omitting the constant weight between its first and last split points."""
        entries = self.lattice.states(text, begin)
        exits = self.lattice.states(text, end)

        def score_paths(entries: list[Arc], exits: list[Arc]) -> np.ndarray:
            return np.transpose(
                list(
                    map(
                        BatchedViterbi.between(
                            self.lattice, text, entries, exits
                        ).weights_to,
                        exits,
                    )
                )
            )

        if splits := self._seams(text, begin, end):
            return max_plus(
                score_paths(entries, splits[:1]), score_paths(splits[1:], exits)
            ).tolist()
        return score_paths(entries, exits).tolist()

    def backtrace(
        self, text: str, begin: int, end: int, entry: int, exit_: int
    ) -> bytes:
        """Return the packed ids of the pieces that start in a chunk, on the best path between two of its states."""
        entry_arc = self.lattice.states(text, begin)[entry]
        exit_arc = self.lattice.states(text, end)[exit_]

        def find_best_path(source: Arc, target: Arc) -> bytes:
            return (
                BatchedViterbi.between(self.lattice, text, [source], [target])
                .backtrace(target)[0]
                .as_py()
            )

        if splits := self._seams(text, begin, end):
            middle = self.lattice.between_seams([text[splits[0][0] : splits[1][0]]])[
                0
            ].as_py()
            return (
                find_best_path(entry_arc, splits[0])
                + middle
                + find_best_path(splits[1], exit_arc)
            )
        return find_best_path(entry_arc, exit_arc)

    def texts_of(self, id_lists: pa.Array) -> pa.Array:
        """Decode one Arrow batch of token id lists; see `decode`."""
        ids = id_lists.flatten()
        row_idx = pc.list_parent_indices(id_lists).to_numpy()
        has_text = (
            pa.array(self.lattice.kinds != CONTROL)
            .take(ids)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        ids = ids.filter(has_text).to_numpy()
        row_idx = row_idx[has_text]
        data, offsets = flatten_strings(
            self._surfaces.take(2 * ids + run_start_mask(row_idx))
        )
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(np.bincount(row_idx, minlength=len(id_lists)))],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Two surface forms per id: its regular bytes, then its start-of-text bytes without the dummy prefix space."""
        lattice, surfaces = self.lattice, []
        id_to_byte = {
            piece_id: bytes([byte]) for byte, piece_id in lattice.byte_ids.items()
        }
        for piece_id, (piece, kind) in enumerate(zip(lattice.pieces, lattice.kinds)):
            leading = (
                id_to_byte.get(piece_id)
                or lattice.processor.decode([piece_id]).encode()
            )
            surfaces += [
                piece.replace(_SPACE_MARK, " ").encode() if kind == NORMAL else leading,
                leading,
            ]
        return pa.array(surfaces, pa.large_binary())

    def _seams(self, text: str, begin: int, end: int) -> list[Arc]:
        """Return the states at a chunk's first and last split points, or an empty list if it has none."""
        splits = begin + np.flatnonzero(self.lattice.seams(text)[begin : end + 1])
        return (
            [(split, split) for split in splits[[0, -1]].tolist()]
            if len(splits)
            else []
        )

    def _fuse_unknowns(self, ids: Column) -> Column:
        """Collapse consecutive unknown ids into one, unless the model uses byte fallback."""
        if self.lattice.byte_ids:
            return ids
        unknown_id = self.lattice.unknown_id
        return F.filter(
            ids,
            lambda x, i: (x != unknown_id) | ~get(ids, i - 1).eqNullSafe(unknown_id),
        )

    def _share(self, spark: SparkSession) -> Broadcast:
        """Broadcast a copy of this codec without its caches."""
        prepare_workers(spark)
        return spark.sparkContext.broadcast(
            PieceCodec(PieceLattice(self.lattice.model), self.chunk_chars)
        )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_strings(packed)
    return pa.ListArray.from_arrays(
        (offsets // 4).astype(np.int32), data.view(np.int32)
    )


def _scan(df: DataFrame, codec: Broadcast) -> DataFrame:
    """Encode multi-chunk texts with the parallel scan, returning the `others` and `ids` columns."""

    @arrow_udf(f"array<{_CHUNK_TYPE}>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        chunk_type = pa.struct(
            {"text": pa.string(), "begin": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            [list(codec.value.cut(text)) for text in codec.value.normalise(texts)],
            pa.list_(chunk_type),
        )

    @arrow_udf("array<array<double>>")
    def compute_transfer_matrix(chunks: pa.Array) -> pa.Array:
        matrices = [
            codec.value.transfer_matrix(**chunk) for chunk in chunks.to_pylist()
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    @arrow_udf("array<array<int>>")
    def resolve_states(matrix_lists: pa.Array) -> pa.Array:
        paths = (
            viterbi_states([np.array(matrix) for matrix in matrices])
            for matrices in matrix_lists.to_pylist()
        )
        return pa.array(
            [list(zip(path, path[1:])) for path in paths],
            pa.list_(pa.list_(pa.int32())),
        )

    @arrow_udf("array<int>")
    def backtrace(chunks: pa.Array, states: pa.Array) -> pa.Array:
        rows = zip(chunks.to_pylist(), states.to_pylist())
        return _unpack_ids(
            pa.array(
                [
                    codec.value.backtrace(*chunk.values(), *state_pair)
                    for chunk, state_pair in rows
                ],
                pa.binary(),
            )
        )

    def collect_in_chunk_order(col_name: str) -> Column:
        return sort_array(collect_list(struct("place", col_name)))[col_name]

    indexed_df = df.withColumn("row", monotonically_increasing_id())
    chunks_df = indexed_df.select(
        "row", "others", posexplode(split_into_chunks("text")).alias("place", "chunk")
    )
    chunks_df = store(
        chunks_df.withColumn("others", when(col("place") == 0, col("others")))
    )

    repartitioned_df = chunks_df.repartition("row", "place")
    matrices_df = repartitioned_df.select(
        "row", "place", compute_transfer_matrix("chunk").alias("matrix")
    )
    by_text_df = matrices_df.groupBy("row").agg(
        collect_in_chunk_order("matrix").alias("matrices")
    )
    states_df = store(
        by_text_df.select(
            "row", posexplode(resolve_states("matrices")).alias("place", "states")
        )
    )

    encoded_df = repartitioned_df.join(states_df, ["row", "place"]).withColumn(
        "ids", backtrace("chunk", "states")
    )
    passthrough = first("others", ignorenulls=True).alias("others")
    return (
        encoded_df.groupBy("row")
        .agg(passthrough, flatten(collect_in_chunk_order("ids")).alias("ids"))
        .drop("row")
    )

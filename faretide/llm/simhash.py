"""Cluster near-duplicate documents by their SimHash fingerprints."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from faretide.llm.components import connected_components
from faretide.llm.pigeonring import Pigeonring
from faretide.llm.rows import id_from_row_key, row_key, unique_column_name
from faretide.llm.stages import salted_join, store
from faretide.llm.words import WordBatch, flatten_strings, lengths_to_offsets
from faretide.llm.workers import prepare_workers
from faretide.operators.dedup import top_k_per_key

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def shingle_hashes(
    words: WordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each space-joined shingle's XXH64 hash and text index. A text shorter than a shingle is hashed whole."""
    word_counts = words.count()
    short_idx = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    starts = words.window_starts(shingle_words)
    text_starts = lengths_to_offsets(word_counts)
    begin = np.append(starts, text_starts[short_idx])
    end = np.append(starts + shingle_words, text_starts[short_idx + 1])
    empty, space = (pa.scalar(text, words.values.type) for text in ("", " "))
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, memoryview(offsets[begin]), memoryview(offsets[end] - 1)),
    )
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(begin)
        ),
        words.owners[begin],
    )


@dataclass(frozen=True)
class SimHash:
    """Links documents whose fingerprints are within a Hamming distance of `search.max_distance`.

    Each fingerprint bit is a strict majority vote over the text's shingle hashes, duplicates included,
    so a tie gives 0. Words are split on ASCII whitespace and A-Z is lowercased. Null, empty and blank
    texts have a fingerprint of zero and are linked like any other text.
    """

    shingle_words: int = 3
    search: Pigeonring = Pigeonring()

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprints of a batch of texts as signed 64-bit integers."""
        hashes, text_idx = shingle_hashes(
            WordBatch.of(pc.ascii_lower(texts)), self.shingle_words
        )
        bin_offsets = text_idx * 256
        hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts))
            for byte in hash_bytes
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
        )
        majority = 2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
        return pa.array(np.packbits(majority, bitorder="little").view("<i8"))

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's doc_id, fingerprint and component_id (the minimum doc_id in its connected component).

        Duplicate rows are preserved. component_id is null if every id in the component is null.
        """
        fingerprints = store(self._prints(docs))
        groups = _group_by_fingerprint(fingerprints)
        members = salted_join(
            fingerprints,
            self._with_roots(groups),
            ["fingerprint"],
            "document",
            sizes=groups,
        )
        return members.select(
            id_from_row_key("document").alias("doc_id"),
            "fingerprint",
            id_from_row_key("root").alias("component_id"),
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, with all its columns. The texts are shuffled once.

        Ties between rows with the same id and text are broken arbitrarily but deterministically.
        """
        key_col = unique_column_name(docs, "document")
        rank_col = unique_column_name(docs, "rank")
        groups = self._with_roots(_group_by_fingerprint(self._prints(docs)))
        root_keys = store(
            groups.filter("node = root").select(col("node").alias(key_col))
        )
        # Match the join key types exactly so the join reuses the ranking's partitioning and sort order.
        keyed = docs.withColumn(
            key_col, row_key().cast(root_keys.schema[key_col].dataType)
        )
        tie_break = xxhash64(struct("*").dropFields("text").cast("string"))
        # Avoid a semi join: Spark would push it below the ranking, which prunes duplicate rows before the shuffle.
        return (
            top_k_per_key(keyed, [key_col], [tie_break], 1, rank_col)
            .join(root_keys.hint("merge"), key_col)
            .drop(key_col, rank_col)
        )

    def _prints(self, docs: DataFrame) -> DataFrame:
        """Return the `document` key and `fingerprint` of each row."""
        prepare_workers(docs.sparkSession)

        @arrow_udf("long")
        def fingerprint_udf(texts: pa.Array) -> pa.Array:
            return self.fingerprints(texts)

        return docs.select(
            row_key().alias("document"), fingerprint_udf("text").alias("fingerprint")
        )

    def _with_roots(self, groups: DataFrame) -> DataFrame:
        """Add a `root` column with the minimum document key in each fingerprint group's component."""
        joined = groups.join(
            connected_components(self.search.links(groups)), "node", "left"
        )
        return joined.withColumn("root", coalesce("root", "node"))


def _group_by_fingerprint(df: DataFrame) -> DataFrame:
    """Aggregate to one row per fingerprint, so only its first document (`node`) enters the similarity search."""
    return store(
        df.groupBy("fingerprint").agg(
            F.min("document").alias("node"), count("*").alias("group_size")
        )
    )

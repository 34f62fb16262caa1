"""Train a word trigram model on a corpus, and score texts with it.

The model grows with the corpus, so it is never broadcast. It is stored as a folder of memory-mapped Elias-Fano
tries (see `trigram_shards`), and tokens are shuffled by shard. Every training word has a unique id, its
rank by descending count. Frequent words are looked up in a fixed-size broadcast table, and rare
words with a distributed join. The frequency cutoff does not affect the model.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one END token.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from faretide.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShardRouter,
    empty_payload,
    repartition_by_shard,
    pack,
    unpack,
)
from faretide.llm.stages import eager_shuffle_cleanup, store
from faretide.llm.trigram_shards import (
    COMMON_ID_LIMIT,
    END,
    FIRST_WORD,
    START,
    UNSEEN,
    ShardScorer,
    TrigramShards,
    lookup_rare_word_stats,
)
from faretide.llm.words import WordBatch, lengths_to_offsets
from faretide.llm.workers import prepare_workers, with_memory_release
from faretide.operators.ordered import with_running_totals
from faretide.sources.files import SharedPath
from faretide.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)

# Additive smoothing for the unigram distribution, applied to every token including the unseen token.
PSEUDO_COUNT = 0.5

_FOLLOWER_COUNTS_SCHEMA = "context long, followers long"
_SHARD_SCORES_SCHEMA = "block long, texts array<int>, scores array<float>"
_PARTIAL_BLOCK_SCHEMA = "doc_ids array<long>, ids binary, others array<string>"
_BLOCK_SCHEMA = "block long, doc_ids array<long>, ids binary, rare binary"
_UNIGRAM_TOTALS_SCHEMA = (
    "block long, text int, doc_id long, n_tokens long, n_known long, base_score double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words, counts by id for special tokens and frequent words, and totals of rare words and tokens."""

    words: pa.Array
    counts: np.ndarray
    rare_words: int
    rare_tokens: int

    @classmethod
    def of(cls, word_counts: DataFrame, max_words: int) -> Vocabulary:
        """Build with the lowest power-of-two count cutoff that keeps at most `max_words`. A null word denotes END."""
        bit_length = when(col("word").isNotNull(), length(F.bin("count"))).alias(
            "magnitude"
        )
        buckets = {
            bits: stats
            for bits, *stats in word_counts.groupBy(bit_length)
            .agg(count("*"), F.sum("count"))
            .collect()
        }
        _, n_texts = buckets.pop(None, (0, 0))
        min_bits = next(
            m
            for m in range(65)
            if sum(n for bits, (n, _) in buckets.items() if bits >= m) <= max_words
        )
        sort_keys = [("count", "descending"), ("word", "ascending")]
        frequent = (
            word_counts.filter(bit_length >= min_bits).toArrow().sort_by(sort_keys)
        )
        rare_words, rare_tokens = (
            sum(stats[i] for bits, stats in buckets.items() if bits < min_bits)
            for i in (0, 1)
        )
        counts = np.append(np.zeros(FIRST_WORD, np.int64), frequent["count"].to_numpy())
        counts[[START, END]] = n_texts
        return cls(frequent["word"].combine_chunks(), counts, rare_words, rare_tokens)

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts[END:].sum()) + self.rare_tokens

    @cached_property
    def masses(self) -> np.ndarray:
        """The smoothed `counts`."""
        return self.counts + PSEUDO_COUNT

    @cached_property
    def total_mass(self) -> float:
        """The sum of the smoothed counts of all training tokens and of the unseen token."""
        vocab_size = len(self.words) + self.rare_words + bool(self.counts[END])
        return self.n_tokens + PSEUDO_COUNT * (vocab_size + 1)

    def number_rare_words(self, word_counts: DataFrame) -> DataFrame:
        """Return `word`, `id` and `count` for each rare training word. Ids continue the ranking of `words`."""
        rare = word_counts.filter(col("word").isNotNull())
        if len(self.words):
            rare = rare.filter(col("count") < int(self.counts[-1]))
        rare = rare.withColumns({"rarity": -col("count"), "words": lit(1)})
        ranked = with_running_totals(rare, [], ["rarity", "word"], ["words"])
        return ranked.select(
            "word", (col("words_so_far") + (len(self.counts) - 1)).alias("id"), "count"
        )

    def ids(self, words: WordBatch) -> tuple[np.ndarray, pa.Array]:
        """Return the token ids, with END after each text, and the distinct words missing from the frequent vocabulary.

        Until it is looked up, each missing word has a placeholder id: `len(counts)` plus its index among them.
        """
        indices = (
            pc.index_in(self.words, words.distinct.cast(self.words.type))
            .fill_null(-1)
            .to_numpy()
        )
        id_by_code = np.full(len(words.distinct), UNSEEN)
        id_by_code[indices[indices >= 0]] = FIRST_WORD + np.flatnonzero(indices >= 0)
        unresolved = np.flatnonzero(id_by_code == UNSEEN)
        id_by_code[unresolved] = len(self.counts) + np.arange(len(unresolved))
        return np.insert(
            id_by_code[words.codes], lengths_to_offsets(words.count())[1:], END
        ), words.distinct.take(unresolved)


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model stored in a shared folder."""

    rare_words: DataFrame
    vocabulary: Vocabulary
    scorer: ShardScorer

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        max_words: int = 1_000_000,
        shard_tokens: int = 1_000_000,
        discounts: tuple[float, float] = (0.75, 0.9),
        fan_out: int = ShardRouter.fan_out,
    ) -> TrigramModel:
        """Write the token and trigram counts of `docs` to a new `folder`. `model.json` marks the model as complete.

        `max_words` limits the broadcast table and does not affect scores. `shard_tokens` limits task memory, at
        about 200 bytes per token. `discounts` holds the bigram and trigram discounts, each between 0 and 1. A null
        text produces only an END token, and duplicate rows are counted each time.
        """
        if not all(0 < discount < 1 for discount in discounts):
            raise ValueError("discounts must lie between 0 and 1")
        spark = docs.sparkSession
        texts = docs.select("text")
        prepare_workers(spark)
        with scratch_scope(), eager_shuffle_cleanup(spark):
            batch_counts = texts.mapInArrow(
                lambda batches: with_memory_release(_count_words(batches)),
                "word string, count long",
            )
            word_counts = write_and_read(
                batch_counts.groupBy("word").agg(F.sum("count").alias("count")),
                f"{folder}/words",
            )
            vocabulary = Vocabulary.of(word_counts, max_words)
            rare_words = store(vocabulary.number_rare_words(word_counts))
            blocks = _encode(
                texts.withColumn("doc_id", lit(None)),
                vocabulary,
                rare_words.select("word", "id"),
            )

            tries_path = SharedPath(spark, f"{folder}/tries").qualified()
            router = ShardRouter(
                max(math.ceil(vocabulary.n_tokens / shard_tokens), 1), fan_out
            )
            shards = TrigramShards(tries_path, router, *discounts)

            def count_trigrams(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for ids in batch["ids"].to_pylist():
                        yield shards.count_trigrams(unpack(ids)[0])

            by_context = router.deliver(
                blocks.select("ids").mapInArrow(count_trigrams, PAYLOAD_SCHEMA)
            ).groupBy("shard")
            nodes = router.deliver(
                by_context.applyInArrow(
                    lambda group: shards.count_followers(group), PAYLOAD_SCHEMA
                )
            )
            # Write a file for empty shards too, so that a missing file is always an error.
            empty_payloads = spark.range(router.shards).select(
                col("id").cast("int"), lit(empty_payload(5))
            )
            by_trie = nodes.union(empty_payloads).groupBy("shard")
            partial_counts = by_trie.applyInArrow(
                lambda group: shards.write_trie(group), _FOLLOWER_COUNTS_SCHEMA
            )
            follower_counts = partial_counts.groupBy("context").agg(
                F.sum("followers").alias("followers")
            )
            contexts = write_and_read(follower_counts, f"{folder}/contexts")
            # Every word is followed by another word or END, so the inner join drops no rows.
            by_id = contexts.select(
                (col("context") - COMMON_ID_LIMIT**2).alias("id"), "followers"
            )
            rare_words.join(by_id.hint("merge"), "id").write.parquet(
                f"{folder}/rare_words"
            )
        settings = {
            "max_words": max_words,
            "shards": router.shards,
            "fan_out": fan_out,
            "discounts": discounts,
        }
        SharedPath(spark, f"{folder}/model.json").create(json.dumps(settings))
        return cls._open(spark, folder, vocabulary, shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        """Load a model written by a completed `train` run."""
        settings = json.loads(SharedPath(spark, f"{folder}/model.json").read_text())
        tries_path = SharedPath(spark, f"{folder}/tries").qualified()
        shards = TrigramShards(
            tries_path,
            ShardRouter(settings["shards"], settings["fan_out"]),
            *settings["discounts"],
        )
        vocabulary = Vocabulary.of(
            spark.read.parquet(f"{folder}/words"), settings["max_words"]
        )
        return cls._open(spark, folder, vocabulary, shards)

    @classmethod
    def _open(
        cls,
        spark: SparkSession,
        folder: str,
        vocabulary: Vocabulary,
        shards: TrigramShards,
    ) -> TrigramModel:
        follower_counts = np.zeros(
            COMMON_ID_LIMIT**2 + len(vocabulary.counts), np.int64
        )
        contexts = (
            spark.read.parquet(f"{folder}/contexts")
            .filter(col("context") < len(follower_counts))
            .toArrow()
        )
        follower_counts[contexts["context"].to_numpy()] = contexts[
            "followers"
        ].to_numpy()
        scorer = ShardScorer(
            shards,
            vocabulary.counts,
            vocabulary.masses,
            vocabulary.total_mass,
            follower_counts,
        )
        rare_words = spark.read.parquet(f"{folder}/rare_words").select(
            "word", "id", "count", "followers"
        )
        return cls(rare_words, vocabulary, scorer)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with doc_id, n_tokens, n_known, base_score and score.

        `score` is the log10 probability of the whole text, and `base_score` is the same under the unigram
        distribution alone. `n_known` counts tokens seen in training. A null text produces only an END token.
        Rows with duplicate or null ids are scored separately, and other columns are ignored. A model
        trained on an empty corpus scores every text 0.
        """
        spark = docs.sparkSession
        prepare_workers(spark)
        blocks = _encode(docs, self.vocabulary, self.rare_words)
        scorer_bc = spark.sparkContext.broadcast(self.scorer)

        # Any task can memory-map any shard, so Spark is free to split a skewed shard's requests.
        shards = self.scorer.shards
        requests = repartition_by_shard(
            shards.post.deliver(
                blocks.drop("doc_ids").mapInArrow(shards.requests, PAYLOAD_SCHEMA)
            )
        )
        shard_scores = requests.mapInArrow(
            lambda batches: scorer_bc.value.answer(batches), _SHARD_SCORES_SCHEMA
        )
        # Materialize now so that the requests' shuffle files are not retained for the lifetime of the result.
        trie_scores = store(
            shard_scores.groupBy("block").applyInArrow(
                _sum_shard_scores, "block long, text int, score double"
            )
        )

        unigram_scores = blocks.mapInArrow(
            lambda batches: _unigram_totals(batches, scorer_bc.value),
            _UNIGRAM_TOTALS_SCHEMA,
        )
        combined = unigram_scores.unionByName(trie_scores, allowMissingColumns=True)
        totals = [
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "base_score", "score")
        ]
        return (
            combined.groupBy("block", "text")
            .agg(F.max("doc_id").alias("doc_id"), *totals)
            .drop("block", "text")
        )


def _tokenize_batch(batch: pa.RecordBatch) -> WordBatch:
    return WordBatch.of(pc.ascii_lower(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _tokenize_batch(batch)
        tokens = pa.concat_arrays(
            [words.distinct.cast(pa.string()), pa.nulls(1, pa.string())]
        )
        yield pa.record_batch(
            {"word": tokens, "count": np.append(np.bincount(words.codes), len(batch))}
        )


def _encode(
    docs: DataFrame, vocabulary: Vocabulary, rare_words: DataFrame
) -> DataFrame:
    """Materialize the texts as blocks of token ids. `rare` packs the numeric `rare_words` columns for a block's words.

    Words are deduplicated within each block, so none becomes a hot key in the join.
    """
    spark = docs.sparkSession
    folder = create_scratch_folder(spark)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    first_rare_id = len(vocabulary.counts)
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch_scope(), eager_shuffle_cleanup(spark):
        partial_blocks = texts.mapInArrow(
            lambda batches: with_memory_release(
                _encode_partial_block(batch, vocab_bc.value) for batch in batches
            ),
            _PARTIAL_BLOCK_SCHEMA,
        )
        partial_blocks = store(
            partial_blocks.withColumn("block", monotonically_increasing_id())
        )
        lookups = partial_blocks.select(
            col("block").alias("asker"), posexplode("others").alias("place", "word")
        )
        matched = lookups.join(rare_words.hint("merge"), "word").drop("word")
        cogrouped = (
            partial_blocks.drop("others")
            .groupBy("block")
            .cogroup(matched.groupBy("asker"))
        )
        blocks = cogrouped.applyInArrow(
            lambda block, matches: _resolve_block(block, matches, first_rare_id),
            _BLOCK_SCHEMA,
        )
        return write_and_read(blocks, f"{folder}/rows")


def _encode_partial_block(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Encode a batch as one row of document ids, token ids and unresolved words."""
    ids, unresolved = vocabulary.ids(_tokenize_batch(batch))
    doc_ids = _to_single_list_array(batch["doc_id"])
    unresolved = _to_single_list_array(unresolved.cast(pa.string()))
    return pa.record_batch(
        {"doc_ids": doc_ids, "ids": [pack([ids])], "others": unresolved}
    )


def _resolve_block(block: pa.Table, matches: pa.Table, first_rare_id: int) -> pa.Table:
    """Replace a partial block's placeholder ids with the matched ids, or with UNSEEN where there is no match."""
    ids, matches = unpack(block["ids"][0].as_py())[0], matches.sort_by("id")
    placeholder_positions = np.flatnonzero(ids >= first_rare_id)
    word_indices = ids[placeholder_positions] - first_rare_id
    resolved_ids = np.full(word_indices.max(initial=-1) + 1, UNSEEN)
    resolved_ids[matches["place"].to_numpy()] = matches["id"].to_numpy()
    ids[placeholder_positions] = resolved_ids[word_indices]
    rare_stats = pack(
        [
            column.to_numpy()
            for column in matches.drop_columns(["asker", "place"]).columns
        ]
    )
    return pa.table(
        {
            "block": block["block"],
            "doc_ids": block["doc_ids"],
            "ids": [pack([ids])],
            "rare": [rare_stats],
        }
    )


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _unigram_totals(
    blocks: Iterator[pa.RecordBatch], scorer: ShardScorer
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for block_id, doc_ids, ids, rare_stats in zip(
            *(batch[name] for name in ("block", "doc_ids", "ids", "rare"))
        ):
            ids = unpack(ids.as_py())[0]
            rare_stats = unpack(rare_stats.as_py())
            counts = (
                scorer.counts[np.where(ids < len(scorer.counts), ids, UNSEEN)]
                + lookup_rare_word_stats(ids, rare_stats)[0]
            )
            text_indices = lengths_to_offsets(ids == END)[:-1]
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(doc_ids)),
                    "text": np.arange(len(doc_ids), dtype=np.int32),
                    "doc_id": doc_ids.values,
                    "n_tokens": np.bincount(text_indices),
                    "n_known": np.bincount(
                        text_indices[counts > 0], minlength=len(doc_ids)
                    ),
                    "base_score": np.bincount(
                        text_indices,
                        np.log10((counts + PSEUDO_COUNT) / scorer.total_mass),
                    ),
                }
            )


def _sum_shard_scores(answers: pa.Table) -> pa.Table:
    scores = np.bincount(
        pc.list_flatten(answers["texts"]).to_numpy(),
        pc.list_flatten(answers["scores"]).to_numpy(),
    )
    block_ids = pa.repeat(answers["block"][0], len(scores))
    return pa.table(
        {
            "block": block_ids,
            "text": np.arange(len(scores), dtype=np.int32),
            "score": scores,
        }
    )

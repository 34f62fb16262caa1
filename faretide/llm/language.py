"""Identify the language of texts by their words, backing off to character n-grams (the HeLI method).

For an in-vocabulary word, each language's cost is the negative log of the word's frequency in that language.
An out-of-vocabulary (OOV) word uses the mean cost of its in-vocabulary character n-grams, at the highest
order that has a match. The prediction is the language with the lowest total cost over the whole text.

The model contains every word and n-gram of the training texts, so it is stored as a table. Frequent words
are also broadcast. All other words, and the n-grams of OOV words, are looked up with a distributed join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    try_element_at,
    unhex,
)

from faretide.llm.parcels import pack, unpack
from faretide.llm.rows import unique_column_name, with_struct_fields
from faretide.llm.stages import store
from faretide.llm.words import (
    WordBatch,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
)
from faretide.llm.workers import prepare_workers
from faretide.operators.dedup import first_per_key
from faretide.operators.joins import join_lookup

UNDETERMINED = "und"
# Feature level for whole words. All other levels are n-gram lengths.
_WORD_LEVEL = 0
# A feature unseen in a language is treated as this many times rarer than the model's rarest possible feature.
_UNSEEN_PENALTY_FACTOR = 10
# Maximum number of entries (about 30 bytes each) in the broadcast part of a model.
MAX_ENTRIES = 10_000_000

_PARTIAL_SCORES_SCHEMA = """digests array<binary>, lettered array<boolean>, n_words array<double>, savings array<double>,
    others array<string>, uses binary"""
_NGRAM_SCHEMA = "word string, level int, feature string"
_PREDICTION_SCHEMA = "digest binary, lang_pred string, score double"


def _extract_words(tokens: pa.Array) -> WordBatch:
    """Extract lowercased runs of letters and combining marks from each whitespace-separated token."""
    return WordBatch.of(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+", " ")
    )


def character_ngrams(words: pa.Array, length: int) -> WordBatch:
    """Return each word's n-grams of the given length. Words are padded with spaces, except for unigrams."""
    padding = pa.scalar(" " if length > 1 else "", words.type)
    separator = pa.scalar("", words.type)
    padded = pc.binary_join_element_wise(padding, words, padding, separator)
    data, _ = flatten_strings(padded)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    )
    word_indices = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    starts = WordBatch(characters, word_indices, len(words)).window_starts(length)
    ngram_bytes, offsets = flatten_strings(
        characters.take(np.add.outer(starts, np.arange(length)).ravel())
    )
    return WordBatch(
        to_binary_array(ngram_bytes, offsets[::length]).cast(pa.string()),
        word_indices[starts],
        len(words),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            tokens = WordBatch.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            words = _extract_words(tokens.distinct)
            yield _count_features(lang, _WORD_LEVEL, words, np.bincount(tokens.codes))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            words = batch.filter(pc.equal(batch["lang"], lang))
            for length in range(1, max_length + 1):
                yield _count_features(
                    lang,
                    length,
                    character_ngrams(words["feature"], length),
                    words["count"].to_numpy(),
                )


def _count_features(
    lang: pa.Scalar, level: int, features: WordBatch, parent_weights: np.ndarray
) -> pa.RecordBatch:
    counts = np.bincount(features.codes, parent_weights[features.owners]).astype(
        np.int64
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(counts)).cast(pa.string()),
            "level": np.full(len(counts), level, np.int32),
            "feature": features.distinct.cast(pa.string()),
            "count": counts,
        }
    )


@dataclass(frozen=True)
class _SparseScoreTable:
    """Sparse feature-by-language scores. A score (`savings`) is the cost reduction relative to an unseen feature."""

    features: pa.Array
    languages: pa.ListArray
    savings: pa.ListArray

    @classmethod
    def of(cls, entries: pa.Table, languages: Sequence[str]) -> _SparseScoreTable:
        entries = entries.sort_by("feature")
        runs = pc.run_end_encode(entries["feature"].combine_chunks())
        offsets = np.append(0, runs.run_ends).astype(np.int32)
        lang_ids = pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).combine_chunks()
        scores = entries["saving"].to_numpy()
        return cls(
            runs.values,
            pa.ListArray.from_arrays(offsets, lang_ids),
            pa.ListArray.from_arrays(offsets, scores),
        )

    def look_up(
        self, distinct_features: pa.Array, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the features found in the table, and a score matrix with one row per language."""
        # Build the hash table from the batch's features rather than the model's to keep it small.
        indices = pc.index_in(self.features, distinct_features.cast(self.features.type))
        lang_ids = self.languages.filter(indices.is_valid())
        scores = self.savings.filter(indices.is_valid())
        indices = indices.drop_null().to_numpy()
        is_known = np.zeros(len(distinct_features), bool)
        matrix = np.zeros((n_languages, len(distinct_features)), np.float32)
        is_known[indices] = True
        matrix[
            lang_ids.flatten().to_numpy(), indices[pc.list_parent_indices(lang_ids)]
        ] = scores.flatten()
        return is_known, matrix


@dataclass(frozen=True)
class _FrequentFeatures:
    """The broadcast part of the model: frequent words with their per-language scores, and frequent n-grams by length."""

    n_languages: int
    words: _SparseScoreTable
    grams: dict[int, pa.Array]

    def drafts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per batch with each text's partial scores from frequent words and its rare word occurrences."""
        for batch in batches:
            tokens = WordBatch.of(batch["text"])
            words = _extract_words(tokens.distinct)
            is_frequent, scores = self.words.look_up(words.distinct, self.n_languages)
            is_rare = ~is_frequent[words.codes]
            rare_indices = lengths_to_offsets(~is_frequent)[words.codes[is_rare]]
            occurrences = pa.LargeListArray.from_arrays(
                lengths_to_offsets(words.count(is_rare)), rare_indices
            ).take(tokens.codes)
            columns = {
                "digests": batch["digest"].cast(pa.binary()),
                "lettered": pc.match_substring_regex(batch["text"], r"\pL").fill_null(
                    False
                ),
                "n_words": tokens.total(words.count()),
                "savings": np.concatenate(
                    [tokens.total(words.total(row)) for row in scores]
                ),
                "others": words.distinct.filter(~is_frequent).cast(pa.string()),
            }
            row = pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in columns.items()
                }
            )
            payload = pack(
                [
                    tokens.owners[pc.list_parent_indices(occurrences).to_numpy()],
                    occurrences.flatten().to_numpy(),
                ]
            )
            yield row.append_column("uses", pa.array([payload]))

    def backoff_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each word's n-grams, longest first, down to the first length where a frequent one guarantees a match."""
        for batch in batches:
            words = batch["word"]
            for length in sorted(self.grams, reverse=True):
                if not len(words):
                    break
                ngrams = character_ngrams(words, length)
                level = np.full(len(ngrams.owners), length, np.int32)
                yield pa.record_batch(
                    {
                        "word": words.take(ngrams.owners),
                        "level": level,
                        "feature": ngrams.values,
                    }
                )
                is_frequent = np.zeros(len(ngrams.distinct), bool)
                is_frequent[
                    pc.index_in(self.grams[length], ngrams.distinct)
                    .drop_null()
                    .to_numpy()
                ] = True
                words = words.filter(ngrams.total(is_frequent) == 0)


def _predict_languages(
    block: pa.Table, matches: pa.Table, languages: Sequence[str]
) -> pa.Table:
    """Add the matched rare words' scores to a block's partial scores, and predict each text's language."""
    digests, n_words, scores = (
        pc.list_flatten(block[name]) for name in ("digests", "n_words", "savings")
    )
    text_indices, word_indices = unpack(block["uses"][0].as_py())
    word_scores = np.zeros(
        (word_indices.max(initial=-1) + 1, len(languages)), np.float32
    )
    word_scores[matches["place"].to_numpy()] = (
        pc.list_flatten(matches["savings"]).to_numpy().reshape(-1, len(languages))
    )
    rare_scores = [
        np.bincount(text_indices, row[word_indices], len(digests))
        for row in word_scores.T
    ]
    scores = scores.to_numpy().reshape(len(languages), -1) + rare_scores
    logits = (scores - scores.max(axis=0)) / np.sqrt(np.maximum(n_words.to_numpy(), 1))
    has_letters = pc.list_flatten(block["lettered"]).to_numpy()
    labels = pc.if_else(
        has_letters,
        pa.array(languages, pa.string()).take(scores.argmax(axis=0)),
        UNDETERMINED,
    )
    return pa.table(
        {
            "digest": digests,
            "lang_pred": labels,
            "score": has_letters / np.exp(logits).sum(axis=0),
        }
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language word and n-gram frequency model. Languages are ordered by training word count, descending."""

    languages: Sequence[str]
    features: DataFrame
    frequent: _FrequentFeatures

    @classmethod
    def train(
        cls, docs: DataFrame, max_ngram_length: int = 5, max_features: int = 200_000
    ) -> LanguageIdentifier:
        """Train on the word and n-gram counts of all rows in `docs` with a non-null `lang`.

        Features with a relative frequency of at least 1 / `max_features` within their level in any language
        are broadcast. This only affects performance, not results. Duplicate rows are counted each time.
        """
        prepare_workers(docs.sparkSession)
        schema = "lang string, level int, feature string, count long"
        keys = ["lang", "level", "feature"]
        count_agg = F.sum("count").alias("count")
        labelled = docs.select("text", col("lang").cast("string")).filter(
            col("lang").isNotNull()
        )
        word_counts = store(
            labelled.mapInArrow(_count_words, schema).groupBy(*keys).agg(count_agg)
        )
        ngram_counts = word_counts.mapInArrow(
            lambda batches: _count_ngrams(batches, max_ngram_length), schema
        )
        counts = word_counts.unionByName(
            store(ngram_counts.groupBy(*keys).agg(count_agg))
        )

        totals = store(
            counts.groupBy("lang", "level").agg(F.sum("count").alias("total"))
        )
        sorted_totals = sorted(totals.collect(), key=lambda row: (-row.total, row.lang))
        languages = [row.lang for row in sorted_totals if row.level == _WORD_LEVEL]
        unseen_frequency = 1 / (
            _UNSEEN_PENALTY_FACTOR
            * max((row.total for row in sorted_totals), default=1)
        )
        frequency = col("count") / col("total")
        entries = join_lookup(counts, totals, ["lang", "level"])
        scores = map_from_entries(
            collect_list(
                struct("lang", log(frequency / unseen_frequency).cast("float"))
            )
        )
        is_frequent = F.max(frequency) >= 1 / max_features
        features = store(
            entries.groupBy(*keys[1:]).agg(
                scores.alias("savings"), is_frequent.alias("frequent")
            )
        )

        frequent = features.filter("frequent").select(
            "level", "feature", explode("savings").alias("lang", "saving")
        )
        frequent_words = frequent.filter(col("level") == _WORD_LEVEL)
        frequent_ngrams = features.filter(
            col("frequent") & (col("level") != _WORD_LEVEL)
        ).select("level", "feature")
        if frequent_words.count() + frequent_ngrams.count() > MAX_ENTRIES:
            raise ValueError(
                f"so many languages need a smaller max_features to stay within {MAX_ENTRIES} entries"
            )
        ngram_table = frequent_ngrams.toArrow()
        lengths = range(1, max_ngram_length + 1)
        by_length = {
            n: ngram_table.filter(pc.field("level") == n)["feature"].combine_chunks()
            for n in lengths
        }
        frequent_features = _FrequentFeatures(
            len(languages),
            _SparseScoreTable.of(frequent_words.toArrow(), languages),
            by_length,
        )
        return cls(languages, features, frequent_features)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and a confidence `score` from 0 to 1 to every row, preserving order. Only `text` is used.

        Null texts and texts without letters get `und` with score 0, as do all texts if the model is
        empty. Ties, such as for a text in an unknown script, go to the language with the most training text.
        The score is the top softmax probability over the log-likelihoods, which are divided by the square
        root of the word count because the words of a text are not independent.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        join_key, order_col, prediction_col = (
            unique_column_name(docs, name) for name in ("digest", "place", "prediction")
        )
        keyed = docs.withColumns(
            {join_key: _text_digest(), order_col: monotonically_increasing_id()}
        )
        joined = keyed.join(
            self._predictions(docs).toDF(join_key, prediction_col).hint("merge"),
            join_key,
            "left",
        )
        return with_struct_fields(joined.sort(order_col), col(prediction_col)).drop(
            join_key, order_col, prediction_col
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows in one of `languages` (default: any) scoring at least `min_score`, keeping all columns.

        If the model is empty, only texts without letters are rejected.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        join_key = unique_column_name(docs, "digest")
        prediction = col("prediction")
        allowed_languages = list(self.languages if languages is None else languages)
        is_accepted = prediction["lang_pred"].isin(allowed_languages) & (
            prediction["score"] >= min_score
        )
        # Anti-join on the rejected digests, which avoids shuffling the documents when few are rejected.
        rejected = store(
            self._predictions(docs)
            .filter(~is_accepted)
            .select(col("digest").alias(join_key))
        )
        return join_lookup(
            docs.withColumn(join_key, _text_digest()), rejected, [join_key], "left_anti"
        ).drop(join_key)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Run `identify` on a small in-memory array. This launches Spark jobs, so it cannot be called from a task."""
        docs = self.features.sparkSession.createDataFrame(
            pa.table({"place": np.arange(len(texts)), "text": texts})
        )
        result = (
            self.identify(docs)
            .drop("text")
            .toArrow()
            .sort_by("place")
            .drop_columns("place")
        )
        return pa.StructArray.from_arrays(
            [column.combine_chunks() for column in result.columns], result.column_names
        )

    def _predictions(self, docs: DataFrame) -> DataFrame:
        """Return `digest` and `prediction` per distinct text. The digest is the join key, so rows need no id."""
        prepare_workers(docs.sparkSession)
        languages = self.languages
        frequent_bc = docs.sparkSession.sparkContext.broadcast(self.frequent)
        texts = docs.select(_text_digest().alias("digest"), "text")
        partial_scores = texts.mapInArrow(
            lambda batches: frequent_bc.value.drafts(batches), _PARTIAL_SCORES_SCHEMA
        )
        partial_scores = store(
            partial_scores.withColumn("block", monotonically_increasing_id())
        )

        # Words are deduplicated within each block, so none becomes a hot key in the join.
        lookups = partial_scores.select(
            col("block").alias("asker"), posexplode("others").alias("place", "word")
        )
        word_scores = self._word_savings(lookups.select("word").distinct(), frequent_bc)
        matched = store(lookups.join(word_scores.hint("merge"), "word").drop("word"))
        cogrouped = (
            partial_scores.drop("others")
            .groupBy("block")
            .cogroup(matched.groupBy("asker"))
        )
        predictions = cogrouped.applyInArrow(
            lambda block, matches: _predict_languages(block, matches, languages),
            _PREDICTION_SCHEMA,
        )
        return store(
            predictions.groupBy("digest").agg(
                F.max(struct("lang_pred", "score")).alias("prediction")
            )
        )

    def _word_savings(
        self, words: DataFrame, frequent_bc: Broadcast[_FrequentFeatures]
    ) -> DataFrame:
        """Return each word's scores (`savings`) in language order. OOV words with no matching n-gram are omitted."""
        vocabulary = self.features.filter(col("level") == _WORD_LEVEL).select(
            col("feature").alias("word"), "savings"
        )
        words = store(words.join(vocabulary.hint("merge"), "word", "left"))
        oov_words = words.filter(col("savings").isNull()).select("word")
        ngrams = oov_words.mapInArrow(
            lambda batches: frequent_bc.value.backoff_grams(batches), _NGRAM_SCHEMA
        )
        ngrams = ngrams.join(
            self.features.filter(col("level") != _WORD_LEVEL).hint("merge"),
            ["level", "feature"],
        )

        score_cols = [
            coalesce(try_element_at("savings", lit(lang)), lit(0.0))
            for lang in self.languages
        ]
        means = ngrams.groupBy("word", "level").agg(
            array(*map(avg, score_cols)).cast("array<float>").alias("savings")
        )
        backoff_scores = first_per_key(means, ["word"], [desc("level")]).drop("level")
        in_vocab_scores = words.dropna(subset="savings").withColumn(
            "savings", array(*score_cols).cast("array<float>")
        )
        return in_vocab_scores.unionByName(store(backoff_scores))

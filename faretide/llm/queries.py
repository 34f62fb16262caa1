"""Entry points that run each corpus operator on a full table, as functions of `(spark, data_dir)`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    crc32,
    format_string,
    length,
    lit,
    regexp_extract,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from faretide.llm.exact_dedup import ExactDedup
from faretide.llm.language import LanguageIdentifier
from faretide.llm.language_model import TrigramModel
from faretide.llm.line_dedup import remove_repeated_lines
from faretide.llm.packing import pack_best_fit
from faretide.llm.piece_codec import PieceCodec
from faretide.llm.pigeonring import Pigeonring
from faretide.llm.quality import score_quality
from faretide.llm.simhash import SimHash
from faretide.llm.stages import salted_join, store
from faretide.llm.token_pieces import TokenEncoder, token_pieces
from faretide.llm.url_filter import UrlFilter, url_path
from faretide.llm.warc import WarcWriter, read_archive, resolve_revisits
from faretide.llm.warc_records import REVISIT
from faretide.sources.scratch import inline_table, create_scratch_folder

NEAR_DEDUP_SIMHASH = SimHash(shingle_words=3, search=Pigeonring(max_distance=2))
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# File names relative to the directory in the TOKENIZER_DIR environment variable.
TRAINING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Default URL policy, as (verdict, host, path) rules.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns a document to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, and add a CRC-32 of each piece's token ids."""
    encoder = TokenEncoder.from_file(
        Path(os.environ["TOKENIZER_DIR"], TRAINING_TOKENIZER), drops_whitespace=True
    )
    return token_pieces(docs, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    dedup = ExactDedup(
        spark, f"{data_dir}/documents.parquet", create_scratch_folder(spark)
    )
    dedup.catch_up()
    return dedup.groups().withColumnRenamed("digest", "text_sha256")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    identifier = LanguageIdentifier.train(docs.filter(~col("held_out")))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components = NEAR_DEDUP_SIMHASH.components(_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, its quality probability, and whether it passes the filter."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a training sequence using best-fit bin packing."""
    return pack_best_fit(
        training_pieces(_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 80% of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5).alias("held_out")
    model = TrigramModel.train(docs.filter(~held_out), create_scratch_folder(spark))
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, and return each document's remaining text and removed spans."""
    deduped = remove_repeated_lines(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    lengths = transform(
        "removed_spans", lambda span: span["last_line"] - span["first_line"] + 1
    )
    return deduped.withColumn(
        "n_removed_lines",
        aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, read them back, and return each page's record type, payload size and digest."""
    archive_dir = create_scratch_folder(spark)
    WarcWriter().write(_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {"bytes": length("payload").cast("long"), "digest": sha1("payload")}
    records = store(
        read_archive(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("url", "payload")
    )
    return resolve_revisits(records, ["page_id", *payload_cols]).select(
        "page_id",
        col("response.bytes").alias("payload_bytes"),
        col("response.digest").alias("payload_digest"),
        "record_type",
        when(col("record_type") == REVISIT, col("response.page_id")).alias("refers_to"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under the URL policy, falling back to host reputation if no rule matches.

    A trailing number in the URL path is the id of the document that the page references. The page is
    bad if that document is labelled low quality or toxic. Many pages may reference the same document,
    and labels with a null id match no page.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_id = regexp_extract(
        url_path(col("url")), r"/([0-9]+)(?:/|\.html?)?\z", 1
    ).try_cast("long")
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labels = _table(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))
    doc_pages = pages.withColumn("doc_id", url_doc_id).dropna(subset="doc_id")
    group_sizes = store(doc_pages.groupBy("doc_id").agg(count("*").alias("group_size")))
    # The labels table grows with the corpus, so use a sort-merge join rather than a broadcast.
    labelled_groups = group_sizes.join(labels.hint("merge"), "doc_id").hint("merge")
    labelled_pages = salted_join(
        doc_pages, labelled_groups, ["doc_id"], "page_id", sizes=group_sizes
    )
    rules = inline_table(spark, URL_RULES, "verdict string, host string, path string")
    return UrlFilter().judge(pages, rules, labelled_pages)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = PieceCodec.from_file(Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL))
    digest = sha2(coalesce("text", lit("")), 256)
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", digest.alias("original")
    )
    n_tokens = size("ids").cast("long")
    round_trip = digest == col("original")
    decoded = codec.decode(codec.encode(docs))
    return decoded.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), round_trip.alias("round_trip")
    )

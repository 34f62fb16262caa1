"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but the last
preserve the columns of `docs`, including any extra columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from faretide.llm.language import LanguageIdentifier
from faretide.llm.line_dedup import is_non_blank, remove_repeated_lines
from faretide.llm.packing import pack_best_fit
from faretide.llm.quality import filter_quality_documents
from faretide.llm.queries import NEAR_DEDUP_SIMHASH, SEQUENCE_TOKENS, training_pieces
from faretide.llm.rows import unique_column_name
from faretide.llm.stages import store


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null, empty and very short texts are dropped."""
    return filter_quality_documents(docs)


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents whose language is confidently identified by a model trained on the `lang` labels.

    Texts with no letters are dropped. Unlabelled documents can still pass, and `lang` is not modified.
    """
    return LanguageIdentifier.train(docs).keep_identified(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate three-line passages, keeping the first. Update `n_chars` and drop documents that become blank."""
    spans_col = unique_column_name(docs, "spans")
    was_modified = size(spans_col) > 0
    deduped = remove_repeated_lines(docs, spans_column=spans_col).filter(
        ~was_modified | is_non_blank(col("text"))
    )
    n_chars = when(
        was_modified, length("text").cast(docs.schema["n_chars"].dataType)
    ).otherwise(col("n_chars"))
    return deduped.withColumn("n_chars", n_chars).drop(spans_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate identical rows."""
    return NEAR_DEDUP_SIMHASH.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids`, sequence and offset. Null text is treated as empty."""
    return pack_best_fit(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`. Each output is written as Parquet and read by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs

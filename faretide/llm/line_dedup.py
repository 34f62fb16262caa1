"""Deduplicate passages across a corpus using sliding windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from faretide.llm.rows import WHITESPACE, row_key, unique_column_name
from faretide.llm.stages import salted_join, store

_SPANS_TYPE = "array<struct<first_line: int, last_line: int>>"
_HASH_COLUMNS = ["hash_high", "hash_low"]


def is_non_blank(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE}]")


def line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window of non-blank lines: the document key, first_line, last_line and a 128-bit hash."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        return when(is_non_blank(line), struct(line_number.alias("number"), *hashes))

    def build_window(start: Column) -> Column:
        line_hashes = [col("lines")[start + offset] for offset in range(window_lines)]
        return struct(
            line_hashes[0]["number"].alias("first_line"),
            line_hashes[-1]["number"].alias("last_line"),
            xxhash64(*(line["high"] for line in line_hashes)).alias("hash_high"),
            xxhash64(*(line["low"] for line in line_hashes)).alias("hash_low"),
        )

    lines = array_compact(transform(split("text", "\n"), hash_line))
    starts = when(
        size("lines") >= window_lines, sequence(lit(0), size("lines") - window_lines)
    )
    hashed_docs = docs.select(row_key().alias("document"), lines.alias("lines"))
    return hashed_docs.select("document", inline(transform(starts, build_window)))


def find_repeated_spans(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the key of each document with duplicate windows, and the merged line `spans` that they cover."""
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows = store(line_windows(docs, window_lines))
    position = struct("document", "first_line")
    duplicate_hashes = store(
        windows.groupBy(*_HASH_COLUMNS)
        .agg(count("*").alias("group_size"), F.min(position).alias("first_place"))
        .filter(col("group_size") > 1)
    )
    duplicates = salted_join(windows, duplicate_hashes, _HASH_COLUMNS, position).filter(
        position != col("first_place")
    )

    # A document has at most one distinct line window per line, which bounds the size of each Window partition.
    doc_window = Window.partitionBy("document").orderBy("first_line")
    is_span_start = col("first_line") > lag("last_line", 1, -2).over(doc_window) + 1
    return (
        duplicates.select("document", "first_line", "last_line")
        .distinct()
        .withColumn("span", count_if(is_span_start).over(doc_window))
        .groupBy("document", "span")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .groupBy("document")
        .agg(sort_array(collect_list(struct("first_line", "last_line"))).alias("spans"))
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    starts = array_prepend(transform(spans, lambda span: span["last_line"] + 1), 0)
    ends = array_append(spans["first_line"], size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, spans_column: str = "removed_spans"
) -> DataFrame:
    """Remove from each text the lines of every window that occurs earlier in the corpus.

    Lines are split on `\\n` and compared exactly. A window is `window_lines` consecutive non-blank lines,
    plus any blank lines between them. "Earlier" means in a document with a smaller id, or at a lower line
    number in the same document; different texts with the same id are ordered by their hash.

    Every row is returned, with `text` updated and the merged ranges of removed line numbers (zero-based,
    inclusive) in `spans_column`. Null texts and texts with too few lines are unchanged. A text
    that is removed entirely becomes empty. Rows with the same id and text count as one document,
    so they are not deduplicated against each other.
    """
    docs = docs.withColumn(spans_column, array().cast(_SPANS_TYPE))
    join_key = unique_column_name(docs, "document")
    tmp_spans_col = unique_column_name(docs, "spans")
    duplicate_spans = store(find_repeated_spans(docs, window_lines)).toDF(
        join_key, tmp_spans_col
    )
    # The spans grow with the corpus, so they are never broadcast and the plan is the same at every size.
    joined = docs.withColumn(join_key, row_key()).join(
        duplicate_spans.hint("merge"), join_key, "left"
    )
    # Bind the lines to a lambda variable so that the split runs once, however Spark optimizes the plan.
    deduplicated = transform(
        array(split("text", "\n")),
        lambda lines: _remove_spans(lines, col(tmp_spans_col)),
    )[0]
    text = when(col(tmp_spans_col).isNull(), col("text")).otherwise(deduplicated)
    return joined.withColumns(
        {"text": text, spans_column: coalesce(tmp_spans_col, spans_column)}
    ).drop(join_key, tmp_spans_col)

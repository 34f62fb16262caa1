"""Text metrics used by the quality rules, computed over full texts in a single pass."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from faretide.llm.words import WordBatch, flatten_strings, run_start_mask

SYMBOLS = b"#*$%&|<>"
DIGITS_AND_PUNCTUATION = b"0123456789!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SENTENCE_ENDS = (".", "!", "?", '"', "'", "”", "»", "…", "。", "！", "？", "।", "؟")
REPEAT_WINDOW = 5

# Words are split on ASCII whitespace. Lines are split on \n, and blank lines are not counted.
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that occur more than once",
    "n_lines": "lines",
    "n_closed_lines": "lines that end like a sentence",
    "n_non_letters": "ASCII digits and punctuation marks",
    "n_letterless_words": "words without a letter",
    "n_upper_words": "words in capitals",
    "n_stutter_words": "words that equal the word before them",
    "n_top_word": "occurrences of the most frequent word",
}


def text_measures(text: Column) -> Column:
    """Return a struct column with all `MEASURES` of a text. Every field is zero for a null text."""
    return arrow_udf(measure_texts, ", ".join(f"{name} long" for name in MEASURES))(
        text
    )


def measure_texts(texts: pa.Array) -> pa.Array:
    """Compute `text_measures` for one Arrow batch."""
    texts = texts.fill_null("")
    words = WordBatch.of(texts)
    distinct_words = words.distinct
    codes = words.codes
    bigram_starts = words.window_starts(2)
    measures = {
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length(distinct_words).to_numpy()),
        "n_symbols": _count_bytes(texts, SYMBOLS),
        "n_repeat_words": words.count(_repeated_window_mask(words)),
        "n_non_letters": _count_bytes(texts, DIGITS_AND_PUNCTUATION),
        "n_letterless_words": words.total(
            ~_to_numpy_mask(pc.match_substring_regex(distinct_words, r"\pL"))
        ),
        "n_upper_words": words.total(_to_numpy_mask(pc.utf8_is_upper(distinct_words))),
        "n_stutter_words": words.count(
            bigram_starts[codes[bigram_starts] == codes[bigram_starts + 1]]
        ),
        "n_top_word": _top_frequency(words),
        **_line_measures(texts),
    }
    return pa.StructArray.from_arrays(
        [measures[name].astype(np.int64) for name in MEASURES], list(MEASURES)
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = flatten_strings(texts)
    match_idx = np.flatnonzero(np.isin(np.arange(256), list(target_bytes))[data])
    return np.diff(np.searchsorted(match_idx, offsets))


def _frequencies(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text index, code) pair."""
    pairs, counts = np.unique(text_idx << 32 | codes, return_counts=True)
    return pairs >> 32, counts


def _top_frequency(words: WordBatch) -> np.ndarray:
    max_counts = np.zeros(words.n_texts, np.int64)
    np.maximum.at(max_counts, *_frequencies(words.owners, words.codes))
    return max_counts


def _line_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = WordBatch.from_lists(pc.split_pattern(texts, "\n"))
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.values), -1)
    non_blank = _to_numpy_mask(pc.not_equal(last_chars, ""))
    text_idx, counts = _frequencies(lines.owners[non_blank], lines.codes[non_blank])
    return {
        "n_lines": lines.count(non_blank),
        "n_dup_lines": np.bincount(text_idx, counts - 1, len(texts)),
        "n_closed_lines": lines.count(
            _to_numpy_mask(
                pc.is_in(last_chars, pa.array(SENTENCE_ENDS, last_chars.type))
            )
        ),
    }


def _repeated_window_mask(words: WordBatch) -> np.ndarray:
    """Return a mask of the words in windows that repeat within a text. Hashes are only used to find candidates."""
    starts, codes = words.window_starts(REPEAT_WINDOW), words.codes
    hashes = words.owners[starts].astype(np.uint64)
    for i in range(REPEAT_WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[starts + i].astype(
            np.uint64
        )
    starts = starts[_find_duplicate_rows(hashes)]
    starts = starts[
        _find_duplicate_rows(
            words.owners[starts], *(codes[starts + i] for i in range(REPEAT_WINDOW))
        )
    ]
    mask = np.zeros(len(codes), bool)
    mask[np.add.outer(starts, np.arange(REPEAT_WINDOW))] = True
    return mask


def _find_duplicate_rows(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns) if len(columns) > 1 else np.argsort(columns[0])
    is_run_start = run_start_mask(*(column[order] for column in columns))
    return order[~(is_run_start & np.roll(is_run_start, -1))]

"""Helpers for building small synthetic corpora, including edge cases that every operator must handle."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from faretide.sources.scratch import inline_table

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n\n",
        "\t\x0b\x0c\r",
        "one",
        "Two  WORDS",
        " padded three words\n",
        "12 + 34 = 46",
    ),
    *(
        "no break em\x1cfile\x85next",
        "İSTANBUL ΟΔΟΣ straße",
        "café ́alone",
        "雨が降る 🚕🚕",
        "nul\0byte",
    ),
]
# Column names that collide with the operators' output and internal columns.
CLASHING_NAMES = (
    "document Lines spans removed_spans measures record rank ticket kept score fingerprint group_size _salt root others"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri no ke mu sa lo vi en dor"
) -> str:
    """Generate synthetic text from random syllables, one sentence per line."""
    rng = Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.choice([1, 2, 2, 3, 3])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[n : n + 8]).capitalize() + "." for n in range(0, n_words, 8)
    )


def make_documents(spark, records: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return inline_table(spark, list(records), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide or need quoting, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in [*CLASHING_NAMES, "a.b"]})


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer vocabulary file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the documents, pages and labels tables in the data directory."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "labels"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.execute(sql).fetchall()

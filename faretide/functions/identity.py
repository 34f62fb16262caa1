"""Row hashing for comparing rows without shuffling all their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json, unhex


def row_digest(columns: Sequence[str]) -> Column:
    """Return the 32-byte SHA-256 hash of the row as JSON, for use as a compact key in shuffles or state.

    JSON serialization distinguishes null from the empty string and preserves field boundaries.
    """
    return unhex(sha2(to_json(struct(*columns)), 256)).alias("digest")

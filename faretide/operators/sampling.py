"""Deterministic stratified sampling with a fixed number of rows per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from faretide.functions.arithmetic import total
from faretide.operators.dedup import top_k_per_key
from faretide.operators.joins import join_lookup
from faretide.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows uniformly from each stratum, or all rows if the stratum is smaller.

    Rows with the smallest hashes of the seed and the unique `key` are selected, so the sample does not
    depend on input order. `weight` is the number of input rows that each sampled row represents.
    """
    counts = materialize(df.groupBy(*strata).agg(count("*").alias("_population")))
    population = col("_population")
    hashed = join_lookup(df, counts, strata, "inner").withColumn(
        "_lot", xxhash64(lit(seed), key) / 2.0**64 + 0.5
    )
    # Only the smallest hashes can be selected, so prefilter before sorting. The probability that fewer than
    # `size` rows pass the filter is below 10^-40; if that happens, fall back to sorting all rows.
    candidates = hashed.filter(col("_lot") <= (4 * size + 100) / population)
    sampled = materialize(
        top_k_per_key(candidates, strata, ["_lot", key], size, "_rank")
    )
    expected_size = least(population, lit(size))
    if sampled.count() < counts.agg(total(expected_size)).first()[0]:
        sampled = top_k_per_key(hashed, strata, ["_lot", key], size, "_rank")
    return sampled.select(*df.columns, (population / expected_size).alias("weight"))

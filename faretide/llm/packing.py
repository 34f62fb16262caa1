"""Pack pieces into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Each pass processes all pending pieces and all gaps (the remaining capacity of open sequences) at once:

1. Pieces and gaps are range-sorted together by descending size, with gaps before pieces of equal size.
2. A sweep in that order assigns each piece its successor: the smallest free gap that fits it. When
   pieces compete for a gap, the earlier-ranked piece gets it and the next takes the next larger gap.
   This is bracket matching, with gaps opening and pieces closing, so the sweep needs no sequential
   step: a piece pairs with the preceding row at the same nesting depth, and depth is derived from rank.
3. Each sequence's gap is reduced by the total length of its newly assigned pieces.

As in best-fit decreasing, new sequences are opened only for long pieces that have no available gap.
The maximum pending length halves quickly, so the number of passes does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from faretide.errors import DataQualityError
from faretide.llm.rows import unique_column_name
from faretide.llm.stages import store
from faretide.sources.scratch import inline_table

# Row kinds in the state table carried between passes. `number` is a piece's id or a gap's sequence id.
_GAP, _WAITING, _PLACED = range(3)
# Sentinel partition id (`chunk`) for new sequences, which precede all partitions of the sorted table.
_NEW_SEQUENCE = -1


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence. `length` must be from 1 to `capacity`.

    Pieces in a sequence are contiguous from offset 0. Pieces of equal length, including duplicate
    rows, are processed in storage order. The packing passes use only the lengths;
    other columns are joined back at the end.
    """
    id_col = unique_column_name(pieces, "ticket")
    pieces = store(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    null_cols = [
        lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")
    ]
    size = col("length").cast("long").alias("size")
    states = [
        _range_sort(
            pieces.select(
                lit(_WAITING).alias("kind"),
                size,
                col(id_col).alias("number"),
                *null_cols,
            )
        )
    ]
    runs, new_sequence_ids = _collect_runs(states[-1]), range(0)
    while any(run.kind == _WAITING for run in runs):
        new_sequence_ids = range(
            new_sequence_ids.stop,
            new_sequence_ids.stop + _count_required_sequences(runs, capacity),
        )
        states.append(
            _range_sort(
                _fill_gaps(
                    _match_pieces_to_gaps(states[-1], runs, new_sequence_ids, capacity),
                    capacity,
                )
            )
        )
        runs = _collect_runs(states[-1])
    placed = reduce(DataFrame.unionByName, states).filter(col("kind") == _PLACED)
    return pieces.join(
        placed.select(col("number").alias(id_col), "sequence_id", "offset"), id_col
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence with its length, concatenated `ids`, and each piece's doc_id and offset."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    grouped = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), pieces)
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    boundaries = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return grouped.select("sequence_id", "length", ids, *boundaries)


def _range_sort(df: DataFrame) -> DataFrame:
    """Materialize rows in sweep order, adding the partition id (`chunk`) and a consecutive `position` within it."""
    sort_keys = desc("size"), "kind", "number"
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return store(
        ordered.withColumns(
            {"chunk": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )


def _collect_runs(state: DataFrame) -> list[Row]:
    """Collect each partition's runs of equal-size gaps or pending pieces: at most two per size plus one per partition."""
    grouped = state.filter(col("kind") != _PLACED).groupBy("chunk", "kind", "size")
    return grouped.agg(
        F.min("position").alias("first"), count("*").alias("rows")
    ).collect()


def _count_required_sequences(runs: Sequence[Row], capacity: int) -> int:
    """Return a lower bound on the new sequences needed for pieces over half the maximum pending length."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        if run.size is None or not 0 < run.size <= capacity:
            raise DataQualityError(
                f"a piece of length {run.size} cannot be packed into sequences of {capacity}"
            )
        counts[run.kind, run.size] += run.rows
    (gap_counts, piece_counts), sizes = counts, np.arange(capacity + 1)

    def compute_lower_bound(min_length: int) -> int:
        """Compute the bound for pieces of at least `min_length`, from their count and their total length."""
        surplus_pieces = piece_counts[min_length:].sum() - gap_counts @ (
            sizes // min_length
        )
        surplus_length = (piece_counts - gap_counts)[min_length:] @ sizes[min_length:]
        return int(
            max(
                -(-surplus_pieces // (capacity // min_length)),
                -(-surplus_length // capacity),
            )
        )

    lengths = np.flatnonzero(piece_counts)
    return max(0, *map(compute_lower_bound, lengths[2 * lengths > lengths[-1]]))


def _match_pieces_to_gaps(
    state: DataFrame, runs: Sequence[Row], new_sequence_ids: range, capacity: int
) -> DataFrame:
    """Return the usable gaps, and the pending pieces with the `sequence_id` and `room` of their matched gap, if any.

    A gap gets one slot for each time the longest piece fits in it, so it can take several pieces in one pass.
    """
    spark = state.sparkSession
    lengths = [run.size for run in runs if run.kind == _WAITING]
    min_length = min(lengths)
    max_length = max(lengths)
    depth, run_starts = 0, []
    sorted_runs = sorted(runs, key=lambda run: (-run.size, run.kind, run.chunk))
    for partition_id, kind, size, first, n_rows in [
        (_NEW_SEQUENCE, _GAP, capacity, new_sequence_ids.start, len(new_sequence_ids)),
        *sorted_runs,
    ]:
        if size >= min_length:
            step = max(size // max_length, 1) if kind == _GAP else -1
            run_starts.append((partition_id, kind, size, first, depth, step))
            depth += step * n_rows
    run_starts = inline_table(
        spark,
        run_starts,
        "chunk int, kind int, size long, first long, depth long, step long",
    )

    gap_cols = {
        "kind": lit(_GAP),
        "size": lit(capacity),
        "chunk": lit(_NEW_SEQUENCE),
        "position": col("number"),
    }
    new_gaps = (
        spark.range(new_sequence_ids.start, new_sequence_ids.stop)
        .toDF("number")
        .withColumns(gap_cols)
    )
    candidates = (
        state.select(*new_gaps.columns)
        .unionByName(new_gaps)
        .join(broadcast(run_starts), ["chunk", "kind", "size"])
    )
    is_gap = col("kind") == _GAP
    slots = candidates.withColumn("slot", explode(sequence(lit(1), F.abs("step"))))
    depth_before = col("depth") + col("step") * (col("position") - col("first"))
    with_depth = slots.withColumn(
        "depth", depth_before + when(is_gap, col("slot")).otherwise(0)
    )

    # A run crosses each depth at most once, so each window partition has at most two rows per size.
    depth_window = Window.partitionBy("depth").orderBy(desc("size"), "kind")
    current_gap = when(is_gap, struct("number", "size"))
    paired = with_depth.withColumn(
        "gap", coalesce(current_gap, lag(current_gap).over(depth_window))
    )
    match_cols = col("gap.number").alias("sequence_id"), col("gap.size").alias("room")
    return paired.filter(col("slot") == 1).select("kind", "size", "number", *match_cols)


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces, shrink the gaps, and drop gaps with no remaining capacity."""
    is_gap = col("kind") == _GAP
    is_unmatched = col("sequence_id").isNull()
    sequence_window = Window.partitionBy(
        "sequence_id", when(is_unmatched, col("number"))
    )
    preceding_window = sequence_window.orderBy(
        is_gap, desc("size"), "number"
    ).rowsBetween(Window.unboundedPreceding, -1)
    updated = matched.withColumn(
        "room", col("room") - coalesce(F.sum("size").over(preceding_window), lit(0))
    )
    return updated.select(
        when(is_gap | is_unmatched, col("kind")).otherwise(_PLACED).alias("kind"),
        when(is_gap, col("room")).otherwise(col("size")).alias("size"),
        "number",
        "sequence_id",
        (capacity - col("room")).alias("offset"),
    ).filter(col("size") > 0)

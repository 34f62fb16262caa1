"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from faretide.llm.stages import salted_join, store


def _build_edges(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    oriented = df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    return store(oriented.filter(col("node") != col("parent")).distinct())


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` in the two-column `edge_list` with its `root`, the smallest node in its component.

    Each iteration hooks a node to its minimum neighbour, pointer-jumps to that neighbour's minimum, and
    reattaches its other edges to its ancestors. Path lengths halve, so the iteration count is logarithmic. The
    edge count never grows and no adjacency lists are collected. Iteration stops when every component is a star.
    """
    node = col("node")
    parent = col("parent")
    min_neighbour = col("least")
    edges = _build_edges(edge_list, *edge_list.columns)
    while True:
        endpoints = edges.select(explode(array(node, parent)).alias("node"), parent)
        nodes = store(
            endpoints.groupBy(node).agg(
                F.min(parent).alias("least"), count("*").alias("group_size")
            )
        )
        if nodes.filter((min_neighbour != node) & (col("group_size") > 1)).isEmpty():
            return nodes.select(node, min_neighbour.alias("root"))
        with_min_neighbour = salted_join(edges, nodes, ["node"], parent).drop(
            "group_size"
        )
        parents = nodes.withColumnsRenamed({"node": "parent", "least": "grandparent"})
        with_grandparent = salted_join(with_min_neighbour, parents, ["parent"], node)
        edges = _build_edges(
            with_grandparent,
            when(parent == min_neighbour, node).otherwise(min_neighbour),
            "grandparent",
        )

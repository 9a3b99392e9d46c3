"""Distributed and in-memory connected components for document graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from cifrario.operators.keyed import join_summary
from cifrario.runtime import release, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (doc_id, lower_id), return each document's smallest reachable id as `lower_id`.

    The document with the smallest id in a component is omitted. In each iteration, a document keeps
    the edge to its lowest neighbour and reassigns its other edges to that neighbour, and every edge
    advances one hop (pointer jumping). This halves path lengths and never increases the edge count.
    """
    edges = edges.select("doc_id", "lower_id").filter("doc_id > lower_id")
    previous = edges
    while True:
        min_neighbours = edges.groupBy("doc_id").agg(F.min("lower_id").alias("lowest"))
        next_hops = min_neighbours.selectExpr("doc_id AS lower_id", "lowest AS next")
        joined = join_summary(
            join_summary(edges, min_neighbours, ["doc_id"]),
            next_hops,
            ["lower_id"],
            "left",
        )
        is_lowest = col("lower_id") == col("lowest")
        src = when(is_lowest, col("doc_id")).otherwise(col("lowest"))
        dst = coalesce("next", "lower_id")
        updated = stage(
            joined.groupBy(
                greatest(src, dst).alias("upper"), least(src, dst).alias("lower")
            )
            .agg(bool_or(~is_lowest | isnotnull("next")).alias("moved"))
            .toDF("doc_id", "lower_id", "moved")
        )
        release(previous)
        edges = updated.filter("doc_id > lower_id").drop("moved")
        previous = updated
        if updated.filter("moved").isEmpty():
            return edges


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes - 1` with the lowest node reachable over edges (`src`, `dst`)."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels

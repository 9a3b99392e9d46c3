"""Candidate generation for Chosen Path set similarity joins (Christiani, Pagh and Sivertsen, 2018).

All documents start in the root of every tree. Each node uses its hash to select a few sketch
positions and partitions its documents by their MinHash tokens at those positions. Two documents
with similarity `s` match on a token with probability `s`, so similar documents tend to share nodes.

- A small node is a leaf, and its sketches are compared pairwise.
- A large node is split again in several independent ways, to recover pairs that one split separates.
- A large node that retains most of its parent is dense: its documents are so similar that splitting
  would only replicate them. They are passed to exact verification as one group.

Candidate pairs are never shuffled. A node emits one edge per document, to the lowest connected id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, substring, xxhash64

from cifrario.llm.arrays import rebatch_by_key
from cifrario.llm.components import local_connected_components
from cifrario.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES, sketches_to_matrix
from cifrario.operators.keyed import join_summary
from cifrario.runtime import stage

_MAX_TOKENS_PER_STEP = 8
# Recall is estimated for pairs that must survive this many additional splits, which is enough to
# separate fifty million documents that share a third of their shingles.
_PLANNED_DEPTH = 3


class ForestParams(NamedTuple):
    """Parameters of a Chosen Path forest.

    Each node is split `ways` times, on `tokens` sketch positions each. Within a leaf, two sketches
    are linked if at least `agreeing` tokens match.
    """

    trees: int
    ways: int
    tokens: int
    agreeing: int


def plan_forest(threshold: float, recall: float) -> ForestParams:
    """Return the smallest forest that finds a pair at the threshold with probability `recall`."""
    if not (0.3 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must lie from 0.3 to 1, and the recall between 0 and 1."
        )
    num_tokens = max(
        1, sum(threshold ** (n + 1) >= 0.5 for n in range(_MAX_TOKENS_PER_STEP))
    )
    num_splits = math.ceil(1.5 / threshold**num_tokens)

    matches = np.arange(SKETCH_TOKENS + 1)
    binom_coeffs = np.array(
        [float(math.comb(SKETCH_TOKENS, count)) for count in matches]
    )
    pmf = (
        binom_coeffs * threshold**matches * (1 - threshold) ** (SKETCH_TOKENS - matches)
    )
    # Reserve 5% of the false negative budget for sketches that underestimate the true similarity.
    min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 20))

    # A pair's shared nodes form a branching process; compute its early extinction probability.
    p_collision = (matches / SKETCH_TOKENS) ** num_tokens
    p_extinct = np.zeros(len(matches))
    for _ in range(_PLANNED_DEPTH):
        p_extinct = (1 - p_collision * (1 - p_extinct)) ** num_splits
    p_miss = np.where(matches < min_matches, 1, 1 - p_collision * (1 - p_extinct))
    num_trees = 1
    while pmf @ p_miss**num_trees > 1 - recall:
        num_trees += 1
    return ForestParams(num_trees, num_splits, num_tokens, min_matches)


def find_candidate_edges(
    sketches: DataFrame, forest: ForestParams, leaf_size: int
) -> DataFrame:
    """Return edges (doc_id, lower_id) connecting potentially similar materialized `sketches`.

    Every document with a candidate appears in the output; the lowest id in a group gets a self-loop.
    A higher total `affinity` means that a document is more central among its candidates.
    """
    sketches = sketches.select("doc_id", "sketch")
    frontier = sketches.withColumns({"node": lit(0), "size": lit(None).cast("long")})
    needs_split = (col("size") > leaf_size) & ~col("dense")
    levels: list[DataFrame] = []
    # A node is only split again if it is at most half its parent's size, which bounds the depth.
    while not levels or not levels[-1].filter(needs_split).isEmpty():
        num_splits = forest.ways if levels else forest.trees
        levels.append(stage(_expand_nodes(frontier, num_splits, forest.tokens)))
        frontier = levels[-1].filter(needs_split).join(sketches, "doc_id")

    def compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf_batch in rebatch_by_key(batches, "node"):
            yield _link_similar_sketches(leaf_batch, forest.agreeing)

    nodes = reduce(DataFrame.union, levels)
    leaves = nodes.filter(col("size") <= leaf_size).select("node", "doc_id")
    sorted_leaves = (
        leaves.join(sketches, "doc_id").repartition("node").sortWithinPartitions("node")
    )
    leaf_edges = sorted_leaves.mapInArrow(
        compare_leaves, "doc_id long, lower_id long, affinity long"
    )
    dense_nodes = nodes.filter((col("size") > leaf_size) & col("dense"))
    edges = leaf_edges.union(
        dense_nodes.select("doc_id", "lowest", col("size") * SKETCH_TOKENS)
    )
    return stage(
        edges.groupBy("doc_id", "lower_id").agg(F.sum("affinity").alias("affinity"))
    )


def _expand_nodes(members: DataFrame, num_splits: int, num_tokens: int) -> DataFrame:
    """Assign each node's members to child nodes, dropping children with a single document."""
    path_hash = xxhash64("node", "way")
    positions = [
        pmod(F.hash(path_hash, lit(i)), SKETCH_TOKENS) for i in range(num_tokens)
    ]
    split_tokens = [
        substring("sketch", pos * TOKEN_BYTES + 1, TOKEN_BYTES) for pos in positions
    ]
    children = members.withColumn("way", explode(lit(list(range(num_splits))))).select(
        xxhash64(path_hash, *split_tokens).alias("node"),
        "doc_id",
        col("size").alias("parent_size"),
    )
    min_doc_id = F.min("doc_id").alias("lowest")
    node_stats = children.groupBy("node").agg(F.count("*").alias("size"), min_doc_id)
    is_dense = coalesce(2 * col("size") > col("parent_size"), lit(False)).alias("dense")
    non_singletons = join_summary(children, node_stats.filter("size > 1"), ["node"])
    return non_singletons.select("node", "doc_id", "size", "lowest", is_dense)


def _link_similar_sketches(leaves: pa.Table, min_matches: int) -> pa.RecordBatch:
    """Compare each leaf's sketches pairwise, vectorized by row offset, and link the similar ones."""
    nodes = leaves["node"].to_numpy()
    tokens = sketches_to_matrix(leaves["sketch"])
    doc_ids, doc_index = np.unique(leaves["doc_id"].to_numpy(), return_inverse=True)
    rows = np.arange(len(nodes))
    affinity = np.zeros(len(doc_ids), dtype=np.int64)
    remaining_in_leaf = np.searchsorted(nodes, nodes, side="right") - rows - 1
    pairs = []
    for offset in range(1, remaining_in_leaf.max() + 1):
        rows = rows[remaining_in_leaf[rows] >= offset]
        margin = (
            np.count_nonzero(tokens[rows] == tokens[rows + offset], axis=1)
            - min_matches
            + 1
        )
        matched_rows = rows[margin > 0]
        pairs.append(doc_index[[matched_rows, matched_rows + offset]])
        for endpoints in pairs[-1]:
            np.add.at(affinity, endpoints, margin[margin > 0])
    labels = local_connected_components(len(doc_ids), *np.concatenate(pairs, axis=1))
    edges = pa.record_batch(
        {"doc_id": doc_ids, "lower_id": doc_ids[labels], "affinity": affinity}
    )
    return edges.filter(affinity > 0)

"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are deduplicated to their lowest id, so copies add no further work.
2. Chosen-path trees over the MinHash sketches connect candidates into groups.
3. Within each candidate group the full sets are compared, in tiles of bounded size.
4. The verified edges are resolved into connected components.

A group too large for one tile is hash-partitioned into blocks, and its most central document (the
anchor) is replicated to each. Documents connected to the anchor in their block need no further
comparison with each other, so a huge group of near duplicates takes linear work. For documents not
connected to the anchor, an exact filter on their rarest shingles (`prefix_filter`) leaves much
smaller candidate groups, or none, which are compared in tiles.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cifrario.llm.arrays import (
    enumerate_runs,
    find_run_starts,
    iter_text_slices,
    rebatch_by_key,
)
from cifrario.llm.chosen_path import find_candidate_edges, plan_forest
from cifrario.llm.components import connected_components, local_connected_components
from cifrario.llm.corpus import join_by_id, deduplicate_by_id, select_unique_texts
from cifrario.llm.prefix_filter import apply_prefix_filter
from cifrario.llm.shingles import compute_shingle_sets, compute_sketches
from cifrario.operators.keyed import join_summary
from cifrario.runtime import release, stage, stage_result

_SHINGLES_PER_BLOCK = 500_000
# Shingles in more than this many documents of a tile are counted by matrix product, not pairwise.
_RARE_SHINGLE_MAX_DOCS = 16
_COLUMNS_PER_PRODUCT, _ROWS_PER_TEST = 2048, 128
_COMPARISON_SCHEMA = "doc_id long, lower_id long, group long, stray boolean, n_shingles long, own array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    leaf_size: int = 128,
    block_size: int = 768,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns doc_id, n_shingles, component_id (the lowest id in the cluster) and kept (whether doc_id
    equals component_id).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their full shingle sets is at least `threshold`; the search is tuned to
    find a pair exactly at the threshold with probability `recall`. `leaf_size` and `block_size`
    only control how the work is partitioned.

    A text of fewer than `shingle_words` words is a single shingle. Null, empty or blank texts have
    no shingles and match nothing. Long texts are not truncated. Rows with a null id are dropped,
    and rows that share an id are treated as one document. Empty input returns no rows.
    """
    forest = plan_forest(threshold, recall)
    texts = select_unique_texts(docs)
    sketches = stage(compute_sketches(texts, shingle_words))
    by_set = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles", "sketch")
    unique_sets = stage(by_set.agg(F.min("doc_id").alias("doc_id")))

    candidates = _group_candidates(
        find_candidate_edges(unique_sets, forest, leaf_size), unique_sets, block_size
    )
    members = stage(join_by_id(texts, candidates))
    edges = _verify_candidate_edges(
        members, shingle_words, Fraction(str(threshold)), block_size
    )
    release(candidates, members)

    clusters = unique_sets.join(connected_components(edges), "doc_id", "left").select(
        "digest", coalesce("lower_id", "doc_id").alias("lowest")
    )
    component_id = coalesce("lowest", "doc_id")
    return join_summary(sketches, clusters, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, originals: DataFrame | None = None, **options
) -> DataFrame:
    """Keep the lowest-id document of each `cluster_near_duplicates` cluster, with all its columns.

    Line-level deduplication reduces a near duplicate to its edited lines, which no longer match
    anything. If `originals` (doc_id, text) provides the texts from before that step, a document
    whose only change is removed lines is also dropped when a lower-id document from its original
    cluster is still in `docs`.
    """
    docs = deduplicate_by_id(docs)
    duplicate_ids = _find_non_canonical_docs(docs, options).select("doc_id")
    if originals is not None:
        duplicate_ids = duplicate_ids.union(
            stage_result(lambda: _find_shortened_duplicates(docs, originals, options))
        )
    return join_by_id(docs, duplicate_ids, "left_anti").select(docs["*"])


def _find_non_canonical_docs(docs: DataFrame, options: dict) -> DataFrame:
    return stage_result(
        lambda: cluster_near_duplicates(docs, **options).filter("NOT kept")
    )


def _find_shortened_duplicates(
    docs: DataFrame, originals: DataFrame, options: dict
) -> DataFrame:
    originals = deduplicate_by_id(originals.select("doc_id", "text"))
    duplicates = _find_non_canonical_docs(originals, options)
    member_id = explode(array("doc_id", "component_id")).alias("doc_id")
    members = stage(duplicates.select(member_id, "component_id").distinct())

    def hash_lines(texts: DataFrame, output_col: str) -> DataFrame:
        hashes = transform(split("text", "\n"), lambda line: xxhash64(line)).alias(
            output_col
        )
        return join_by_id(texts.select("doc_id", "text"), members).select(
            *members.columns, hashes
        )

    line_hashes = hash_lines(docs, "now").join(
        hash_lines(originals, "before"), members.columns
    )
    derived = line_hashes.filter("size(array_except(now, before)) = 0")
    derived = stage(derived.selectExpr(*members.columns, "now <> before AS shortened"))
    canonical_ids = derived.groupBy("component_id").agg(F.min("doc_id").alias("doc_id"))
    return (
        derived.filter("shortened")
        .join(canonical_ids, "doc_id", "left_anti")
        .select("doc_id")
    )


def _group_candidates(
    edges: DataFrame, unique_sets: DataFrame, block_size: int
) -> DataFrame:
    """Return each candidate with its `group`, and that group's `anchor` and number of `blocks`."""
    members = (
        edges.groupBy("doc_id")
        .agg(F.sum("affinity").alias("affinity"))
        .join(unique_sets.select("doc_id", "n_shingles"), "doc_id")
        .join(connected_components(edges), "doc_id", "left")
        .withColumn("group", coalesce("lower_id", "doc_id"))
    )
    anchor = F.max(struct("affinity", "doc_id"))["doc_id"].alias("anchor")
    groups = members.groupBy("group").agg(
        anchor, _block_count(block_size).alias("blocks")
    )
    return stage(join_summary(members, groups, ["group"]).drop("affinity", "lower_id"))


def _verify_candidate_edges(
    members: DataFrame, shingle_words: int, threshold: Fraction, block_size: int
) -> DataFrame:
    def compare_in_tiles(rows: DataFrame, tile_ids: Column) -> DataFrame:
        exploded = rows.withColumn("tile", explode(tile_ids))
        return _compare_tiles(exploded, shingle_words, threshold)

    def block_id(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), count_col)

    def all_block_ids(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    is_anchor = col("doc_id") == col("anchor")
    members = members.withColumn("anchor", when(col("blocks") > 1, col("anchor")))
    block_results = compare_in_tiles(
        members,
        when(is_anchor, all_block_ids("blocks")).otherwise(array(block_id("blocks"))),
    )
    edges = block_results.select("doc_id", "lower_id")
    unmatched = block_results.filter("stray")
    if unmatched.isEmpty():
        return edges

    unresolved = join_summary(
        block_results, unmatched.select("group").distinct(), ["group"], "left_semi"
    )
    candidates = stage(
        apply_prefix_filter(unresolved.filter("own IS NOT NULL"), threshold)
    )
    with_sizes = candidates.join(members.select("doc_id", "n_shingles"), "doc_id")
    block_counts = [
        df.groupBy("group").agg(_block_count(block_size).alias(name))
        for name, df in {
            "columns": with_sizes,
            "rows": with_sizes.filter("leads"),
        }.items()
    ]
    with_grid = stage(
        join_summary(
            candidates, block_counts[0].join(block_counts[1], "group"), ["group"]
        )
    )
    remaining = join_by_id(
        members.selectExpr("doc_id", "text", "CAST(NULL AS LONG) AS anchor"), with_grid
    )
    column_tiles = transform(
        all_block_ids("rows"), lambda row: array(row, block_id("columns"))
    )
    row_tiles = transform(
        all_block_ids("columns"), lambda column: array(block_id("rows"), column)
    )
    tile_results = compare_in_tiles(
        remaining,
        when(col("leads"), array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        ),
    )
    return edges.union(tile_results.select("doc_id", "lower_id"))


def _compare_tiles(
    rows: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compare the full shingle sets of `rows` per `group` and `tile`; see `_cluster_tiles`."""

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield _cluster_tiles(tiles, shingle_words, threshold)

    tile_key = xxhash64("group", "tile").alias("tile")
    tiles = rows.select(tile_key, "group", "doc_id", "anchor", "text")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return stage(sorted_tiles.mapInArrow(cluster_partition, _COMPARISON_SCHEMA))


def _block_count(block_size: int) -> Column:
    """Return an aggregate expression for the number of blocks a group's documents need."""
    by_shingles = least(count("*"), ceil(F.sum("n_shingles") / _SHINGLES_PER_BLOCK))
    return greatest(ceil(count("*") / block_size), by_shingles)


def _cluster_tiles(
    tiles: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.RecordBatch:
    """Label each row with the lowest id in its connected component within its tile.

    If a tile has an anchor, the other rows also get `own` (their shingles that are not in the
    anchor) and `stray` (true if they are not connected to the anchor).
    """
    ids = tiles["doc_id"].to_numpy().astype(np.int64)
    texts = tiles["text"].cast(pa.large_string())
    is_anchor = pc.equal(tiles["doc_id"], tiles["anchor"]).fill_null(False).to_numpy()
    labels = np.arange(len(ids))
    is_unmatched = np.zeros(len(ids), dtype=bool)
    sizes, residuals = [], [None] * len(ids)
    for start, end in itertools.pairwise(
        [*find_run_starts(tiles["tile"].to_numpy()), len(ids)]
    ):
        chunks = iter_text_slices(texts[start:end].combine_chunks())
        sets = [
            shingles
            for _, chunk in chunks
            for shingles in compute_shingle_sets(chunk, shingle_words)
        ]
        labels[start:end] = start + _cluster_sets(sets, threshold)
        sizes += map(len, sets)
        for anchor in np.flatnonzero(is_anchor[start:end]):
            is_unmatched[start:end] = labels[start:end] != labels[start + anchor]
            residuals[start:end] = [
                np.setdiff1d(s, sets[anchor], True).view(np.int64) for s in sets
            ]
            residuals[start + anchor] = None
    return pa.record_batch(
        {
            "doc_id": ids,
            "lower_id": ids[labels],
            "group": tiles["group"].to_numpy(),
            "stray": is_unmatched,
            "n_shingles": sizes,
            "own": pa.array(residuals, pa.list_(pa.int64())),
        }
    )


def _cluster_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its component, linking at Jaccard >= `threshold`."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets)
    labels = np.arange(len(sets))
    for start in range(0, len(sets), _ROWS_PER_TEST):
        rows = slice(start, start + _ROWS_PER_TEST)
        intersection = intersections[rows].astype(np.int64)
        union = sizes[rows, None] + sizes - intersection
        src, dst = np.nonzero(
            threshold.denominator * intersection >= threshold.numerator * union
        )
        labels = local_connected_components(
            len(sets), labels[start + src], labels[dst]
        )[labels]
    return labels


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes: exact above the diagonal, lower bounds elsewhere."""
    values = np.concatenate(sets)
    order = np.argsort(values, stable=True)
    doc_idx = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    doc_freq = np.diff(find_run_starts(values[order]), append=len(values))
    shingle_idx, run_offset = enumerate_runs(doc_freq)
    intersections = np.zeros((len(sets), len(sets)), dtype=np.int32)

    is_frequent = doc_freq > _RARE_SHINGLE_MAX_DOCS
    n_following = np.where(
        is_frequent[shingle_idx], 0, doc_freq[shingle_idx] - run_offset - 1
    )
    indices = np.flatnonzero(n_following)
    for gap in range(1, n_following.max() + 1):
        indices = indices[n_following[indices] >= gap]
        np.add.at(
            intersections.ravel(),
            doc_idx[indices] * len(sets) + doc_idx[indices + gap],
            np.int32(1),
        )

    indices = np.flatnonzero(is_frequent[shingle_idx])
    rows = doc_idx[indices]
    columns = (np.cumsum(is_frequent) - 1)[shingle_idx[indices]]
    for first_col in range(0, is_frequent.sum(), _COLUMNS_PER_PRODUCT):
        start, end = np.searchsorted(
            columns, [first_col, first_col + _COLUMNS_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_col + 1), dtype=np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_col] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections

"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Each task packs its own pieces, longest first, and finalizes the bins that are nearly full. The
remaining bins move up a merge tree as items sized by their contents, and are repacked with those
from other tasks until one task is left. The number of tasks at each level scales with its bins.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from cifrario.runtime import stage

_PLACEMENT_SCHEMA = "bin long, offset long, residual long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    items_per_task: int = 100_000,
    fan_in: int = 16,
) -> DataFrame:
    """Add `sequence_id` and the `offset` within that sequence to (doc_id, piece, length, ...).

    Offsets are contiguous from 0 and no sequence exceeds `capacity`; a longer piece raises
    ValueError. Existing `sequence_id` and `offset` columns are replaced, and others are preserved.
    Rows with a null doc_id, piece or length are dropped, and rows equal in all three share one
    placement. Ties in length are broken by id, so the result does not depend on input partitioning.
    Empty input returns no rows.
    """
    if min(fan_in, items_per_task) < 2:
        raise ValueError(
            "A level of the tree must merge at least two tasks, and a task two items."
        )
    keys = ["doc_id", "piece", "length"]
    pieces = stage(pieces.drop("sequence_id", "offset").dropna(subset=keys))
    count, max_length = pieces.agg(F.count("*"), F.max("length")).first()
    if count and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens fits no sequence of {capacity}."
        )
    num_leaves = num_tasks = max(1, -(-count // items_per_task))

    def pack_sorted(items: pa.Table, item_ids: np.ndarray) -> pa.Table:
        """Assign sorted items to bins, each identified by the id of its first item.

        That item's `residual` is the bin's size if the bin needs repacking, and null otherwise.
        """
        bin_ids, offsets, bin_sizes = best_fit(items["length"].to_pylist(), capacity)
        skip_repack = (bin_sizes == 0) | (bin_sizes >= fill_threshold * capacity)
        assigned = items.append_column("bin", [item_ids[bin_ids]]).append_column(
            "offset", [offsets]
        )
        return assigned.append_column("residual", pa.array(bin_sizes, mask=skip_repack))

    def pack_leaf(items: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        item_ids = items["task"].to_numpy() + num_leaves * np.arange(len(items))
        return pack_sorted(items.sort_by(sort_keys), item_ids)

    def pack_bins(items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending"), ("name", "ascending")])
        return pack_sorted(items, items["name"].to_numpy())

    def pack_level(items: DataFrame, pack_fn) -> DataFrame:
        schema = f"{items.schema.toDDL()}, {_PLACEMENT_SCHEMA}"
        return stage(items.groupBy("task").applyInArrow(pack_fn, schema))

    task = pmod(xxhash64("doc_id", "piece"), num_leaves).alias("task")
    levels = [pack_level(pieces.select(*keys).distinct().select("*", task), pack_leaf)]
    while num_tasks > 1:
        # Skip bins that cannot fit even the smallest other bin, since they can never be merged.
        [min_residual] = levels[-1].agg(zeroifnull(F.min("residual"))).first()
        mergeable = levels[-1].filter(col("residual") <= capacity - min_residual)
        num_tasks = max(
            -(-num_tasks // fan_in), -(-mergeable.count() // items_per_task)
        )
        task = pmod(xxhash64("bin", lit(len(levels))), num_tasks).alias("task")
        bins = mergeable.select(
            col("bin").alias("name"), col("residual").alias("length"), task
        )
        levels.append(pack_level(bins, pack_bins))

    resolved = levels.pop()
    while levels:
        resolved = _resolve_final_bins(levels.pop(), resolved)
    placements = resolved.select(*keys, col("bin").alias("sequence_id"), "offset")
    joined = pieces.join(placements, keys)
    return joined.select(pieces["*"], "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces from `tokenize_into_pieces` into one row per sequence.

    Each row has the sequence's token ids and the doc_ids and lengths of its pieces. Input rows are
    deduplicated by (sequence_id, offset).
    """
    piece = struct("offset", "doc_id", "length", "ids")
    unique_pieces = packed.groupBy("sequence_id", "offset").agg(
        F.max(piece).alias("part")
    )
    sorted_pieces = sort_array(collect_list("part")).alias("parts")
    sequences = unique_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def best_fit(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin that can fit it.

    Returns three arrays indexed by item: its bin id (the index of the bin's first item), its offset
    in that bin, and the bin's total size (0 unless the item is the first in its bin).
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bin_ids = []
    offsets = []
    bin_sizes = [0] * len(lengths)
    for item, length in enumerate(lengths):
        best_idx = bisect.bisect_left(free_sizes, length)
        bin_id = item
        if best_idx < len(free_sizes):
            candidates = bins_by_free_size[free_sizes[best_idx]]
            bin_id = candidates.pop()
            if not candidates:
                del free_sizes[best_idx]
        bin_ids.append(bin_id)
        offsets.append(bin_sizes[bin_id])
        bin_sizes[bin_id] += length
        free_size = capacity - bin_sizes[bin_id]
        if not bins_by_free_size[free_size]:
            bisect.insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_id)
    return tuple(
        np.array(values, dtype=np.int64) for values in (bin_ids, offsets, bin_sizes)
    )


def _resolve_final_bins(level: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Map the items of repacked bins to their final bin and offset."""
    moves = parent_level.filter("name <> bin").selectExpr(
        "name AS bin", "bin AS target", "offset AS shift"
    )
    updates = {
        "bin": coalesce("target", "bin"),
        "offset": col("offset") + zeroifnull("shift"),
    }
    return level.join(moves, "bin", "left").withColumns(updates).drop("target", "shift")

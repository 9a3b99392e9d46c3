"""Extend suffix matches in both directions to find exactly which surrounding windows are repeated.

A *context* represents the windows that select the same suffix as their minimizer. Each window
contains the context's `core` plus `reach` more bytes, split between `before` (stored reversed) and
`after`. Only contexts with the same core can share a window, so they are compared in one task.

A core with too many contexts for one task is a hot key, caused by a heavily duplicated passage. Its
identical contexts are marked as repeated in full. The distinct contexts are split into several with
longer cores, which quickly spreads them over more keys. In the worst case, a core grows to a whole
window.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    length,
    lit,
    min_by,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from cifrario.llm.arrays import to_bytes_and_offsets, iter_text_slices, rebatch_by_key
from cifrario.llm.suffix_index import SamplingParams, iter_minimizers
from cifrario.runtime import broadcast_if_small, release, stage

_PARTS_PER_SPLIT = 20


def repeated_stretches(
    matched: DataFrame, sampling: SamplingParams, max_group_size: int
) -> DataFrame:
    """Return the byte ranges covered by repeated windows, given doc_id, text and match `positions`.

    Returns doc_id, start and end; ranges may overlap. No task processes more than `max_group_size`
    contexts with the same core.
    """
    results = []
    pending = _extract_contexts(matched, sampling)
    while True:
        contexts = stage(pending)
        core_counts = contexts.groupBy("core").count()
        hot_cores = broadcast_if_small(
            stage(core_counts.filter(col("count") > max_group_size).drop("count"))
        )
        spans = _compare_contexts(contexts.join(hot_cores, "core", "anti"), sampling)
        if hot_cores.isEmpty():
            return reduce(DataFrame.union, results, spans)

        hot_contexts = contexts.join(hot_cores, "core", "semi")
        unique_contexts = stage(_deduplicate_contexts(hot_contexts))
        results.append(
            stage(
                spans.union(
                    _find_duplicate_context_spans(
                        hot_contexts, unique_contexts, sampling
                    )
                )
            )
        )
        release(contexts)
        pending, sampling = _split_contexts(unique_contexts, sampling)


def _extract_contexts(matched: DataFrame, sampling: SamplingParams) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                yield from _iter_context_batches(
                    batch[rows], *to_bytes_and_offsets(text_slice), sampling
                )

    schema = "doc_id long, position int, core binary, before binary, after binary"
    return matched.select("doc_id", "text", "positions").mapInArrow(extract, schema)


def _iter_context_batches(
    docs: pa.RecordBatch, data: bytes, offsets: np.ndarray, sampling: SamplingParams
) -> Iterator[pa.RecordBatch]:
    def slice_bytes(
        starts: np.ndarray, ends: np.ndarray, direction: int = 1
    ) -> pa.Array:
        ranges = zip(starts.tolist(), ends.tolist())
        return pa.array(
            [data[start:end][::direction] for start, end in ranges], pa.binary()
        )

    positions = docs["positions"]
    is_matched = np.zeros(len(data), dtype=bool)
    text_starts = np.repeat(offsets[:-1], positions.value_lengths().to_numpy())
    is_matched[text_starts + positions.flatten().to_numpy()] = True
    for minimizers in iter_minimizers(data, offsets, sampling):
        core_start, first_window, last_window = (
            values[is_matched[minimizers.elected]] for values in minimizers
        )
        doc_index = np.searchsorted(offsets, core_start, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_index).cast(pa.int64()),
                "position": (core_start - offsets[doc_index]).astype(np.int32),
                "core": slice_bytes(core_start, core_start + sampling.depth),
                "before": slice_bytes(first_window, core_start, -1),
                "after": slice_bytes(
                    core_start + sampling.depth, last_window + sampling.min_length
                ),
            }
        )


def _compare_contexts(contexts: DataFrame, sampling: SamplingParams) -> DataFrame:
    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _find_repeated_windows,
            rebatch_by_key(batches, "group"),
            itertools.repeat(sampling),
        )

    partitioned = contexts.withColumn("group", xxhash64("core")).repartition("group")
    sorted_contexts = partitioned.sortWithinPartitions("group")
    return sorted_contexts.mapInArrow(compare_groups, "doc_id long, start int, end int")


def _find_repeated_windows(
    contexts: pa.Table, sampling: SamplingParams
) -> pa.RecordBatch:
    """Return the range covered by each context's repeated windows.

    The windows overlap, so the range is contiguous. In sorted order, strings that share a prefix of
    a given length form one run of the LCP array. Two windows are equal if and only if their
    contexts share such a run on both sides.
    """
    after_order, after_lcp = _sort_with_lcp(contexts, "after", sampling.reach)
    contexts = contexts.take(after_order)
    before_order, before_lcp = _sort_with_lcp(contexts, "before", sampling.reach)
    min_left = np.full(len(contexts), sampling.reach)
    max_left = np.full(len(contexts), -1)
    for left_len in range(sampling.reach + 1):
        run_ids = np.cumsum(after_lcp < sampling.reach - left_len) * (len(contexts) + 1)
        run_ids[before_order] += np.cumsum(before_lcp < left_len)
        order = np.argsort(run_ids, stable=True)
        ties = np.flatnonzero(np.diff(run_ids[order]) == 0)
        repeated = order[np.append(ties, ties + 1)]
        min_left[repeated], max_left[repeated] = (
            np.minimum(min_left[repeated], left_len),
            left_len,
        )
    position = contexts["position"].to_numpy()
    spans = {
        "doc_id": contexts["doc_id"].to_numpy(),
        "start": (position - max_left).astype(np.int32),
        "end": (position - min_left + sampling.min_length).astype(np.int32),
    }
    return pa.record_batch(spans).filter(max_left >= 0)


def _sort_with_lcp(
    contexts: pa.Table, side: str, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices by core and `side`, and the longest common prefix (LCP) array.

    Each LCP entry is the number of leading `side` bytes shared with the previous row, or -1 for the
    first context of a core.
    """
    order = pc.sort_indices(contexts, [("core", "ascending"), (side, "ascending")])
    cores = contexts["core"].take(order)
    data, offsets = to_bytes_and_offsets(contexts[side].take(order).combine_chunks())
    padded = np.frombuffer(data + bytes(max_lcp + 1), np.uint8)
    lengths = np.diff(offsets)
    prefixes = sliding_window_view(padded, max_lcp + 1)[offsets[:-1]]
    mismatches = prefixes[1:] != prefixes[:-1]
    mismatches[:, max_lcp] = True
    lcp = np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    same_core = pc.equal(cores[1:], cores[:-1]).to_numpy()
    return order.to_numpy().astype(np.int64), np.append(
        -1, np.where(same_core, lcp, -1)
    )


def _deduplicate_contexts(contexts: DataFrame) -> DataFrame:
    """Return one row per distinct context, with its occurrence count as `copies`."""
    return contexts.groupBy("core", "before", "after").agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        min_by("position", "doc_id").alias("position"),
    )


def _find_duplicate_context_spans(
    contexts: DataFrame, unique_contexts: DataFrame, sampling: SamplingParams
) -> DataFrame:
    digest = _digest("core", "before", "after").alias("digest")
    spans = contexts.select(
        "doc_id",
        (col("position") - length("before")).alias("start"),
        (col("position") + sampling.depth + length("after")).alias("end"),
        digest,
    )
    duplicate_digests = unique_contexts.filter("copies > 1").select(digest)
    return spans.join(duplicate_digests, "digest", "semi").drop("digest")


def _split_contexts(
    contexts: DataFrame, sampling: SamplingParams
) -> tuple[DataFrame, SamplingParams]:
    """Split each context's windows into runs, using each run's common bytes as its longer core."""
    run_length = sampling.reach // _PARTS_PER_SPLIT + 1
    extra_depth = sampling.reach - (run_length - 1)
    left = col("left")
    right = extra_depth - col("left")
    exploded = contexts.withColumn(
        "left", explode(lit([*range(0, extra_depth, run_length), extra_depth]))
    )
    extended_core = _digest(
        "core", substring("before", 1, left), substring("after", 1, right)
    )
    subcontexts = exploded.filter(
        (length("before") >= left) & (length("after") >= right)
    ).select(
        "doc_id",
        (col("position") - left).alias("position"),
        extended_core.alias("core"),
        substring("before", left + 1, run_length - 1).alias("before"),
        substring("after", right + 1, run_length - 1).alias("after"),
    )
    return subcontexts, sampling._replace(depth=sampling.depth + extra_depth)


def _digest(core: Column | str, before: Column | str, after: Column | str) -> Column:
    length_prefix = concat(length(before).cast("string"), lit(":")).cast("binary")
    return unhex(sha2(concat(length_prefix, before, core, after), 256))

"""An incremental corpus index made of a logarithmic number of sparse suffix arrays.

A full suffix array is many times the size of its text. To find long matches, it is enough to index
the suffixes that start at minimizers (Grabowski and Raniszewski, 2015). Each window of `min_length`
bytes selects one position based only on its content, so identical windows select identical suffixes
and adjacent windows usually share a minimizer. For typical prose, about one suffix in 180 is kept.

Each array is a table sorted by the first `depth` bytes of its suffixes, and all arrays use the same
bucketing. Comparing or merging two arrays is therefore a sort-merge join with no shuffle. As in
Bentley and Saxe's logarithmic method, levels of similar size are merged, so there are few levels and
each suffix is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_set,
    count,
    inline,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cifrario.llm.arrays import to_bytes_and_offsets, find_run_starts, iter_text_slices
from cifrario.runtime import release, get_shuffle_partitions, stage, stage_bucketed

# Minimum size ratio between a level and the next newer one. Below it, the two are merged.
GROWTH_FACTOR = 1.5

_WINDOWS_PER_PASS = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 32) - 1)


class SamplingParams(NamedTuple):
    """Parameters for finding `min_length`-byte matches with suffixes sorted by `depth` bytes."""

    min_length: int
    depth: int

    @property
    def reach(self) -> int:
        """Number of bytes in a window outside the sorted prefix of its selected suffix."""
        return self.min_length - self.depth


class Minimizers(NamedTuple):
    """Minimizer positions, each with the start offsets of the first and last windows that select it."""

    elected: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Level(NamedTuple):
    """A single suffix array. Suffixes with the same first `depth` bytes share a row in `entries`.

    Each row has `suffix`, `occurrences` and, if that count is 1, `place` (doc_id, position). A
    passage that appears in a third of the corpus therefore takes no more space than any other.
    """

    entries: DataFrame
    size: int


class SuffixIndex:
    """Indexes batches of texts and records the suffixes that match any other indexed suffix.

    The arrays are stored in the shared scratch space until `close` is called or the application
    ends. They have one bucket per shuffle partition unless `buckets` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        min_length: int = 400,
        depth: int = 48,
        buckets: int = 0,
    ):
        if min_length < 1 or depth < 1:
            raise ValueError(
                "The length of a match and the sorted depth must be positive."
            )
        self.sampling = SamplingParams(min_length, min(depth, (min_length + 1) // 2))
        self.levels: list[Level] = []
        self._buckets = buckets or get_shuffle_partitions(spark)
        self._matches = [spark.range(0).selectExpr("id AS doc_id", "0 AS position")]
        self._runs = [
            spark.range(0).selectExpr("id AS doc_id", "0 AS start", "0 AS end")
        ]

    def add(self, texts: DataFrame, num_batches: int = 1) -> None:
        """Scan `texts` (doc_id, text) once and index them in `num_batches` batches. Ids must be new."""
        sampled = stage(_sample_suffixes(texts, self.sampling))
        self._runs.append(stage(sampled.filter("end IS NOT NULL").drop("suffix")))
        suffixes = sampled.filter("end IS NULL")
        for batch_id in range(num_batches):
            self._add_batch(
                suffixes.filter(pmod(xxhash64("doc_id"), num_batches) == batch_id)
            )
        release(sampled)

    def matches(self) -> DataFrame:
        """Return, per doc_id, the `positions` of suffixes whose first `depth` bytes match another's.

        Every duplicated window either selects one of these positions or lies within one of the
        `periodic_runs`. A new batch can add matches to previously indexed documents.
        """
        matches_by_doc = reduce(DataFrame.union, self._matches).groupBy("doc_id")
        return matches_by_doc.agg(
            sort_array(collect_set("position")).alias("positions")
        )

    def periodic_runs(self) -> DataFrame:
        """Return doc_id, start and end of periodic ranges, which repeat themselves and need no search."""
        return reduce(DataFrame.union, self._runs)

    def close(self) -> None:
        """Release the staged suffix arrays, matches and periodic runs."""
        release(*self._matches, *self._runs, *(level.entries for level in self.levels))
        del self.levels[:], self._matches[1:], self._runs[1:]

    def _add_batch(self, suffixes: DataFrame) -> None:
        location = struct(*(F.min(name).alias(name) for name in ("doc_id", "position")))
        new_level = self._store(
            suffixes.groupBy("suffix").agg(*_entry(count("*"), location))
        )
        if not new_level.size:
            release(new_level.entries)
            return
        level_matches = [
            _find_matches_across_levels(new_level, level) for level in self.levels
        ]
        self._matches.append(
            stage(
                reduce(
                    DataFrame.union,
                    level_matches,
                    _find_matches_within_batch(new_level, suffixes),
                )
            )
        )

        while self.levels and self.levels[-1].size < GROWTH_FACTOR * new_level.size:
            older, newer = self.levels.pop(), new_level
            new_level = self._store(_merge_levels(newer, older))
            release(older.entries, newer.entries)
        self.levels.append(new_level)

    def _store(self, entries: DataFrame) -> Level:
        staged = stage_bucketed(entries, "suffix", self._buckets)
        return Level(staged, staged.count())


def iter_minimizers(
    data: bytes, offsets: np.ndarray, sampling: SamplingParams
) -> Iterator[Minimizers]:
    """Yield the minimizers of all windows in `data`.

    Text `t` is `data[offsets[t]:offsets[t + 1]]`, and windows never cross text boundaries. A window's
    minimizer is the leftmost position whose next eight bytes have the smallest hash, among positions
    with at least `depth` bytes left in the window. Windows are processed in bounded chunks, so the
    same position may be yielded by two consecutive chunks.
    """
    byte_ngrams = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))
    ignored_bits = np.uint64(8 * max(0, 8 - sampling.depth))
    for start in range(0, len(data) - sampling.min_length + 1, _WINDOWS_PER_PASS):
        stop = min(start + _WINDOWS_PER_PASS, len(data) - sampling.min_length + 1)
        ranks = (
            ~(byte_ngrams[start : stop + sampling.reach] << ignored_bits)
            * _HASH_MULTIPLIER
        )
        ranks &= ~_POSITION_MASK
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        positions = (_sliding_minimum(ranks, sampling.reach + 1) & _POSITION_MASK).view(
            np.int64
        )

        boundary_slice = slice(
            *np.searchsorted(offsets, [start + 1, stop + sampling.min_length])
        )
        for end in (offsets[boundary_slice] - start).tolist():
            positions[max(0, end - sampling.min_length + 1) : end] = -1
        first_windows = find_run_starts(positions)
        last_windows, is_valid = (
            np.append(first_windows[1:], len(positions)) - 1,
            positions[first_windows] >= 0,
        )
        yield Minimizers(
            *(
                start + values[is_valid]
                for values in (positions[first_windows], first_windows, last_windows)
            )
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _sample_suffixes(texts: DataFrame, sampling: SamplingParams) -> DataFrame:
    """Return suffix, doc_id and position per minimizer. Rows with a null suffix are periodic runs."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                doc_ids, (data, offsets) = batch["doc_id"][row_slice].cast(
                    pa.int64()
                ), to_bytes_and_offsets(text_slice)
                for minimizers in iter_minimizers(data, offsets, sampling):
                    yield _build_suffix_batch(
                        doc_ids, data, offsets, minimizers, sampling
                    )

    schema = "suffix binary, doc_id long, position int, end int"
    return texts.select("doc_id", "text").mapInArrow(sample_batches, schema)


def _build_suffix_batch(
    doc_ids: pa.Array,
    data: bytes,
    offsets: np.ndarray,
    minimizers: Minimizers,
    sampling: SamplingParams,
) -> pa.RecordBatch:
    """Build a record batch of sampled suffixes and periodic runs.

    Periodic text has a minimizer in every period. All but the first repeat the previous one, so
    they are collapsed into a single run.
    """
    positions, first_window, last_window = minimizers
    text_idx = np.searchsorted(offsets, positions, side="right") - 1
    period = last_window - first_window + 1
    end = last_window + sampling.min_length
    is_repeat = (np.diff(positions, prepend=-len(data)) == period) & (
        first_window - period >= offsets[text_idx]
    )
    candidates = zip(
        *(values[is_repeat].tolist() for values in (first_window, end, period))
    )
    is_repeat[is_repeat] = [
        data.startswith(data[start:stop], start - shift)
        for start, stop, shift in candidates
    ]

    run_edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
    run_start_idx = run_edges[::2]
    run_end_idx = run_edges[1::2]
    prefixes = [
        data[position : position + sampling.depth]
        for position in positions[~is_repeat].tolist()
    ]
    run_starts = np.minimum.reduceat(
        np.where(is_repeat, first_window - period, len(data)), run_start_idx
    )
    output_text_idx = np.append(text_idx[~is_repeat], text_idx[run_start_idx])
    starts = np.append(positions[~is_repeat], run_starts) - offsets[output_text_idx]
    ends = (end - offsets[text_idx])[run_end_idx - 1].astype(np.int32)
    return pa.record_batch(
        {
            "suffix": pa.array(prefixes + [None] * len(run_start_idx), pa.binary()),
            "doc_id": doc_ids.take(output_text_idx),
            "position": starts.astype(np.int32),
            "end": pa.concat_arrays(
                [pa.nulls(len(prefixes), pa.int32()), pa.array(ends)]
            ),
        }
    )


def _entry(occurrences: Column, location: Column) -> list[Column]:
    return [
        occurrences.alias("occurrences"),
        when(occurrences == 1, location).alias("place"),
    ]


def _find_matches_within_batch(level: Level, suffixes: DataFrame) -> DataFrame:
    """Return the locations of the `suffixes` that occur more than once in their batch's `level`."""
    suffix_hash = xxhash64("suffix").alias("name")
    duplicate_hashes = level.entries.filter("occurrences > 1").select(suffix_hash)
    return (
        suffixes.select(suffix_hash, "doc_id", "position")
        .join(duplicate_hashes, "name", "semi")
        .drop("name")
    )


def _find_matches_across_levels(newer: Level, older: Level) -> DataFrame:
    """Return the locations that match across two levels. Entries without one were already reported."""
    locations = array_compact(array("newer.place", "older.place"))
    return _join_levels(newer, older, "inner").select(inline(locations))


def _merge_levels(newer: Level, older: Level) -> DataFrame:
    occurrences = zeroifnull("newer.occurrences") + zeroifnull("older.occurrences")
    location = coalesce("newer.place", "older.place")
    return _join_levels(newer, older, "full").select(
        "suffix", *_entry(occurrences, location)
    )


def _join_levels(newer: Level, older: Level, how: str) -> DataFrame:
    older_entries = older.entries.alias("older").hint("merge")
    return newer.entries.alias("newer").join(older_entries, "suffix", how)

"""Mergeable Misra-Gries summaries of 32-bit keys (Agarwal et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from cifrario.llm.arrays import find_run_starts


class Summary(NamedTuple):
    """Sorted `keys` and their `counts`, which underestimate the true counts by at most `error`."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return the keys whose true count may be at least `threshold`."""
        if self.error >= threshold:
            raise ValueError(
                f"The summary was too small to keep every count of {threshold}."
            )
        return self.keys[self.counts + self.error >= threshold]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return the number of counters needed to retain every key seen at least `threshold` times."""
    return total_count // threshold + 1


def merge(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge summaries into one of at most `capacity` keys, buffering only a few at a time.

    Each unit of error removes more than `capacity` occurrences from the counters, so the error
    stays below the total count divided by `capacity`, regardless of merge order or nesting.
    """
    merged = Summary(np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64))
    buffer, buffered_keys = [], 0
    for summary in summaries:
        buffer.append(summary)
        buffered_keys += len(summary.keys)
        if buffered_keys >= 2 * capacity:
            merged = _merge_and_prune([merged, *buffer], capacity)
            buffer = []
            buffered_keys = 0
    return _merge_and_prune([merged, *buffer], capacity)


def _merge_and_prune(summaries: list[Summary], capacity: int) -> Summary:
    keys, counts, errors = zip(*summaries)
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys, stable=True)
    starts = find_run_starts(keys[order])
    keys = keys[order[starts]]
    counts = np.add.reduceat(counts[order], starts)
    excess = len(keys) - capacity
    cutoff = int(np.partition(counts, excess - 1)[excess - 1]) if excess > 0 else 0
    return Summary(
        keys[counts > cutoff], counts[counts > cutoff] - cutoff, sum(errors) + cutoff
    )

"""Deadband filter: keep readings that differ from the last kept reading by at least a tolerance.

Each decision depends on all earlier ones, but a long series can still be split across tasks.
After any reading, the last kept value (the level) differs from it by less than the tolerance.
With integer values, that leaves only a few possible levels. A first pass computes each partition's
state transition for every possible level, the driver chains those transitions, and a second pass
filters each partition from its actual initial state.

Processing within a task is vectorized. It computes the next kept reading for every reading in a
batch at once, then follows those pointers using pointer doubling (binary lifting).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from cifrario.runtime import checkpoint_partitions, register_pickle_by_value

register_pickle_by_value(__name__)

_READING_COLUMNS = ["_key", "_start", "_value"]
_TRANSITION_SCHEMA = (
    "_part bigint, _key bigint, _start double, _value double,"
    " levels array<double>, moves array<bigint>"
)


class _SeriesState(NamedTuple):
    """Filter state of a series: the last kept value and the number of readings kept so far."""

    key: int | None = None
    level: float = 0.0
    moves: int = 0


def apply_deadband(
    readings: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    start_col: str,
    tolerance: int,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the rows whose `value_col` differs from the last kept row's by at least `tolerance`.

    Each series starts at the level in `start_col`, and the output column `name` numbers its kept
    rows from 1. `key`, `value_col` and `start_col` must hold non-null integer values (e.g. cents).
    """
    sort_columns = [key, *order_by]
    partitioned = checkpoint_partitions(
        readings.repartitionByRange(
            *([num_partitions] if num_partitions else []), *sort_columns
        )
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {
                "_part": spark_partition_id().cast("bigint"),
                "_key": col(key).cast("bigint"),
                "_start": col(start_col).cast("double"),
                "_value": col(value_col).cast("double"),
            }
        )
    )
    partition_transitions = partitioned.mapInArrow(
        partial(_compute_partition_transitions, tolerance), _TRANSITION_SCHEMA
    )
    initial_states = _resolve_initial_states(tolerance, partition_transitions.collect())
    schema = StructType([*partitioned.schema, StructField(name, LongType())])
    filtered = partitioned.mapInArrow(
        partial(_filter_partition, tolerance, initial_states, name), schema
    )
    return filtered.select(*readings.columns, name)


def _compute_partition_transitions(
    tolerance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the final state of the partition's last series for each possible initial level.

    The initial level is the level just after the series' first row in this partition.
    """
    first_row = None
    for batch in filter(len, batches):
        keys = batch["_key"].to_numpy()
        last_series = batch.slice(int(np.searchsorted(keys, keys[-1])))
        if first_row is None or first_row["_key"] != keys[-1]:
            [first_row] = (
                last_series.select(["_part", *_READING_COLUMNS]).slice(0, 1).to_pylist()
            )
            levels = first_row["_value"] + np.arange(1 - tolerance, tolerance)
            kept_counts = np.zeros(len(levels), np.int64)
        values = last_series["_value"].to_numpy()
        end = len(last_series)
        positions = _find_first_crossings(
            values, tolerance, np.zeros(len(levels), np.int64), end, levels
        )
        kept_counts += positions < end
        for exponent, jump_table in reversed(
            list(enumerate(_build_jump_tables(values, tolerance, end)))
        ):
            in_bounds = jump_table[positions] < end
            positions = np.where(in_bounds, jump_table[positions], positions)
            kept_counts = kept_counts + (in_bounds << exponent)
        levels[positions < end] = values[positions[positions < end]]
    if first_row is not None:
        yield pa.RecordBatch.from_pylist(
            [{**first_row, "levels": levels, "moves": kept_counts}]
        )


def _resolve_initial_states(
    tolerance: int, transitions: list[Row]
) -> dict[int, _SeriesState]:
    """Chain the `transitions` in partition order and return each partition's initial state."""
    initial_states, state = {}, _SeriesState()
    for partition_id, key, start_level, first_value, levels, kept_counts in sorted(
        transitions
    ):
        initial_states[partition_id] = state
        _, level, kept_count = (
            state if key == state.key else _SeriesState(key, start_level)
        )
        if abs(first_value - level) >= tolerance:
            level, kept_count = first_value, kept_count + 1
        level_idx = int(level - first_value) + tolerance - 1
        state = _SeriesState(
            key, levels[level_idx], kept_count + kept_counts[level_idx]
        )
    return initial_states


def _filter_partition(
    tolerance: int,
    entries: dict[int, _SeriesState],
    name: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state = None
    for batch in filter(len, batches):
        state = state or entries[batch["_part"][0].as_py()]
        keys, start_levels, values = (
            batch[column].to_numpy() for column in _READING_COLUMNS
        )
        _, series_starts, series_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        series_ends = np.append(series_starts[1:], len(keys))
        levels = start_levels[series_starts]
        kept_counts = np.zeros(len(series_starts), np.int64)
        if keys[0] == state.key:
            _, levels[0], kept_counts[0] = state

        keep_mask = np.zeros(len(keys) + 1, dtype=bool)
        keep_mask[
            _find_first_crossings(values, tolerance, series_starts, series_ends, levels)
        ] = True
        for jump_table in _build_jump_tables(
            values, tolerance, series_ends[series_idx]
        ):
            keep_mask[jump_table[keep_mask]] = True
        kept_idx = np.flatnonzero(keep_mask[:-1])
        offsets = kept_counts - np.searchsorted(kept_idx, series_starts)
        row_numbers = np.arange(1, len(kept_idx) + 1) + offsets[series_idx[kept_idx]]
        yield batch.take(kept_idx).append_column(name, pa.array(row_numbers))

        if len(kept_idx) and kept_idx[-1] >= series_starts[-1]:
            levels[-1], kept_counts[-1] = values[kept_idx[-1]], row_numbers[-1]
        state = _SeriesState(keys[-1], levels[-1], kept_counts[-1])


def _build_jump_tables(
    values: np.ndarray, tolerance: int, ends: np.ndarray | int
) -> list[np.ndarray]:
    """Build tables that map each reading, if kept, to the 1st, 2nd, 4th... kept reading after it.

    An entry is `len(values)` if there is no such reading.
    """
    next_kept = _find_first_crossings(
        values, tolerance, np.arange(len(values)) + 1, ends, values
    )
    jump_tables = [np.append(next_kept, len(values))]
    while jump_tables[-1].min() < len(values):
        jump_tables.append(jump_tables[-1][jump_tables[-1]])
    return jump_tables


def _find_first_crossings(
    values: np.ndarray,
    tolerance: int,
    positions: np.ndarray,
    ends: np.ndarray | int,
    levels: np.ndarray,
) -> np.ndarray:
    """Return the first index in each [position, end) whose value is at least `tolerance` from its level.

    The result is `len(values)` where there is no such index.
    """
    # A sparse table of min and max over blocks of 1, 2, 4... readings shows which blocks can be skipped.
    sparse_table, width = [(1, values, values)], 1
    while 2 * width <= len(values):
        _, mins, maxs = sparse_table[-1]
        next_bounds = np.minimum(mins[:-width], mins[width:]), np.maximum(
            maxs[:-width], maxs[width:]
        )
        width *= 2
        sparse_table.append((width, *next_bounds))
    for width, mins, maxs in reversed(sparse_table):
        max_deviation = np.maximum(
            levels - mins.take(positions, mode="clip"),
            maxs.take(positions, mode="clip") - levels,
        )
        positions = positions + width * (
            (positions + width <= ends) & (max_deviation < tolerance)
        )
    return np.where(positions < ends, positions, len(values))

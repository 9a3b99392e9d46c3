"""Compute word shingle sets and their MinHash sketches for documents."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cifrario.llm.arrays import (
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    find_run_starts,
    iter_text_slices,
    split_on_whitespace,
)

# Each sketch token is the low 16 bits of one MinHash value.
SKETCH_TOKENS, TOKEN_BYTES = 128, 2

_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return doc_id, n_shingles, a 128-bit `digest` of the shingle set and its MinHash `sketch`.

    The digest and sketch are null if the set is empty.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                shingle_sets = compute_shingle_sets(text_slice, shingle_words)
                sizes, hashes = np.array(
                    [len(shingles) for shingles in shingle_sets]
                ), np.concatenate(shingle_sets)
                non_empty = sizes > 0
                starts, hashes32 = lengths_to_offsets(sizes)[:-1][
                    non_empty
                ], hashes.astype(np.uint32)
                sums = [
                    np.add.reduceat(terms, starts) for terms in (hashes, mix64(hashes))
                ]
                min_hashes = [
                    np.minimum.reduceat(hashes32 * multiplier, starts)
                    for multiplier in _PERMUTATIONS
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].cast(pa.int64()),
                        "n_shingles": sizes,
                        "digest": _matrix_to_binary(np.column_stack(sums), non_empty),
                        "sketch": _matrix_to_binary(
                            np.column_stack(min_hashes).astype("<u2"), non_empty
                        ),
                    }
                )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, sketch binary"
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    ngrams, _ = ngram_hashes(words.hashes(), words.bounds, shingle_words)
    shingle_sets = []
    for start, end in itertools.pairwise(words.bounds.tolist()):
        shingles = np.sort(ngrams[start:end][: max(1, end - start - shingle_words + 1)])
        shingle_sets.append(shingles[find_run_starts(shingles)])
    return shingle_sets


def sketches_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Decode binary sketches into a token matrix with one row per sketch."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, SKETCH_TOKENS)


def _matrix_to_binary(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    rows = iter(matrix)
    return pa.array(
        [next(rows).tobytes() if is_valid else None for is_valid in valid_mask],
        pa.binary(),
    )

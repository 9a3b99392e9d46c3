"""Count frequent word n-grams per language exactly, without materializing rare ones as strings.

Texts are grouped into blocks of a few megabytes, and n-grams are hash-partitioned.

1. Each block sends each partition a summary of its n-grams in that partition, as packed 32-bit
   keys.
2. Each partition merges its summaries into a Misra-Gries summary and returns the candidate keys to
   the blocks that sent them. The summary has more counters than the partition's total count (mass)
   divided by the threshold, so it retains every frequent key.
3. Each block materializes and counts only the candidate n-grams. N-grams with colliding keys are
   retained or pruned together, and are distinguished in this step.

The candidate set grows with the corpus, so it is never broadcast: each block receives only its own
candidates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from cifrario.llm import misra_gries
from cifrario.llm.arrays import (
    WordSpans,
    mix64,
    to_bytes_and_offsets,
    lengths_to_offsets,
    find_run_starts,
)
from cifrario.llm.corpus import deduplicate_by_id, text_or_empty
from cifrario.operators.ranges import get_num_parts
from cifrario.runtime import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"

# Maps every segment delimiter to a line feed, and tabs to spaces.
_SEPARATORS = bytes.maketrans(b".,;:!?\v\f\r\t", b"\n" * 9 + b" ")
_SUMMARY_SCHEMA = "part long, block long, keys binary, counts binary, mass long"
_COUNT_SCHEMA = "lang string, phrase string, count long"


class _NgramCounts(NamedTuple):
    """A block's distinct n-grams of one length: start index of one occurrence, hash and count."""

    starts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class _Block(NamedTuple):
    """A tokenized block: its `words`, each word's row index, and the n-gram counts by length."""

    words: pa.Array
    rows: np.ndarray
    grams: list[_NgramCounts]


def find_frequent_ngrams(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    counters: int = 1 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return lang, phrase and count for the n-grams that occur at least `min_count` times.

    N-grams have 1 to `max_words` words. The empty phrase holds the total word count of its
    language, if that reaches `min_count`.

    A-Z are lowercased. Texts are split into segments at `.,;:!?` and at line and page breaks, and
    segments into words at spaces and tabs. Phrases never cross a segment boundary, and overlapping
    occurrences are all counted. A null `lang` becomes `und`. The partition count is chosen so that
    each partition needs about `counters` counters at most. Like `block_bytes`, this affects only
    how the work is divided, not the result.

    Null and empty texts contribute nothing, and a very long text is counted in full by a single
    task. Rows with a null id are dropped, and rows are deduplicated by id. Empty input returns no
    rows.
    """
    language = coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = deduplicate_by_id(
        docs.select("doc_id", language, text_or_empty().alias("text")), "lang"
    )
    [total_bytes] = texts.agg(
        zeroifnull(F.sum(octet_length("text").cast("long") + 1))
    ).first()
    # A word takes at least two bytes, including its separator.
    max_ngrams = max_words * total_bytes / 2
    num_parts = max(math.ceil(max_ngrams / min_count / counters), get_num_parts(docs))
    blocks = texts.select(
        pmod(xxhash64("doc_id"), lit(total_bytes // block_bytes + 1)).alias("block"),
        xxhash64("lang").alias("lang_hash"),
        "lang",
        "text",
    ).groupBy("block")

    def summarize(block: pa.Table) -> pa.Table:
        return _summarize_block(block, max_words, num_parts)

    def count(block: pa.Table, candidates: pa.Table) -> pa.Table:
        return _count_candidates(block, candidates, max_words, num_parts)

    candidates = _find_candidates_by_block(
        blocks.applyInArrow(summarize, _SUMMARY_SCHEMA), min_count
    )
    return (
        blocks.cogroup(candidates.groupBy("block"))
        .applyInArrow(count, _COUNT_SCHEMA)
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def _find_candidates_by_block(summaries: DataFrame, min_count: int) -> DataFrame:
    """Filter each block's `keys` in each `part` to the candidates in that part's merged summary.

    Each partition's rows are streamed twice: first to merge them, and then, sorted after the merged
    row, to filter them against it.
    """

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part, mass), rows in itertools.groupby(
            _rows(batches), itemgetter("part", "mass")
        ):
            block_summaries = (
                misra_gries.Summary(_unpack_keys(row["keys"]), _unpack(row["counts"]))
                for row in rows
            )
            merged = misra_gries.merge(
                block_summaries, misra_gries.required_capacity(mass, min_count)
            )
            candidates = _pack_keys(merged.may_reach(min_count))
            yield pa.record_batch({"part": [part], "keys": [candidates]})

    def filter_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in itertools.groupby(_rows(batches), itemgetter("part")):
            candidates = _unpack_keys(next(rows)["keys"])
            for chunk in itertools.batched(rows, 64):
                block_keys = (_unpack_keys(row["keys"]) for row in chunk)
                yield pa.record_batch(
                    {
                        "block": [row["block"] for row in chunk],
                        "part": [part] * len(chunk),
                        "keys": [
                            _pack_keys(keys[_isin_sorted(keys, candidates)])
                            for keys in block_keys
                        ],
                    }
                )

    # Use one explicit partitioning throughout, so the summaries are shuffled once and read twice.
    num_tasks = get_shuffle_partitions(summaries.sparkSession)
    partitioned = summaries.repartition(num_tasks, "part")
    with_mass = partitioned.withColumn(
        "mass", F.sum("mass").over(Window.partitionBy("part"))
    )
    merged = with_mass.sortWithinPartitions("part").mapInArrow(
        merge_summaries, "part long, keys binary"
    )
    combined = partitioned.unionByName(
        merged.repartition(num_tasks, "part"), allowMissingColumns=True
    )
    ordered = combined.repartition(num_tasks, "part").sortWithinPartitions(
        "part", "block"
    )
    return ordered.mapInArrow(filter_keys, "block long, part long, keys binary")


def _summarize_block(texts: pa.Table, max_words: int, num_parts: int) -> pa.Table:
    """Build one exact summary per partition; a block has fewer keys than a partition has counters."""
    ngrams = _read_block(texts, max_words).grams
    keys = _to_partitioned_keys(
        np.concatenate([group.hashes for group in ngrams]), num_parts
    )
    order = np.argsort(keys)
    keys, counts = (
        keys[order],
        np.concatenate([group.counts for group in ngrams])[order],
    )
    starts = find_run_starts(keys >> 32)
    part_slices = list(
        itertools.starmap(slice, itertools.pairwise([*starts, len(keys)]))
    )
    return pa.table(
        {
            "part": (keys[starts] >> 32).astype(np.int64),
            "block": pa.repeat(texts["block"][0], len(starts)),
            "keys": pa.array(
                [_pack_keys(keys[span]) for span in part_slices], pa.binary()
            ),
            "counts": pa.array(
                [_pack(counts[span]) for span in part_slices], pa.binary()
            ),
            "mass": np.add.reduceat(counts, starts),
        }
    )


def _count_candidates(
    texts: pa.Table, candidates: pa.Table, max_words: int, num_parts: int
) -> pa.Table:
    block = _read_block(texts, max_words)
    candidate_rows = candidates.sort_by("part").to_pylist()
    keys = [
        np.uint64(row["part"] << 32) | _unpack_keys(row["keys"])
        for row in candidate_rows
    ]
    keys = pa.chunked_array(keys, pa.uint64())

    word_counts = pa.table(
        {"lang": texts["lang"], "n": np.bincount(block.rows, minlength=len(texts))}
    )
    totals = word_counts.group_by("lang", use_threads=False).aggregate([("n", "sum")])
    results = [[totals["lang"], pa.repeat("", len(totals)), totals["n_sum"]]]
    for length, ngrams in enumerate(block.grams, start=1):
        selected = pc.indices_nonzero(
            pc.is_in(_to_partitioned_keys(ngrams.hashes, num_parts), keys)
        ).to_numpy()
        starts = ngrams.starts[selected]
        words = [block.words.take(starts + offset) for offset in range(length)]
        phrases = pc.binary_join_element_wise(*words, " ")
        results.append(
            [texts["lang"].take(block.rows[starts]), phrases, ngrams.counts[selected]]
        )
    return pa.concat_tables(
        pa.table(columns, ["lang", "phrase", "count"]) for columns in results
    )


def _read_block(texts: pa.Table, max_words: int) -> _Block:
    """Tokenize a block and count its n-grams exactly by factorizing (prefix, next word) pairs."""
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise("", texts["text"], "\n").combine_chunks()
    )
    data = np.frombuffer(data.lower().translate(_SEPARATORS) + b"\n" * 8, np.uint8)
    is_break = data == ord("\n")
    in_word = ~is_break & (data != ord(" "))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    bounds = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    is_segment_start = np.zeros(len(starts) + 1, dtype=bool)
    is_segment_start[np.searchsorted(starts, np.flatnonzero(is_break))] = True

    buffers = map(
        pa.py_buffer,
        (lengths_to_offsets(ends - starts).astype(np.int32), data[in_word]),
    )
    words = pa.StringArray.from_buffers(len(starts), *buffers)
    word_ids, unique_idx = _factorize(words)
    word_hashes = WordSpans(data, starts[unique_idx], ends[unique_idx], bounds).hashes()

    lang_ids, unique_idx = _factorize(texts["lang"].combine_chunks())
    hashes = texts["lang_hash"].to_numpy()[unique_idx].view(np.uint64)
    positions = np.arange(len(words))
    prefix_ids = lang_ids[rows]
    ngrams = []
    for offset in range(max_words):
        last_word_ids = word_ids[positions + offset]
        ngram_ids, unique_idx = _factorize(
            pa.array(prefix_ids * len(word_hashes) + last_word_ids)
        )
        hashes = mix64(
            mix64(hashes[prefix_ids[unique_idx]])
            + word_hashes[last_word_ids[unique_idx]]
        )
        ngrams.append(
            _NgramCounts(positions[unique_idx], hashes, np.bincount(ngram_ids))
        )
        can_extend = ~is_segment_start[positions + offset + 1]
        positions = positions[can_extend]
        prefix_ids = ngram_ids[can_extend]
    return _Block(words, rows, ngrams)


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based code for each value, and the index of one occurrence of each code."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_idx = np.empty(len(encoded.dictionary), dtype=np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _to_partitioned_keys(hashes: np.ndarray, num_parts: int) -> np.ndarray:
    """Map n-gram hashes to integers with the partition in the high 32 bits and the key in the low."""
    return hashes % np.uint64(num_parts << 32)


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _pack_keys(sorted_keys: np.ndarray) -> bytes:
    return _pack(np.diff(sorted_keys.astype(np.uint32), prepend=np.uint32(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint32)


def _pack(numbers: np.ndarray) -> bytes:
    """Serialize as uint32 with byte-stream-split encoding, so that small numbers compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()

"""Extract rare n-gram seeds from benchmark items for seed-and-extend contamination search.

An n-gram is rare if its words are unlikely to co-occur by chance, given their corpus frequencies.
The n-gram's own frequency would be a poor measure: an item that leaked a thousand times has no
infrequent n-grams.

Items often share a passage or a prompt. Items that are identical once their item-specific words are
masked form a *family*, which is seeded and aligned once, as if it were another item. Each member
keeps the seeds that overlap its item-specific words. This limits the number of alignments per seed
without discarding any seed.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count_distinct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cifrario.functions.text import replaced
from cifrario.llm.alignment import MATCH
from cifrario.llm.arrays import (
    enumerate_runs,
    ngram_hashes,
    split_normalized_words,
    iter_text_slices,
)
from cifrario.llm.corpus import count_by_bucket
from cifrario.operators.keyed import join_summary
from cifrario.runtime import release, stage

# Words are counted in hash buckets. Collisions can only make an n-gram look less rare than it is.
_WORD_BUCKETS = 1 << 14
# If at most this many items share an n-gram, they are aligned individually.
_RARE_SEED_MAX_ITEMS = 16
_SEEDS_TYPE = "array<struct<seed: long, place: int, width: int>>"
_ITEM_SCHEMA = (
    f"item long, item_id long, n_words int, needed double, words binary, seeds {_SEEDS_TYPE},"
    f" family long, family_words binary, family_seeds {_SEEDS_TYPE}"
)


class Sensitivity(NamedTuple):
    """Thresholds for selecting seeds and for accepting an alignment as a match.

    A seed is an n-gram of two to `seed_words` words whose probability of co-occurring by chance is
    at most `2 ** -seed_bits`. An item with only common words falls back to the rarer half of its
    longest n-grams, and an item shorter than `seed_words` is its own seed.

    A match must score at least as high as a verbatim copy of a fraction `share` of the item. That
    length is clamped between `fewest_words` and `enough_words`, and capped at the item's length.
    """

    seed_words: int = 3
    seed_bits: float = 22
    share: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13

    def score_needed(self, n_words: int) -> float:
        required_words = min(
            max(self.share * n_words, self.fewest_words), self.enough_words
        )
        return float(MATCH * min(n_words, required_words))


def compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Return the surprisal, in bits, of each word hash bucket across all `texts`."""
    counts = count_by_bucket(
        texts,
        _WORD_BUCKETS,
        lambda chunk: _hash_to_bucket(split_normalized_words(chunk).hashes()),
    )
    return np.log2((counts.sum() + _WORD_BUCKETS) / (counts + 1))


def build_seeded_items(
    benchmark: DataFrame,
    surprisal: np.ndarray,
    sensitivity: Sensitivity,
    prompts: Sequence[str],
) -> DataFrame:
    """Return one row per distinct `benchmark` text that has words left after removing `prompts`.

    Each row has the text's hash (`item`), lowest item_id, n_words, minimum match score (`needed`),
    word hashes (`words`) and item-specific `seeds`. Members of a `family` also have that family's
    words and seeds.
    """
    text = col("text")
    for prompt in prompts:
        text = replaced(text, prompt, " ")
    unique_texts = benchmark.groupBy(text.alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = stage(unique_texts.where("text <> ''").withColumn("item", xxhash64("text")))

    ngrams = stage(_extract_longest_ngrams(items, sensitivity.seed_words))
    item_counts = ngrams.groupBy("seed").agg(count_distinct("item").alias("holders"))
    shared_ngrams = (
        join_summary(
            ngrams, item_counts.where(col("holders") > _RARE_SEED_MAX_ITEMS), ["seed"]
        )
        .groupBy("item")
        .agg(collect_list(array("place", "holders")).alias("shared"))
    )
    schema = to_arrow_schema(StructType.fromDDL(_ITEM_SCHEMA))

    def build_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_slices(batch["text"]):
                words = split_normalized_words(chunk)
                pairs = zip(
                    batch[rows].to_pylist(),
                    np.split(words.hashes(), words.bounds[1:-1]),
                )
                records = [
                    _build_item_record(*pair, surprisal, sensitivity)
                    for pair in pairs
                    if len(pair[1])
                ]
                yield pa.RecordBatch.from_pylist(records, schema)

    seeded_items = stage(
        items.join(shared_ngrams, "item", "left").mapInArrow(
            build_records, _ITEM_SCHEMA
        )
    )
    release(items, ngrams)
    return seeded_items


def build_alignment_targets(items: DataFrame) -> DataFrame:
    """Return (target, needed, words, seeds) for each item and distinct family that has seeds.

    `items` is the output of `build_seeded_items`.
    """
    item_targets = items.selectExpr("item AS target", "needed", "words", "seeds")
    family_targets = (
        items.select("family", "needed", "family_words", "family_seeds")
        .dropna()
        .distinct()
    )
    return item_targets.union(family_targets).where("size(seeds) > 0")


def _extract_longest_ngrams(items: DataFrame, width: int) -> DataFrame:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_slices(batch["text"]):
                words = split_normalized_words(chunk)
                ngrams, is_complete = ngram_hashes(words.hashes(), words.bounds, width)
                item_idx, positions = enumerate_runs(np.diff(words.bounds))
                columns = [
                    batch["item"][rows].take(item_idx),
                    ngrams.view(np.int64),
                    positions,
                ]
                yield pa.record_batch(columns, ["item", "seed", "place"]).filter(
                    pa.array(is_complete)
                )

    return items.mapInArrow(extract_ngrams, "item long, seed long, place long")


def _build_item_record(
    row: dict, words: np.ndarray, surprisal: np.ndarray, sensitivity: Sensitivity
) -> dict:
    word_bits = surprisal[_hash_to_bucket(words)]
    min_score = sensitivity.score_needed(len(words))
    record = {
        **row,
        "n_words": len(words),
        "needed": min_score,
        "words": words.tobytes(),
    }
    seeds = _extract_seeds(words, word_bits, sensitivity)
    is_shared = _shared_word_mask(
        dict(row["shared"] or []), seeds, len(words), sensitivity.seed_words
    )
    if not is_shared.any():
        return record | {"seeds": seeds}

    record["seeds"] = [
        (seed, pos, n) for seed, pos, n in seeds if not is_shared[pos : pos + n].all()
    ]
    # A family too short to reach the match score can only be found through its members' seeds.
    if MATCH * is_shared.sum() >= min_score:
        first, last = np.flatnonzero(is_shared)[[0, -1]]
        span = slice(first, last + 1)
        family_words = np.where(is_shared, words, 0)[span]
        digest = hashlib.blake2b(
            f"{min_score}:".encode() + family_words.tobytes(), digest_size=8
        ).digest()
        record["family"], record["family_words"] = (
            int.from_bytes(digest, signed=True),
            family_words.tobytes(),
        )
        record["family_seeds"] = _extract_seeds(
            family_words, np.where(is_shared, word_bits, np.nan)[span], sensitivity
        )
    return record


def _extract_seeds(
    words: np.ndarray, word_bits: np.ndarray, sensitivity: Sensitivity
) -> list[tuple]:
    """Return (hash, position, width) for each rare n-gram that contains no masked word.

    `word_bits` is the surprisal of each word, or NaN if the word is masked.
    """
    max_width = min(sensitivity.seed_words, len(words))
    seeds = []
    for width in range(min(2, max_width), max_width + 1):
        ngrams = ngram_hashes(words, np.array([0, len(words)]), width)[0].view(np.int64)
        ngram_bits = np.convolve(word_bits, np.ones(width), "valid")
        min_bits = sensitivity.seed_bits
        if width == max_width:
            min_bits = min(min_bits, np.nanmedian(ngram_bits))
        positions = np.flatnonzero(ngram_bits >= min_bits)
        seeds += zip(
            ngrams[positions].tolist(), positions.tolist(), itertools.repeat(width)
        )
    return seeds


def _shared_word_mask(
    item_counts: dict[int, int], seeds: list[tuple], n_words: int, width: int
) -> np.ndarray:
    """Return a mask of the words covered by widely shared n-grams.

    An n-gram qualifies if it occurs in at least half as many items as this item's most shared seed.
    """
    max_count = max(
        (item_counts.get(pos, 0) for _, pos, n in seeds if n == width), default=0
    )
    is_shared = np.zeros(n_words, dtype=bool)
    for pos, count in item_counts.items():
        is_shared[pos : pos + width] |= 0 < max_count <= 2 * count
    return is_shared


def _hash_to_bucket(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & _WORD_BUCKETS - 1).view(np.int64)

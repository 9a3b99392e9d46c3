"""Score document quality with attention-based multiple-instance learning.

Labels exist only for whole documents, but low-quality text is often confined to one section. Each
document is therefore modeled as a bag of passages, and the model learns from the document labels
which passages to attend to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from cifrario.llm import attention
from cifrario.llm.arrays import (
    enumerate_runs,
    ngram_hashes,
    lengths_to_offsets,
    iter_text_slices,
    split_on_whitespace,
)
from cifrario.llm.attention import Bags, Weights
from cifrario.llm.corpus import select_unique_texts
from cifrario.runtime import stage

PASSAGE_WORDS = 64

# Character classes for byte counts. All other bytes, including non-ASCII, form one extra class.
_CHAR_CLASSES = (
    b" ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"\"'`-",
    b"()[]{}<>",
    b"|/\\_",
    b"#$%&*+=@^~",
)
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, c in enumerate(_CHAR_CLASSES) if b in c), len(_CHAR_CLASSES))
        for b in range(256)
    ]
)
_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_LONGEST_WORD = 15
_NUM_FEATURES = 3 * _CLASS_COUNT + _LONGEST_WORD + 5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_passages: int = 300_000,
    steps: int = 1500,
) -> Weights:
    """Train a quality classifier on `docs` using `labels` (doc_id, quality of 0 or 1).

    The training sample is the first `max_documents` labeled documents in a deterministic
    pseudo-random order, skipping any that would push it over `max_passages`. Only the sample's
    feature vectors are collected to the driver.

    Null ids and labels are ignored, multiple labels for a document are averaged, and rows are
    deduplicated by id. With no labeled documents, the model scores every text 0.5.
    """
    texts = select_unique_texts(docs)
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sort_keys = xxhash64("doc_id"), "doc_id"
    sample = (
        mean_labels.join(texts, "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    featurized = stage(
        texts.join(broadcast(sample), "doc_id").select(
            "doc_id",
            "label",
            arrow_udf(_flatten_passage_features, "array<float>")("text").alias(
                "features"
            ),
        )
    )
    passage_budget, skipped_ids = max_passages, []
    for doc_id, size in (
        featurized.select("doc_id", F.size("features")).orderBy(*sort_keys).collect()
    ):
        if size // _NUM_FEATURES > passage_budget:
            skipped_ids.append(doc_id)
        else:
            passage_budget -= size // _NUM_FEATURES
    skipped_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(skipped_ids, "int64")})
    )
    table = (
        featurized.join(broadcast(skipped_df), "doc_id", "left_anti")
        .toArrow()
        .sort_by("doc_id")
    )
    features = table["features"].combine_chunks()
    bags = Bags(
        features.flatten().to_numpy().reshape(-1, _NUM_FEATURES),
        features.value_lengths().to_numpy() // _NUM_FEATURES,
    )
    return attention.fit(bags, table["label"].to_numpy(), steps)


def quality_score(model: Weights, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, based on all its passages.

    Rows are scored independently, so empty input returns no rows. A null, empty or blank text is
    treated as one passage with no words. A text of more than 2 ** 28 words raises an error.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows, chunk in iter_text_slices(texts):
            scores[rows] = attention.forward(
                model, extract_passage_features(chunk)
            ).score
        # Round because the low-order bits of a matrix product depend on the batch's other rows.
        return pa.array(scores.round(9))

    return score(text)


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and featurize them.

    The features use no vocabulary, so they apply to any language: the distribution of byte classes
    (overall, word-initial and word-final), the distribution of word lengths, the fractions of
    repeated words and trigrams, and the lengths of the passage and its text.
    """
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.bounds)
    bag_sizes = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    text_ids, positions = enumerate_runs(word_counts)
    passage_ids = (
        lengths_to_offsets(bag_sizes)[text_ids]
        + positions * bag_sizes[text_ids] // word_counts[text_ids]
    )
    n_passages = bag_sizes.sum()
    word_lengths = words.ends - words.starts
    hashes = words.hashes()

    def normalized_histogram(
        row_ids: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * n_bins + bins, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))

    word_bytes = words.data[words.data != ord(" ")]
    trigrams, _ = ngram_hashes(hashes, words.bounds, 3)
    repeats_previous = (positions > 0) & (hashes == np.roll(hashes, 1))
    repeat_masks = (
        repeats_previous,
        _is_duplicate_in_group(passage_ids, hashes),
        _is_duplicate_in_group(text_ids, trigrams),
    )
    columns = [
        normalized_histogram(
            np.repeat(passage_ids, word_lengths),
            _BYTE_TO_CLASS.take(word_bytes),
            _CLASS_COUNT,
        ),
        normalized_histogram(
            passage_ids, _BYTE_TO_CLASS[words.data[words.starts]], _CLASS_COUNT
        ),
        normalized_histogram(
            passage_ids, _BYTE_TO_CLASS[words.data[words.ends - 1]], _CLASS_COUNT
        ),
        normalized_histogram(
            passage_ids, np.minimum(word_lengths, _LONGEST_WORD) - 1, _LONGEST_WORD
        ),
        *(normalized_histogram(passage_ids, mask, 2)[:, 1] for mask in repeat_masks),
        np.bincount(passage_ids, minlength=n_passages) / PASSAGE_WORDS,
        np.repeat(np.log1p(word_counts), bag_sizes),
    ]
    return Bags(np.column_stack(columns).astype(np.float32), bag_sizes)


def _is_duplicate_in_group(group: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each hash occurred earlier in its group. Groups must be contiguous."""
    # Pack the position into the low bits so that a plain sort keeps equal hashes in text order.
    position_bits = 28
    if len(hashes) > 1 << position_bits:
        raise ValueError(f"A text of {len(hashes)} words is too long to score.")
    keys = np.sort(hashes << position_bits | np.arange(len(hashes), dtype=np.uint64))
    positions = (keys & (1 << position_bits) - 1).astype(np.int64)
    values = keys >> position_bits
    is_duplicate = np.zeros(len(hashes), dtype=bool)
    group_ids = group[positions]
    is_duplicate[positions[1:]] = (values[1:] == values[:-1]) & (
        group_ids[1:] == group_ids[:-1]
    )
    return is_duplicate


def _flatten_passage_features(texts: pa.Array) -> pa.Array:
    def to_list_array(bags: Bags) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(bags.sizes) * _NUM_FEATURES, bags.instances.ravel()
        )

    return pa.concat_arrays(
        [
            to_list_array(extract_passage_features(chunk))
            for _, chunk in iter_text_slices(texts)
        ]
    )

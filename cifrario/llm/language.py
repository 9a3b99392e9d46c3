"""Language identification by nearest-centroid classification of TF-IDF n-gram vectors.

Texts in one language vary in script, spelling and genre, so a single centroid would represent them
poorly. Each language is therefore clustered, and a text is assigned the language of the centroid
with the highest cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, isnotnull, pmod, row_number, xxhash64

from cifrario.functions.codes import look_up
from cifrario.llm.arrays import normalize_to_bytes, find_run_starts, iter_text_slices
from cifrario.llm.corpus import count_by_bucket, deduplicate_by_id

UNDETERMINED = "und"

_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_BYTES = (2, 3, 4)
_CLUSTER_PASSES = 6
_TEXTS_PER_CENTROID = 20

SparseVector = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """Column `c` of `centroids` has the label `languages[c]` and cosine threshold `floors[c]`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 1000,
    rejection_ratio: float = 0.5,
    max_centroids: int = 1024,
) -> LanguageModel:
    """Fit a language identification model on `docs` (doc_id, text, lang).

    Document frequencies are computed over all rows. Each language is clustered in its own task, on
    a deterministic pseudo-random sample of at most `max_texts_per_language` texts. Its rejection
    threshold is `rejection_ratio` times the 5th percentile of the sample's cosine similarities. The
    model is serialized with the tasks, at 128 kB per centroid, so needing more than `max_centroids`
    raises an error.

    Rows with a null id, a null language or no letters are ignored, and rows are deduplicated by id.
    A model fitted on no usable rows, such as an empty table, labels every text as undetermined.
    """
    labeled = deduplicate_by_id(
        docs.select("doc_id", "text", "lang").filter(isnotnull("lang"))
    )
    lang_counts = dict(
        labeled.groupBy("lang").count().limit(max_centroids + 1).collect()
    )
    if len(lang_counts) * centroids_per_language > max_centroids:
        raise ValueError(
            f"So many languages would need more than {max_centroids} centroids."
        )
    labeled = labeled.filter(col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(labeled)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("turn")["text"].cast(pa.large_string()).combine_chunks()
        vectors = list(_iter_tfidf_vectors(texts, idf))
        num_clusters = min(
            centroids_per_language, max(1, len(vectors) // _TEXTS_PER_CENTROID)
        )
        centroids = _spherical_kmeans(vectors, num_clusters)
        threshold = rejection_ratio * np.quantile(
            _cosine_similarities(vectors, centroids).max(axis=1), 0.05
        )
        row = {
            "lang": sample["lang"][0],
            "floor": float(threshold),
            "centroids": centroids.T.ravel(),
        }
        return pa.Table.from_pylist([row])

    sample_rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("doc_id"), "doc_id")
    )
    # Downsample during the scan so that a common language does not send all its texts to one task.
    sample_key = pmod(
        xxhash64("doc_id"), look_up("lang", lang_counts or {UNDETERMINED: 1})
    )
    downsampled = labeled.filter(sample_key < 2 * max_texts_per_language)
    sample = downsampled.withColumn("turn", sample_rank).filter(
        col("turn") <= max_texts_per_language
    )
    schema = "lang string, floor double, centroids array<float>"
    fitted = (
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    centroids = fitted["centroids"].combine_chunks()
    lang_idx = np.repeat(
        np.arange(len(fitted)), centroids.value_lengths().to_numpy() // _BUCKETS
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.flatten().to_numpy().reshape(-1, _BUCKETS).T),
        fitted["lang"].take(lang_idx).to_pylist(),
        fitted["floor"].to_numpy()[lang_idx],
    )


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the `nearest` language, its `cosine` score and the accepted `language`.

    `language` is `und` when the similarity to the nearest centroid is below its threshold, as for
    an unknown language or a very short text. Each row is classified independently, on its full
    text. For a null text or one with no letters, both languages are `und` and the cosine is 0. Ties
    are broken by language name, in ascending order.
    """
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)

    @arrow_udf("nearest string, cosine double, language string")
    def identify(texts: pa.Array) -> pa.Array:
        nearest = np.full(len(texts), -1)
        cosine = np.zeros(len(texts))
        accepted = nearest.copy()
        valid_idx = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if model.languages and len(valid_idx):
            cosines = _cosine_similarities(
                _iter_tfidf_vectors(texts.take(valid_idx), model.idf), model.centroids
            )
            best_idx = cosines.argmax(axis=1)
            best_cosine = cosines.max(axis=1).clip(0, 1)
            nearest[valid_idx], cosine[valid_idx] = best_idx, best_cosine
            accepted[valid_idx] = np.where(
                best_cosine >= model.floors[best_idx], best_idx, -1
            )
        fields = [labels[nearest], cosine.round(6), labels[accepted]]
        return pa.StructArray.from_arrays(
            fields, names=["nearest", "cosine", "language"]
        )

    return identify(text)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def extract_buckets(texts: pa.Array) -> np.ndarray:
        """Return each text's distinct buckets, plus a sentinel bucket used to count the texts."""
        return np.append(_count_ngrams(texts)[0], np.full(len(texts), _BUCKETS))

    doc_freqs = 1 + count_by_bucket(docs, _BUCKETS + 1, extract_buckets)
    return (1 + np.log(doc_freqs[_BUCKETS] / doc_freqs[:_BUCKETS])).astype(np.float32)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets of a slice's byte n-grams, their counts, and per-text offsets."""
    data, offsets = normalize_to_bytes(texts)
    is_blank = data == ord(" ")
    # Treat digits as spaces and collapse repeated spaces, since neither indicates the language.
    is_blank |= (data >= ord("0")) & (data <= ord("9"))
    data[is_blank] = ord(" ")
    keep = ~(is_blank & np.roll(is_blank, 1))
    keep[offsets], keep[offsets[-1] :] = True, True
    lengths = np.add.reduceat(keep, offsets, dtype=np.int64)[:-1]
    ends, data = np.cumsum(lengths), data[keep]

    four_grams = np.ndarray(ends[-1], "<u4", data, strides=(1,)).copy()
    text_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, lengths
    )
    keys = np.empty((len(_NGRAM_BYTES), len(four_grams)), dtype=np.uint32)
    for row, size in zip(keys, _NGRAM_BYTES):
        hashed = ((four_grams & (1 << 8 * size) - 1) + size) * np.uint32(0x9E3779B1)
        np.bitwise_or(hashed >> 32 - _BUCKET_BITS, text_bits, out=row)
        # An n-gram may end on the space before the next text; discard any that extend further.
        for offset_from_end in range(1, size - 1):
            row[np.maximum(0, ends - offset_from_end)] = len(texts) << _BUCKET_BITS
    keys = np.sort(keys, axis=None)
    run_starts = find_run_starts(keys)
    distinct = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    bounds = np.searchsorted(
        distinct, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return (
        (distinct[: bounds[-1]] % _BUCKETS).astype(np.intp),
        counts[: bounds[-1]],
        bounds,
    )


def _iter_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    for _, text_slice in iter_text_slices(texts):
        buckets, counts, bounds = _count_ngrams(text_slice)
        weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
        for start, end in zip(bounds, bounds[1:]):
            text_weights = weights[start:end]
            yield buckets[start:end], text_weights / np.sqrt(
                text_weights @ text_weights
            )


def _cosine_similarities(
    vectors: Iterable[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(buckets, axis=0) for buckets, weights in vectors]
    )


def _spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Return up to `num_clusters` unit centroids as columns, initialized from the first vectors."""
    assignments = np.arange(num_clusters)
    for _ in range(_CLUSTER_PASSES):
        sums = np.zeros((num_clusters, _BUCKETS), dtype=np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors):
            sums[cluster, buckets] += weights
        sums = sums[np.unique(assignments)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids

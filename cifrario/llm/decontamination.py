"""Detect verbatim or edited benchmark items in training texts using seeding and local alignment.

Rare word n-grams from the items (see `seeds`) are joined with the n-grams of the texts. Where an
item's seed hits cluster in a text, the surrounding passage is aligned with the item using
Smith-Waterman, which tolerates substituted, inserted and deleted words. The same code path handles
benchmarks of any size.

Case and punctuation are ignored, and in scripts without spaces each character is a word. Null and
empty texts match nothing, and very long texts are searched in full. Duplicate items are reported
once, under their lowest id. Documents with a null id are dropped, and the rest are deduplicated by
id. Empty input returns no rows, and with an empty benchmark every document is clean.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    zeroifnull,
)

from cifrario.llm.alignment import MATCH, local_alignment
from cifrario.llm.arrays import ngram_hashes, split_normalized_words, iter_text_slices
from cifrario.llm.corpus import join_by_id, deduplicate_by_id, select_unique_texts
from cifrario.llm.seeds import (
    Sensitivity,
    build_seeded_items,
    build_alignment_targets,
    compute_word_surprisal,
)
from cifrario.runtime import broadcast_if_small, release, get_shuffle_partitions, stage

# The Bloom filter has at least 2 ** 8 bits per seed and each seed sets two, for a false positive
# rate of about 1 in 20,000. At the maximum size of 32 MB, this holds for up to a million seeds.
_SIEVE_BITS_PER_SEED, _MAX_SIEVE_BITS = 8, 28
_ALIGNMENT_COLUMNS = ["score", "start", "end"]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the best match for each matching pair of document and `benchmark` item (item_id, text).

    Returns doc_id, item_id, score, identity (the score relative to that of a verbatim copy), and
    start and end as word offsets. A passage shared by many items produces a row for each item, with
    at least the score of the shared words. See `find_best_alignments` for `options`.
    """
    alignments, items = find_best_alignments(docs, benchmark, **options)
    target_items = items.select(explode(array("item", "family")).alias("target"), "*")
    grouped = alignments.join(broadcast_if_small(target_items), "target").groupBy(
        "doc_id", "item", "item_id"
    )
    best = grouped.agg(
        F.min(struct(-col("score"), *_ALIGNMENT_COLUMNS, _alignment_identity())).alias(
            "best"
        )
    )
    return best.select(
        "doc_id", "item_id", "best.score", "best.identity", "best.start", "best.end"
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return one row per document with contaminated, n_items and details of its best match.

    The details (item_id, identity, start and end) are null for clean documents. Ties go to the
    lowest item_id. `n_items` counts all matches that `find_benchmark_matches` would return, but is
    computed without exploding families into their members.
    """
    alignments, items = find_best_alignments(docs, benchmark, **options)
    shortest_item = F.min(struct("n_words", "item_id")).alias("shortest")
    family_members = items.filter(isnotnull("family")).groupBy("family")
    families = family_members.agg(shortest_item, count("*").alias("n"))
    item_targets = items.selectExpr(
        "item AS target", "family", "n_words", "item_id", "1L AS n"
    )
    target_lookup = item_targets.union(
        families.select("family", "family", "shortest.*", "n")
    )

    detail_columns = ["item_id", "identity", "start", "end"]
    is_family = expr("target <=> family")
    matched = alignments.join(
        broadcast_if_small(stage(target_lookup)), "target"
    ).select("*", _alignment_identity())
    by_family = matched.groupBy("doc_id", "family").agg(
        coalesce(F.max(when(is_family, col("n"))), count("*")).alias("n"),
        F.min(struct(-col("identity"), *detail_columns)).alias("best"),
    )
    summary = by_family.groupBy("doc_id").agg(
        F.sum("n").alias("n"), F.min("best").alias("best")
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(summary, "doc_id", "left").select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        zeroifnull("n").alias("n_items"),
        *(f"best.{name}" for name in detail_columns),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    docs = deduplicate_by_id(docs)
    alignments, _ = find_best_alignments(docs, benchmark, **options)
    return join_by_id(docs, alignments.select("doc_id").distinct(), "left_anti").select(
        docs["*"]
    )


def find_best_alignments(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: Sensitivity = Sensitivity(),
    prompts: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the best alignment that meets the score threshold for each document and `target`.

    A target is an item or a family of items. Also returns the items with their `family`. All of an
    item's text counts as content, even if many items share it. Instructions that do not indicate
    leakage on their own can be passed as `prompts`, and are stripped from the items first.
    """
    texts = select_unique_texts(docs)
    items = build_seeded_items(
        benchmark, compute_word_surprisal(texts), sensitivity, prompts
    )
    targets = stage(build_alignment_targets(items))
    passages = stage(_find_candidate_passages(texts, targets, sensitivity.seed_words))
    target_words = broadcast_if_small(targets.select("target", "needed", "words"))
    # Repartition to balance the alignment work and so that no task needs two Python workers at once.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    excerpts = _extract_passages(join_by_id(texts, passages)).repartition(
        num_partitions, "doc_id", "target"
    )
    aligned = _align_passages(excerpts.join(target_words, "target"))
    best = F.min(struct(-col("score"), *_ALIGNMENT_COLUMNS)).alias("best")
    best_alignments = stage(
        aligned.groupBy("doc_id", "target")
        .agg(best)
        .select("doc_id", "target", *(f"best.{name}" for name in _ALIGNMENT_COLUMNS))
    )
    release(targets, passages)
    return best_alignments, items.select("item", "item_id", "n_words", "family")


def _alignment_identity() -> Column:
    return (col("score") / (MATCH * col("n_words"))).alias("identity")


def _find_candidate_passages(
    texts: DataFrame, targets: DataFrame, seed_words: int
) -> DataFrame:
    """Return the list of candidate (target, start, end) passages to align for each doc_id.

    Each seed hit implies a start offset for its target, and hits with nearby offsets are grouped
    into one passage. The hits must span more than a single seed if the target's seeds do.
    """
    max_seed_end = array_max(transform("seeds", lambda seed: seed.place + seed.width))
    min_span = least(
        max_seed_end - array_min("seeds.place"), lit(seed_words + 1)
    ).alias("span")
    n_words = expr("length(words) DIV 8 AS n")
    seeds = stage(targets.select("target", n_words, min_span, inline("seeds")))
    hits = _bloom_filter_ngrams(texts, seeds).join(broadcast_if_small(seeds), "seed")

    implied_start = col("at") - col("place")
    tolerance = expr("n DIV 2 + 8")
    hit_window = Window.partitionBy("doc_id", "target").orderBy("begin")
    passage = struct(
        "target", col("first") - tolerance, col("last") + col("n") + tolerance
    )
    return (
        hits.withColumn("begin", implied_start)
        .withColumn("apart", col("begin") - lag("begin").over(hit_window) > tolerance)
        .withColumn("passage", count_if("apart").over(hit_window))
        .groupBy("doc_id", "target", "passage", "n", "span")
        .agg(
            F.min("begin").alias("first"),
            F.max("begin").alias("last"),
            expr("max(place + width) - min(place) AS spanned"),
        )
        .filter("spanned >= span")
        .groupBy("doc_id")
        .agg(collect_list(passage).alias("passages"))
    )


def _bloom_filter_ngrams(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return doc_id, hash (`seed`) and offset (`at`) of n-grams that pass a Bloom filter of seeds."""
    num_seeds, widths = seeds.agg(count("*"), collect_set("width")).first()
    log2_size = min(num_seeds.bit_length() + _SIEVE_BITS_PER_SEED, _MAX_SIEVE_BITS)
    seed_bits = array(
        shiftrightunsigned("seed", 64 - log2_size),
        col("seed").bitwiseAND(2**log2_size - 1),
    )
    nonzero_words = (
        seeds.select(explode(seed_bits).alias("slot"))
        .groupBy(shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << log2_size - 6, dtype="<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom_filter = texts.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))

    def is_set(bit_indices: np.ndarray) -> np.ndarray:
        filter_bytes = bloom_filter.value[bit_indices.view(np.int64) >> 3]
        return (filter_bytes >> (bit_indices.astype(np.uint8) & 7) & 1).view(bool)

    def filter_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                words = split_normalized_words(text_slice)
                doc_ids = batch["doc_id"][rows].cast(pa.int64())
                hashes = words.hashes()
                for width in widths:
                    ngrams, is_complete = ngram_hashes(hashes, words.bounds, width)
                    hits = np.flatnonzero(
                        is_set(ngrams >> 64 - log2_size) & is_complete
                    )
                    hits = hits[is_set(ngrams[hits] & 2**log2_size - 1)]
                    doc_index = np.searchsorted(words.bounds, hits, side="right") - 1
                    columns = [
                        doc_ids.take(doc_index),
                        ngrams[hits].view(np.int64),
                        hits - words.bounds[doc_index],
                    ]
                    yield pa.record_batch(columns, ["doc_id", "seed", "at"])

    return texts.mapInArrow(filter_ngrams, "doc_id long, seed long, at long")


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Explode `passages` into one row per passage, with its words encoded as hashes."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(_iter_passage_rows(batches), 1000):
            columns = list(map(list, zip(*chunk)))
            yield pa.record_batch(columns, ["doc_id", "target", "start", "passage"])

    return texts.mapInArrow(
        extract, "doc_id long, target long, start long, passage binary"
    )


def _iter_passage_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, int, bytes]]:
    for batch in batches:
        for rows, text_slice in iter_text_slices(batch["text"]):
            words = split_normalized_words(text_slice)
            docs = batch[rows].drop_columns("text").to_pylist()
            for doc, hashes in zip(docs, np.split(words.hashes(), words.bounds[1:-1])):
                for target, start, end in map(dict.values, doc["passages"]):
                    start = max(start, 0)
                    yield doc["doc_id"], target, start, hashes[start:end].tobytes()


def _align_passages(pairs: DataFrame) -> DataFrame:
    """Align `words` with each `passage`; return score, start and end where score >= `needed`."""

    def decode_hashes(column: pa.Array) -> Iterator[np.ndarray]:
        return (np.frombuffer(encoded, np.uint64) for encoded in column.to_pylist())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            alignments = list(
                map(
                    local_alignment,
                    decode_hashes(batch["words"]),
                    decode_hashes(batch["passage"]),
                )
            )
            (score, start, end), offset = (
                np.array(alignments).T,
                batch["start"].to_numpy(),
            )
            columns = [
                batch["doc_id"],
                batch["target"],
                score,
                offset + start,
                offset + end,
            ]
            scored = pa.record_batch(columns, ["doc_id", "target", *_ALIGNMENT_COLUMNS])
            yield scored.filter(score >= batch["needed"].to_numpy())

    return pairs.mapInArrow(
        align, "doc_id long, target long, score long, start long, end long"
    )

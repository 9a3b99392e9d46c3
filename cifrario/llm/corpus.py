"""Corpus helpers for deduplication by id, holdout folds, joins and corpus-wide counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    max_by,
    struct,
)

from cifrario.llm.arrays import iter_text_slices
from cifrario.runtime import fits_broadcast


def deduplicate_by_id(docs: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the row whose text sorts last.

    Ties on text are resolved by `tie_breakers`. Texts are shuffled only if a check of the id column
    finds duplicates.
    """
    valid_docs = docs.filter(isnotnull("doc_id"))
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    last_row = max_by(struct("*"), struct("text", *tie_breakers)).alias("row")
    return valid_docs.groupBy("doc_id").agg(last_row).select("row.*")


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by id, replacing null texts with empty strings."""
    return deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", text_or_empty()
    )


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def join_by_id(docs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents with a narrow, materialized lookup table on `doc_id`.

    If its files are small enough, the lookup table is broadcast to avoid shuffling the texts.
    Otherwise both sides are shuffled by id.
    """
    return docs.join(
        broadcast(lookup) if fits_broadcast(lookup) else lookup, "doc_id", how
    )


def count_by_bucket(
    docs: DataFrame, num_buckets: int, bucket_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Return a corpus-wide histogram of the indices below `num_buckets` that `bucket_fn` emits."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, dtype=np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                counts += np.bincount(bucket_fn(texts), minlength=num_buckets)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero, "count": counts[nonzero]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_buckets, dtype=np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals

"""Incremental substring deduplication of a corpus ingested in batches, across Spark applications.

Each batch writes one folder containing its texts, the suffix array it built or merged, its match
positions, and the duplicate byte ranges derived from them. A duplicate substring remains a
duplicate, so no batch modifies the output of an earlier one. A batch is committed once it is listed
in the `batches` table; a failure before that point leaves the corpus unchanged.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

from cifrario import filesystem
from cifrario.llm.corpus import select_unique_texts
from cifrario.llm.extension import repeated_stretches
from cifrario.llm.substring_dedup import GROUP_SIZE, remove_spans, merge_spans
from cifrario.llm.suffix_index import Level, SuffixIndex
from cifrario.operators.keyed import join_summary
from cifrario.operators.reshape import stack
from cifrario.runtime import (
    read_bucketed,
    write_bucketed,
    get_shuffle_partitions,
    stage,
    stage_bucketed,
    staging_scope,
)
from cifrario.sinks.store import Store, Table

_BATCHES_TABLE = Table(
    "batches", "number int, name string, min_length int, buckets int, entries long"
)


class Batch(NamedTuple):
    """A committed batch. `entries` is its suffix array's size, or 0 once merged into a later one."""

    number: int
    name: str
    min_length: int
    buckets: int
    entries: int


class IncrementalCorpus:
    """A corpus stored as batches in a shared `folder`. Supports only one writer at a time.

    The first batch fixes `min_length` and the bucket count, which is taken from the session's
    shuffle partitions. Nothing is ever deleted; the `array` of a batch whose `entries` is 0 is
    obsolete.
    """

    def __init__(self, spark: SparkSession, folder: str, min_length: int = 400):
        self._spark = spark
        self._store = Store(spark, filesystem.qualify_path(spark, folder))
        self.batches = sorted(
            Batch(*row) for row in self._store.read(_BATCHES_TABLE).collect()
        )
        self._min_length = min_length
        self._buckets = (
            self.batches[0].buckets if self.batches else get_shuffle_partitions(spark)
        )
        if any(batch.min_length != min_length for batch in self.batches):
            raise ValueError(
                f"{folder} is indexed for {self.batches[0].min_length} bytes."
            )

    @staging_scope()
    def add(self, docs: DataFrame) -> int:
        """Ingest the documents with new ids and return their count. Reruns are idempotent.

        Existing texts are neither reindexed nor shuffled. They are scanned once, and only those
        that share a suffix with the batch are compared again. Edge-case rows and long texts are
        handled as in `remove_duplicate_substrings`, and empty input is a no-op.
        """
        existing_texts = [self._texts(batch) for batch in self.batches]
        incoming = select_unique_texts(docs).withColumn(
            "doc_id", col("doc_id").cast("long")
        )
        partitioned = incoming.repartition(self._buckets, "doc_id")
        new_docs = reduce(
            lambda rows, existing: rows.join(existing, "doc_id", "anti"),
            existing_texts,
            partitioned,
        )
        texts = stage_bucketed(new_docs, "doc_id", self._buckets)
        if not (count := texts.count()):
            return 0

        batch = Batch(
            len(self.batches), uuid.uuid4().hex, self._min_length, self._buckets, 0
        )
        active_batches = [old for old in self.batches if old.entries]
        old_levels = [
            Level(self._bucketed(old, "array", "suffix"), old.entries)
            for old in active_batches
        ]
        index = SuffixIndex(self._spark, self._min_length, buckets=self._buckets)
        index.levels = list(old_levels)
        index.add(texts)
        self._save(texts, batch, "texts", "doc_id")
        self._save_repeats(index, texts, existing_texts, batch)

        num_unchanged = sum(
            level is old_level for level, old_level in zip(index.levels, old_levels)
        )
        for new_level in index.levels[num_unchanged:]:
            self._save(new_level.entries, batch, "array", "suffix")
            batch = batch._replace(entries=new_level.size)
        compacted = {
            old: old._replace(entries=0) for old in active_batches[num_unchanged:]
        }
        batches = [*(compacted.get(old, old) for old in self.batches), batch]
        self._store.replace(
            _BATCHES_TABLE, self._spark.createDataFrame(batches, _BATCHES_TABLE.schema)
        )
        self.batches = batches
        return count

    def deduplicated(self) -> DataFrame:
        """Return the same result as `remove_duplicate_substrings` on the union of all batches."""
        duplicate_ranges = self._of_all_batches(
            "stretches", "doc_id long, start int, end int"
        )
        spans = self._staged_by_id(merge_spans(duplicate_ranges))
        empty_df = self._spark.createDataFrame([], "doc_id long, text string")
        return stack(
            remove_spans(texts, spans)
            for texts in [empty_df, *map(self._texts, self.batches)]
        )

    def _save_repeats(
        self,
        index: SuffixIndex,
        texts: DataFrame,
        existing_texts: list[DataFrame],
        batch: Batch,
    ) -> None:
        """Write the batch's matches and the duplicate ranges found by extending them.

        All earlier matches of the same suffixes are extended along with the new ones.
        """
        new_matches = self._staged_by_id(index.matches())
        depth = index.sampling.depth
        suffix_hashes = _hash_matched_suffixes(
            texts.join(new_matches, "doc_id"), "positions", depth
        ).select("name")
        old_matches = self._of_all_batches(
            "matches", "doc_id long, position int, name long"
        )
        affected_by_doc = join_summary(
            old_matches, suffix_hashes.distinct(), ["name"], "semi"
        ).groupBy("doc_id")
        to_extend = new_matches.withColumnRenamed("positions", "fresh").join(
            affected_by_doc.agg(collect_set("position").alias("known")),
            "doc_id",
            "full",
        )
        positions = flatten(array_compact(array("fresh", "known"))).alias("positions")
        to_extend = self._staged_by_id(to_extend.select("doc_id", "fresh", positions))

        matched = stage(
            stack(df.join(to_extend, "doc_id") for df in [*existing_texts, texts])
        )
        _hash_matched_suffixes(matched, "fresh", depth).write.parquet(
            self._path(batch, "matches")
        )
        duplicate_ranges = repeated_stretches(
            matched, index.sampling, GROUP_SIZE
        ).union(index.periodic_runs())
        merged_ranges = merge_spans(duplicate_ranges).select("doc_id", inline("spans"))
        merged_ranges.write.parquet(self._path(batch, "stretches"))

    def _texts(self, batch: Batch) -> DataFrame:
        return self._bucketed(batch, "texts", "doc_id")

    def _bucketed(self, batch: Batch, part: str, key: str) -> DataFrame:
        return read_bucketed(self._spark, self._path(batch, part), key, self._buckets)

    def _save(self, rows: DataFrame, batch: Batch, part: str, key: str) -> None:
        writer = rows.write.format("parquet").bucketBy(self._buckets, key).sortBy(key)
        write_bucketed(self._spark, writer, self._path(batch, part))

    def _staged_by_id(self, rows: DataFrame) -> DataFrame:
        return stage_bucketed(
            rows.repartition(self._buckets, "doc_id"), "doc_id", self._buckets
        )

    def _of_all_batches(self, part: str, schema: str) -> DataFrame:
        paths = [self._path(batch, part) for batch in self.batches]
        return self._spark.read.schema(schema).parquet(*paths)

    def _path(self, batch: Batch, part: str) -> str:
        return f"{self._store.root}/batch-{batch.number:05}-{batch.name}/{part}"


def _hash_matched_suffixes(
    matched: DataFrame, positions_col: str, depth: int
) -> DataFrame:
    """Return the doc_id and position of each match, with the hash of its suffix as `name`."""

    def hash_suffixes(data: Column) -> Column:
        def hash_suffix(position: Column) -> Column:
            suffix_hash = xxhash64(data.substr(position + 1, lit(depth)))
            return struct(position.alias("position"), suffix_hash.alias("name"))

        return transform(positions_col, hash_suffix)

    # Bind the bytes to a lambda argument so they are copied once, not once per position.
    hashed_suffixes = transform(array(col("text").cast("binary")), hash_suffixes)[0]
    return matched.select("doc_id", inline(hashed_suffixes))

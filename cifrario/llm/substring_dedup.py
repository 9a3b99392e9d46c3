"""Remove every long byte substring that occurs more than once in a corpus.

The suffix arrays in `suffix_index` locate candidate matches, and `extension` finds their exact
boundaries. Texts are processed as UTF-8 bytes, and matches never cross document boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    length,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cifrario.llm.corpus import select_unique_texts
from cifrario.llm.extension import repeated_stretches
from cifrario.llm.suffix_index import SuffixIndex
from cifrario.runtime import get_shuffle_partitions, stage_result, stage_bucketed

# Number of contexts of the same suffix that are compared in one task.
GROUP_SIZE = 512


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    num_batches: int = 4,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within a single document.
    Duplicates are detected in the original input, not in the text left after removal. `num_batches`
    and `group_size` only control how the work is split and do not affect the result.

    Returns doc_id, n_bytes, the removed `spans` (start, end; maximal and ascending), the `kept`
    bytes, and those bytes decoded as `text`, with U+FFFD replacing any partially removed character.

    Null text is treated as empty, and texts shorter than `min_length` are unchanged. Long texts are
    searched in full, in bounded chunks. Rows with a null id are dropped, and rows are deduplicated
    by id, so rows that share an id do not match each other. Empty input returns no rows.
    """
    # The texts are joined to their matches and later to their spans. Bucketing by doc_id lets both
    # joins share one shuffle.
    buckets = get_shuffle_partitions(docs.sparkSession)
    texts = stage_bucketed(
        select_unique_texts(docs).repartition(buckets, "doc_id"), "doc_id", buckets
    )
    index = SuffixIndex(docs.sparkSession, min_length)
    index.add(texts, num_batches)
    spans = stage_result(lambda: find_duplicate_spans(index, texts, group_size))
    index.close()
    return remove_spans(texts, spans)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` from `texts`, returning the same columns as `remove_duplicate_substrings`.

    Documents with no row in `spans` are kept in full.
    """
    empty_spans = array().cast(spans.schema["spans"].dataType)
    return (
        texts.join(spans, "doc_id", "left")
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            coalesce("spans", empty_spans).alias("spans"),
            _bytes_outside_spans(col("text").cast("binary")).alias("kept"),
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def find_duplicate_spans(
    index: SuffixIndex, texts: DataFrame, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return doc_id and `spans` for each document that contains duplicate substrings.

    `texts` must contain every document in `index`.
    """
    matched_texts = texts.join(index.matches(), "doc_id")
    duplicate_ranges = repeated_stretches(matched_texts, index.sampling, group_size)
    return merge_spans(duplicate_ranges.union(index.periodic_runs()))


def merge_spans(byte_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges (start, end) into sorted `spans` per doc_id."""
    # A document has fewer ranges than bytes, so its length bounds the size of these groups.
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        byte_ranges.withColumn("apart", col("start") > previous_max_end)
        .withColumn("span", count_if("apart").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _bytes_outside_spans(data: Column) -> Column:
    def extract_gaps(text_bytes: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", length(text_bytes))
        return zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )

    # Binding the bytes to a lambda argument copies them once, not once per span. The casts are zero-copy.
    segments = transform(array(data), extract_gaps)[0].cast("array<string>")
    return when(isnull("spans"), data).otherwise(
        array_join(segments, "").cast("binary")
    )

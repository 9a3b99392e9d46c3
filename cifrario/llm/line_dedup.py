"""Remove blocks of lines that duplicate an earlier document.

Each line is linked to the first document that contains it; a line too short to form a block is
grouped with its neighbors first. A document therefore has at most two candidate sources per line,
no matter how many documents contain that line. Each pair is aligned on its line hashes, and texts
are moved only after alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cifrario.llm.alignment import Block, find_aligned_blocks
from cifrario.llm.arrays import enumerate_runs, lengths_to_offsets, span_hashes
from cifrario.llm.corpus import join_by_id, deduplicate_by_id, select_unique_texts
from cifrario.operators.keyed import join_summary
from cifrario.runtime import stage

_BLOCK_COLUMNS = ("doc_id", "source_id", "line", "source_line", "lines")


def find_duplicate_blocks(docs: DataFrame, min_block_chars: int = 50) -> DataFrame:
    """Return doc_id, source_id (a lower id), line, source_line (both 0-based) and lines (a count).

    Lines are split on LF and trimmed before comparison. Wherever a document duplicates consecutive
    lines totaling at least `min_block_chars`, it is aligned with the first document that contains
    them, whether they are rare or boilerplate. Shorter aligned blocks are ignored as coincidental.

    Null and empty texts have no blocks, and very long texts are aligned in full. Rows with a null
    id are dropped, and rows are deduplicated by id. Lines repeated only within a single document
    are not reported. Empty input returns no rows.
    """
    return _find_blocks_by_window(docs, min_block_chars).distinct()


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Return doc_id, the text with duplicate blocks removed, removed_lines and their source_ids.

    Blocks are detected as in `find_duplicate_blocks`. A text with no duplicate blocks is returned
    unchanged, even if null, and a full duplicate becomes empty. The first occurrence of a line in
    the corpus is always kept.
    """
    empty_array = array().cast("array<long>")
    return _with_removed_lines(docs.select("doc_id", "text"), options).select(
        "doc_id",
        _remaining_text().alias("text"),
        coalesce("removed_lines", empty_array).alias("removed_lines"),
        coalesce("source_ids", empty_array).alias("source_ids"),
    )


def drop_duplicate_blocks(docs: DataFrame, **options) -> DataFrame:
    """Apply `dedup_lines` to `docs`, keeping all columns and dropping rows that become blank."""
    deduped = _with_removed_lines(docs, options).withColumn("text", _remaining_text())
    filtered = deduped.filter(isnull("removed_lines") | col("text").rlike(r"\S"))
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _find_blocks_by_window(docs: DataFrame, min_block_chars: int = 50) -> DataFrame:
    """Find duplicate blocks; one that spans several windows of a long text appears once in each."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    hashed = stage(
        select_unique_texts(docs)
        .select("doc_id", trimmed.alias("lines"))
        .select(
            "doc_id",
            transform("lines", lambda line: xxhash64(line)).alias("hash"),
            transform("lines", lambda line: F.length(line)).alias("chars"),
        )
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct([(name, pa.int64()) for name in _BLOCK_COLUMNS])
        for batch in batches:
            rows = []
            for window in zip(*batch.columns):
                *ids, start, source_start, links, own, line_lengths, source = (
                    v.as_py() for v in window
                )
                local_links = [
                    Block(pos - start, source_pos - source_start, n)
                    for pos, source_pos, n in links
                ]
                for pos, source_pos, n in _iter_linked_blocks(
                    own, line_lengths, source, local_links, min_block_chars
                ):
                    rows.append((*ids, start + pos, source_start + source_pos, n))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    schema = ", ".join(f"{name} long" for name in _BLOCK_COLUMNS)
    return _stretches(
        _build_alignment_windows(hashed, min_block_chars), hashed
    ).mapInArrow(align, schema)


def _iter_linked_blocks(
    own: list[int],
    line_lengths: list[int],
    source: list[int],
    links: list[Block],
    min_chars: int,
) -> Iterator[Block]:
    """Yield aligned blocks of at least `min_chars` that overlap a link, then any uncovered links."""
    linked_lines = set().union(*map(_line_range, links))
    covered_lines = set()
    for block in find_aligned_blocks(own, source):
        lines = _line_range(block)
        if sum(
            line_lengths[lines.start : lines.stop]
        ) >= min_chars and not linked_lines.isdisjoint(lines):
            covered_lines.update(lines)
            yield block
    yield from (
        link for link in links if not covered_lines.issuperset(_line_range(link))
    )


def _line_range(block: Block) -> range:
    return range(block.start, block.start + block.length)


def _build_alignment_windows(hashed: DataFrame, min_chars: int) -> DataFrame:
    """Return the pairs to align, with their `links` and the first and last linked line per side.

    The longer document of a pair is split into windows the length of the shorter one, each with its
    own links. This keeps distant links from pulling in all the lines between them.
    """
    minimal_blocks = _find_minimal_blocks(hashed, min_chars)
    sources = (
        minimal_blocks.filter("NOT again")
        .groupBy("hash")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("source_id"),
            min_by("first", "doc_id").alias("source_first"),
            min_by("n_lines", "doc_id").alias("n_source"),
        )
    )
    links = join_summary(
        minimal_blocks, sources.filter("holders > 1"), ["hash"]
    ).filter("source_id < doc_id")
    window_keys = [
        expr(f"{column} DIV least(n_lines, n_source)")
        for column in ("first", "source_first")
    ]
    return links.groupBy(
        "doc_id", "source_id", "n_lines", "n_source", *window_keys
    ).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("source_first").alias("source_first"),
        expr("max(source_first + last - first) AS source_last"),
        expr("collect_list(array(first, source_first, last - first + 1)) AS links"),
    )


def _find_minimal_blocks(hashed: DataFrame, min_chars: int) -> DataFrame:
    """Return the shortest blocks of at least `min_chars` that start and that end at each line.

    Every block of that size is covered by the minimal blocks inside it, so none is missed. `again`
    flags a block that already occurred earlier in the same document.
    """

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines = batch["hash"].value_lengths().to_numpy()
            doc_idx, line_in_doc = enumerate_runs(n_lines)
            line_idx = np.arange(len(doc_idx))
            offsets = lengths_to_offsets(batch["chars"].flatten().to_numpy())
            short_lines = line_idx[np.diff(offsets) < min_chars]
            forward_last = np.maximum(
                line_idx, np.searchsorted(offsets, offsets[:-1] + min_chars) - 1
            )
            backward_first = (
                np.searchsorted(
                    offsets, offsets[short_lines + 1] - min_chars, side="right"
                )
                - 1
            )
            anchor, first, last = np.hstack(
                [
                    (line_idx, line_idx, forward_last),
                    (short_lines, backward_first, short_lines),
                ]
            )
            doc_idx, doc_start = doc_idx[anchor], anchor - line_in_doc[anchor]
            in_bounds = (first >= doc_start) & (last < doc_start + n_lines[doc_idx])
            doc_idx, doc_start, first, last = (
                values[in_bounds] for values in (doc_idx, doc_start, first, last)
            )
            line_hashes = batch["hash"].flatten().to_numpy().view(np.uint64)
            hashes = span_hashes(line_hashes, first, last + 1)
            order = np.lexsort([first, hashes, doc_idx])
            is_repeat = np.zeros(len(doc_idx), dtype=bool)
            is_repeat[order[1:]] = (np.diff(hashes[order]) == 0) & (
                np.diff(doc_idx[order]) == 0
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx).cast(pa.int64()),
                    "n_lines": n_lines[doc_idx].astype(np.int32),
                    "hash": hashes.view(np.int64),
                    "first": (first - doc_start).astype(np.int32),
                    "last": (last - doc_start).astype(np.int32),
                    "again": is_repeat,
                }
            )

    schema = "doc_id long, n_lines int, hash long, first int, last int, again boolean"
    return hashed.mapInArrow(extract_blocks, schema)


def _stretches(pairs: DataFrame, hashed: DataFrame) -> DataFrame:
    """Attach to each pair the line hashes on each side that a block containing a link could span.

    A block cannot be longer than the other document, which bounds how far it can extend. If a
    million short texts quote one book, each is paired with only the lines around its quotation
    rather than the whole book.
    """

    def slice_columns(
        prefix: str, margin_col: str, **array_cols: str
    ) -> dict[str, Column]:
        start = greatest(col(f"{prefix}first") - col(margin_col), lit(0))
        length = col(f"{prefix}last") + col(margin_col) - start
        slices = {
            name: F.slice(array_col, start + 1, length)
            for name, array_col in array_cols.items()
        }
        return {f"{prefix}start": start, **slices}

    sources = hashed.selectExpr("doc_id AS source_id", "hash AS whole")
    return (
        join_summary(pairs, sources, ["source_id"])
        .withColumns(slice_columns("source_", "n_lines", source="whole"))
        .join(hashed, "doc_id")
        .withColumns(slice_columns("", "n_source", own="hash", sizes="chars"))
        .select(
            "doc_id",
            "source_id",
            "start",
            "source_start",
            "links",
            "own",
            "sizes",
            "source",
        )
    )


def _with_removed_lines(docs: DataFrame, options: dict) -> DataFrame:
    """Return each document as the struct `row`, with removed_lines and source_ids (null if none)."""
    docs = deduplicate_by_id(docs)
    line_numbers = explode(sequence("line", col("line") + col("lines") - 1)).alias(
        "number"
    )
    removals = (
        _find_blocks_by_window(docs, **options)
        .select("doc_id", "source_id", line_numbers)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("number")).alias("removed_lines"),
            sort_array(collect_set("source_id")).alias("source_ids"),
        )
    )
    return join_by_id(
        docs.select("doc_id", struct("*").alias("row")), stage(removals), "left"
    )


def _remaining_text() -> Column:
    def drop_removed_lines(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0).cast("long"), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once, not once per line.
    deduped_text = transform(array(split("row.text", "\n")), drop_removed_lines)[0]
    return when(isnull("removed_lines"), col("row.text")).otherwise(deduped_text)

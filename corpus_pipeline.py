"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns. Every stage processes very long texts
without truncation and returns no rows for empty input. The second stage drops rows with a null
`doc_id` and deduplicates the rest by `doc_id`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cifrario.llm.decontamination import drop_contaminated
from cifrario.llm.line_dedup import drop_duplicate_blocks
from cifrario.llm.near_duplicates import drop_near_duplicates
from cifrario.llm.packing import pack_pieces
from cifrario.llm.quality import fit_quality_model, quality_score
from cifrario.llm.queries import MIN_QUALITY, SEQUENCE_TOKENS, tokenize_for_training
from cifrario.runtime import release, stage_result
from cifrario.session import set_default_arrow_batch_size
from cifrario.sources.inputs import Inputs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled texts.

    Without labels, all documents are kept. Null text is scored as an empty string, and duplicate
    rows get the same score.
    """
    set_default_arrow_batch_size(spark)
    model = fit_quality_model(docs, Inputs(spark, sf_dir).table("labels"))
    return docs.filter(quality_score(model) >= MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks that occur in earlier documents, and drop documents that become blank.

    Texts that were already null or empty are kept. `n_chars` is recomputed if present.
    """
    set_default_arrow_batch_size(spark)
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return drop_duplicate_blocks(docs).withColumns(length_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts without words never match.

    Both the current text and the original text from `documents` (before line deduplication) are
    compared. Otherwise a near-duplicate reduced to its few edited lines would go undetected.
    """
    set_default_arrow_batch_size(spark)
    original_docs = Inputs(spark, sf_dir).optional("documents")
    return drop_near_duplicates(docs, original_docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, Inputs(spark, sf_dir).table("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each document's chunks with token ids and positions.

    Null text is encoded as a single end token. Use `packing.assemble_sequences` to convert the
    result to one row of token ids per training sequence.
    """
    set_default_arrow_batch_size(spark)
    return pack_pieces(tokenize_for_training(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing out and reading back each stage's result."""
    docs = Inputs(spark, sf_dir).table("documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage_result(partial(stage_fn, spark, docs, sf_dir))
        release(previous_docs)
    return docs

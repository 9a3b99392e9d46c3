"""Queries that run each operator on a full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
)

from cifrario.llm.collocations import top_phrases_per_language, score_collocations
from cifrario.llm.corpus import in_fold, deduplicate_by_id
from cifrario.llm.decontamination import build_contamination_report
from cifrario.llm.language import fit_language_model, identify_language
from cifrario.llm.line_dedup import dedup_lines
from cifrario.llm.near_duplicates import cluster_near_duplicates
from cifrario.llm.packing import pack_pieces
from cifrario.llm.quality import fit_quality_model, quality_score
from cifrario.llm.sharding import assign_shards
from cifrario.llm.substring_dedup import remove_duplicate_substrings
from cifrario.llm.tokens import tokenize_into_pieces
from cifrario.llm.url_filter import apply_url_rules
from cifrario.session import set_default_arrow_batch_size
from cifrario.sources.inputs import Inputs

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
MIN_QUALITY = 0.3
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 8
PHRASES_PER_LANGUAGE = 2000


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in `URL_RULES`, defaulting to allow."""
    rule_array = array([struct(*map(lit, rule)) for rule in URL_RULES])
    rules = spark.range(1).select(inline(rule_array)).toDF("host", "path", "verdict")
    return apply_url_rules(Inputs(spark, data_dir).table("pages"), rules)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        _load_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = deduplicate_by_id(_load_documents(spark, data_dir))
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        docs, Inputs(spark, data_dir).table("labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each piece a training sequence and offset."""
    return pack_pieces(
        tokenize_for_training(_load_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def tokenize_for_training(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into pieces that fit a training sequence, each with a CRC-32 of its ids."""
    pieces = tokenize_into_pieces(docs, TOKENIZER, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which one and where."""
    benchmark = Inputs(spark, data_dir).table("benchmark")
    return build_contamination_report(_load_documents(spark, data_dir), benchmark)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts together."""
    return assign_shards(_load_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        col("checksum").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Balancing by bytes cannot predict a document's assignment after a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag weak matches, holding out a third from training."""
    docs = deduplicate_by_id(_load_documents(spark, data_dir), "lang")
    held_out = in_fold(3, 1)
    prediction = identify_language(fit_language_model(docs.filter(~held_out))).alias(
        "found"
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).selectExpr(
        "doc_id",
        "held_out",
        "found.nearest AS lang_pred",
        "found.cosine AS score",
        "found.language <> found.nearest AS rejected",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that already appear in earlier documents."""
    cleaned = dedup_lines(_load_documents(spark, data_dir))
    return cleaned.withColumn("n_removed", size("removed_lines").cast("long"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate substrings of 400+ bytes, and hash the rest."""
    return remove_duplicate_substrings(
        _load_documents(spark, data_dir), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top collocations of two to four words that occur at least 30 times."""
    scored = score_collocations(
        _load_documents(spark, data_dir), min_count=30, max_words=4
    )
    return top_phrases_per_language(scored, PHRASES_PER_LANGUAGE).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left AS l",
        "right AS r",
        "total AS n",
        "score",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return Inputs(spark, data_dir).table("documents")

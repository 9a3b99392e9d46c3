"""Extract collocations and rank them per language by the Dice score of their weakest split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from cifrario.llm.frequent_ngrams import find_frequent_ngrams
from cifrario.operators.ranges import get_num_parts
from cifrario.runtime import broadcast_if_small, stage

# Score of a phrase whose two parts only ever occur together.
MAX_SCORE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]
_MERGE_FAN_IN = 64


def score_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    **options,
) -> DataFrame:
    """Score phrases of 2 to `max_words` words that occur at least `min_count` times in a language.

    Returns lang, phrase, count, `left` and `right` (the counts of the two parts at the weakest
    split), `total` (the language's word count) and score (the Dice coefficient at that split, in
    millionths, rounded down). Ties go to the first split. All arithmetic is exact.

    A phrase is dropped if it is contained in a longer one that also meets `min_count` and has at
    least `subsumption_percent` percent of its count. See `find_frequent_ngrams` for `options`,
    tokenization, and the handling of null, long and duplicate texts. Empty input returns no rows.
    """
    counts = stage(find_frequent_ngrams(docs, min_count, max_words, **options))
    phrases = counts.withColumn("words", size(split("phrase", " "))).filter("words > 1")
    totals = counts.filter("phrase = ''").select("lang", col("count").alias("total"))
    scored = _find_weakest_splits(
        _drop_subsumed_phrases(phrases, subsumption_percent), counts
    )
    columns = [*_PHRASE_KEYS, "count", "left", "right", "total", "score"]
    return scored.join(broadcast_if_small(stage(totals)), "lang").select(columns)


def top_phrases_per_language(scored: DataFrame, top_k: int) -> DataFrame:
    """Return each language's `top_k` collocations by score, count and phrase, with a 1-based `rank`.

    Each language is ranked in salted buckets, whose top phrases are then merged hierarchically.
    """
    sort_order = [desc("score"), desc("count"), "phrase"]
    num_buckets = get_num_parts(scored)
    while True:
        salted = scored.withColumn("list", pmod(xxhash64("phrase"), num_buckets))
        rank = row_number().over(
            Window.partitionBy("lang", "list").orderBy(*sort_order)
        )
        # Repartition explicitly: the window would accept an existing partitioning by language alone.
        ranked = (
            salted.repartition("lang", "list").withColumn("rank", rank).drop("list")
        )
        scored = ranked.filter(col("rank") <= top_k)
        if num_buckets == 1:
            return scored.withColumn("rank", col("rank").cast("long"))
        num_buckets = -(-num_buckets // _MERGE_FAN_IN)


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `percent` percent of their count.

    No phrase is more frequent than its parts, so checking one-word extensions is sufficient.
    """
    sub_length = col("words") - 1
    subphrases = explode(
        array(_take_words(sub_length), _take_words(-sub_length))
    ).alias("phrase")
    extensions = (
        phrases.filter("words > 2")
        .select("lang", subphrases, "count")
        .groupBy(_PHRASE_KEYS)
    )
    extension_count = zeroifnull("longer")
    return phrases.join(
        extensions.agg(F.max("count").alias("longer")), _PHRASE_KEYS, "left"
    ).filter(_to_decimal(extension_count) * 100 < _to_decimal(col("count")) * percent)


def _find_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the split with the lowest Dice score for each phrase.

    Both parts of a frequent phrase are also frequent, so they are always present in `counts`.
    """
    splits = phrases.withColumn("cut", explode(sequence(lit(1), col("words") - 1)))
    for side, num_words in {
        "left": col("cut"),
        "right": col("cut") - col("words"),
    }.items():
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(side)
        )
        splits = splits.withColumn("part", _take_words(num_words)).join(
            part_counts, ["lang", "part"]
        )
    numerator = _to_decimal(col("count")) * (2 * MAX_SCORE)
    denominator = _to_decimal(col("left")) + col("right")
    score = call_function("div", numerator, denominator).alias("score")
    weakest = F.min(struct(score, "cut", "left", "right")).alias("weakest")
    return (
        splits.groupBy(*_PHRASE_KEYS, "count")
        .agg(weakest)
        .select(*_PHRASE_KEYS, "count", "weakest.*")
    )


def _take_words(num_words: Column) -> Column:
    """Return the first `num_words` words of the phrase, counting from the end if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), num_words)


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20, 0)")

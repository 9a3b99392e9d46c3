import random
import re
from collections import Counter

import numpy as np
import pytest

from cifrario.llm import collocations as scoring
from cifrario.llm import misra_gries
from cifrario.llm.collocations import top_phrases_per_language, score_collocations
from cifrario.llm.frequent_ngrams import find_frequent_ngrams
from cifrario.llm.queries import top_collocations
from cifrario.specification import build_expected_sql
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS, make_edge_case_documents

DOC_SCHEMA = "doc_id long, lang string, text string"


def count_ngrams(rows) -> Counter:
    counts = Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ""] += len(words)
            for size in range(1, 5):
                starts = range(len(words) - size + 1)
                counts.update((lang, " ".join(words[i : i + size])) for i in starts)
    return counts


def brute_force(rows, min_count) -> list[tuple]:
    counts, scored = count_ngrams(rows), []
    candidates = {
        key: n for key, n in counts.items() if n >= min_count and " " in key[1]
    }
    for (lang, phrase), count in candidates.items():
        if any(
            other_lang == lang
            and other != phrase
            and f" {phrase} " in f" {other} "
            and 5 * n >= 4 * count
            for (other_lang, other), n in candidates.items()
        ):
            continue
        words, splits = phrase.split(" "), []
        for k in range(1, len(words)):
            left, right = (
                counts[lang, " ".join(part)] for part in (words[:k], words[k:])
            )
            splits.append((2_000_000 * count // (left + right), k, left, right))
        score, _, left, right = min(splits)
        scored.append((lang, phrase, count, left, right, counts[lang, ""], score))
    return sorted(scored)


def generate_documents(count: int) -> list[tuple]:
    """Generate documents from a small vocabulary and fixed phrases, using every separator type."""
    rng = random.Random(7)
    common_terms = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "x\0y",
        "New York",
        "so on and so on",
        "ha ha ha",
        "a\xa0b",
    ]
    separators = [" "] * 12 + ["  ", "\t", *".,;:!?\n\v\f\r"]

    def make_text() -> str:
        words = [*common_terms, *(f"w{rng.randrange(3000)}" for _ in range(6))]
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(80))

    return [
        (n, rng.choice(["en", "en", "es", "und", None, ""]), make_text())
        for n in range(count)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merge_retains_frequent_keys_in_any_merge_order(seed):
    rng, threshold = np.random.default_rng(seed), 30
    # Keys with counts exactly at the threshold, mixed with many keys that occur only once.
    stream = np.concatenate([np.arange(200).repeat(threshold), np.arange(1000, 60_000)])
    chunks = np.array_split(rng.permutation(stream).astype(np.uint32), 97)
    capacity = misra_gries.required_capacity(len(stream), threshold)
    summaries = [
        misra_gries.Summary(*np.unique(keys, return_counts=True)) for keys in chunks
    ]
    while len(summaries) > 1:
        fan_in = int(rng.integers(2, 20))
        summaries = [
            *summaries[fan_in:],
            misra_gries.merge(summaries[:fan_in], capacity),
        ]
    [merged] = summaries
    assert len(merged.keys) <= capacity and 0 < merged.error < threshold
    assert set(range(200)) <= set(merged.may_reach(threshold).tolist())


def test_summary_with_insufficient_capacity_raises():
    summary = misra_gries.Summary(np.arange(9, dtype=np.uint32), np.full(9, 5))
    with pytest.raises(ValueError):
        misra_gries.merge([summary], 2).may_reach(5)


def test_frequent_ngram_counts_are_exact_across_blocks(spark):
    rows = generate_documents(300)
    counts = find_frequent_ngrams(
        make_df(spark, DOC_SCHEMA, rows), 12, 4, counters=500, block_bytes=3000
    )
    assert collect_sorted(counts) == sorted(
        (*key, n) for key, n in count_ngrams(rows).items() if n >= 12
    )


def test_texts_and_summaries_are_shuffled_once(spark, small_tables):
    counts = find_frequent_ngrams(
        spark.read.parquet(f"{small_tables}/documents.parquet"), 30, 4
    )
    counts.collect()
    plan = (
        counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == plan.count("FlatMapGroupsInArrow") == 1
    assert plan.count("- Exchange hashpartitioning(part") == 2
    assert "Broadcast" not in plan


def test_scores_and_ranks_match_brute_force(spark):
    rows = generate_documents(200)
    scored = score_collocations(make_df(spark, DOC_SCHEMA, rows), min_count=8)
    expected = brute_force(rows, 8)
    assert collect_sorted(scored) == expected

    expected_top = []
    for lang in sorted({row[0] for row in expected}):
        ranked = sorted(
            (-row[6], -row[2], row[1].encode()) for row in expected if row[0] == lang
        )
        expected_top += [
            (lang, rank, row[2].decode())
            for rank, row in enumerate(ranked[:25], start=1)
        ]
    assert (
        collect_sorted(top_phrases_per_language(scored, 25), "lang", "rank", "phrase")
        == expected_top
    )


def test_drops_subphrase_only_when_80_percent_subsumed_by_frequent_phrase(spark):
    texts = ["a b c"] * 40 + ["a b"] * 10 + ["b c"] * 11 + ["d e f"] * 29 + ["d e"]
    docs = make_df(spark, DOC_SCHEMA, [(n, "en", text) for n, text in enumerate(texts)])
    assert collect_sorted(score_collocations(docs), "phrase") == [
        ("a b c",),
        ("b c",),
        ("d e",),
    ]


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 2
    rows = [
        ("en", "a b", phrase_count, 2),
        ("en", "a", left_count, 1),
        ("en", "b", right_count, 1),
    ]
    counts = make_df(spark, "lang string, phrase string, count long, words int", rows)
    phrases = scoring._drop_subsumed_phrases(counts.filter("words = 2"), 80)
    expected = 2_000_000 * phrase_count // (left_count + right_count)
    assert collect_sorted(scoring._find_weakest_splits(phrases, counts), "score") == [
        (expected,)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "CAST(NULL AS STRING) AS lang"
    )
    expected = brute_force(
        [(doc_id, None, text) for doc_id, text in EDGE_CASE_TEXTS.items()], 30
    )
    assert collect_sorted(score_collocations(docs)) == expected != []
    assert score_collocations(docs.filter("doc_id BETWEEN 1 AND 3")).isEmpty()
    assert top_phrases_per_language(score_collocations(docs.limit(0)), 5).isEmpty()


def test_query_matches_reference_sql(spark, tables):
    result = top_collocations(spark, tables)
    assert (
        assert_matches_sql(result, build_expected_sql("top_collocations"), tables) > 0
    )

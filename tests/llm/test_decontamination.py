import itertools
import random
import re
from collections import Counter

import numpy as np

from cifrario import runtime
from cifrario.llm.alignment import GAP, MATCH, MISMATCH, local_alignment
from cifrario.llm.decontamination import (
    find_best_alignments,
    find_benchmark_matches,
    build_contamination_report,
)
from cifrario.llm.queries import benchmark_contamination
from cifrario.llm.seeds import Sensitivity
from cifrario.sources.inputs import Inputs
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    DUPLICATE_TEXT,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), dtype=int)
    for i, j in itertools.product(range(len(item)), range(len(passage))):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def brute_force_matches(
    texts: list[str], items: list[tuple[int, str]]
) -> set[tuple[int, int]]:
    """Return (doc_id, item_id) pairs whose unseeded full-text alignment meets the minimum score."""

    def hash_words(text):
        return np.array([hash(word) for word in re.findall("[a-z0-9]+", text)])

    pairs = itertools.product(
        enumerate(map(hash_words, texts)), [(n, hash_words(text)) for n, text in items]
    )
    return {
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in pairs
        for min_score in [Sensitivity().score_needed(len(item))]
        if MATCH * np.isin(item, text).sum() >= min_score
        and local_alignment(item, text)[0] >= min_score
    }


def test_local_alignment_matches_reference_implementation():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(5, size=rng.integers(20)) for _ in range(2))
        score, start, end = local_alignment(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_detects_edited_copies_without_false_positives(spark, monkeypatch):
    words = generate_text(0, 40).split()
    # Exact and deliberately corrupted copies of a synthetic item, then two non-matching passages.
    passages = [
        words,
        [f"«{word.upper()}»—" for word in words],
        ["other" if n % 4 == 3 else word for n, word in enumerate(words)],
        [word for n, word in enumerate(words) if n % 6],
        [f"{word} indeed" if n % 5 == 0 else word for n, word in enumerate(words)],
        words[20:] + words[:20],
        words[10:17],
        random.Random(0).sample(words, 40),
    ]
    texts = [
        f"{generate_text(n, 100)} {' '.join(p)} {generate_text(-n, 9)}"
        for n, p in enumerate(passages, 1)
    ]
    docs = documents(spark, texts + [generate_text(n, 200) for n in range(100, 200)])
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [(7, " ".join(words)), (8, generate_text(50, 30)), (9, generate_text(51, 30))],
    )
    matches = collect_sorted(find_benchmark_matches(docs, items))
    assert [match[:2] for match in matches] == [(n, 7) for n in range(6)]
    assert matches[0][2:] == matches[1][2:] == (80, 1.0, 100, 140)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    assert collect_sorted(find_benchmark_matches(docs, items)) == matches


def test_seeded_search_has_high_recall_against_brute_force(spark):
    items = [(n, generate_text(n, 15 + 3 * n)) for n in range(20)]
    # Deliberately corrupted copies: first with random words replaced, then with every third word.
    copies = [edited(items[n % 20][1], n % 5 / 10, n) for n in range(200)]
    copies += [re.sub(r"(\w+ \w+) \w+", r"\1 other", text) for _, text in items]
    texts = [
        f"{generate_text(-n, 20)} {copy} {generate_text(900 + n, 20)}"
        for n, copy in enumerate(copies, 50)
    ]
    matches = find_benchmark_matches(
        documents(spark, texts), make_df(spark, ITEM_SCHEMA, items)
    )
    actual = set(collect_sorted(matches, "doc_id", "item_id"))
    expected = brute_force_matches(texts, items)
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 150


def test_matches_unsegmented_and_very_short_items(spark):
    # Random characters, not real Chinese.
    rng = random.Random(0)
    characters = [chr(0x4E00 + n) for n in range(999)]
    item, prefix, unrelated = ("".join(rng.choices(characters, k=60)) for _ in range(3))
    texts = [f"{prefix}{item}。", f"{item[:30]}abc{item[32:]}", unrelated]
    texts += ["On Mount Doom.", "doom mount"]
    items = make_df(spark, ITEM_SCHEMA, [(1, item), (2, "mount doom"), (3, "ON")])
    matches = find_benchmark_matches(documents(spark, texts), items)
    assert collect_sorted(matches, "doc_id", "item_id", "start", "end") == [
        (0, 1, 60, 120),
        (1, 1, 0, 59),
        (3, 2, 1, 3),
        (3, 3, 0, 1),
    ]


def test_detects_widely_leaked_item_and_ignores_configured_prompt(spark):
    template = generate_text(0, 20)
    items = [(n, f"{template} {generate_text(n, 12)}") for n in range(1, 40)]
    docs = documents(
        spark, [f"{template} {generate_text(99, 50)}", *[items[4][1]] * 300]
    )
    matches = find_benchmark_matches(
        docs, make_df(spark, ITEM_SCHEMA, items), prompts=[template]
    )
    assert collect_sorted(matches, "doc_id", "item_id") == [
        (n, 5) for n in range(1, 301)
    ]


def test_similar_item_groups_of_any_size_keep_all_matches_and_are_aligned_once(spark):
    def make_question(group_id, index):
        return f"{generate_text(group_id, 60)} {generate_text(10_000 * group_id + index, 10)}"

    def make_variant(group_id, word):
        return f"{generate_text(-group_id - 7000, 7)} {word} {generate_text(1000 + group_id, 7)}"

    items = [
        (1000 * size + n, make_question(size, n))
        for size in (16, 17, 500)
        for n in range(size)
    ]
    items += [
        (-1000 * size - n, make_variant(size, n))
        for size in (16, 17, 60)
        for n in range(size)
    ]
    # Synthetic leaks: a shared passage only, a new variant, a full item, and an item's unique suffix.
    texts = [generate_text(size, 60) for size in (16, 17, 500)] + [
        make_variant(n, "new") for n in (16, 17, 60)
    ]
    texts += [
        make_question(500, 9),
        " ".join(make_question(500, 7).split()[-14:]),
        generate_text(3, 50),
    ]
    docs = documents(spark, texts)
    benchmark = make_df(spark, ITEM_SCHEMA, items)
    expected = brute_force_matches(texts, items)

    assert (
        set(
            collect_sorted(find_benchmark_matches(docs, benchmark), "doc_id", "item_id")
        )
        == expected
    )
    report = collect_sorted(
        build_contamination_report(docs, benchmark), "doc_id", "n_items", "item_id"
    )
    match_counts = Counter(doc_id for doc_id, _ in expected)
    assert [row[1] for row in report] == [match_counts[n] for n in range(len(texts))]
    assert [row[1] for row in report[:6]] == [16, 17, 500, 16, 17, 60]
    assert report[6:] == [(6, 500, 500_009), (7, 1, 500_007), (8, 0, None)]
    assert find_best_alignments(docs, benchmark)[0].filter("doc_id = 2").count() < 20


def test_document_scan_count_is_independent_of_benchmark_size(spark):
    def count_rows_scanned(n_items):
        rows_scanned = spark.sparkContext.accumulator(0)

        def track_rows(batches):
            for batch in batches:
                rows_scanned.add(len(batch))
                yield batch

        docs = documents(spark, [generate_text(n, 30) for n in range(12)])
        items = make_df(
            spark, ITEM_SCHEMA, [(n, generate_text(n, 30)) for n in range(n_items)]
        )
        matches = find_benchmark_matches(
            docs.mapInArrow(track_rows, docs.schema), items
        )
        assert collect_sorted(matches, "doc_id", "item_id") == [
            (n, n) for n in range(n_items)
        ]
        return rows_scanned.value

    assert count_rows_scanned(10) == count_rows_scanned(2)


def test_handles_edge_cases_and_empty_input(spark, monkeypatch):
    docs = make_edge_case_documents(spark)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "version"),
        (6, DUPLICATE_TEXT),
        (5, DUPLICATE_TEXT),
    ]
    rows += [(None, LONG_TEXT[-300:])]
    items = make_df(spark, ITEM_SCHEMA, rows).selectExpr("*", "1 AS doc_id")
    report = collect_sorted(
        build_contamination_report(docs, items).drop("identity", "start", "end")
    )
    expected_leaks = {
        4: (True, 1, 5),
        5: (True, 1, 5),
        6: (True, 1, 4),
        2**62: (True, 1, None),
    }
    assert report == [
        (n, *expected_leaks.get(n, (False, 0, None))) for n in sorted(EDGE_CASE_TEXTS)
    ]
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    non_broadcast_report = build_contamination_report(docs, items)
    assert (
        collect_sorted(non_broadcast_report.drop("identity", "start", "end")) == report
    )
    assert collect_sorted(build_contamination_report(docs.limit(0), items)) == []
    for unmatchable_items in items.limit(0), items.filter("item_id = 3"):
        assert collect_sorted(find_benchmark_matches(docs, unmatchable_items)) == []


def test_query_flags_exactly_the_contaminated_documents(spark, tables):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    inputs = Inputs(spark, tables)
    items = [
        normalize(text) for (text,) in collect_sorted(inputs.table("benchmark"), "text")
    ]
    docs = [
        (n, normalize(text))
        for n, text in collect_sorted(inputs.table("documents"), "doc_id", "text")
    ]
    expected = [(n, any(item in text for item in items)) for n, text in docs]
    assert (
        collect_sorted(benchmark_contamination(spark, tables), "doc_id", "contaminated")
        == expected
    )
    assert any(contaminated for _, contaminated in expected)

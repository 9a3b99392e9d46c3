import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from cifrario import runtime
from cifrario.llm import suffix_index
from cifrario.llm.queries import deduplicated_substrings
from cifrario.llm.substring_dedup import (
    remove_duplicate_substrings,
    find_duplicate_spans,
)
from cifrario.llm.suffix_index import (
    GROWTH_FACTOR,
    SamplingParams,
    SuffixIndex,
    iter_minimizers,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)


def brute_force(texts: dict[int, str | None], length: int) -> list[tuple]:
    """Return (doc_id, duplicate spans, retained bytes) per text by counting every `length`-byte window."""
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())
    }

    def hash_windows(data):
        return (
            hash(data[offset : offset + length])
            for offset in range(len(data) - length + 1)
        )

    window_counts = Counter(
        itertools.chain.from_iterable(map(hash_windows, encoded_texts.values()))
    )
    rows = []
    for doc_id, data in encoded_texts.items():
        spans = []
        for offset, window_hash in enumerate(hash_windows(data)):
            if window_counts[window_hash] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        boundaries = [0, *itertools.chain(*spans), len(data)]
        retained = b"".join(
            data[start:end] for start, end in itertools.batched(boundaries, 2)
        )
        rows.append((doc_id, spans, retained))
    return rows


def found(result_df) -> list[tuple]:
    rows = collect_sorted(result_df, "doc_id", "spans", "kept")
    return [
        (doc_id, list(map(tuple, spans)), bytes(retained))
        for doc_id, spans, retained in rows
    ]


def test_removes_only_duplicates_meeting_min_length(spark):
    passage = generate_text(1, 200)
    texts = [f"<{passage[:400]}>", f"[{passage[:400]}]", f"({passage[500:899]})"]
    texts += [f"/{passage[500:899]}/", passage[:200], passage[200:400]]
    result = collect_sorted(
        remove_duplicate_substrings(documents(spark, texts)), "doc_id", "text"
    )
    assert result == list(enumerate(["<>", "[]", *texts[2:]]))


@pytest.mark.parametrize(
    "length, letters, group_size",
    [(1, "abcdefgh", 4), (9, "ab\0", 3), (24, "ab", 500), (40, "añ", 2)],
)
def test_small_alphabets_match_brute_force(
    spark, overlapped, length, letters, group_size
):
    def check(length, letters, group_size):
        rng = random.Random(length)
        fragments = [
            "".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(25)
        ]
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(120)
        ] + ["z"]
        result = remove_duplicate_substrings(
            documents(spark, texts), length, 3, group_size
        )
        assert found(result) == brute_force(dict(enumerate(texts)), length)

    overlapped(check)


def test_skewed_duplicates_match_brute_force_without_broadcast(spark, monkeypatch):
    passage = generate_text(0, 90)
    page = generate_text(1, 400)
    texts = [
        f"{generate_text(n, n % 70)} {passage} {generate_text(-n, 60)}"
        for n in range(100, 250)
    ]
    texts += [edited(page, 0.02, n) for n in range(60)] + [generate_text(2, 150)] * 90
    texts += [generate_text(n, 120) for n in range(300, 450)] + [
        "ab" * 201,
        "c" * 400,
        "d" * 401,
    ]
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    result = remove_duplicate_substrings(documents(spark, texts), group_size=20)
    assert found(result) == brute_force(dict(enumerate(texts)), 400)


def test_index_levels_merge_geometrically_and_new_batches_match_all_levels(spark):
    index, texts, level_counts = SuffixIndex(spark, 100), {}, []
    for batch in range(7):
        batch_texts = {
            100 * batch + n: generate_text(100 * batch + n, 300) for n in range(20)
        }
        batch_texts[100 * batch + 99] = " | ".join(
            texts[100 * prev_batch + batch][:150] for prev_batch in range(batch)
        )
        index.add(make_df(spark, "doc_id long, text string", batch_texts.items()))
        texts |= batch_texts
        sizes = [level.size for level in index.levels]
        assert all(
            older >= GROWTH_FACTOR * newer for older, newer in itertools.pairwise(sizes)
        )
        level_counts.append(len(sizes))
    assert level_counts == [1, 1, 2, 1, 2, 2, 3]

    spans_df = find_duplicate_spans(
        index, make_df(spark, "doc_id long, text string", texts.items())
    )
    expected = [
        (doc_id, spans) for doc_id, spans, _ in brute_force(texts, 100) if spans
    ]
    assert [
        (doc_id, list(map(tuple, spans))) for doc_id, spans in collect_sorted(spans_df)
    ] == expected

    for bucket_file in index.levels[0].entries.inputFiles():
        suffixes = spark.read.parquet(bucket_file).toArrow()["suffix"].to_pylist()
        assert suffixes == sorted(suffixes)
    for join_levels in (
        suffix_index._find_matches_across_levels,
        suffix_index._merge_levels,
    ):
        plan = (
            join_levels(*index.levels[:2])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_minimizers_are_sparse_and_cover_each_window_once():
    data = generate_text(5, 30_000).encode()
    sampling = SamplingParams(400, 48)
    offsets = np.array([0, 0, 399, 70_000, len(data)])
    minimizers, first_window, last_window = np.hstack(
        list(map(np.array, iter_minimizers(data, offsets, sampling)))
    )
    windows = np.concatenate(
        [np.arange(start, end + 1) for start, end in zip(first_window, last_window)]
    )
    assert windows.tolist() == [
        *range(399, 70_000 - 399),
        *range(70_000, len(data) - 399),
    ]
    assert np.all(
        (last_window <= minimizers) & (minimizers <= first_window + sampling.reach)
    )
    assert len(minimizers) < len(data) / 150


def test_periodic_text_samples_few_suffixes_and_matches_brute_force(spark):
    phrase = generate_text(4, 9) + " "
    texts = [
        "=" * 200_000,
        phrase * 3000,
        (phrase * 20)[7:407],
        phrase * 3,
        "ab" * 250 + "abc" * 170,
    ]
    docs = documents(spark, texts)
    assert suffix_index._sample_suffixes(docs, SamplingParams(400, 48)).count() < 50
    assert found(remove_duplicate_substrings(docs)) == brute_force(
        dict(enumerate(texts)), 400
    )


def test_split_utf8_character_keeps_raw_bytes_and_decodes_to_replacement_character(
    spark,
):
    passage = generate_text(3, 100)
    result = remove_duplicate_substrings(
        documents(spark, [f"{passage}á", f"{passage}é"])
    )
    assert collect_sorted(result, "kept", "text") == [(b"\xa1", "�"), (b"\xa9", "�")]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert found(remove_duplicate_substrings(docs)) == brute_force(EDGE_CASE_TEXTS, 400)
    assert remove_duplicate_substrings(docs.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    texts = dict(
        collect_sorted(
            spark.read.parquet(f"{small_tables}/documents.parquet"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, spans, retained in brute_force(texts, 400)
        for size in [len((texts[doc_id] or "").encode())]
    ]
    assert collect_sorted(deduplicated_substrings(spark, small_tables)) == expected
    assert any(removed_bytes for _, _, removed_bytes, *_ in expected)

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from cifrario.llm import line_dedup
from cifrario.llm.alignment import find_aligned_blocks, patience_diff
from cifrario.llm.line_dedup import find_duplicate_blocks, dedup_lines
from cifrario.llm.queries import deduplicated_lines
from cifrario.sources.inputs import Inputs
from tests.builders import collect_sorted
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def lines(*parts):
    """Join `parts` with newlines, using each integer as the seed for a generated line of text."""
    return "\n".join(
        generate_text(part, 14) if isinstance(part, int) else part for part in parts
    )


def brute_force(texts, min_chars=50):
    """Yield the indices of each text's duplicate lines.

    A line is a duplicate if it belongs to a block of at least `min_chars` characters that also
    occurs in an earlier text.
    """
    seen = set()
    for text in texts:
        doc_lines, blocks = [
            line.strip(" \t\r") for line in (text or "").split("\n")
        ], {}
        for first in range(len(doc_lines)):
            for last in range(first, len(doc_lines)):
                block = tuple(doc_lines[first : last + 1])
                if sum(map(len, block)) >= min_chars:
                    blocks.setdefault(block, set()).update(range(first, last + 1))
                # Any longer block is covered by two shorter blocks that each reach min_chars.
                if sum(map(len, block[1:-1])) >= min_chars:
                    break
        yield sorted(
            set().union(
                *(indices for block, indices in blocks.items() if block in seen)
            )
        )
        seen.update(blocks)


def test_patience_diff_anchors_on_unique_lines_and_recurses_between_them():
    assert patience_diff("}}}a", "a}}}") == {3: 0}
    assert patience_diff("1x2A3x4", "5x6A7x8") == {1: 1, 3: 3, 5: 5}
    assert patience_diff("abcde", "bcdae") == {1: 0, 2: 1, 3: 2, 4: 4}


def test_block_is_not_split_when_source_shares_prefix_or_suffix():
    assert find_aligned_blocks("<cd>", "<ab><cd><ef>") == [(0, 4, 4)]


def test_alignments_are_valid_and_cover_all_common_lines():
    rng = random.Random(0)
    for _ in range(500):
        target, source = (rng.choices(range(12), k=rng.randrange(25)) for _ in range(2))
        matched = [i for _, i in sorted(patience_diff(target, source).items())]
        assert matched == sorted(set(matched))
        covered = []
        for start, source_start, length in find_aligned_blocks(target, source):
            assert (
                target[start : start + length]
                == source[source_start : source_start + length]
            )
            covered += range(start, start + length)
        assert covered == [i for i, line in enumerate(target) if line in source]


def test_removes_duplicate_blocks_including_short_lines_from_later_documents(spark):
    texts = [
        lines(1, "}", "", 2, 3, "The end."),
        lines(4, 1, "  }\r", "", 2, 5, "The end."),
        lines(3, 6, 1, 7, 1, 5),
        lines(8, "}", 8),
    ]
    docs = documents(spark, texts)
    assert collect_sorted(dedup_lines(docs)) == [
        (0, texts[0], [], []),
        (1, lines(4, 5, "The end."), [1, 2, 3, 4], [0]),
        (2, lines(6, 7), [0, 2, 4, 5], [0, 1]),
        (3, texts[3], [], []),
    ]


def test_keeps_boilerplate_and_frequent_passages_only_in_first_document(spark):
    texts = [lines(0, 100 + n, 0) for n in range(50)]
    texts += [lines(200 + n, 1, 2, 3, 4) for n in range(300)] + [
        LONG_TEXT,
        f"A title\n{LONG_TEXT}",
    ]
    expected = [(n, 50, 1, 1, 4) for n in range(51, 350)] + [(351, 350, 1, 0, 3000)]
    boilerplate = [(n, 0, i, i, 1) for n in range(1, 50) for i in (0, 2)]
    assert (
        collect_sorted(find_duplicate_blocks(documents(spark, texts)))
        == boilerplate + expected
    )


def test_deduplicates_short_texts_regardless_of_copy_count(spark):
    texts = [lines(n_copies) for n_copies in (10, 11, 500) for _ in range(n_copies)]
    deduped = dedup_lines(documents(spark, texts)).filter("text <> ''")
    assert collect_sorted(deduped, "doc_id", "text") == [
        (n, texts[n]) for n in (0, 10, 21)
    ]


def test_removes_duplicate_block_whose_lines_first_occur_in_different_documents(spark):
    line_a, line_b = "a" * 25, "b" * 25
    texts = [
        lines(1),
        line_a,
        line_b,
        *[lines(1, "The end.")] * 2,
        *[lines(line_a, "", line_b)] * 2,
    ]
    texts += [lines(line_a, line_b[1:])] * 2
    deduped = collect_sorted(dedup_lines(documents(spark, texts)), "doc_id", "text")
    assert deduped == list(
        enumerate([*texts[:3], "The end.", "", texts[5], "", *texts[7:]])
    )


def test_blocks_shared_with_long_document_have_correct_offsets_and_include_short_lines(
    spark,
):
    # The short lines first occur in document 0, so only alignment can link them to a quotation.
    quotations = [lines("<", 2 * n, 2 * n + 1, ">") for n in range(2000)]
    texts = [
        lines(">", "<"),
        *quotations[:1000],
        "\n".join(quotations),
        *quotations[1000:],
    ]
    expected = [(1001, 1 + n, 4 * n, 0, 4) for n in range(1000)]
    expected += [(2 + n, 1001, 0, 4 * n, 4) for n in range(1000, 2000)]
    assert collect_sorted(find_duplicate_blocks(documents(spark, texts))) == expected


def test_texts_with_few_distinct_short_lines_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [
        "",
        " ",
        *(letter * rng.randint(1, 30) for letter in "abcdefg"),
        "h" * 50,
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.choice([3, 9, 40]))) for _ in range(150)
    ]
    deduped = collect_sorted(
        dedup_lines(documents(spark, texts)), "doc_id", "removed_lines"
    )
    assert deduped == list(enumerate(brute_force(texts)))


def test_limits_source_lines_per_document_for_long_source_with_repeated_header(
    spark, monkeypatch
):
    original_stretches = line_dedup._stretches
    captured_dfs = []

    def spy_stretches(*args):
        captured_dfs.append(original_stretches(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(line_dedup, "_stretches", spy_stretches)
    long_source = lines(*(0 if n % 50 == 0 else n for n in range(5001)))
    texts = [
        long_source,
        *(lines(0, 9000 + n, 1 + n % 49, 4999 - n % 49) for n in range(200)),
    ]
    deduped = dedup_lines(documents(spark, texts)).filter("doc_id > 0")
    assert collect_sorted(deduped, "removed_lines") == [([0, 2, 3],)] * 200
    assert captured_dfs[0].agg(F.sum(size("source"))).first()[0] < 30 * 200


def test_handles_edge_cases_and_empty_input(spark):
    deduped = dedup_lines(make_edge_case_documents(spark))
    assert collect_sorted(deduped, "doc_id", "text") == sorted(
        {**EDGE_CASE_TEXTS, 5: ""}.items()
    )
    assert collect_sorted(dedup_lines(documents(spark, []))) == []


def test_query_removes_all_duplicate_blocks_and_keeps_first_occurrences(spark, tables):
    docs = collect_sorted(Inputs(spark, tables).table("documents"), "doc_id", "text")
    deduped = collect_sorted(
        deduplicated_lines(spark, tables), "doc_id", "text", "removed_lines"
    )
    assert [removed for *_, removed in deduped] == list(
        brute_force(text for _, text in docs)
    )
    seen = set()
    for (_, text), (_, remaining, removed) in zip(docs, deduped, strict=True):
        doc_lines = text.split("\n")
        repeated = {i for i, line in enumerate(doc_lines) if line.strip() in seen}
        assert (
            {i for i in repeated if len(doc_lines[i].strip()) >= 50}
            <= set(removed)
            <= repeated
        )
        assert remaining == "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
        seen.update(map(str.strip, doc_lines))
    assert any(removed for *_, removed in deduped)

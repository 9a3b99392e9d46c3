import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cifrario.llm.packing import best_fit, pack_pieces, assemble_sequences
from cifrario.llm.queries import TOKENIZER, packed_documents
from cifrario.llm.tokens import tokenize_into_pieces
from cifrario.llm.vocabularies import read_vocabulary
from cifrario.sources.inputs import Inputs
from tests.builders import make_df, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_edge_case_documents

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(texts, tokenizer_file, max_tokens):
    tokenizer = Tokenizer.from_str(read_vocabulary(tokenizer_file))
    for doc_id, text in sorted(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            piece_ids = ids[start : start + max_tokens]
            yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


def get_sequence_lengths(packed_df, capacity):
    """Return the sequence lengths, asserting that no sequence has gaps or overlaps or exceeds `capacity`."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("tokenizer", [TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, tokenizer):
    rng = random.Random(0)
    fragments = [*"aZΣςİß7'.,! \t\n\r\v\f\x1c\x85\xa0😀語", chr(0x301), chr(0x2003)]
    fragments += ["'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(600)]
    texts += ["the mark ~ between joined words, and in~side one~"]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), tokenizer, max_tokens=16, end_id=0
    )
    assert collect_sorted(pieces_df) == list(
        reference_pieces(enumerate(texts), tokenizer, 16)
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(make_edge_case_documents(spark), TOKENIZER, 512, end_id=0),
        512,
    )
    unpacked = []
    for _, ids, doc_ids, lengths in assemble_sequences(packed_df).collect():
        bounds = itertools.pairwise(4 * np.cumsum([0, *lengths]))
        unpacked += [
            (doc_id, ids[start:end]) for doc_id, (start, end) in zip(doc_ids, bounds)
        ]
    expected = reference_pieces(EDGE_CASE_TEXTS.items(), TOKENIZER, 512)
    assert sorted(unpacked) == sorted((piece[0], piece[-1]) for piece in expected)
    assert (
        collect_sorted(
            pack_pieces(tokenize_into_pieces(documents(spark, []), TOKENIZER, 8, 0), 8)
        )
        == []
    )


def test_best_fit_selects_fullest_bin_that_fits():
    bin_ids, offsets, bin_loads = best_fit([6, 8, 2, 4, 1], capacity=10)
    assert (list(bin_ids), list(offsets)) == ([0, 1, 1, 0, 4], [0, 0, 8, 6, 0])
    assert list(bin_loads) == [10, 10, 0, 0, 1]


def test_tree_merge_combines_underfilled_bins_across_tasks(spark):
    rng = random.Random(0)
    rows = [(n, 0, rng.randint(1, 9)) for n in range(640)]
    options = {"capacity": 1000, "items_per_task": 10, "fan_in": 4}
    packed_df = pack_pieces(make_df(spark, PIECE_SCHEMA, rows), **options)
    sequence_lengths = get_sequence_lengths(packed_df, 1000)
    assert (
        sum(sequence_lengths) == sum(length for *_, length in rows)
        and len(sequence_lengths) == 4
    )
    shuffled_df = make_df(spark, PIECE_SCHEMA, rows[::-1]).repartition(5)
    assert collect_sorted(pack_pieces(shuffled_df, **options)) == collect_sorted(
        packed_df
    )


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=None
        )
        if best_load is None:
            bin_loads.append(length)
        else:
            bin_loads[bin_loads.index(best_load)] += length
    return sorted(bin_loads)


def test_single_task_matches_reference_and_multiple_tasks_leave_no_mergeable_bins(
    spark,
):
    rng = random.Random(1)
    lengths = [min(100, int(rng.expovariate(1 / 30)) + 1) for _ in range(1500)]
    pieces_df = make_df(
        spark, PIECE_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    expected = reference_best_fit(lengths, 100)
    assert sorted(get_sequence_lengths(pack_pieces(pieces_df, 100), 100)) == expected
    bin_loads = sorted(
        get_sequence_lengths(pack_pieces(pieces_df, 100, items_per_task=10), 100)
    )
    assert bin_loads[0] + bin_loads[1] > 100 and len(bin_loads) < 1.08 * len(expected)


def test_assemble_sequences_deduplicates_pieces(spark):
    pieces_df = make_df(
        spark,
        f"{PIECE_SCHEMA}, ids binary",
        [(1, 0, 1, b"aaaa")] * 2 + [(2, 0, 1, b"bbbb")],
    )
    assert collect_sorted(
        assemble_sequences(pack_pieces(pieces_df, 2)), "ids", "doc_ids"
    ) == [(b"aaaabbbb", [1, 2])]


def test_preserves_unmergeable_bins(spark):
    pieces_df = make_df(spark, PIECE_SCHEMA, [(n, 0, 6) for n in range(200)])
    assert (
        get_sequence_lengths(pack_pieces(pieces_df, 10, items_per_task=20), 10)
        == [6] * 200
    )


def test_handles_edge_case_pieces(spark):
    rows = [(1, 0, 5), (1, 0, 5), (2, 0, 5), (None, 0, 1), (3, None, 1), (4, 0, None)]
    pieces_df = make_df(spark, PIECE_SCHEMA, rows).selectExpr(
        "*", "7 AS bin", "8 AS task", "9 AS offset"
    )
    packed_rows = collect_sorted(
        pack_pieces(pieces_df, 10), "doc_id", "bin", "task", "sequence_id", "offset"
    )
    assert packed_rows == [(1, 7, 8, 0, 0), (1, 7, 8, 0, 0), (2, 7, 8, 0, 5)]
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(pieces_df, 4)


def test_query_matches_reference_with_near_optimal_density(spark, tables):
    packed_df = packed_documents(spark, tables)
    texts = collect_sorted(Inputs(spark, tables).table("documents"), "doc_id", "text")
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(texts, TOKENIZER, 2048)
    ]
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == expected
    assert np.mean(get_sequence_lengths(packed_df, 2048)) > 0.99 * 2048

import re
from collections import Counter
from functools import partial, reduce

import pytest
import xxhash
from pyspark.sql.functions import size

from cifrario.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)


def compute_similarities(spark, text, other_texts, **options):
    pairs = make_df(
        spark,
        "n int, a string, b string",
        [(n, text, b) for n, b in enumerate(other_texts)],
    )
    fingerprinted = with_fingerprint(
        with_fingerprint(pairs, "a", "a", **options), "b", "b", **options
    )
    return [
        score
        for _, score in collect_sorted(
            fingerprinted.select("n", fingerprint_similarity("a", "b"))
        )
    ]


def rehash(hash_value: int, salt: int) -> int:
    seed = xxhash.xxh64_intdigest((hash_value >> 28 << 28).to_bytes(8, "little"), 42)
    return xxhash.xxh64_intdigest(salt.to_bytes(4, "little"), seed)


def reference_minimal_kmers(text, kmer_words, kmers_per_slot, n_slots):
    """Return each slot's lowest-ranked k-mer hashes in text order, using a full sort per slot.

    Repeated k-mers are distinguished by their occurrence number.
    """
    words = text.split()
    occurrences = Counter()
    hashes = []
    for i in range(len(words)):
        kmer = tuple(words[i : i + kmer_words])
        kmer_hash = reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word, seed), kmer, 42
        )
        hashes.append(rehash(kmer_hash, occurrences[kmer]))
        occurrences[kmer] += 1

    def rank(slot, hash_value):
        distance = (hash_value - (slot << 64) // n_slots - (1 << 63)) % (1 << 64)
        return (0, distance) if distance < 1 << 60 else (1, rehash(hash_value, slot))

    min_hashes = [
        sorted(hashes, key=partial(rank, slot))[:kmers_per_slot]
        for slot in range(n_slots)
    ]
    return [tuple(sorted(slot_hashes, key=hashes.index)) for slot_hashes in min_hashes]


@pytest.mark.parametrize("shape", [(1, 3, 16), (2, 2, 128)])
def test_slots_match_iff_ordered_minimal_kmers_match(spark, shape):
    texts = [generate_text(n, 3 + n, syllables="a") for n in range(60)]
    fingerprinted = with_fingerprint(
        documents(spark, texts), "text", "fingerprint", *shape
    )
    pairs = {
        (value, slot_kmers)
        for text, values in collect_sorted(fingerprinted, "text", "fingerprint")
        for slot_kmers, value in zip(
            enumerate(reference_minimal_kmers(text, *shape)), values, strict=True
        )
    }
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({slot_kmers for _, slot_kmers in pairs})
    )
    assert 100 < len(pairs) < 60 * shape[-1]


def test_short_texts_with_same_first_half_almost_always_share_a_slot(spark):
    rows = [
        [
            f"{generate_text(n, 6)} {generate_text(n + offset, 6)}"
            for offset in (1000, 2000)
        ]
        for n in range(300)
    ]
    pairs = make_df(spark, "a string, b string", rows)
    fingerprinted = with_fingerprint(with_fingerprint(pairs, "a", "a"), "b", "b")
    assert (
        collect_sorted(fingerprinted.select(fingerprint_similarity("a", "b"))).count(
            (0,)
        )
        <= 9
    )


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(0, 2000)
    scores = compute_similarities(
        spark, text, [edited(text, rate, 1) for rate in (0, 0.02, 0.1, 0.3, 1)]
    )
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and scores == sorted(set(scores), reverse=True)
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    first = generate_text(0, 500)
    second = generate_text(1, 500)
    variants = [f"{second} {first}", f"{first} {second} " * 3]
    swapped, repeated = compute_similarities(spark, f"{first} {second}", variants)
    assert 0.35 < swapped < 0.65 and 0.03 < repeated < 0.25


def test_scripts_without_spaces_are_compared_by_character(spark):
    text = "".join(chr(0x4E00 + n) for n in range(500))
    assert 0.8 < compute_similarities(spark, text, [text[:-10]])[0] < 1


def test_handles_edge_cases_and_preserves_input_columns(spark):
    docs = make_edge_case_documents(spark)
    fingerprinted = with_fingerprint(docs).filter(size("fingerprint") == 128)
    assert collect_sorted(fingerprinted.drop("fingerprint")) == collect_sorted(docs)
    hex_by_id = dict(
        collect_sorted(
            fingerprinted.select("doc_id", fingerprint_to_hex("fingerprint"))
        )
    )
    assert all(re.fullmatch("[0-9a-f]{1024}", digest) for digest in hex_by_id.values())
    assert hex_by_id[1] == hex_by_id[2] == hex_by_id[3] and hex_by_id[4] == hex_by_id[5]
    assert len(set(hex_by_id.values())) == len(dict(EDGE_CASE_ROWS)) - 3
    assert not re.search(
        "Python|Arrow|Exchange", fingerprinted._jdf.queryExecution().toString()
    )
    assert collect_sorted(with_fingerprint(docs.limit(0))) == []

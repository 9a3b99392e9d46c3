"""Order MinHash fingerprints (Marçais et al., 2019), using only built-in Spark functions.

Plain MinHash treats a text as a set. Here the k-mers (runs of k words) are numbered by occurrence,
so repeats count, and each slot hashes its few minimal k-mers in text order. Two texts match in a
slot only if they share those k-mers in the same order, so the fraction of matching slots decreases
with edit distance.

Each k-mer is hashed once onto a hash ring. Slot `s` ranks the hashes by distance from the `s`-th of
a set of evenly spaced points, so its minimal k-mers are that point's successors and one sort serves
all slots. This ordering applies only within a short arc; the rest of the ring is ranked by a
slot-specific hash. Long texts never need this fallback. For short texts, it prevents all slots from
selecting the same few pairs of adjacent hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    col,
    get,
    inline,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
    zip_with,
)

from cifrario.llm.corpus import text_or_empty

# Longs sort fastest, so each k-mer is packed into one: its hash, with its position in the low bits.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Number of distinct hash values on the ring and in a slot's arc.
_HASH_RING_SIZE = 1 << (64 - _POSITION_BITS)
_HASH_ARC_SIZE = _HASH_RING_SIZE // 16
# Scripts without spaces are tokenized per character: Thai to Myanmar, Khmer, and CJK.
_UNSPACED_CHAR_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF"
_WORD_PATTERN = f"[^\\s{_UNSPACED_CHAR_RANGES}]+|\\S"


def with_fingerprint(
    rows: DataFrame,
    text: Column | str = "text",
    name: str = "fingerprint",
    kmer_words: int = 2,
    tuple_size: int = 2,
    num_slots: int = 128,
) -> DataFrame:
    """Add or replace column `name` with a fingerprint of `num_slots` integers, without a shuffle.

    Texts that are identical or differ only in whitespace have the same fingerprint. Trailing words
    start shorter k-mers, so every word contributes even in very short texts. Null, empty and blank
    texts share one fingerprint. All rows and other columns are preserved, so empty input returns no
    rows. Long texts are not truncated; a text with more than 2 ** 28 words overflows the position
    bits and raises an error.
    """
    words = col("words")
    kmers = col("kmers")
    ranked = col("ranked")

    def encode_kmer(word: Column, position: Column) -> Column:
        next_words = [get(words, position + offset) for offset in range(1, kmer_words)]
        return _pack_hash_and_position(xxhash64(word, *next_words), position)

    def rehash_with_occurrence(kmer: Column, index: Column) -> Column:
        """Rehash a k-mer with its occurrence number.

        Equal k-mers are adjacent and in text order, so that number is the offset from the first.
        """
        kmer_hash = kmer.bitwiseAND(~_POSITION_MASK)
        occurrence = when(
            get(kmers, index - 1) >= kmer_hash, index - _count_below(kmers, kmer_hash)
        )
        return _pack_hash_and_position(
            xxhash64(kmer_hash, occurrence.otherwise(0)),
            kmer.bitwiseAND(_POSITION_MASK),
        )

    def compute_slot(start_index: Column, slot_index: Column) -> Column:
        def ring_distance(kmer: Column) -> Column:
            start = shiftright(get(ring_points, slot_index), _POSITION_BITS)
            return (shiftright(kmer, _POSITION_BITS) - start).bitwiseAND(
                _HASH_RING_SIZE - 1
            )

        def build_sort_key(kmer: Column, index: Column) -> Column:
            slot_hash = xxhash64(kmer.bitwiseAND(~_POSITION_MASK), slot_index)
            fallback_rank = _HASH_ARC_SIZE + shiftrightunsigned(
                slot_hash, _POSITION_BITS + 2
            )
            rank = when(
                ring_distance(kmer) < _HASH_ARC_SIZE, ring_distance(kmer)
            ).otherwise(fallback_rank)
            return _pack_hash_and_position(shiftleft(rank, _POSITION_BITS), index)

        def hash_lowest_ranked(sorted_keys: Column) -> Column:
            indices = [
                key.bitwiseAND(_POSITION_MASK).cast("int")
                for key in take_from_ring(sorted_keys, lit(0))
            ]
            return hash_in_text_order(
                [get(ranked, index) for index in indices], slot_index
            )

        nearest = take_from_ring(ranked, start_index)
        in_arc = (size(ranked) >= tuple_size) & (
            ring_distance(nearest[-1]) < _HASH_ARC_SIZE
        )
        fallback = transform(
            array(sort_array(transform(ranked, build_sort_key))), hash_lowest_ranked
        )[0]
        return when(in_arc, hash_in_text_order(nearest, slot_index)).otherwise(fallback)

    def take_from_ring(ring: Column, start_index: Column) -> list[Column]:
        return [
            get(ring, try_mod(start_index + offset, size(ring)))
            for offset in range(tuple_size)
        ]

    def hash_in_text_order(min_kmers: list[Column], slot_index: Column) -> Column:
        by_position = [
            struct(
                kmer.bitwiseAND(_POSITION_MASK).alias("position"),
                shiftright(kmer, _POSITION_BITS).alias("content"),
            )
            for kmer in min_kmers
        ]
        return F.hash(slot_index, sort_array(array(by_position))["content"])

    arc_starts = [
        i * _HASH_RING_SIZE // num_slots - _HASH_RING_SIZE // 2
        for i in range(num_slots)
    ]
    ring_points = lit([start << _POSITION_BITS for start in arc_starts])
    too_long_error = raise_error("A text has too many words for a fingerprint.")
    word_count = when(size(words) <= _POSITION_MASK + 1, size(words)).otherwise(
        too_long_error
    )
    exponents = sequence(length(F.bin(word_count)) - 1, lit(0))
    search_steps = transform(
        exponents, lambda bit: call_function("shiftleft", lit(1), bit)
    )
    start_indices = transform(ring_points, lambda point: _count_below(ranked, point))
    return (
        rows.select(
            struct("*").alias("row"),
            regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .withColumns(
            {"steps": search_steps, "kmers": sort_array(transform(words, encode_kmer))}
        )
        .withColumn("ranked", sort_array(transform(kmers, rehash_with_occurrence)))
        # Unpack with a generator so that Spark does not inline these expressions into a later filter.
        .select(
            inline(
                array(
                    col("row").withField(
                        f"`{name}`", transform(start_indices, compute_slot)
                    )
                )
            )
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, 0 for unrelated ones."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return size(matches) / size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a hex string with eight digits per slot."""

    def slot_to_hex(slot: Column) -> Column:
        return lpad(F.hex(slot.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")

    return lower(array_join(transform(fingerprint, slot_to_hex), ""))


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position.cast("long"))


def _count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than `value` using binary search.

    Requires a `steps` column holding descending powers of two.
    """

    def advance(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return aggregate("steps", lit(0), advance)

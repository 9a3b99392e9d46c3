"""Array helpers for tasks: bounded slices of Arrow batches, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The code points of scripts without spaces: Thai to Myanmar, Khmer, and CJK.
UNSPACED_SCRIPTS = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF))

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))

# Byte translations that turn everything between words into spaces.
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_NON_ALPHANUMERIC_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)


class WordSpans(NamedTuple):
    """Word `w` is `data[starts[w]:ends[w]]`; text `t` has words `bounds[t]` to `bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        sums = mix64(eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long = np.flatnonzero(lengths > 8)
        if len(long):
            owner, step = enumerate_runs((lengths[long] - 1) // 8)
            at = self.starts[long][owner] + 8 * (step + 1)
            rest = (
                eights[at] & _LOW_BYTE_MASKS[np.minimum(self.ends[long][owner] - at, 8)]
            )
            placed = mix64(mix64(rest) + step.astype(np.uint64))
            sums[long] += np.add.reduceat(placed, np.flatnonzero(step == 0))
        return mix64(sums + lengths.astype(np.uint64))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = 1 << 19
) -> Iterator[tuple[slice, pa.Array]]:
    """Cut `texts` into runs of whole texts that fit the processor's cache; null becomes empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    # Every text counts for something, so that a run of empty ones is bounded too.
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 128)
    first = 0
    while first < len(texts):
        limit = max_bytes + (ends[first - 1] if first else 0)
        stop = max(first + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(first, stop), texts[first:stop]
        first = stop


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Strings or binaries, none of them null, laid end to end; and their `run_bounds`."""
    if not len(values):
        return b"", np.zeros(1, dtype=np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """The runs of characters between ASCII white space."""
    return _split_words(*_translate_and_pad(texts, _WHITESPACE_TO_SPACE))


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """The runs of letters and digits in lower case, and each character of `UNSPACED_SCRIPTS`."""
    data, offsets = normalize_to_bytes(texts)
    leads = np.flatnonzero(data & 0xF0 == 0xE0)
    first, second, third = (data[leads + ahead].astype(np.int32) for ahead in range(3))
    code = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    in_script = [(low <= code) & (code <= high) for low, high in UNSPACED_SCRIPTS]
    single = leads[np.any(in_script, axis=0)]
    if not len(single):
        return _split_words(data, offsets)
    blanked = data.copy()
    blanked[np.concatenate([single, single + 1, single + 2])] = _SPACE
    spaced = _split_words(blanked, offsets)
    starts = np.union1d(spaced.starts, single)
    ends = np.union1d(spaced.ends, single + 3)
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case with spaces for punctuation, and where each text starts."""
    data, offsets = _translate_and_pad(pc.utf8_lower(texts), _NON_ALPHANUMERIC_TO_SPACE)
    # In UTF-8, Latin-1 signs start with C2, general punctuation with E2 80, CJK's with E3 80.
    leads = np.flatnonzero(data >= 0xC2)
    two = leads[data[leads] == 0xC2]
    three = leads[(data[leads] & 0xFE == 0xE2) & (data[leads + 1] == 0x80)]
    data[np.concatenate([two, two + 1, three, three + 1, three + 2])] = _SPACE
    return data, offsets


def ngram_hashes(
    words: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per word, a hash of the next `n` words of its text, and whether there are that many."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    grams = words.copy()
    for ahead in range(1, min(n, len(words))):
        head = grams[:-ahead]
        np.copyto(
            head, head * _HASH_MULTIPLIER + words[ahead:], where=left[:-ahead] > ahead
        )
    return mix64(grams), left >= n


def span_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """A hash of each `values[start:stop]`, the same wherever that sequence stands."""
    powers = np.cumprod(np.full(len(values), _HASH_MULTIPLIER))
    sums = np.insert(np.cumsum(values * powers), 0, 0)
    return mix64(
        (sums[stops] - sums[starts])
        * np.cumprod(np.full(len(values), _HASH_MULTIPLIER_INVERSE))[starts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths laid end to end: each element's run, and its place in it."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Recut batches that are sorted by the integer `key` so that no group spans two of them."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        if last_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _translate_and_pad(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """The translated bytes of a slice, with a space before each text and eight after the last."""
    nothing, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    _, offsets, content = pc.binary_join_element_wise(nothing, texts, space).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = bytearray(content[: offsets[-1]]).translate(translation) + b" " * 8
    return np.frombuffer(data, np.uint8), offsets


def _split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    inside = data != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))

"""Tokenize documents and cut them into pieces that fit a training sequence."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cifrario.llm.arrays import enumerate_runs, lengths_to_offsets, iter_text_slices
from cifrario.llm.corpus import select_unique_texts
from cifrario.llm.vocabularies import read_vocabulary

_MAX_CACHED_BYTES = 16 << 20
_SLICE_BYTES, _JOINED_BYTES = 5 << 20, 64 << 10
# A word that is seldom part of another; it separates words that are encoded in one go.
_SENTINEL = "~"
# A tokenizer that encodes this as it encodes the words on their own ignores white space.
_PROBE_TEXT = "It's  one,\ttwo\r\nand 12 3 . . \u0301e\v\fend of the line "


class _Encoder:
    """Encodes texts; if the tokenizer ignores white space, it sees each distinct word only once."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole = self._encode(pa.array([_PROBE_TEXT]))
        split = self._encode(pa.array(_PROBE_TEXT.split()))
        self._by_word = whole.flatten() == split.flatten()
        [self._mark] = self._encode(pa.array([_SENTINEL])).to_pylist()
        self._words = pa.array([], pa.large_string())
        self._ids = self._encode(self._words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's."""
        if not self._by_word:
            encoded = self._encode(texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        encoded = self._look_up(coded.dictionary).take(coded.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.take(words.offsets).to_numpy(),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. New words are remembered as long as there is room."""
        wanted = pc.index_in(self._words, value_set=words)
        rows = np.full(len(words), -1)
        rows[wanted.drop_null().to_numpy()] = pc.indices_nonzero(
            wanted.is_valid()
        ).to_numpy()
        new = words.filter(rows < 0)
        rows[rows < 0] = len(self._words) + np.arange(len(new))
        encoded = [
            self._encode_joined(part)
            for _, part in iter_text_slices(new, _JOINED_BYTES)
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        if ids.nbytes + self._words.nbytes + new.nbytes <= _MAX_CACHED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new]), ids
        return ids.take(rows)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode words as one text, which is cheaper, unless the marks cannot be told apart."""
        text = f" {_SENTINEL} ".join([*words.to_pylist(), ""])
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, dtype=np.uint32)
        marks = np.flatnonzero(np.isin(ids, self._mark))
        if len(self._mark) != 1 or len(marks) != len(words):
            return self._encode(words)
        bounds = np.append(0, marks - np.arange(len(marks)))
        return pa.ListArray.from_arrays(bounds, np.delete(ids, marks))

    def _encode(self, texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.uint32())
        parts = [pa.array([], kind)]
        for _, part in iter_text_slices(texts):
            encoded = self._tokenizer.encode_batch_fast(
                part.to_pylist(), add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encoded], kind))
        return pa.concat_arrays(parts)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str | Path, max_tokens: int, end_id: int
) -> DataFrame:
    """Return doc_id, piece (from 0), start, length and ids (little-endian unsigned 32-bit).

    A document is its ids under the `tokenizer` file followed by `end_id`. Only one of more than
    `max_tokens` is cut, into pieces of that length and a rest; `start` counts the earlier ids.
    A null or empty text is just `end_id`, rows without an id are left out, and rows that share an
    id are one document. An empty table gives no rows.
    """
    # A worker keeps a broadcast between tasks, and with it the words that it has encoded.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_vocabulary(tokenizer)}
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = _Encoder(shared.value["definition"])
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, bounds = shared.value["encoder"](texts)
                pa.default_memory_pool().release_unused()
                content = np.insert(ids, bounds[1:], end_id).astype("<u4").tobytes()
                totals = np.diff(bounds).astype(np.int64) + 1
                text, piece = enumerate_runs(-(-totals // max_tokens))
                lengths = np.minimum(max_tokens, totals[text] - piece * max_tokens)
                spans = itertools.pairwise((4 * lengths_to_offsets(lengths)).tolist())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(text).cast(pa.int64()),
                        "piece": piece.astype(np.int32),
                        "start": piece * max_tokens,
                        "length": lengths,
                        "ids": pa.array(
                            [content[start:end] for start, end in spans], pa.binary()
                        ),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_unique_texts(docs).mapInArrow(cut, schema)

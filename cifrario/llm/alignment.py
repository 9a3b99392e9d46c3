"""Sequence alignment over hashes: patience diff for lines, Smith-Waterman for words."""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Smith-Waterman scores. A span scores positively when more than a third of it matches.
MATCH, MISMATCH, GAP = 2, -1, -1


class Block(NamedTuple):
    start: int
    source_start: int
    length: int


def find_aligned_blocks(lines: Sequence[int], source: Sequence[int]) -> list[Block]:
    """Return the maximal blocks of `lines` that align with identical blocks of `source`.

    A diff preserves the order of both sequences, so it misses moved or duplicated blocks.
    A second pass aligns those by seeding on their rarest line and extending in both directions.
    """
    matches = patience_diff(lines, source)
    counts = Counter(source)
    source_positions = {line: pos for pos, line in enumerate(source)}
    seeds = [
        pos
        for pos, line in enumerate(lines)
        if pos not in matches and line in source_positions
    ]
    for seed in sorted(seeds, key=lambda pos: counts[lines[pos]]):
        if seed in matches:
            continue
        offset = source_positions[lines[seed]] - seed
        start = max(0, -offset)
        stop = min(len(lines), len(source) - offset)
        for scan_range in range(seed, stop), range(seed - 1, start - 1, -1):
            for pos in scan_range:
                if pos in matches or lines[pos] != source[pos + offset]:
                    break
                matches[pos] = pos + offset

    blocks: list[Block] = []
    for pos, source_pos in sorted(matches.items()):
        if matches.get(pos - 1) == source_pos - 1:
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(Block(pos, source_pos, 1))
    return blocks


def patience_diff(left_seq: Sequence[int], right_seq: Sequence[int]) -> dict[int, int]:
    """Map positions in `left_seq` to positions of equal elements in `right_seq`, preserving order.

    The anchors are the longest common subsequence of the elements that are unique on both sides.
    Each anchor is extended over its matching neighbors, and the remaining gaps are diffed the same
    way. The common prefix and suffix are matched last, so they never shorten an anchor's block.
    """
    matches: dict[int, int] = {}

    def consume_matches(end: int, left: range, right: range) -> tuple[range, range]:
        rest = slice(1, None) if end == 0 else slice(-1)
        while left and right and left_seq[left[end]] == right_seq[right[end]]:
            matches[left[end]] = right[end]
            left, right = left[rest], right[rest]
        return left, right

    gaps = [(range(len(left_seq)), range(len(right_seq)))]
    while gaps:
        left, right = gaps.pop()
        if left.start - 1 in matches:
            left, right = consume_matches(0, left, right)
        if left.stop in matches:
            left, right = consume_matches(-1, left, right)
        if not (left and right):
            continue
        right_unique = _index_unique_values(right_seq, right)
        left_unique = (
            _index_unique_values(left_seq, left).items() if right_unique else []
        )
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[value])
                for value, pos in left_unique
                if value in right_unique
            ]
        )
        for left_pos, right_pos in anchors:
            matches[left_pos] = right_pos
            gaps.append((range(left.start, left_pos), range(right.start, right_pos)))
            left, right = range(left_pos + 1, left.stop), range(
                right_pos + 1, right.stop
            )
        if anchors:
            gaps.append((left, right))
        else:
            consume_matches(-1, *consume_matches(0, left, right))
    return matches


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and that alignment's start and end in `passage`."""
    start, byte_remainder = divmod(
        passage.tobytes().find(item.tobytes()), passage.itemsize
    )
    if start >= 0 and not byte_remainder:
        return MATCH * len(item), start, start + len(item)
    score, item_end, end = _find_max_score_cell(item, passage)
    # Align the reversed prefixes to find the start without storing a traceback matrix.
    _, _, length = _find_max_score_cell(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_max_score_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    best = 0, 0, 0
    for row_idx, row in enumerate(_iter_score_rows(item, passage), start=1):
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, col_idx
    return best


def _iter_score_rows(item: np.ndarray, passage: np.ndarray) -> Iterator[np.ndarray]:
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    gap_penalties = GAP * np.arange(len(passage) + 1)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # The gap penalty is linear, so horizontal gaps reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        yield row


def _index_unique_values(values: Sequence[int], positions: range) -> dict[int, int]:
    counts = Counter(values[positions.start : positions.stop])
    return {values[pos]: pos for pos in positions if counts[values[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    chain, subsequence = chains[-1], []
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]

"""Byte-pair merging by priority: pop the adjacent pair of lowest rank (the
leftmost among equals), join it, relink its neighbours, until no pair is left.

Short pieces are merged side by side: row ``i`` of a few arrays holds one
piece's linked list and pair ranks, and each round pops one pair of every
row. Long pieces use a heap of their own, so a text without any white space
costs n log n and not n squared.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.arrow_text import bytes_of
from linkrank.llm.bpe_vocabulary import Vocabulary

NONE = np.int32(2**31 - 1)
WIDTHS = (4, 8, 12, 16, 24, 40)
ROWS = 1 << 16


def pair_ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rank of each pair of ids, or NONE where the vocabulary has no merge."""
    keys = (left.astype(np.int64) << 20) + right
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return np.where(vocabulary.pairs[at] == keys, vocabulary.pair_rank[at], NONE)


def merge_pieces(vocabulary: Vocabulary, pieces: pa.Array,
                 with_ids: bool = True) -> tuple[np.ndarray, list[np.ndarray] | None]:
    """Number of tokens of each piece, and their ids if asked for."""
    data, offsets = bytes_of(pieces)
    lengths = np.diff(offsets)
    counts = np.zeros(len(lengths), np.int64)
    ids: list | None = [None] * len(lengths) if with_ids else None
    low = 0
    for width in WIDTHS:
        rows = np.flatnonzero((lengths > low) & (lengths <= width))
        for part in np.array_split(rows, len(rows) // ROWS + 1):
            if len(part):
                _merge_rows(vocabulary, data, offsets, part, width, counts, ids)
        low = width
    for i in np.flatnonzero(lengths > low):
        symbols = vocabulary.first[data[offsets[i]:offsets[i + 1]]].tolist()
        symbols[-1] = int(vocabulary.last[data[offsets[i + 1] - 1]])
        merged = merge_long(vocabulary, symbols)
        counts[i] = len(merged)
        if with_ids:
            ids[i] = np.array(merged, np.uint32)
    for piece, special_id in vocabulary.special.items():
        for i in np.flatnonzero(pc.equal(pieces, piece)):
            counts[i] = 1
            if with_ids:
                ids[i] = np.array([special_id], np.uint32)
    return counts, ids


def _merge_rows(vocabulary, data, offsets, rows, width, counts, ids) -> None:
    n = len(rows)
    length = (offsets[rows + 1] - offsets[rows]).astype(np.int64)
    column = np.arange(width)
    at = np.minimum(offsets[rows][:, None] + column, len(data) - 1)
    # One spare column takes the writes of rows that have no neighbour there.
    symbol = np.zeros((n, width + 1), np.int32)
    symbol[:, :width] = vocabulary.first[data[at]]
    every = np.arange(n)
    symbol[every, length - 1] = vocabulary.last[data[offsets[rows + 1] - 1]]
    rank = np.full((n, width + 1), NONE, np.int32)
    inside = column[:-1] < length[:, None] - 1
    rank[:, :width - 1][inside] = pair_ranks(
        vocabulary, symbol[:, :width - 1][inside], symbol[:, 1:width][inside])
    after = np.tile(np.arange(1, width + 2, dtype=np.int8), (n, 1))
    after[every, length - 1] = width
    before = np.tile(np.arange(-1, width, dtype=np.int8), (n, 1))
    before[:, 0] = width
    alive = np.zeros((n, width + 1), bool)
    alive[:, :width] = column < length[:, None]
    merges = np.zeros(n, np.int64)
    active = every
    while len(active):
        first = rank[active].argmin(1)
        best = rank[active, first]
        some = best != NONE
        active, first, best = active[some], first[some], best[some]
        if not len(active):
            break
        second = after[active, first]
        third = after[active, second]
        previous = before[active, first]
        joined = vocabulary.merged[best]
        symbol[active, first] = joined
        alive[active, second] = False
        rank[active, second] = NONE
        after[active, first] = third
        before[active, third] = first
        merges[active] += 1
        right = third != width
        new = np.full(len(active), NONE, np.int32)
        new[right] = pair_ranks(vocabulary, joined[right], symbol[active[right], third[right]])
        rank[active, first] = new
        left = previous != width
        rank[active[left], previous[left]] = pair_ranks(
            vocabulary, symbol[active[left], previous[left]], joined[left])
    counts[rows] = length - merges
    if ids is not None:
        flat = symbol[alive].astype(np.uint32)
        ends = np.cumsum(length - merges)
        for row, start, end in zip(rows.tolist(), (ends - length + merges).tolist(), ends.tolist()):
            ids[row] = flat[start:end]


def merge_long(vocabulary: Vocabulary, symbols: list[int]) -> list[int]:
    """Merge one piece with a heap of pairs and a linked list of symbols."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    start = np.array(symbols)
    ranks = pair_ranks(vocabulary, start[:-1], start[1:]).tolist()
    heap = [(r, i, symbols[i], symbols[i + 1]) for i, r in enumerate(ranks) if r != NONE]
    heapq.heapify(heap)
    known: dict[tuple[int, int], int] = {}

    def push(i: int, j: int) -> None:
        pair = (symbols[i], symbols[j])
        if pair not in known:
            known[pair] = int(pair_ranks(vocabulary, np.array(pair[:1]), np.array(pair[1:]))[0])
        if known[pair] != NONE:
            heapq.heappush(heap, (known[pair], i, *pair))

    while heap:
        r, i, a, b = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= n or symbols[j] != b:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j] = int(vocabulary.merged[r]), -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
            push(i, after[i])
        if before[i] >= 0:
            push(before[i], i)
    return [s for s in symbols if s >= 0]

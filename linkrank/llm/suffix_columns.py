"""Sorts the suffixes of many short strings at once, one column at a time.

The strings are lined up at their anchors. From the last column to the first,
each round puts one more symbol before every string's suffix: a stable sort by
the symbols that stand before the sorted suffixes (their Burrows-Wheeler column)
gives the new order, and the common prefixes of neighbours grow by one or are
cut to zero. Suffixes with SPAN symbols in common then lie side by side.
"""

from __future__ import annotations

import numpy as np

from linkrank.llm.anchors import CHOICE, SPAN

COLUMNS = CHOICE - 1 + SPAN
#: Stands where a string has no symbol; no UTF-8 text has this byte.
NOTHING = 255


def repeated_starts(symbols: np.ndarray, begin: np.ndarray, count: np.ndarray,
                    docs: np.ndarray) -> np.ndarray:
    """Which strings of SPAN bytes also start in a smaller document.

    ``symbols`` has a row per column and a column per string; string ``i`` holds
    ``count[i]`` starts from column ``begin[i]`` on. The result has a row for each
    of the first CHOICE columns."""
    n = symbols.shape[1]
    found = np.zeros((CHOICE, n), bool)
    order = np.arange(n)
    common = np.zeros(n, np.uint8)
    for column in range(COLUMNS - 1, -1, -1):
        before = symbols[column][order]
        moved = np.argsort(before, kind="stable")
        before = before[moved]
        longer = lowest_between(common, moved[:-1], moved[1:]) + np.uint8(1)
        common = np.zeros(n, np.uint8)
        common[1:] = np.where(before[1:] == before[:-1], longer, 0)
        order = order[moved]
        if column < CHOICE:
            groups = np.flatnonzero(common < SPAN)
            doc = docs[order]
            first = np.repeat(np.minimum.reduceat(doc, groups), np.diff(np.r_[groups, n]))
            found[column, order] = doc > first
            found[column] &= (begin <= column) & (column < begin + count)
    return found


def lowest_between(values: np.ndarray, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Lowest value over places ``after + 1`` to ``upto``, where that is a range;
    anything elsewhere."""
    length = np.maximum(upto - after, 1)
    level = np.frexp(length)[1] - 1
    table = np.zeros((int(level.max(initial=0)) + 1, len(values)), np.uint8)
    table[0] = values
    for k in range(1, len(table)):
        half = 1 << (k - 1)
        np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
    last = upto - (1 << level) + 1
    return np.minimum(table[level, np.minimum(after + 1, len(values) - 1)], table[level, np.maximum(last, 0)])

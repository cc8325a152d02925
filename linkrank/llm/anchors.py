"""Cuts texts into fragments at places that depend on nothing but nearby text.

Every string of SPAN bytes has an anchor: of the strings of ANCHOR bytes inside
it, the leftmost one with the lowest hash. Equal strings have equal anchors at
equal distances, wherever they occur, so it is enough to compare strings with
the same anchor. Neighbouring strings mostly share theirs and travel together
as one fragment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPAN, ANCHOR = 50, 24
#: Anchors to choose from in a string.
CHOICE = SPAN - ANCHOR + 1
PLACE_BITS = np.uint64((1 << 30) - 1)
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
OF_BYTE = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Fragments:
    """``begin`` to ``end``: places where a string starts whose anchor lies at
    ``anchor``. ``key`` hashes the anchor's bytes, ``whole`` all of the fragment's
    bytes, which end SPAN - 1 after the last start. ``owner``: number of the text."""

    begin: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    whole: np.ndarray
    owner: np.ndarray


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(29)


def fragments(data: np.ndarray, offsets: np.ndarray) -> Fragments:
    """The fragments of texts that lie one after another in ``data``."""
    if len(data) < SPAN:
        none = np.zeros(0, np.int64)
        return Fragments(none, none, none, none.view(np.uint64), none.view(np.uint64), none)
    back = np.full(len(data) + 1, BACK)
    back[0] = 1
    np.cumprod(back, out=back)
    total = np.full(len(data) + 1, STEP)
    total[0] = 1
    np.cumprod(total, out=total)
    total[1:] = OF_BYTE[data] * total[:-1]
    total[0] = 0
    np.cumsum(total, out=total)
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * back[:len(data) - ANCHOR + 1])
    lowest = hashes & ~PLACE_BITS
    lowest |= np.arange(len(lowest), dtype=np.uint64)
    width = 1
    while width < CHOICE:
        more = min(width, CHOICE - width)
        lowest = np.minimum(lowest[:-more], lowest[more:])
        width += more
    anchor = (lowest & PLACE_BITS).astype(np.int64)
    # A string may not reach into the next text.
    inside = np.ones(len(anchor) + 1, bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[max(a, b - SPAN + 1):b] = False
    inside[-1] = False
    changes = anchor[1:] != anchor[:-1]
    begin = np.flatnonzero(inside[:-1] & np.r_[True, changes | ~inside[:-2]])
    end = np.flatnonzero(inside[:-1] & np.r_[changes | ~inside[1:-1], True]) + 1
    anchor = anchor[begin]
    whole = mix((total[end + SPAN - 1] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))
    return Fragments(begin, end, anchor, hashes[anchor], whole,
                     np.searchsorted(offsets, begin, "right") - 1)

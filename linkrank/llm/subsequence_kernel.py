"""A string kernel on gapped letter triples, and a support vector machine on it.

Two words are alike as far as they share triples of letters in order, with up
to two others between them; each letter in between halves a triple's weight. An
insult with a letter put in, left out or starred therefore stays close to the
plain one. Kernel values against a few landmark words (Nyström's method) make
ordinary vectors, on which a linear machine is trained. Its decision is a
weighted sum of landmark kernels, and so itself a table of triple weights: that
table scores any number of words without meeting a landmark again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from linkrank.llm.arrow_text import bytes_of

#: 1 to 26 are letters, 27 to 42 bytes of other scripts by their last four bits, and 43
#: and 44 a word's edges.
START, END, SYMBOLS = 43, 44, 45
GAP_WEIGHT = 0.5
#: Distances of the second and third letter from the first.
SHAPES = tuple((j, k) for k in range(2, 5) for j in range(1, k))


def _letters() -> np.ndarray:
    codes = np.zeros(256, np.int64)
    codes[128:] = 27 + np.arange(128) % 16
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    return codes


LETTERS = _letters()


def spell(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words one after another, each word between its edges,
    and where each word starts. Digits and signs are left out."""
    data, offsets = bytes_of(words)
    codes = LETTERS[data]
    kept = np.concatenate([[0], np.cumsum(codes > 0)])[offsets]
    n = len(words)
    starts = kept + 2 * np.arange(n + 1)
    out = np.empty(starts[-1], np.int64)
    place = np.ones(len(out), bool)
    place[starts[:-1]] = place[starts[1:] - 1] = False
    out[starts[:-1]], out[starts[1:] - 1] = START, END
    out[place] = codes[codes > 0]
    return out, starts


def triples(codes: np.ndarray, starts: np.ndarray):
    """For each shape: word and table place of every triple, and its weight."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for j, k in SHAPES:
        if len(codes) > k:
            same = owner[:-k] == owner[k:]
            place = (codes[:-k] * SYMBOLS + codes[j:len(codes) - k + j]) * SYMBOLS + codes[k:]
            yield owner[:-k][same], place[same], GAP_WEIGHT ** (k - 2)


def scale(starts: np.ndarray) -> np.ndarray:
    """Divides out a word's length: root of its triples' squared weights."""
    length = np.diff(starts)[:, None]
    gaps = np.array([k for _, k in SHAPES])
    return np.sqrt(np.maximum((np.maximum(length - gaps, 0) * GAP_WEIGHT ** (2 * (gaps - 2))).sum(1), 1))


def weigh(words: pa.Array, table: np.ndarray) -> np.ndarray:
    """Sum of a table's weights over each word's triples, by length."""
    codes, starts = spell(words)
    total = np.zeros(len(words))
    for owner, place, weight in triples(codes, starts):
        total += weight * np.bincount(owner, table[place], len(words))
    return total / scale(starts)


def table_of(words: pa.Array, factors: np.ndarray) -> np.ndarray:
    """The weighted sum of the words' own triple vectors."""
    codes, starts = spell(words)
    factors = factors / scale(starts)
    return sum((weight * np.bincount(place, factors[owner], SYMBOLS**3)
                for owner, place, weight in triples(codes, starts)), np.zeros(SYMBOLS**3))


def against(words: pa.Array, landmarks: pa.Array, at_once: int = 2048) -> np.ndarray:
    """Kernel values of words (rows) with landmarks (columns)."""
    tables = np.empty((SYMBOLS**3, len(landmarks)), np.float32)
    for i in range(len(landmarks)):
        tables[:, i] = table_of(landmarks.slice(i, 1), np.ones(1))
    rows = np.zeros((len(words), len(landmarks)), np.float32)
    for first in range(0, len(words), at_once):
        codes, starts = spell(words.slice(first, at_once))
        part = rows[first:first + at_once]
        for owner, place, weight in triples(codes, starts):
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else owner
            if len(begins):
                part[owner[begins]] += np.float32(weight) * np.add.reduceat(tables[place], begins)
        part /= scale(starts)[:, None]
    return rows


def train_machine(words: pa.Array, labels: np.ndarray, weights: np.ndarray, landmarks: pa.Array,
                  penalty: float = 1e-2, rounds: int = 30, at_once: int = 8192) -> tuple[np.ndarray, float]:
    """Weights of triples and offset of a machine with squared hinge loss, found
    by Newton steps. ``labels`` are 1 and -1."""
    values, vectors = np.linalg.eigh(against(landmarks, landmarks).astype(float))
    good = values > 1e-5 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    rows = np.ones((len(words), whiten.shape[1] + 1), np.float32)
    np.matmul(against(words, landmarks), whiten.astype(np.float32), out=rows[:, :-1])
    ridge = penalty * np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    weights = weights / weights.sum()
    solution = np.zeros(rows.shape[1])
    for _ in range(rounds):
        bend, pull = ridge.copy(), np.zeros(len(solution))
        for first in range(0, len(rows), at_once):
            some, sign = rows[first:first + at_once].astype(float), labels[first:first + at_once]
            inside = (sign * (some @ solution) < 1) * weights[first:first + at_once]
            bend += some.T @ (some * inside[:, None])
            pull += some.T @ (inside * sign)
        new = np.linalg.solve(bend, pull)
        if np.allclose(new, solution, atol=1e-8):
            break
        solution = new
    return table_of(landmarks, whiten @ solution[:-1]), float(solution[-1])

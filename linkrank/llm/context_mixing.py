"""Predicts yes-or-no questions about a text by mixing predictors, and counts what
stood before each place of a text.

A predictor is a table of answers under hashed contexts. The log-odds of all
predictors are added with weights that belong to a gate (how much is known at the
place). The weights move against the error after every few thousand answers; a last
table refines the mixed probability to what was observed for it.
"""

from __future__ import annotations

import numpy as np

GATES = 48
BATCH = 4096
RATE = 0.02
STEPS = 33
#: Stands before the first symbol of every sequence.
START = np.uint64(3)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, the same in every task."""
    numbers = (numbers ^ numbers >> np.uint64(32)) * SPREAD
    return numbers ^ numbers >> np.uint64(29)


def size_class(counts: np.ndarray) -> np.ndarray:
    """0 for a count of 0, then one class for each doubling."""
    return np.minimum(np.frexp(counts.astype(float))[1], GATES - 1)


def runs(symbols: np.ndarray, starts: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers for the runs of 1, 2, ... ``longest`` symbols that end at each place.
    Runs don't reach into the sequence before; they begin with its start instead."""
    rows = [symbols]
    for length in range(1, longest):
        before = shifted(rows[-1], starts, START)
        rows.append(mixed(before * SPREAD ^ symbols + np.uint64(length)))
    return rows


def shifted(values: np.ndarray, starts: np.ndarray, first) -> np.ndarray:
    """The value of the place before; ``first`` at the start of each sequence."""
    before = np.r_[values[:1], values[:-1]]
    before[starts[:-1]] = first
    return before


def uses_before(total: np.ndarray, run: np.ndarray, starts: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """How often each place's run was used in all other learned sequences and
    earlier in its own. ``total`` counts the uses of each run in learned sequences."""
    sequence = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    key = sequence * len(total) + run
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(key[order]) > 0])
    size = np.diff(np.r_[first, len(key)])
    known = np.empty(len(key), np.int64)
    known[order] = np.arange(len(key)) - np.repeat(first, size) - learned[order] * np.repeat(size, size)
    return known + total[run]


def answer_chances(contexts: list[np.ndarray], gate: np.ndarray, answer: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """Chance of a yes to each question. An answer is 1 for yes, 0 for no, or a share
    between them where it is only likely. Only ``learned`` answers teach the predictors
    and weights; each is predicted without its own part in the tables."""
    if not len(answer):
        return np.zeros(0)
    bits = max(10, int(2 * len(answer)).bit_length())
    odds = np.empty((len(contexts) + 1, len(answer)), np.float32)
    odds[-1] = 0.3
    taught = answer * learned
    for row, context in zip(odds, contexts):
        slot = (mixed(context) * SPREAD >> np.uint64(64 - bits)).astype(np.int64)
        yes = np.maximum(np.bincount(slot, taught, 1 << bits)[slot] - taught, 0)
        no = np.maximum(np.bincount(slot, learned - taught, 1 << bits)[slot] - (learned - taught), 0)
        row[:] = np.log((yes + 0.4) / (no + 0.4))
    weights = np.full((len(odds), GATES), 1 / len(contexts))
    teachers = np.flatnonzero(learned)
    for begin in range(0, len(teachers), BATCH):
        rows = teachers[begin:begin + BATCH]
        at, given = gate[rows], odds[:, rows]
        error = answer[rows] - _chance((weights[:, at] * given).sum(0))
        size = np.sqrt(np.maximum(np.bincount(at, minlength=GATES), 1))
        for t, row in enumerate(given):
            weights[t] += RATE * np.bincount(at, error * row, GATES) / size
    total = np.zeros(len(answer))
    for weight, row in zip(weights, odds):
        total += weight[gate] * row
    total = np.clip(total, -7.99, 7.99)
    cell = gate * STEPS + np.rint((total + 8) * (STEPS - 1) / 16).astype(np.int64)
    middle = np.tile(_chance(np.linspace(-8, 8, STEPS)), GATES)
    yes = np.bincount(cell, taught, GATES * STEPS) + 50 * middle
    refined = yes / (np.bincount(cell[learned], minlength=GATES * STEPS) + 50)
    return (_chance(total) + refined[cell]) / 2


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))

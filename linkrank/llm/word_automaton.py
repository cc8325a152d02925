"""A word list with token ids as a minimal acyclic automaton.

Words that end alike share their last states. Each edge also says how many
words sort before those behind it, so a walk that sums these numbers arrives at
the word's place in the list, and the ids are stored once under that place.
The arrays are written one after another into a file that readers map into
memory.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from linkrank.llm.arrow_text import bytes_of

#: Arrays of the file, in order, each after its length.
FIELDS = (("edges", np.int64), ("targets", np.int32), ("skips", np.int32),
          ("final", np.uint8), ("id_starts", np.int32), ("ids", np.uint32))


def compile_words(words: list[bytes], ids: list[np.ndarray]) -> bytes:
    """The automaton of distinct words with their ids, as file content."""
    order = sorted(range(len(words)), key=words.__getitem__)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]

    def close(depth: int, last: bytes) -> None:
        """Give the states of the last word below ``depth`` their numbers;
        equal ones get the same."""
        while len(path) > depth + 1:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in known:
                known[key] = len(states)
                states.append((final, edges))
            path[-1][1].append((last[len(path) - 1], known[key]))

    last = b""
    for i in order:
        word = words[i]
        common = len(os.path.commonprefix([last, word]))
        close(common, last)
        path.extend((False, []) for _ in range(len(word) - common))
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    states.append(path[0])  # the start state comes last

    below = []
    edges, targets, skips = [], [], []
    for state, (final, out) in enumerate(states):
        seen = int(final)
        for symbol, target in out:
            edges.append(state << 8 | symbol)
            targets.append(target)
            skips.append(seen)
            seen += below[target]
        below.append(seen)
    arrays = {"edges": edges, "targets": targets, "skips": skips,
              "final": [final for final, _ in states],
              "id_starts": np.cumsum([0, *(len(ids[i]) for i in order)]),
              "ids": np.concatenate([ids[i] for i in order]) if order else []}
    return b"".join(np.int64(len(arrays[name])).tobytes() + pad(np.asarray(arrays[name], kind).tobytes())
                    for name, kind in FIELDS)


def pad(raw: bytes) -> bytes:
    return raw + bytes(-len(raw) % 8)


class WordAutomaton:
    """Looks words up in a file made by ``compile_words``."""

    def __init__(self, path: str):
        whole = np.memmap(path, np.uint8, "r")
        at = 0
        for name, kind in FIELDS:
            size = int(whole[at:at + 8].view(np.int64)[0]) * np.dtype(kind).itemsize
            setattr(self, name, whole[at + 8:at + 8 + size].view(kind))
            at += 8 + size + -size % 8

    def places(self, words: pa.Array) -> np.ndarray:
        """Place of each word in the list, -1 where it isn't there. All words
        walk at once, one letter a step."""
        data, offsets = bytes_of(words)
        place = np.full(len(words), -1, np.int64)
        if not len(self.edges):
            return place
        length = np.diff(offsets)
        active = np.flatnonzero(length > 0)
        state = np.full(len(active), len(self.final) - 1, np.int64)
        skipped = np.zeros(len(active), np.int64)
        step = 0
        while len(active):
            edge = state << 8 | data[offsets[active] + step]
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            found = self.edges[at] == edge
            active, at = active[found], at[found]
            state, skipped = self.targets[at].astype(np.int64), skipped[found] + self.skips[at]
            step += 1
            ended = length[active] == step
            hit = ended & (self.final[state] == 1)
            place[active[hit]] = skipped[hit]
            active, state, skipped = active[~ended], state[~ended], skipped[~ended]
        return place

    def ids_at(self, place: int) -> np.ndarray:
        return self.ids[self.id_starts[place]:self.id_starts[place + 1]]

"""Slicing Arrow batches of text so that one task's memory stays bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def chunks(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding at most ``max_bytes`` of text each (one
    longer text makes a slice of its own). Whole rows, in order, none left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(offsets_of(batch.column(column)))
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Start offset of each text in its data buffer, and the end of the last."""
    if not len(texts):
        return np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    raw = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the offsets of each text in
    it. A null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    offsets = offsets_of(texts)
    data = texts.buffers()[2] if len(texts) else None
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The white-space separated words of each text, as positions in a list of
    distinct words: (position of every word, start of each text's words, the
    distinct words). White space is space, tab, line feed, vertical tab, form
    feed and carriage return."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    starts = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset:lists.offset + len(lists) + 1]
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    starts = starts.astype(np.int64) - int(starts[0])
    # Leading and trailing white space gives empty words.
    full = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    if not full.all():
        kept = full[index]
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        index = (np.cumsum(full) - 1)[index[kept]]
        coded_words = coded.dictionary.filter(pa.array(full))
        return index, starts, coded_words
    return index, starts, coded.dictionary


STEP = np.uint64(0x9E3779B97F4A7C13)
OF_BYTE = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) << np.uint64(1) | np.uint64(1)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """A 64-bit number for each text, the same in every task."""
    data, offsets = bytes_of(texts)
    length = np.diff(offsets)
    powers = np.cumprod(np.full(int(length.max(initial=0)) + 1, STEP))
    place = np.arange(len(data)) - np.repeat(offsets[:-1], length)
    total = np.r_[np.uint64(0), np.cumsum(OF_BYTE[data] * powers[place])]
    mixed = total[offsets[1:]] - total[offsets[:-1]]
    mixed = (mixed ^ mixed >> np.uint64(31)) * STEP
    return mixed ^ mixed >> np.uint64(29)

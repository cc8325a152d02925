"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints at most three bits apart are found without comparing all: of the
four quarters of a fingerprint one is equal, and of the two halves of what is
left one has at most one differing bit. That half is decoded to nearby codewords
of the Golay code, so that the equal quarter and a shared codeword make a key
under which both fingerprints meet. Every meeting is then checked bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import components, local_components
from linkrank.llm.golay import nearby, nearest

SHINGLE_WORDS = 3
MAX_BITS = 3
SPACE = r"[\x20\x09-\x0D]+"
#: Fingerprints of one key compared with each other at a time.
BLOCK = 2048


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` of every row. A bit is set if over half
    of the text's shingles have it set in their XXH64 hash; repeated shingles
    count each time. A text shorter than a shingle is one shingle; a text
    without words, or null, has fingerprint 0."""
    words = docs.select(F.col(id_col).alias("id"), F.array_remove(
        F.split(_lower_ascii(F.coalesce(text_col, F.lit(""))), SPACE), "").alias("words"))
    w = F.col("words")
    shingles = F.transform(
        F.sequence(F.lit(0), F.size(w) - shingle_words),
        lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(w, i + k) for k in range(shingle_words)))))
    hashes = words.select("id", F.when(F.size(w) >= shingle_words, shingles)
                          .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
                          .otherwise(F.array().cast("array<long>")).alias("hashes"))

    def vote(batches):
        for batch in batches:
            lists = batch.column("hashes")
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            prints = np.zeros((len(ends), 8), np.uint8)
            start = 0
            for row, end in enumerate(ends.tolist()):
                votes = np.zeros(64, np.int64)
                for at in range(start, end, 1 << 16):
                    votes += np.unpackbits(values[at:min(end, at + (1 << 16))], axis=1).sum(0, np.int64)
                prints[row] = np.packbits(2 * votes > end - start)
                start = end
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": prints.view(np.int64).ravel()})

    kind = hashes.schema["id"].dataType.simpleString()
    return hashes.mapInArrow(vote, f"id {kind}, fingerprint long")


def _lower_ascii(text):
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints: the position of the fingerprint, the key, and
    whether it is the fingerprint's own codeword (else one it looks under)."""
    bits = prints.view(np.uint64)
    owners, found, own = [], [], []
    every = np.arange(len(bits))
    for quarter in range(4):
        turned = bits << np.uint64(16 * quarter) | bits >> np.uint64(64 - 16 * quarter) if quarter else bits
        equal = (turned >> np.uint64(48)).astype(np.int64)
        for half in range(2):
            # 23 of the half's 24 bits; the one left out may differ freely.
            part = (turned >> np.uint64(24 * half)).astype(np.int64) & (1 << 23) - 1
            table = (quarter * 2 + half) << 28
            owner, codeword = nearby(part)
            owners += [every, owner]
            found += [table | equal << 12 | nearest(part), table | equal[owner] << 12 | codeword]
            own += [np.ones(len(every), bool), np.zeros(len(owner), bool)]
    return np.concatenate(owners), np.concatenate(found), np.concatenate(own)


def close_pairs(key: np.ndarray, prints: np.ndarray, own: np.ndarray,
                max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows with the same key, of which one is there by its own
    codeword and the other looks it up, at most ``max_bits`` apart. ``key`` is
    ascending."""
    prints = prints.view(np.uint64)  # bits of signed numbers are counted without their sign
    left, right = [], []
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    small = np.repeat(sizes <= 64, sizes)
    at = np.flatnonzero(small)
    step = 1
    while len(at := at[at + step < len(key)]) and len(at := at[key[at] == key[at + step]]):
        near = at[(own[at] != own[at + step]) & (np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits)]
        left.append(near)
        right.append(near + step)
        step += 1
    for start, size in zip(starts[sizes > 64].tolist(), sizes[sizes > 64].tolist()):
        rows = np.arange(start, start + size)
        here, there = rows[own[rows]], rows[~own[rows]]
        for a in range(0, len(here), BLOCK):
            for b in range(0, len(there), BLOCK):
                x, y = here[a:a + BLOCK], there[b:b + BLOCK]
                i, j = np.nonzero(np.bitwise_count(prints[x][:, None] ^ prints[y]) <= max_bits)
                # A block's links are cut down to a tree before the next is read.
                tree = local_components(i, len(x) + j, len(x) + len(y))
                both = np.r_[x, y]
                linked = np.flatnonzero(tree != np.arange(len(tree)))
                left.append(both[linked])
                right.append(both[tree[linked]])
    return np.concatenate([*left, np.zeros(0, int)]), np.concatenate([*right, np.zeros(0, int)])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every
    row: the smallest id reachable over fingerprints at most ``max_bits`` (up to
    3) apart. Equal fingerprints are one group from the start, however many rows
    share them; only distinct ones are compared. Other columns are ignored."""
    if not 0 <= max_bits <= 3:
        raise ValueError("fingerprints can be matched at up to 3 differing bits")
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    kind = groups.schema["first"].dataType.simpleString()

    def spread(batches):
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            owner, key, own = keys(prints)
            yield pa.record_batch({"key": key, "own": own, "fingerprint": prints[owner],
                                   "first": batch.column("first").take(pa.array(owner))})

    def link(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            key = table["key"].to_numpy()
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            held = table.slice(last).combine_chunks().to_batches()[0] if len(key) else held
            yield from tree(table.slice(0, last))
        if held is not None:
            yield from tree(pa.Table.from_batches([held]))

    def tree(table):
        """Links of whole keys, cut down to one per fingerprint."""
        if not len(table):
            return
        first, prints = table["first"].to_numpy(), table["fingerprint"].to_numpy()
        a, b = close_pairs(table["key"].to_numpy(), prints, table["own"].to_numpy(), max_bits)
        names, place = np.unique(first, return_inverse=True)
        label = local_components(place[a], place[b], len(names))
        moved = label != np.arange(len(names))
        yield pa.record_batch({"a": names[moved], "b": names[label[moved]]})

    spread_out = groups.mapInArrow(spread, f"key long, own boolean, fingerprint long, first {kind}")
    links = (spread_out.repartition("key").sortWithinPartitions("key")
             .mapInArrow(link, f"a {kind}, b {kind}"))
    classes = components(links)
    named = groups.join(classes, groups["first"] == classes["id"], "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that a document with a smaller id stands for."""
    others = near_duplicates(docs, id_col, text_col).where(F.col("component_id") != F.col(id_col))
    return docs.join(others.select(id_col), id_col, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Benchmark passages inside documents, found by spaced seeds.

A seed looks at fixed positions of a ten-word window and ignores the others, so
a passage with replaced words still shares windows with its source. Windows of
documents and benchmark items meet by hash; around each meeting the two texts
are laid side by side and compared word by word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrow_text import chunks, hash_strings, words_of

#: Positions of a window that count (1) or don't (0). Wherever two of ten words are
#: replaced, one of the seeds ignores both; so every passage of which a fifth is
#: replaced shares a window with its source.
SEEDS = ("1110001110", "0100111011", "0001011111", "0011101011", "0111110100",
         "1010110101", "1101100101", "1001111010", "1111010001")
#: An overlap counts from so many words on, or if it is the whole of a shorter item.
MIN_WORDS = 13
#: Items with fewer words than a seed is long can't be told from everyday phrases.
SHORTEST_ITEM = len(SEEDS[0])
#: So many equal words make up for one that differs: four in five are equal.
EQUAL_FOR_OTHER = 4
#: Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20


OF_PLACE = np.random.default_rng(2).integers(0, 2**63, len(SEEDS[0]), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each word, the same in every task. Case and
    punctuation at either end don't matter."""
    return hash_strings(pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()[]*#$%&|"))


def seed_keys(words: np.ndarray, seed: int) -> np.ndarray:
    """Key of the window that starts at each word, as far as windows are whole."""
    n = len(words) - len(SEEDS[seed]) + 1
    key = np.full(max(n, 0), np.uint64(seed))
    for place, counts in enumerate(SEEDS[seed]):
        if counts == "1" and n > 0:
            key += words[place:place + n] * OF_PLACE[place]
    return key ^ key >> np.uint64(31)


class Items:
    """Benchmark items of one block, ready to be looked up."""

    def __init__(self, ids: list, texts: list[str]):
        index, starts, words = words_of(pa.array(texts, pa.string()))
        self.ids, self.starts = ids, starts
        self.words = hash_words(words)[index] if len(index) else np.zeros(0, np.uint64)
        found = [seed_keys(self.words, s) for s in range(len(SEEDS))]
        place = np.tile(np.arange(len(found[0])), len(SEEDS))
        owner = np.searchsorted(starts, place, "right") - 1
        inside = place + SHORTEST_ITEM <= starts[owner + 1]
        keys, self.place = np.concatenate(found)[inside], place[inside]
        order = np.argsort(keys, kind="stable")
        self.keys, self.place = keys[order], self.place[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    def overlaps(self, index: np.ndarray, starts: np.ndarray, words: pa.Array):
        """(text, item, words that overlap, equal ones, first word) of every
        text and item that share a passage: the longest one of each pair."""
        text = hash_words(words)[index] if len(index) else np.zeros(0, np.uint64)
        lined_up = set()
        for seed in range(len(SEEDS)):
            keys = seed_keys(text, seed)
            at = np.flatnonzero(self.seen[keys >> np.uint64(44)])
            low, high = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
            count = high - low
            at = np.repeat(at, count)
            item_at = self.place[np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(len(at))]
            of_text = np.searchsorted(starts, at, "right") - 1
            whole = at + len(SEEDS[seed]) <= starts[of_text + 1]
            of_item = np.searchsorted(self.starts, item_at, "right") - 1
            lined_up.update(zip(of_text[whole].tolist(), of_item[whole].tolist(), (at - item_at)[whole].tolist()))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for of_text, of_item, shift in lined_up:
            a, b = self.starts[of_item], self.starts[of_item + 1]
            first, last = max(a, starts[of_text] - shift), min(b, starts[of_text + 1] - shift)
            begin, end, equal = longest_overlap(text[first + shift:last + shift] == self.words[first:last])
            if end - begin >= min(MIN_WORDS, b - a):
                found = (end - begin, equal, int(first + shift + begin - starts[of_text]))
                best[of_text, of_item] = max(best.get((of_text, of_item), found), found)
        return [(*pair, *found) for pair, found in sorted(best.items())]


def longest_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """Begin, end and number of equal words of the longest stretch of which four
    in five words are equal; of several, the one with most equal words."""
    total = np.r_[0, np.cumsum(np.where(equal, 1, -EQUAL_FOR_OTHER))]
    # A stretch will do if the total doesn't fall over it. The lowest total so far
    # only falls, so the first place where it is low enough can be looked up.
    begins = np.searchsorted(-np.minimum.accumulate(total), -total)
    length = np.arange(len(total)) - begins
    longest = np.flatnonzero(length == length.max())
    end = int(longest[(total[longest] - total[begins[longest]]).argmax()])
    begin = int(begins[end])
    return begin, end, int(equal[begin:end].sum())


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document and benchmark item that share a passage:
    ``id_col``, ``item_id``, ``overlap_words``, ``equal_words``, ``first_word``.

    A passage is 13 words or more (or a whole item of 10 to 12) of which four in
    five are equal, place by place. Clean documents have no row, and null texts
    and items of under ten words match nothing. The benchmark goes to the tasks
    in blocks of bounded size, with one pass over the documents for each block.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = math.ceil(size / block_bytes) or 1
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kinds = source.schema["id"].dataType.simpleString(), items.schema["item"].dataType
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        known = Items([r["item"] for r in rows], [r["text"] for r in rows])

        def search(batches, known=known):
            for batch in chunks(batches, "text"):
                found = known.overlaps(*words_of(batch.column("text")))
                if found:
                    text, item, overlap, equal, first = zip(*found)
                    yield pa.record_batch({
                        "id": batch.column("id").take(pa.array(text)), "item_id": [known.ids[i] for i in item],
                        "overlap_words": overlap, "equal_words": equal, "first_word": first})

        part = source.mapInArrow(search, f"id {kinds[0]}, item_id {kinds[1].simpleString()}, "
                                         "overlap_words long, equal_words long, first_word long")
        result = part if result is None else result.union(part)
    return result.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))

"""Scores documents by how well a language model predicts them.

A word is predicted by what followed the two words before it, by what followed the one
word before, and by how often words are used at all, in all other training texts and
earlier in its own. These chances are mixed; how far to trust the longer context is
predicted at each place (``context_mixing``), and so is whether the word is new. A new
word is spelled letter by letter.

Documents are dealt to blocks of some megabytes. Every block asks how often the runs
of one to three words it holds are used in the corpus, and gets back one number for
each, so no task ever holds the corpus vocabulary.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrow_text import bytes_of, hash_strings, words_of
from linkrank.llm.context_mixing import answer_chances, mixed, runs, shifted, size_class, uses_before
from linkrank.llm.labelled_sample import remainder

BLOCK_BYTES = 8 << 20
#: Stands for the end of a document, which counts as a word.
END = np.uint64(1)
WORD = r"[^\x20\x09-\x0D]+"
#: Longest runs of words, and of letters, that are counted.
WORDS, LETTERS = 3, 5
#: Bytes, and the closing of a word.
SYMBOLS = 257
ANSWER = pa.schema([(name, pa.int64()) for name in ("block", "kind", "bucket", "size")] + [
    ("totals", pa.binary()), ("n_distinct", pa.int64())])


class Block:
    """The words of a block's documents, and the runs of words and letters in them."""

    def __init__(self, docs: pa.Table, run_bits: int):
        self.rows = docs.sort_by("id").combine_chunks().to_batches()[0]
        index, starts, self.words = words_of(pc.ascii_lower(self.rows.column("text").fill_null("")))
        # The end of each document is its last token, and the last of the words.
        self.index = np.insert(index.astype(np.int64), starts[1:], len(self.words))
        self.starts = starts + np.arange(len(starts))
        self.held_out = self.rows.column("held_out").to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(self.held_out)), np.diff(self.starts))
        self.learned = ~self.held_out[text]
        self.hashes = np.r_[hash_strings(self.words), END]
        first, last = np.full((2, len(self.hashes)), -1)
        index, text = self.index[self.learned], text[self.learned]
        last[index] = text
        first[index[::-1]] = text[::-1]
        # Words of a single training text teach how new words are spelled, and are new to
        # that text; words of none may be new, too.
        self.single = np.flatnonzero((first == last)[:-1])
        self.teaches = first[self.single] >= 0
        data, offsets = bytes_of(self.words.take(pa.array(self.single)))
        self.letter_starts = offsets + np.arange(len(offsets))
        letters = np.insert(data.astype(np.uint64) + np.uint64(1), offsets[1:], np.uint64(0))
        self.spelled = np.repeat(self.teaches, np.diff(self.letter_starts))
        keys = runs(self.hashes[self.index], self.starts, WORDS)
        keys = keys[1:] + runs(mixed(letters + np.uint64(1 << 20)), self.letter_starts, LETTERS)
        self.keys = np.concatenate(keys) >> np.uint64(64 - run_bits)
        self.uses = np.r_[np.tile(self.learned, WORDS - 1), np.tile(self.spelled, LETTERS)]


def _bucket(keys: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """Number of the bucket of each key; rises with the key."""
    return ((keys >> np.uint64(bits - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: all first bytes, then all second bytes, and so on."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def _grouped(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys of so many bits, and where in it each distinct key
    begins. Key and place are sorted as one number, which takes a fraction of the time."""
    low = np.uint64(len(keys).bit_length())
    packed = keys << np.uint64(64 - bits) >> low << low
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (np.uint64(1) << low) - np.uint64(1)
    order = packed.view(np.int64)
    found = keys[order]
    if bits + int(low) > 64:
        # Only the upper bits were compared, so a few neighbours may be out of order.
        last = np.argsort(found, kind="stable")
        order, found = order[last], found[last]
    return order, np.flatnonzero(np.r_[True, found[1:] != found[:-1]])


def _group_numbers(keys: np.ndarray, bits: int) -> np.ndarray:
    """For each key its place among the sorted distinct keys."""
    order, first = _grouped(keys, bits)
    kind = np.int32 if len(keys) < 1 << 31 else np.int64
    number = np.empty(len(keys), kind)
    number[order] = np.repeat(np.arange(len(first), dtype=kind), np.diff(np.r_[first, len(keys)]))
    return number


def _ask(buckets: int, run_bits: int):
    """For each bucket: the sorted keys of a block, as steps from one to the next, and
    their uses in its training documents."""
    def ask(docs: pa.Table) -> pa.Table:
        block = Block(docs, run_bits)
        asked = []
        for kind, bits, keys, uses in (
                (0, 64, block.hashes, np.bincount(block.index[block.learned], minlength=len(block.hashes))),
                (1, run_bits, block.keys, block.uses)):
            order, first = _grouped(keys, bits)
            keys, uses = keys[order[first]], np.add.reduceat(uses[order], first, dtype=np.int64)
            bucket = _bucket(keys, bits, buckets)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1)).tolist()
            asked += [(number, docs["block"][0].as_py(), kind, b - a,
                       _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(uses[a:b]))
                      for number, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table(dict(zip(("bucket", "block", "kind", "size", "steps", "uses"), map(list, zip(*asked)))))
    return ask


def _answer(batches):
    """Add up the uses of each key over all blocks and return them to every block in
    the order it asked. One answer of each bucket of words also has the number of distinct
    training words in it."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    for kind, number in sorted(set(zip(table["kind"].to_pylist(), table["bucket"].to_pylist()))):
        asked = table.filter(pc.and_(pc.equal(table["kind"], kind), pc.equal(table["bucket"], number))).to_pylist()
        keys = np.concatenate([np.cumsum(_unpack(a["steps"], a["size"]).view(np.uint64), dtype=np.uint64) for a in asked])
        distinct, place = np.unique(keys, return_inverse=True)
        del keys
        total = np.zeros(len(distinct), np.int64)
        ends = np.cumsum([a["size"] for a in asked])
        for a, end in zip(asked, ends):
            # Keys of one block are distinct.
            total[place[end - a["size"]:end]] += _unpack(a["uses"], a["size"])
        n_distinct = int((total > 0).sum()) if kind == 0 else 0
        for a, end in zip(asked, ends):
            answer = _pack(total[place[end - a["size"]:end]])
            yield pa.record_batch([[a["block"]], [kind], [a["bucket"]], [a["size"]], [answer], [n_distinct]], ANSWER)
            n_distinct = 0


def _spelling_bits(block: Block, totals: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Bits to spell each of the block's single words: a letter is predicted from the
    four before it, falling back on fewer."""
    if not len(block.single):
        return np.zeros(0)
    # A word's own letters don't count.
    known = [np.maximum(totals[row] - block.spelled, 0) for row in keys.reshape(LETTERS, -1)]
    closings = known[0][block.letter_starts[1:] - 1]
    chance = np.full(len(block.spelled), 1 / SYMBOLS)
    for before, hits in zip(known, known[1:]):
        seen = shifted(before, block.letter_starts, closings)
        chance = (np.minimum(hits, seen) + chance) / (seen + 1)
    return np.add.reduceat(-np.log2(chance), block.letter_starts[:-1])


def _contexts(lately: np.ndarray, seen: list[np.ndarray], step: int, some) -> tuple[list[np.ndarray], np.ndarray]:
    """What tells how far to trust the words before: how much is known about them, and
    where the last words were found; and the gate. The words themselves are no contexts
    here: a block is too small to learn how far to trust each."""
    gate = size_class(seen[step - 1][some])
    near = (lately[some] * 64 + gate).astype(np.uint64)
    shorter = size_class(seen[step - 2][some]).astype(np.uint64)
    return [gate.astype(np.uint64), near, near * np.uint64(64) + shorter], gate


def _score(run_bits: int, n_tokens: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs, run_bits)
        index, starts, learned = block.index, block.starts, block.learned
        totals = []
        for kind in (0, 1):
            rows = answers.filter(pc.equal(answers["kind"], kind)).sort_by("bucket").select(["totals", "size"]).to_pylist()
            totals.append(np.concatenate([_unpack(r["totals"], r["size"]) for r in rows]))
        count = totals[0][_group_numbers(block.hashes, 64)]
        keys = _group_numbers(block.keys, run_bits)
        word_runs, letter_runs = np.split(keys, [(WORDS - 1) * len(index)])
        spelling = np.full(len(block.hashes), np.log2(SYMBOLS))
        spelling[block.single] = _spelling_bits(block, totals[1], letter_runs)
        # Numbers of all runs take much memory, so they are given up once they are used.
        word_runs = word_runs.reshape(WORDS - 1, -1).copy()
        del block.keys, block.uses, keys, letter_runs
        # Uses of the runs that end at each token, and of what stands before it.
        used = [uses_before(count, index, starts, learned)]
        used += [uses_before(totals[1], row, starts, learned) for row in word_runs]
        del totals, word_runs
        # Where two runs share a number by chance, a run seems to be used more often than its end.
        for shorter, longer in zip(used, used[1:]):
            np.minimum(longer, shorter, out=longer)
        ends = used[0][starts[1:] - 1]
        place = np.arange(len(index)) - np.repeat(starts[:-1], np.diff(starts))
        seen = [n_tokens + place - learned * np.repeat(np.diff(starts), np.diff(starts))]
        seen += [shifted(row, starts, ends) for row in used[:-1]]
        level = np.select([np.minimum(u, s) > 0 for u, s in zip(used[::-1], seen[::-1])], list(range(WORDS, 0, -1)), 0)
        lately = shifted(level, starts, 0)
        lately += 4 * shifted(lately, starts, 0)
        # Chance of each known word: that of single words first, then mixed with what
        # followed the word before, then with what followed the two words before.
        chance = np.minimum(used[0] / np.maximum(seen[0], 1), 1)
        for step in range(2, WORDS + 1):
            some = np.flatnonzero((level > 0) & (seen[step - 1] > 0))
            longer = np.minimum(used[step - 1][some] / seen[step - 1][some], 1)
            likely = longer / (longer + chance[some])
            trust = answer_chances(*_contexts(lately, seen, step, some), likely, learned[some])
            chance[some] += trust * (longer - chance[some])
        known = answer_chances(*_contexts(lately, seen, WORDS, slice(None)), (level > 0).astype(float), learned)
        bits = -np.log2(np.where(level > 0, known * chance, 1 - known))
        bits[level == 0] += spelling[index[level == 0]]
        base = np.log10(count + 0.1)
        total_bits = np.add.reduceat(bits, starts[:-1])
        size = np.maximum(np.diff(bytes_of(block.rows.column("text"))[1]), 1)
        n_distinct = np.zeros(len(size), np.int64)
        n_distinct[0] = pc.sum(answers["n_distinct"]).as_py()
        return pa.table({
            "id": block.rows.column("id"), "held_out": block.rows.column("held_out"), "n_tokens": np.diff(starts),
            "n_known": np.add.reduceat((count[index] > 0).astype(np.int64), starts[:-1]),
            "train_tokens": np.full(len(size), n_tokens), "base_score": np.add.reduceat(base[index], starts[:-1]),
            "score": -total_bits * np.log10(2), "bits_per_byte": total_bits / size,
            "n_distinct": n_distinct})
    return score


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores of every row; documents whose remainder modulo 10 is 0 are held out,
    the others teach the model.

    The model learns from all training documents, whatever block they are in; only
    the weights and tables that tell how far to trust each kind of context are learned
    block by block. ``score`` is the model's log10 probability of the lower-cased words
    and the end of the text, ``bits_per_byte`` the same per byte of text; ``base_score``
    comes from single word counts. A training document is scored as if it had not been
    read. A null or empty text consists of its end. Repeated rows count as separate
    texts; other columns are ignored.
    """
    spark = docs.sparkSession
    held_out = remainder(id_col, 10) == 0
    # The end of each text is a token, too.
    tokens = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)) + 1
    size, n_tokens = (figure or 0 for figure in docs.agg(
        F.sum(F.octet_length(text_col)), F.sum(F.when(~held_out, tokens))).first())
    blocks = size // block_bytes + 1
    # More buckets for larger corpora, so that a bucket's size stays bounded.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks)
    # Few runs share a number by chance, and numbers close together take few bytes.
    run_bits = min(64, max(33, int(size).bit_length() + 6))
    source = docs.select(
        F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(blocks)).alias("block"), F.col(id_col).alias("id"),
        held_out.alias("held_out"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    asked = source.groupBy("block").applyInArrow(
        _ask(buckets, run_bits), "bucket long, block long, kind long, size long, steps binary, uses binary")
    answers = asked.repartition(buckets, "bucket").mapInArrow(
        _answer, "block long, kind long, bucket long, size long, totals binary, n_distinct long")
    scored = source.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(run_bits, n_tokens),
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double, n_distinct long").checkpoint()
    # The size of the vocabulary is known once all blocks have their answers.
    n_distinct = scored.agg(F.sum("n_distinct")).first()[0] or 0
    share = math.log10(n_tokens + 0.1 * (n_distinct + 1))
    return scored.withColumn("base_score", F.col("base_score") - F.col("n_tokens") * share).drop(
        "n_distinct").withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))

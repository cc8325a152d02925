"""Texts to token ids and back: frequent words come from a compiled word list,
the others are merged pair by pair."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.arrow_text import chunks, words_of
from linkrank.llm.bpe_merging import merge_pieces
from linkrank.llm.bpe_vocabulary import Vocabulary, split_words
from linkrank.llm.word_automaton import WordAutomaton, compile_words

WORD_END = "</w>"


def frequent_words(vocabulary: Vocabulary) -> list[str]:
    """The words that the vocabulary spells as one token: those it met most.
    Plain lower-case ASCII only, whose bytes are their letters."""
    return sorted({name[:-len(WORD_END)] for name in vocabulary.names
                   if name.endswith(WORD_END) and name.isascii() and len(name) > len(WORD_END)
                   and name not in vocabulary.special})


def compile_lexicon(vocabulary: Vocabulary) -> bytes:
    """Frequent words with the ids that exact merging gives them."""
    words = frequent_words(vocabulary)
    _, ids = merge_pieces(vocabulary, pa.array(words, pa.string()))
    return compile_words([w.encode() for w in words], ids)


class Encoder:
    """Encodes distinct words; made once in each task, which writes the lexicon
    (under 2 MB) to a file of its own and maps it."""

    def __init__(self, vocabulary: Vocabulary, lexicon: bytes):
        self.vocabulary = vocabulary
        with tempfile.NamedTemporaryFile(prefix="lexicon-") as file:
            file.write(lexicon)
            file.flush()
            self.lexicon = WordAutomaton(file.name)  # the mapping outlives the name

    def encode_words(self, words: pa.Array) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        pieces = split_words(words, self.vocabulary.special)
        place = self.lexicon.places(pieces.distinct)
        unseen = np.flatnonzero(place < 0)
        _, merged = merge_pieces(self.vocabulary, pieces.distinct.take(pa.array(unseen)))
        coded: list = [None] * len(place)
        for i, ids in zip(unseen.tolist(), merged):
            coded[i] = ids.tobytes()
        for i in np.flatnonzero(place >= 0).tolist():
            coded[i] = self.lexicon.ids_at(place[i]).tobytes()
        parts = [coded[i] for i in pieces.index.tolist()]
        starts = pieces.starts.tolist()
        return [parts[a] if b == a + 1 else b"".join(parts[a:b])
                for a, b in zip(starts, starts[1:])]


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (binary: little-endian unsigned 32-bit integers)
    of every row. A null or blank text gives no ids; a special token's string
    inside a text gives that token; repeated rows are each encoded; other
    columns are ignored."""
    vocabulary = Vocabulary.from_file(tokenizer_file)
    lexicon = compile_lexicon(vocabulary)

    def run(batches):
        encoder = Encoder(vocabulary, lexicon)
        for batch in chunks(batches, "text"):
            index, starts, words = words_of(batch.column("text"))
            coded = np.array([*encoder.encode_words(words), b""], object)[:-1]
            ids = [b"".join(coded[index[a:b]].tolist()) for a, b in zip(starts, starts[1:])]
            yield pa.record_batch({"id": batch.column("id"), "ids": pa.array(ids, pa.binary())})

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(names: pa.Array, ids: bytes) -> str:
    """The tokens' names joined by spaces, word ends and special tokens
    included: what this vocabulary, which has no decoder of its own, decodes to."""
    tokens = names.take(pa.array(np.frombuffer(ids, "<u4")))
    return pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), " ")[0].as_py()


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """``id_col`` and the decoded ``text`` of every row; no ids give ''."""
    names = Vocabulary.from_file(tokenizer_file).names

    def run(batches):
        table = pa.array(names, pa.string())
        for batch in batches:
            texts = [decode_ids(table, ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "text": pa.array(texts, pa.string())})

    source = encoded.select(encoded[id_col].alias("id"), encoded[ids_col].alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: its ids, their number, and SHA-256 of the ids and of what they
    decode to. Both steps run in one pass, so the decoded texts, which are
    larger than the texts, stay in their task."""
    vocabulary = Vocabulary.from_file(tokenizer_file)
    lexicon = compile_lexicon(vocabulary)

    def run(batches):
        encoder = Encoder(vocabulary, lexicon)
        names = pa.array(vocabulary.names, pa.string())
        for batch in chunks(batches, "text"):
            index, starts, words = words_of(batch.column("text"))
            coded = np.array([*encoder.encode_words(words), b""], object)[:-1]
            encoded, counts, of_ids, of_text = [], [], [], []
            for a, b in zip(starts, starts[1:]):
                ids = b"".join(coded[index[a:b]].tolist())
                encoded.append(ids)
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(decode_ids(names, ids).encode()).hexdigest())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(encoded, pa.binary()),
                                   "n_tokens": pa.array(counts, pa.int64()),
                                   "ids_sha256": of_ids, "decoded_sha256": of_text})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, n_tokens long, "
             "ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, data_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(folder, "word_bpe_49k.json")).drop("ids")

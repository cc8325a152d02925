"""Token counts of whole texts, without making any token ids."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.arrow_text import bytes_of, chunks, words_of
from linkrank.llm.bpe_merging import merge_pieces
from linkrank.llm.bpe_vocabulary import Vocabulary, split_words

#: Longest document, in tokens, that fits the training context.
CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row.

    A piece of text starts with one symbol per byte; the pair of lowest rank is
    popped and joined until none is left, so the count is the number of bytes
    less the merges. Each task merges a distinct word once per few megabytes of
    text. A null text counts as empty (0 bytes, 0 tokens); repeated rows each
    get their own line; columns besides the two named are ignored.
    """
    vocabulary = Vocabulary.from_file(tokenizer_file)

    def count(batches):
        for batch in chunks(batches, "text"):
            index, starts, words = words_of(batch.column("text"))
            pieces = split_words(words, vocabulary.special)
            per_piece, _ = merge_pieces(vocabulary, pieces.distinct, with_ids=False)
            up_to = np.concatenate([[0], np.cumsum(per_piece[pieces.index])])[pieces.starts]
            tokens = np.concatenate([[0], np.cumsum(np.diff(up_to)[index])])[starts]
            yield pa.record_batch({"id": batch.column("id"),
                                   "n_bytes": np.diff(bytes_of(batch.column("text"))[1]),
                                   "n_tokens": np.diff(tokens)})

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds the training context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(folder, "word_bpe_49k.json"))
    return counts.withColumn("over_limit", counts.n_tokens > CONTEXT_TOKENS)

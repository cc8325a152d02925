"""A quality score for documents, from boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrow_text import bytes_of, chunks, words_of
from linkrank.llm.boosted_trees import Forest, train
from linkrank.llm.labelled_sample import labelled_sample, remainder

#: Labelled documents of either class that the trees are trained on, at most.
TRAINING_ROWS_PER_CLASS = 10_000
CUTOFF = 0.3

#: Groups of bytes whose share of the text is a statistic of its own.
BYTE_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()",
               "!?", "#*$%&|<>", "\n", "[]{}=+/\\@^_~`")


def _group_of_byte() -> np.ndarray:
    groups = np.zeros(256, np.uint8)
    groups[128:] = 1
    for k, letters in enumerate(BYTE_GROUPS, 2):
        groups[list(letters.encode())] = k
    return groups


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: length, shares of byte groups, word length,
    shares of distinct words and of words equal to the one before, words and
    bytes per line. An empty text has only zeros."""
    data, offsets = bytes_of(texts)
    n, size = len(texts), np.maximum(np.diff(offsets), 1)
    groups = len(BYTE_GROUPS) + 2
    found = _group_of_byte()[data]
    shares = np.stack([np.bincount(found[a:b], minlength=groups)
                       for a, b in zip(offsets, offsets[1:])]).astype(float)
    lines = shares[:, 2 + BYTE_GROUPS.index("\n")] + 1
    index, starts, words = words_of(texts)
    count = np.diff(starts)
    of_text = np.repeat(np.arange(n), count)
    distinct = np.bincount(np.unique(of_text * max(len(words), 1) + index) // max(len(words), 1), minlength=n)
    again = np.zeros(len(index), bool)
    again[1:] = (index[1:] == index[:-1]) & (of_text[1:] == of_text[:-1])
    some = np.maximum(count, 1)
    return np.column_stack([
        np.log1p(np.diff(offsets)), shares / size[:, None], np.diff(offsets) / some,
        distinct / some, np.bincount(of_text[again], minlength=n) / some,
        np.log1p(count / lines), np.log1p(np.diff(offsets) / lines)])


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                  per_class: int = TRAINING_ROWS_PER_CLASS) -> Forest:
    """Fit the trees on a bounded sample; only its statistics reach the driver."""
    sample = labelled_sample(docs, labels, label_col, per_class)

    def describe(batches):
        for batch in chunks(batches, "text"):
            yield pa.record_batch({
                "id": batch.column("id").cast(pa.string()), "label": batch.column("label"),
                "weight": batch.column("weight"),
                "row": pa.array(text_statistics(batch.column("text")).tolist(), pa.list_(pa.float64()))})

    rows = sorted(map(tuple, sample.mapInArrow(describe, "id string, label int, weight double, row array<double>").collect()))
    width = text_statistics(pa.array([""])).shape[1]
    return train(np.array([r[3] for r in rows], float).reshape(-1, width),
                 np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float))


def score_quality(docs: DataFrame, forest: Forest, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row. Null texts score like
    empty ones, equal texts equally; other columns are ignored."""

    def score(batches):
        for batch in chunks(batches, "text"):
            yield pa.record_batch({"id": batch.column("id"),
                                   "score": forest.predict(text_statistics(batch.column("text")))})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents outside the held-out fifth, score all."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    forest = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, forest).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= CUTOFF).cast("int").alias("predicted"))

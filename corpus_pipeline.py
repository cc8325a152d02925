"""From raw documents to training tokens.

Each stage reads what the one before has written: toxic documents go, one
document of each near-duplicate group stays, passages that an earlier document
has are cut out, documents holding benchmark passages go, and the rest is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.bpe_codec import encoding_digests
from linkrank.llm.decontamination import drop_contaminated
from linkrank.llm.repeated_passages import cut_repeats
from linkrank.llm.simhash import drop_near_duplicates
from linkrank.llm.toxicity import drop_toxic, train_toxicity
from linkrank.session import fresh_dir

#: Text that goes to Python workers at a time. Executors hold a batch several times over.
BATCH_BYTES = 2 << 20


def _small_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python in small batches. The setting stays, as a
    stage's work is done only when its result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return drop_toxic(docs, train_toxicity(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    return cut_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of their decoding."""
    _small_batches(spark)
    return encoding_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table. Results go to a new folder beside
    the session's checkpoints."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

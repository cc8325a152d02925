"""A bounded, repeatable sample of labelled documents to train classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str | Column, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: splits rows into folds that
    don't change when rows are added."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text``, ``label`` and ``weight`` of at most ``per_class`` documents
    of label 0 and as many of label 1, chosen by a hash of the id. Documents whose
    remainder modulo 5 is 0 are held out and never taken. The chosen ids are at
    most ``2 * per_class``, which bounds the broadcast.

    Weights are 1 on average and give each label the share it has among all usable
    labels, so that what is learned doesn't depend on how many were left out."""
    usable = labels.where((remainder(id_col, 5) != 0) & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    taken = {value: min(size, per_class) for value, size in sizes.items()}
    share = sum(taken.values()) / max(sum(sizes.values()), 1)
    chosen = reduce(DataFrame.union, (
        usable.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        .withColumn("weight", F.lit(share * sizes.get(value, 0) / max(taken.get(value, 0), 1)))
        for value in (0, 1)))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id")

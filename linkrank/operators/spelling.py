"""Titles a few letters apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(title: Column, letters: int) -> Column:
    """A title and all that is left of it when up to so many letters are taken out."""
    found = F.array(title)
    last = found
    for _ in range(letters):
        last = F.array_distinct(F.flatten(F.transform(last, lambda text: F.transform(
            F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>")),
            lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text)))))))
        found = F.concat(found, last)
    return F.array_distinct(found)


def close_titles(some: DataFrame, others: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(some, other, distance)`` of every title in ``some (title)`` and every one in
    ``others (title)`` at most ``max_distance`` letters to insert, delete or replace
    apart.

    Two such titles become equal if each loses that many letters at most, so titles are
    compared only if they share a shortened form. Forms travel as 64-bit hashes; the
    distance itself settles what a hash alone can't."""
    if max_distance < 0:
        raise ValueError("max_distance can't be negative")

    def forms(titles: DataFrame, name: str) -> DataFrame:
        hashes = F.transform(shortened(F.col("title"), max_distance), lambda form: F.xxhash64(form))
        return titles.select(F.col("title").alias(name), F.explode(hashes).alias("form"))

    pairs = forms(some, "some").join(forms(others, "other"), "form").select("some", "other").distinct()
    distance = F.levenshtein("some", "other", max_distance)
    return pairs.withColumn("distance", distance).where(F.col("distance") >= 0)

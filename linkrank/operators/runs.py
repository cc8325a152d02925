"""Comparing ranking runs side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_runs(scores: DataFrame, runs: Sequence[str], prefix: str = "pr_",
                 run_col: str = "run") -> DataFrame:
    """One row per title, one ``<prefix><run>`` column per run (its greatest
    score for the title), null where the run lacks the title.

    A pivot with the run names given: one aggregation keyed by title, which
    is the same as chaining full outer joins since every run has at most one
    value per title after taking the greatest.
    """
    wide = scores.groupBy("title").pivot(run_col, list(runs)).agg(F.max("rank"))
    return wide.select("title", *[F.col(f"`{r}`").cast("double").alias(f"{prefix}{r}")
                                  for r in runs])


def comparison_tail(comparison: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` rows with the greatest titles, in ascending title order."""
    return comparison.orderBy(F.desc("title")).limit(n).orderBy("title")


def long_form(comparison: DataFrame, runs: Sequence[str], prefix: str = "pr_",
              run_col: str = "run") -> DataFrame:
    """Back from the wide comparison to ``(run, title, rank)`` rows, nulls dropped."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias(run_col), F.col(f"{prefix}{r}").alias("rank")) for r in runs]))
    return (comparison.select("title", stacked.alias("s"))
            .select(F.col(f"s.{run_col}").alias(run_col), "title", "s.rank")
            .where(F.col("rank").isNotNull()))


def agreement(scores: DataFrame) -> DataFrame:
    """One row per pair of different runs in ``(run, title, rank)``, the smaller
    name first: titles in both and in one only, how many scores agree to single
    precision, and the mean and greatest difference.

    A title's list has one entry per run, as a repeated title counts with its
    greatest score, so its pairs grow with the number of runs only. A run paired
    with itself gives its number of titles."""
    per_title = (scores.groupBy("run", "title").agg(F.max("rank").alias("rank"))
                 .groupBy("title").agg(F.sort_array(F.collect_list(F.struct("run", "rank"))).alias("s")))
    pairs = per_title.select("s", F.posexplode("s").alias("i", "a")).select(
        "a", F.explode(F.slice("s", F.col("i") + 1, F.size("s"))).alias("b"))
    a, b = F.col("a.rank"), F.col("b.rank")
    gap = F.abs(a - b)
    met = pairs.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")).agg(
        F.count(F.lit(1)).alias("in_both"),
        F.count(F.when(gap <= 1e-5 * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)), True))
        .alias("agreeing"),
        F.avg(gap).alias("mean_difference"), F.max(gap).alias("max_difference")).checkpoint()
    runs = met.where(F.col("run_a") == F.col("run_b")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("run_a").alias("run"), F.col("in_both").alias("n"))))
        .alias("s"))
    every = runs.select("s", F.posexplode("s").alias("i", "a")).select(
        "a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("b")).select(
        F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"),
        F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
    both = F.coalesce("in_both", F.lit(0).cast("bigint"))
    return every.join(met, ["run_a", "run_b"], "left").select(
        "run_a", "run_b", both.alias("in_both"), (F.col("n_a") - both).alias("only_a"),
        (F.col("n_b") - both).alias("only_b"),
        F.coalesce("agreeing", F.lit(0).cast("bigint")).alias("agreeing"),
        "mean_difference", "max_difference")

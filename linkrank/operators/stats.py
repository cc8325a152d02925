"""Summary statistics per group, with exact quantiles computed without
gathering a group into one task.

``percentile`` and a window over the whole group would both hold every value
of a group in one task. Instead equal values are counted first, so a value that
repeats without end is one row, and the distinct values are range-partitioned by
``(group, value)`` and checkpointed: every partition holds a contiguous,
stable slice of the sorted order. Per-partition counts (one row per partition
and group) give each slice's starting position; a wanted position then falls
in exactly one slice, and only those few slices are ranked locally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.pagerank import stable_checkpoint
from linkrank.session import default_parallelism

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(values: DataFrame, group: str, value: str,
                    qs: Sequence[float] = QUARTILES) -> DataFrame:
    """``(group, q, quantile)`` by linear interpolation between closest ranks:
    position ``q * (count - 1)`` in ascending order, counted from 0.

    Null values are skipped. The number of groups must be small (a handful of
    runs or variants): the wanted positions, at most two per group and
    quantile, are broadcast.
    """
    spark = values.sparkSession
    n = default_parallelism(spark)
    base = values.select(F.col(group).alias("g"), F.col(value).alias("v")).where(
        F.col("v").isNotNull()).groupBy("g", "v").agg(F.count(F.lit(1)).alias("copies"))
    ranked = stable_checkpoint(base.repartitionByRange(n, "g", "v"))
    tagged = ranked.select(F.spark_partition_id().alias("pid"), "g", "v", "copies")
    slices = tagged.groupBy("pid", "g").agg(F.sum("copies").alias("cnt"))
    by_group = Window.partitionBy("g").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("pid", "g", "cnt",
                           F.coalesce(F.sum("cnt").over(by_group), F.lit(0)).alias("start"),
                           F.sum("cnt").over(Window.partitionBy("g")).alias("total"))
    q_rows = F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")
    wants = (slices.select("g", "total").distinct().select("g", "total", q_rows)
             .select("g", "q", (F.col("q") * (F.col("total") - 1)).alias("pos")))
    ks = wants.select("g", "q", "pos", F.explode(F.array_distinct(F.array(
        F.floor("pos").cast("bigint"), F.ceil("pos").cast("bigint")))).alias("k"))
    located = (ks.join(slices, "g")
               .where((F.col("k") >= F.col("start")) & (F.col("k") < F.col("start") + F.col("cnt")))
               .select("g", "q", "pos", "k", "pid", (F.col("k") - F.col("start")).alias("local")))
    located = stable_checkpoint(located)
    needed = located.select("pid", "g").distinct()
    chosen = tagged.join(F.broadcast(needed), ["pid", "g"], "left_semi")
    so_far = Window.partitionBy("pid", "g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    numbered = chosen.select("pid", "g", "v", "copies", F.sum("copies").over(so_far).alias("upto"))
    # A value's copies take the positions from upto - copies to upto - 1.
    picked = (numbered.join(F.broadcast(located), ["pid", "g"])
              .where((F.col("local") < F.col("upto"))
                     & (F.col("local") >= F.col("upto") - F.col("copies")))
              .select("g", "q", "pos", "k", "v"))
    lo = F.min_by("v", "k")
    hi = F.max_by("v", "k")
    frac = F.first("pos") - F.floor(F.first("pos"))
    result = picked.groupBy("g", "q").agg((lo + (hi - lo) * frac).alias("quantile"))
    return result.select(F.col("g").alias(group), "q", "quantile")


def describe(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: ``count, mean, std, min, p25, p50, p75, max`` over non-null
    values; ``std`` is the sample deviation (divisor count - 1)."""
    base = values.where(F.col(value).isNotNull())
    moments = base.groupBy(group).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
        F.max(value).alias("max"))
    qs = exact_quantiles(base, group, value, QUARTILES)
    wide = qs.groupBy(group).agg(*[
        F.max(F.when(F.col("q") == F.lit(q), F.col("quantile"))).alias(f"p{round(q * 100)}")
        for q in QUARTILES])
    return moments.join(wide, group, "left").select(
        group, F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
        "p25", "p50", "p75", "max")


def approx_quantiles(values: DataFrame, value: str, qs: Sequence[float],
                     max_position_error: float = 0.01) -> DataFrame:
    """``(q, value)`` from Spark's mergeable quantile sketch.

    ``percentile_approx`` with accuracy ``A`` returns an actual value whose
    position is within ``N / A`` of the wanted one; ``A`` is chosen so that
    this is well inside ``max_position_error * N``.
    """
    accuracy = max(100, int(math.ceil(10.0 / max_position_error)))
    arr = values.agg(F.percentile_approx(value, [float(q) for q in qs], accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value")

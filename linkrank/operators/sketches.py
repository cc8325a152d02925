"""Heavy hitters from Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, column: str, share: float) -> DataFrame:
    """``(item, estimate)`` of the frequent values of ``column``.

    Of ``E`` non-null values, every item occurring more than ``2 * share * E``
    times is returned and none occurring less than ``share * E`` times; each
    estimate is within ``share * E`` of the truth, and at most ``1 / share``
    rows come back. The sketch tracks at least ``25 / share`` items, which keeps
    its error below a fifth of ``share * E``, and the cut lies between the bounds.
    """
    k = math.ceil(1 / share)
    tracked = max(10_000, 25 * k)
    name = F.col(column).alias("item")
    sketch = items.select(name).where(F.col("item").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(item, {k}, {tracked})").alias("top"))
    return (sketch.select("total", F.inline("top").alias("item", "estimate"))
            .where(F.col("estimate") >= F.col("total") * F.lit(1.5 * share))
            .select("item", "estimate"))

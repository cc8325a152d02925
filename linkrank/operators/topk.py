"""Top-k reports with positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``position`` counted from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged in one
    place, so only ``k`` rows per partition move; the numbering window then
    sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      *df.columns)

"""Shortest click paths from one page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.pagerank import stable_checkpoint


def distances_from(graph: DataFrame, start: str | None) -> DataFrame:
    """``(title, clicks)`` for every page of a prepared graph: the fewest links
    to follow from ``start``, null where no path leads.

    Each round follows the links of the pages reached last and ends when none is
    new. Distances stay partitioned like the graph, so only the link targets,
    made distinct within each task first, are shuffled."""
    known = stable_checkpoint(graph.select(
        "title", F.when(F.col("title") == F.lit(start), F.lit(0)).alias("clicks")))
    clicks = 0
    while not known.where(F.col("clicks") == clicks).isEmpty():
        last = known.where(F.col("clicks") == clicks).select("title")
        reached = (graph.join(last.hint("merge"), "title", "left_semi")
                   .select(F.explode("links").alias("title")).distinct()
                   .withColumn("reached", F.lit(clicks + 1)))
        known = stable_checkpoint(known.join(reached.hint("merge"), "title", "left").select(
            "title", F.coalesce("clicks", "reached").alias("clicks")))
        clicks += 1
    graph.unpersist()
    return known

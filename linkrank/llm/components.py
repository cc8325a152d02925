"""Connected components of links between numbered items."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) of every item that a
    link touches. ``links`` has the columns ``a`` and ``b`` of one type; its
    order, direction and repeats don't matter.

    Every item takes the smallest label among its neighbours, then the label of
    its label, so that long chains shrink by half each time. Each round is a
    written checkpoint, which a lost executor can't take along.
    """
    pairs = links.where("a != b")
    both = pairs.select("a", "b").union(pairs.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.col("id"), F.min("b")).alias("label")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        hooked = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("new"))
        of_label = labels.select(F.col("id").alias("new"), F.col("label").alias("next"))
        after = hooked.join(of_label, "new").select("id", "label", F.least("new", "next").alias("new")).checkpoint()
        moved = after.where("label != new").limit(1).count()
        labels = after.select("id", F.col("new").alias("label"))
        if not moved:
            return labels.withColumnRenamed("label", "component_id")


def local_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest item reachable from each of ``size`` items over links held in
    memory."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]  # down to the roots: only those may be hooked
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label

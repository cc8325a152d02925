"""Groups of pages that can all reach each other by links.

Every page takes the greatest label among the pages that lead to it. Pages of one
group then share a label, and those with the label's own page are the ones that lead
back to it. Labels follow the number of links, so the first pass finds the large
group that most graphs have; what is left shrinks from pass to pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root


def spread_labels(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``(id, label)``: the greatest label that reaches each page over ``edges (src,
    dst)`` from the pages in ``start``. Only pages whose label has just changed send
    it on, and each receives one row per task."""
    labels = start.select("id", "label", F.lit(True).alias("fresh")).checkpoint()
    while not labels.where("fresh").isEmpty():
        sent = edges.join(labels.where("fresh"), F.col("src") == F.col("id")).select(
            F.col("dst").alias("id"), "label", F.lit(None).cast("long").alias("before"))
        labels = labels.select("id", "label", F.col("label").alias("before")).union(sent).groupBy("id").agg(
            F.max("label").alias("label"), F.max("before").alias("before")).select(
            "id", "label", (F.col("before").isNull() | (F.col("label") > F.col("before"))).alias("fresh")).checkpoint()
    return labels.select("id", "label")


def _without_ends(edges: DataFrame) -> DataFrame:
    """Drop links of pages that nothing leads to or that lead nowhere, as long as
    that takes away a tenth of them; the rest is found out by the labels."""
    edges = edges.checkpoint()
    left = edges.count()
    while left:
        ends = edges.select(F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.lit(True).alias("out"), F.lit(False).alias("into")),
            F.struct(F.col("dst").alias("id"), F.lit(False).alias("out"), F.lit(True).alias("into")))))
        inner = ends.groupBy("id").agg(F.max("out").alias("out"), F.max("into").alias("into")).where("out and into")
        edges = (edges.join(inner.select(F.col("id").alias("src")), "src", "left_semi")
                 .join(inner.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst").checkpoint())
        before, left = left, edges.count()
        if left > 0.9 * before:
            break
    return edges


def link_loops(edges: DataFrame) -> DataFrame:
    """``(title, loop, pages)`` of every page in a group of two or more; ``loop`` is the
    group's first title. ``edges (src, dst)`` holds no self-links."""
    checkpoint_root(edges.sparkSession)
    out, into = (edges.groupBy(F.col(c).alias("title")).agg(F.count(F.lit(1)).alias(c)) for c in ("src", "dst"))
    # Only pages with links both ways can be in a group.
    names = out.join(into, "title").orderBy(F.col("src") * F.col("dst"), "title").select(
        "title", F.monotonically_increasing_id().alias("id")).checkpoint()
    numbered = edges.join(names.select(F.col("title").alias("src"), F.col("id").alias("a")), "src").join(
        names.select(F.col("title").alias("dst"), F.col("id").alias("b")), "dst").select(
        F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = [names.select("id", F.col("id").alias("label")).where("false")]
    while not (numbered := _without_ends(numbered)).isEmpty():
        pages = numbered.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        labels = spread_labels(numbered, pages.withColumn("label", F.col("id"))).checkpoint()
        # Links between labels leave their group for good.
        inside = numbered.join(labels.withColumnsRenamed({"id": "src", "label": "of_src"}), "src").join(
            labels.withColumnsRenamed({"id": "dst", "label": "of_dst"}), "dst").where(
            "of_src = of_dst").select("src", "dst").checkpoint()
        back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        group = spread_labels(back, labels.where("id = label"))
        groups.append(group)
        numbered = inside.join(group.select(F.col("id").alias("src")), "src", "left_anti").join(
            group.select(F.col("id").alias("dst")), "dst", "left_anti")
    members = reduce(DataFrame.union, groups).join(names, "id")
    sizes = members.groupBy("label").agg(F.min("title").alias("loop"), F.count(F.lit(1)).alias("pages"))
    return members.join(sizes.where("pages > 1"), "label").select("title", "loop", "pages")

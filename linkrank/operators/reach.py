"""How many pages lie within a few clicks of every article, estimated.

Pages are counted with distinct-count sketches, which can be merged: what an article
reaches in two clicks is the union of what its targets reach in one. Sketches have a
fixed size, however much they count. For any number of clicks, pages that all reach
each other share one sketch, and only the links between such groups are followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.loops import link_loops
from linkrank.operators.pagerank import stable_checkpoint
from linkrank.session import checkpoint_root, default_parallelism

#: Sketches hold 2^n small counters: errors of 3 % and, where many pages share one
#: estimate, 1.6 % (standard deviation). Small counts are nearly exact.
NEAR, FAR = 10, 12


def page_reach(graph: DataFrame) -> DataFrame:
    """``(title, within_1, within_2, within_3, reachable)`` of every article of
    ``graph (title, links)``, whose links hold each other page at most once. The
    article itself is never counted."""
    checkpoint_root(graph.sparkSession)
    graph = graph.select("title", "links").checkpoint()
    # Every article is its own neighbour, so that sketches only ever grow.
    near = graph.select(F.col("title").alias("src"), F.explode(F.concat(F.array("title"), "links")).alias("dst"))
    n = default_parallelism(graph.sparkSession)
    links = stable_checkpoint(near.where("src != dst").repartition(n, "dst").sortWithinPartitions("dst"))
    one = stable_checkpoint(near.groupBy("src").agg(F.hll_sketch_agg("dst", F.lit(NEAR)).alias("sketch")).repartition(
        n, "src").sortWithinPartitions("src"))
    two = stable_checkpoint(_one_click_more(links, one))
    three = _one_click_more(links, two)

    loops = link_loops(near.where("src != dst")).select("title", "loop").checkpoint()
    groups = graph.select("title").join(loops, "title", "left").select(
        "title", F.coalesce("loop", "title").alias("group")).checkpoint()
    far = _group_reach(near, groups)

    def others(column: str) -> Column:
        return F.hll_sketch_estimate(column) - 1

    counts = (graph.select("title", F.size("links").cast("long").alias("within_1"))
              .join(two.select(F.col("src").alias("title"), others("sketch").alias("two")), "title")
              .join(three.select(F.col("src").alias("title"), others("sketch").alias("three")), "title")
              .join(groups, "title").join(far.select("group", others("sketch").alias("all")), "group"))
    # More clicks never reach less, whatever the sketches say.
    within_2 = F.greatest("within_1", "two")
    within_3 = F.greatest(within_2, "three")
    return counts.select("title", "within_1", within_2.alias("within_2"), within_3.alias("within_3"),
                         F.greatest(within_3, "all").alias("reachable"))


def _one_click_more(links: DataFrame, reached: DataFrame) -> DataFrame:
    """Merge the sketches of each article's targets into its own. Pages without links
    have none, and are counted by those who link to them."""
    sent = links.join(reached.select(F.col("src").alias("dst"), "sketch").hint("merge"), "dst").groupBy("src").agg(
        F.hll_union_agg("sketch").alias("more"))
    return reached.join(sent.hint("merge"), "src", "left").select("src", _with_more().alias("sketch"))


def _with_more() -> Column:
    return F.when(F.col("more").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "more"))


def _group_reach(near: DataFrame, groups: DataFrame) -> DataFrame:
    """``(group, sketch)`` of all pages that each group reaches. Links between groups
    form no circle, so this ends after as many rounds as their longest chain. Links and
    sketches stay partitioned by group, so a round moves only what has just grown."""
    n = default_parallelism(near.sparkSession)
    of_src = near.join(groups.withColumnsRenamed({"title": "src", "group": "upper"}), "src")
    reached = stable_checkpoint(of_src.groupBy(F.col("upper").alias("group")).agg(
        F.hll_sketch_agg("dst", F.lit(FAR)).alias("sketch")).withColumn("fresh", F.lit(True)).repartition(
        n, "group").sortWithinPartitions("group"))
    between = stable_checkpoint(of_src.join(groups.withColumnsRenamed({"title": "dst", "group": "lower"}), "dst").select(
        "upper", "lower").where("upper != lower").distinct().repartition(n, "lower").sortWithinPartitions("lower"))
    while not reached.where("fresh").isEmpty():
        fresh = reached.where("fresh").select(F.col("group").alias("lower"), "sketch")
        sent = between.join(fresh.hint("merge"), "lower").groupBy(F.col("upper").alias("group")).agg(
            F.hll_union_agg("sketch").alias("more"))
        merged = reached.join(sent.hint("merge"), "group", "left").select(
            "group", F.hll_sketch_estimate("sketch").alias("before"),
            _with_more().alias("sketch"))
        reached = stable_checkpoint(merged.select("group", "sketch", (
            F.hll_sketch_estimate("sketch") != F.col("before")).alias("fresh")))
    return reached.select("group", "sketch")

"""Pages that largely the same articles link to.

Two pages with enough linkers in common must share one that is rare for both: if a
page needs ``k`` common linkers with any partner, its ``k - 1`` busiest linkers can't
be the only ones it shares. Pages are therefore compared only if they meet under one
of their rarer linkers, and list pages that link to everything bring nobody together.

That leaves the common linkers of each pair to be looked up, which is much work for pages
with many. Those are few, so their common linkers are counted for all pairs at once.
The result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

#: Pages that may meet under one linker before a second common one is asked for.
CROWD = 300
#: Linkers from which on a page's common linkers are counted instead of looked up.
MANY = 64


def similar_pages(edges: DataFrame, min_similarity: float = 0.3, min_linkers: int = 3,
                  crowd: int = CROWD, many: int = MANY) -> DataFrame:
    """``(title_a, title_b, common, similarity)`` of every pair of pages whose sets of
    linkers overlap by at least ``min_similarity`` (common linkers over all linkers of
    the two). ``edges`` has each link ``(src, dst)`` once; pages with fewer than
    ``min_linkers`` linkers take no part."""
    if not 0 < min_similarity <= 1 or min_linkers < 1:
        raise ValueError("min_similarity must lie in (0, 1], min_linkers must be 1 or more")
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").checkpoint()
    sizes = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("linkers")).where(
        F.col("linkers") >= min_linkers)
    kept = edges.join(sizes, "dst").select(F.col("dst").alias("page"), F.col("src").alias("linker"),
                                           "linkers")
    links = kept.join(kept.groupBy("linker").agg(F.count(F.lit(1)).alias("links")),
                      "linker").checkpoint()
    counted = _meeting(links.where(F.col("linkers") >= many), ["linker"], min_similarity).groupBy(
        "title_a", "title_b", "a", "b").agg(F.count(F.lit(1)).alias("common"))

    # Per page and size of linker, how many linkers are as busy or busier: few rows
    # even for a page that every article links to.
    busier = Window.partitionBy("page").orderBy(F.desc("links"))
    levels = links.groupBy("page", "links").agg(F.count(F.lit(1)).alias("n")).select(
        "page", "links", F.sum("n").over(busier).alias("as_busy"))
    # The smallest partner needs the fewest common linkers. The small number taken off
    # keeps rounding from asking for one more.
    part = min_similarity / (1 + min_similarity)
    partner = F.greatest(F.lit(min_linkers), F.ceil(F.col("linkers") * min_similarity - 1e-9))
    needed = F.ceil((F.col("linkers") + partner) * part - 1e-9)
    ranked = links.join(levels, ["page", "links"]).withColumn("needed", needed).checkpoint()

    # What is left are pairs of which at least one page has few linkers.
    first = ranked.where((F.col("as_busy") >= F.col("needed")) & (
        F.col("linkers") * min_similarity - 1e-9 < many))
    crowds = first.groupBy("linker").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd)
    if math.ceil(2 * min_linkers * part - 1e-9) < 2:
        # One common linker may do, so a second can't be asked for.
        pairs = _meeting(first, ["linker"], min_similarity)
    else:
        second = ranked.where(F.col("as_busy") >= F.col("needed") - 1).select(
            "page", F.struct("links", "linker").alias("other"))
        crowded = first.join(crowds.select("linker"), "linker", "left_semi").join(second, "page").where(
            F.col("other") > F.struct("links", "linker"))
        pairs = _meeting(first.join(crowds, "linker", "left_anti"), ["linker"], min_similarity).union(
            _meeting(crowded, ["linker", "other"], min_similarity))
    looked_up = _common(pairs.where(F.least("a", "b") < many).distinct().checkpoint(), links)
    similarity = F.col("common") / (F.col("a") + F.col("b") - F.col("common"))
    return counted.union(looked_up).select("title_a", "title_b", "common", similarity.alias("similarity")).where(
        F.col("similarity") >= min_similarity)


def _meeting(rows: DataFrame, keys: list[str], min_similarity: float) -> DataFrame:
    """Pairs of pages with a key in common whose sizes allow the similarity."""
    a = rows.select(*keys, F.col("page").alias("title_a"), F.col("linkers").alias("a"))
    b = rows.select(*keys, F.col("page").alias("title_b"), F.col("linkers").alias("b"))
    near = F.least("a", "b") >= F.greatest("a", "b") * min_similarity - 1e-9
    return a.join(b, keys).where((F.col("title_a") < F.col("title_b")) & near).select(
        "title_a", "title_b", "a", "b")


def _common(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count common linkers by looking up those of the smaller page at the other."""
    smaller = F.col("a") <= F.col("b")
    asked = pairs.select("*", F.when(smaller, F.col("title_a")).otherwise(F.col("title_b")).alias("small"),
                         F.when(smaller, F.col("title_b")).otherwise(F.col("title_a")).alias("page"))
    linkers = links.select(F.col("page").alias("small"), "linker")
    return (asked.join(linkers, "small").join(links.select("page", "linker"), ["page", "linker"], "left_semi")
            .groupBy("title_a", "title_b", "a", "b").agg(F.count(F.lit(1)).alias("common")))

"""How densely pages are linked with their neighbours, whichever way links lead."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.pagerank import stable_checkpoint
from linkrank.session import checkpoint_root, default_parallelism


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Each pair of different pages linked either way once, ``a`` before ``b``."""
    return edges.where("src != dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair from either end. A union of both would work out ``pairs`` twice."""
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def graph_cores(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """``(title, neighbours, core)`` of every page in ``pages (title)``: the greatest
    ``k`` for which some set of pages holds it in which all have ``k`` neighbours.

    A page's core is the greatest ``k`` such that ``k`` of its neighbours have a core of
    ``k`` or more. Started from the number of neighbours, repeating this settles from
    above. Pages are numbered, and neighbours and cores stay partitioned by page, so a
    round moves one pair of numbers per neighbour and no page passes through the driver.

    If no page sinks below ``k`` in a round, those at ``k`` or more have ``k`` neighbours
    among themselves. All cores below ``k`` are then settled and count for no page above,
    so these pages leave the graph once they are half of it."""
    n = default_parallelism(edges.sparkSession)
    pairs = stable_checkpoint(neighbour_pairs(edges))
    names = stable_checkpoint(_both_ways(pairs).groupBy(F.col("a").alias("title")).agg(
        F.count(F.lit(1)).alias("neighbours")).withColumn("id", F.monotonically_increasing_id()))
    for end in ("a", "b"):
        numbers = names.select(F.col("title").alias(end), F.col("id").alias(f"id_{end}"))
        pairs = pairs.join(numbers.hint("merge"), end).drop(end)
    near = stable_checkpoint(_both_ways(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))).repartition(
        n, "a").sortWithinPartitions("a")).persist(StorageLevel.MEMORY_AND_DISK)
    cores = stable_checkpoint(names.select("id", F.col("neighbours").alias("core"), F.lit(True).alias("moved")).repartition(
        n, "id").sortWithinPartitions("id"))
    at_least = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("core")))
    settled = 0
    while True:
        least, middle = cores.where(F.col("core") >= settled).agg(
            F.min(F.when(F.col("moved"), F.col("core"))), F.percentile_approx("core", 0.5)).first()
        if least is None:
            break
        if least > middle:
            settled = least
            left = cores.where(F.col("core") >= settled).select("id")
            # Each pair is listed from both ends, so after the second join b can stand for a.
            inner = near.join(left.withColumnRenamed("id", "a").hint("merge"), "a", "left_semi").repartition(n, "b").join(
                left.withColumnRenamed("id", "b").hint("merge"), "b", "left_semi")
            inner = stable_checkpoint(inner.select(F.col("b").alias("a"), F.col("a").alias("b")).sortWithinPartitions("a"))
            near.unpersist()
            near = inner.persist(StorageLevel.MEMORY_AND_DISK)
        told = near.join(cores.select(F.col("id").alias("a"), "core").hint("merge"), "a").select(
            F.col("b").alias("id"), "core").repartition(n, "id")
        # Neighbours are counted by core, so that a page with very many needs few rows.
        after = told.groupBy("id", "core").agg(F.count(F.lit(1)).alias("n")).select(
            "id", F.least("core", at_least).alias("k")).groupBy("id").agg(F.max("k").alias("after"))
        cores = stable_checkpoint(cores.join(after.hint("merge"), "id", "left").select(
            "id", F.coalesce("after", "core").alias("core"), F.coalesce(F.col("after") < F.col("core"), F.lit(False)).alias("moved")))
    near.unpersist()
    zero = F.lit(0).cast("long")
    found = names.join(cores.hint("merge"), "id").select("title", "neighbours", "core")
    return pages.select("title").join(found.hint("merge"), "title", "left").select(
        "title", F.coalesce("neighbours", zero).alias("neighbours"), F.coalesce("core", zero).cast("int").alias("core"))


def link_triangles(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """``(title, neighbours, triangles, closeness)`` of every page in ``pages (title)``:
    how many pairs of its neighbours are neighbours too, and as a share of all pairs.

    Every link is followed from the page with fewer neighbours. No page then has more
    than the root of twice all links to follow, so pages with very many neighbours don't bring all
    pairs of them together."""
    checkpoint_root(edges.sparkSession)
    pairs = neighbour_pairs(edges).checkpoint()
    sizes = _both_ways(pairs).groupBy(F.col("a").alias("title")).agg(
        F.count(F.lit(1)).alias("neighbours")).withColumn("id", F.monotonically_increasing_id()).checkpoint()

    def numbers(column: str) -> DataFrame:
        # A page with one neighbour is in no triangle.
        return sizes.where("neighbours > 1").select(
            F.col("title").alias(column), F.struct("neighbours", "id").alias(f"of_{column}"))

    # There are far more corners than links, so they hold only numbers of pages.
    ordered = pairs.join(numbers("a"), "a").join(numbers("b"), "b").select(
        F.least("of_a", "of_b")["id"].alias("low"), F.greatest("of_a", "of_b")["id"].alias("high")).checkpoint()
    # A triangle is found once, from its page with the fewest neighbours.
    corners = ordered.select("low", F.col("high").alias("x")).join(
        ordered.select("low", F.col("high").alias("y")), "low").where("x < y")
    closing = ordered.select(F.least("low", "high").alias("x"), F.greatest("low", "high").alias("y"))
    found = corners.join(closing, ["x", "y"], "left_semi")
    triangles = found.select(F.explode(F.array("low", "x", "y")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles")).join(sizes, "id").select("title", "triangles")
    zero, n = F.lit(0).cast("long"), F.col("neighbours")
    counted = pages.select("title").join(sizes, "title", "left").join(triangles, "title", "left").select(
        "title", F.coalesce("neighbours", zero).alias("neighbours"), F.coalesce("triangles", zero).alias("triangles"))
    return counted.withColumn("closeness", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)))

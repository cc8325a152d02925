"""Scores settled by passing on what waits at pages, for chosen start pages or for all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.pagerank import prepare_graph, stable_checkpoint

#: Every so many rounds, pages pass on more than what waits.
STRIDE = 5


def pass_on(graph: DataFrame, pages: DataFrame, worth: float, enough: float = 0.0, damping: float = 0.85) -> DataFrame:
    """``pages (title, score, waiting)`` after score has been passed along the links of a
    prepared graph until no more than ``worth`` waits at any page, or ``enough`` at all
    pages together. ``pages`` holds every page of the graph and is partitioned like it.

    Each round passes on only what waits at pages above ``worth``, so the work stays
    where scores still move. What waits shrinks by nearly the same factor in every round.
    Every few rounds pages therefore pass on at once what would follow in all later
    rounds; what that is too much or too little waits as a positive or negative amount.
    Should more wait afterwards than before, the round is an ordinary one."""
    waits = F.abs("waiting")
    ready = F.when(waits > worth, F.col("waiting")).otherwise(0.0)
    voters = graph.where(F.size("links") > 0).select("title", "links")

    def left(times: float):
        return (F.col("waiting") - times * F.col("ready") + times * F.col("incoming")).alias("waiting")

    def figures(times: float, name: str):
        after = F.abs(F.col("waiting") - times * F.col("ready") + times * F.col("incoming"))
        return F.sum(after).alias(f"{name}_total"), F.max(after).alias(f"{name}_most")

    start = pages.agg(F.sum(waits), F.max(waits)).first()
    total, most = (figure or 0.0 for figure in start)
    rounds, shrinks = 0, 0.0
    while most > worth and total > enough:
        rounds += 1
        active = pages.where(waits > worth).select("title", "waiting")
        passed = active.hint("merge").join(voters, "title").select(
            (damping * F.col("waiting") / F.size("links")).alias("part"), F.explode("links").alias("title")).groupBy(
            "title").agg(F.sum("part").alias("incoming"))
        stored = stable_checkpoint(pages.withColumn("ready", ready).join(passed.hint("merge"), "title", "left").select(
            "title", "score", "waiting", "ready", F.coalesce("incoming", F.lit(0.0)).alias("incoming")))
        times = 1 / (1 - min(shrinks, damping)) if rounds % STRIDE == 0 else 1.0
        found = stored.agg(*figures(1.0, "plain"), *figures(times, "far")).first()
        if found.far_total > total:
            times = 1.0
        after, most = (found.plain_total, found.plain_most) if times == 1.0 else (found.far_total, found.far_most)
        shrinks, total = after / total, after
        pages = stored.select("title", (F.col("score") + times * F.col("ready")).alias("score"), left(times))
    return pages


def ranks_from(graph: DataFrame, starts: DataFrame, least: float = 1e-4, tolerance: float = 1e-3,
               damping: float = 0.85) -> DataFrame:
    """``(title, score)`` of every page with a score of ``least`` or more, when only the
    pages in ``starts (title)`` give off ``1 - damping`` of their own. ``graph (title,
    links)`` has each target once per article.

    All that still waits at the end changes no reported score by more than
    ``tolerance`` of it."""
    if not 0 < damping < 1 or least <= 0 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, least and tolerance must be positive")
    graph = prepare_graph(graph)
    # What waits visits a page 1 / (1 - damping) times at most.
    enough = tolerance * least * (1 - damping)
    chosen = starts.select("title", F.lit(1 - damping).alias("given")).distinct()
    pages = stable_checkpoint(graph.select("title").join(chosen.hint("merge"), "title", "left").select(
        "title", F.lit(0.0).alias("score"), F.coalesce("given", F.lit(0.0)).alias("waiting")))
    pages = pass_on(graph, pages, enough / max(graph.count(), 1), enough, damping)
    graph.unpersist()
    return pages.select("title", (F.col("score") + F.col("waiting")).alias("score")).where(F.col("score") >= least)

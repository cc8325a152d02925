"""Damped link voting (PageRank without normalisation), as one Spark loop.

Every ranking variant is the same recurrence on a different graph::

    rank[k+1](v) = (1 - d) + d * sum over links u -> v of rank[k](u) / |links(u)|

Scores are not normalised, and a page without out-links keeps its score to
itself rather than spreading it, so the mean sinks below the start value.
The variants differ only in which revision is chosen, how links are cleaned,
which pages start with a score, and whether a page without votes keeps one.

Plan shape, per round:

1. ``ranks`` join ``graph`` on the page key. Both are hash-partitioned by the
   key into the same number of partitions and stored that way, so this join
   moves no data.
2. Each voter's share ``rank / |links|`` is spread over its links with
   ``explode`` and summed per target. Partial sums are formed before the
   shuffle, so a page linked from everywhere costs one row per map task.
3. The sums come out hash-partitioned by target, which lines up with the
   graph again for the outer join that gives unvoted articles ``1 - d``.

The ranks of every round are checkpointed to the session's shared checkpoint
folder: lineage stays one round deep, and losing an executor costs at most a
round. The checkpoint runs with adaptive execution paused for that one action
so that Spark keeps the hash partitioning of what it writes (adaptive
execution reports an unknown partitioning, which would reshuffle the graph
next round).
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root, default_parallelism

Observer = Callable[[int, DataFrame, DataFrame], None]
Stopper = Callable[[int, DataFrame, DataFrame], bool]


_PAUSE_LOCK = threading.Lock()
#: By session: how many actions run with fixed partitioning, and the settings to restore.
_PAUSED: dict[int, tuple[int, dict[str, str | None]]] = {}
_PAUSED_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.optimizer.runtime.bloomFilter.enabled")


@contextlib.contextmanager
def _fixed_partitioning(spark: SparkSession):
    """Run one action with adaptive execution and runtime bloom filters off.

    Both are settings of the session. They are restored when the last action that
    needs them off has ended, so rankings may run side by side in one session. Inside
    the loop all joins are co-partitioned and the only shuffle is a partially
    aggregated sum, so there is nothing for adaptive execution to re-plan, and a runtime
    filter would only scan the graph a second time.
    """
    with _PAUSE_LOCK:
        users, saved = _PAUSED.get(id(spark), (0, {}))
        if not users:
            saved = {k: spark.conf.get(k, None) for k in _PAUSED_SETTINGS}
            for k in _PAUSED_SETTINGS:
                spark.conf.set(k, "false")
        _PAUSED[id(spark)] = users + 1, saved
    try:
        yield
    finally:
        with _PAUSE_LOCK:
            users, saved = _PAUSED.pop(id(spark))
            if users > 1:
                _PAUSED[id(spark)] = users - 1, saved
            else:
                for k, v in saved.items():
                    if v is None:
                        spark.conf.unset(k)
                    else:
                        spark.conf.set(k, v)


def stable_checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that keeps the hash partitioning of ``df``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    with _fixed_partitioning(spark):
        return df.checkpoint(eager=True)


def prepare_graph(graph: DataFrame, keys: Sequence[str] = (),
                  link_only_pages: bool = True) -> DataFrame:
    """The page table the loop runs on: ``(keys..., title, links, article)``.

    Every article of ``graph`` keeps its links. With ``link_only_pages``
    every link target without a row of its own is added with no links and
    ``article`` false, so that a left join from this table reaches every
    page. The page list is a hash aggregation over titles only; the links
    are attached by one left join, whose output keeps the page list's hash
    partitioning by page key. The table is written once to the checkpoint
    folder with that partitioning and kept cached.
    """
    on = [*keys, "title"]
    # Written once: the graph is read several times below, its source only here.
    checkpoint_root(graph.sparkSession)
    articles = graph.select(*on, "links").checkpoint()
    if link_only_pages:
        names = (articles.select(*on, F.lit(True).alias("article"))
                 .unionByName(articles.select(*keys, F.explode("links").alias("title"),
                                              F.lit(False).alias("article"))))
        pages = names.groupBy(*on).agg(F.max("article").alias("article"))
        table = pages.join(articles, on, "left").select(
            *on, F.coalesce("links", F.array().cast("array<string>")).alias("links"), "article")
    else:
        n = default_parallelism(graph.sparkSession)
        table = articles.select(*on, "links", F.lit(True).alias("article")).repartition(n, *on)
    return stable_checkpoint(table).persist(StorageLevel.MEMORY_AND_DISK)


def align_ranks(ranks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Hash-partition start ranks like the graph and checkpoint them."""
    n = default_parallelism(ranks.sparkSession)
    return stable_checkpoint(ranks.select(*keys, "title", "rank").repartition(n, *keys, "title"))


def vote_sums(ranks: DataFrame, graph: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per target page, the sum of ``rank / |links|`` over the links to it.

    Pages without a rank or without links cast nothing.
    """
    on = [*keys, "title"]
    voters = graph.where(F.size("links") > 0)
    joined = ranks.hint("merge").join(voters, on, "inner")
    votes = joined.select(
        *keys,
        (F.col("rank") / F.size("links")).alias("share"),
        F.explode("links").alias("title"))
    return votes.groupBy(*keys, "title").agg(F.sum("share").alias("votes"))


def rank_votes(ranks: DataFrame, graph: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every link's vote ``(src, dst, vote)``: the voter's rank divided by its
    number of links, one row per link occurrence."""
    on = [*keys, "title"]
    joined = ranks.join(graph.where(F.size("links") > 0), on, "inner")
    return joined.select(
        *keys, F.col("title").alias("src"), F.explode("links").alias("dst"),
        (F.col("rank") / F.size("links")).alias("vote"))


def step(ranks: DataFrame, graph: DataFrame, damping: float = 0.85, keep_articles: bool = True,
         keys: Sequence[str] = ()) -> DataFrame:
    """One round of the recurrence.

    With ``keep_articles`` every page of the prepared graph gets a score,
    ``1 - d`` when nothing votes for it. (Pages that are only link targets are
    voted for by every article linking to them, so this gives articles and
    voted targets.) Without it, exactly the pages that receive at least one
    vote keep a score.
    """
    on = [*keys, "title"]
    sums = vote_sums(ranks, graph, keys)
    d = F.lit(float(damping))
    base = F.lit(1.0 - float(damping))
    if keep_articles:
        pages = graph.select(*on)
        # A left join keeps the graph's partitioning for the next round.
        joined = pages.join(sums.hint("merge"), on, "left")
        return joined.select(*on, (base + d * F.coalesce("votes", F.lit(0.0))).alias("rank"))
    return sums.select(*on, (base + d * F.col("votes")).alias("rank"))


def single_precision_step(ranks: DataFrame, graph: DataFrame, damping: float = 0.85) -> DataFrame:
    """One round in 32-bit floats, as a job that stores scores as floats
    computes it: each share is a float division, the base ``1 - d`` and the
    update ``base + d * votes`` are float operations.

    Each float operation is done exactly in double and rounded once to float,
    which gives the correctly rounded float result. The votes of a page are
    summed in double and rounded once; a job adding floats one by one differs
    from that in the last digits, which there depend on the order of arrival.
    """
    voters = graph.where(F.size("links") > 0)
    joined = ranks.hint("merge").join(voters, "title", "inner")
    share = (F.col("rank").cast("double") / F.size("links")).cast("float")
    votes = joined.select(share.alias("share"), F.explode("links").alias("title"))
    sums = votes.groupBy("title").agg(F.sum(F.col("share").cast("double")).cast("float").alias("v"))
    d = F.lit(damping).cast("float").cast("double")
    base = (F.lit(1.0) - d).cast("float").cast("double")
    update = (d * F.coalesce(F.col("v"), F.lit(0.0).cast("float")).cast("double")).cast("float")
    joined_pages = graph.select("title").join(sums.hint("merge"), "title", "left")
    return joined_pages.select("title", (base + update.cast("double")).cast("float").alias("rank"))


def iterate(graph: DataFrame, start: DataFrame, rounds: int, damping: float = 0.85,
            keep_articles: bool = True, keys: Sequence[str] = (),
            observe: Observer | None = None, stop: Stopper | None = None,
            prepared: bool = False, single_precision: bool = False) -> DataFrame:
    """Run ``rounds`` rounds from ``start`` and return ``(keys..., title, rank)``.

    ``graph`` holds one row per article with its cleaned ``links``, or is
    the output of :func:`prepare_graph` when ``prepared`` is true.
    ``observe(i, before, after)`` sees each round's checkpointed ranks;
    ``stop(i, before, after)`` can end the loop early. With zero rounds the
    start ranks are returned as they are. ``single_precision`` runs the
    ``keep_articles`` rule in 32-bit floats (:func:`single_precision_step`).
    """
    if rounds < 0:
        raise ValueError(f"rounds must be zero or more, got {rounds}")
    if not 0.0 <= float(damping) <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping}")
    g = graph if prepared else prepare_graph(graph, keys)
    ranks = align_ranks(start, keys)
    if single_precision:
        if keys or not keep_articles:
            raise ValueError("single precision runs the unkeyed keep_articles rule only")
        ranks = ranks.select("title", F.col("rank").cast("float").alias("rank"))
    for i in range(1, rounds + 1):
        if single_precision:
            new = single_precision_step(ranks, g, damping)
        else:
            new = step(ranks, g, damping, keep_articles, keys)
        new = stable_checkpoint(new)
        if observe is not None:
            observe(i, ranks, new)
        done = stop is not None and stop(i, ranks, new)
        ranks = new
        if done:
            break
    # The scores are checkpointed, and so is the graph for whoever reads it again.
    g.unpersist()
    return ranks


def round_changes(before: DataFrame, after: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per page, scores before and after a round, null where absent."""
    on = [*keys, "title"]
    return (before.withColumnRenamed("rank", "before")
            .join(after.withColumnRenamed("rank", "after"), on, "full_outer"))


def round_residuals(before: DataFrame, after: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row of movement figures for a round: pages with a score after it,
    their total, and the L1 and largest absolute change, a missing score
    counting as 0."""
    ch = round_changes(before, after, keys)
    diff = F.abs(F.coalesce("after", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))
    return ch.agg(
        F.count("after").alias("pages"),
        F.coalesce(F.sum("after"), F.lit(0.0)).alias("total_rank"),
        F.coalesce(F.sum(diff), F.lit(0.0)).alias("l1_change"),
        F.coalesce(F.max(diff), F.lit(0.0)).alias("max_change"))

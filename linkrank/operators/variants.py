"""The four ranking rules, as graph preparation around the shared loop.

===============  ===============  ================  =============  ==============
rule             revision chosen  links            self-links     unvoted pages
===============  ===============  ================  =============  ==============
``dedup``        greatest id      each target once  vote           keep ``1 - d``
``as_of``        latest by time   each target once  dropped        keep ``1 - d``
``voted_only``   greatest id      raw, repeats      vote           lose the score
``multigraph``   greatest id      raw, split at |   vote           keep ``1 - d``
===============  ===============  ================  =============  ==============

Articles start at 1.0, except under ``multigraph`` where every page,
link-only pages included, starts at ``initial``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import clean_for_as_of, first_occurrences, split_on_pipes
from linkrank.operators import pagerank
from linkrank.operators.snapshot import latest_by_id, snapshot_as_of, snapshots_at_cutoffs

VARIANTS = ("dedup", "as_of", "voted_only", "multigraph")


def dedup_graph(snapshot: DataFrame) -> DataFrame:
    """Links with each target's first occurrence kept; self-links stay."""
    return snapshot.select("title", first_occurrences(F.col("links")).alias("links"))


def as_of_graph(snapshot: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Links without self-links, each target once."""
    return snapshot.select(*keys, "title",
                           clean_for_as_of(F.col("links"), F.col("title")).alias("links"))


def multigraph_graph(snapshot: DataFrame) -> DataFrame:
    """Links further split at '|'; repeats and self-links each count."""
    return snapshot.select("title", split_on_pipes(F.col("links")).alias("links"))


def articles_at(graph: DataFrame, value: float = 1.0, keys: Sequence[str] = ()) -> DataFrame:
    """Every article of a prepared graph with the same start score."""
    return graph.where(F.col("article")).select(*keys, "title", F.lit(float(value)).alias("rank"))


def pages_of(graph: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Articles and link targets of a prepared graph, each once."""
    return graph.select(*keys, "title")


def rank_dedup(revisions: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Latest revision by id, one vote per distinct target, self-links vote."""
    return rank_dedup_snapshot(latest_by_id(revisions), rounds, damping)


def rank_dedup_snapshot(snapshot: DataFrame, rounds: int, damping: float = 0.85) -> DataFrame:
    """The ``dedup`` rule on a snapshot already chosen."""
    g = pagerank.prepare_graph(dedup_graph(snapshot))
    return pagerank.iterate(g, articles_at(g), rounds, damping, True, prepared=True)


def rank_as_of(revisions: DataFrame, cutoff: _dt.datetime, rounds: int = 10,
               damping: float = 0.85) -> DataFrame:
    """Graph as it stood at ``cutoff``; self-links dropped, targets once."""
    g = pagerank.prepare_graph(as_of_graph(snapshot_as_of(revisions, cutoff)))
    return pagerank.iterate(g, articles_at(g), rounds, damping, True, prepared=True)


def rank_as_of_many(revisions: DataFrame, cutoffs: Sequence[_dt.datetime], rounds: int = 10,
                    damping: float = 0.85) -> DataFrame:
    """Point-in-time rankings at several cutoffs in one loop, keyed by
    ``cutoff``: each round is one job for all cutoffs together."""
    keys = ("cutoff",)
    g = pagerank.prepare_graph(as_of_graph(snapshots_at_cutoffs(revisions, cutoffs), keys), keys)
    return pagerank.iterate(g, articles_at(g, 1.0, keys), rounds, damping, True, keys,
                            prepared=True)


def rank_voted_only(revisions: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Raw latest links; a page keeps a score only while it receives votes."""
    return rank_voted_snapshot(latest_by_id(revisions), rounds, damping)


def rank_voted_snapshot(snapshot: DataFrame, rounds: int, damping: float = 0.85) -> DataFrame:
    """The ``voted_only`` rule on a snapshot already chosen."""
    # Pages nobody votes for lose their score, so link-only rows are not needed.
    g = pagerank.prepare_graph(snapshot.select("title", "links"), link_only_pages=False)
    return pagerank.iterate(g, articles_at(g), rounds, damping, False, prepared=True)


def rank_multigraph(revisions: DataFrame, rounds: int = 20, damping: float = 0.85,
                    initial: float = 1.0) -> DataFrame:
    """Repeated links weigh more; every page starts at ``initial``."""
    return rank_all_links(pagerank.prepare_graph(multigraph_graph(latest_by_id(revisions))),
                          rounds, damping, initial)


def rank_all_links(g: DataFrame, rounds: int, damping: float = 0.85,
                   initial: float = 1.0) -> DataFrame:
    """The ``multigraph`` rule on a prepared graph."""
    start = pages_of(g).select("title", F.lit(float(initial)).alias("rank"))
    return pagerank.iterate(g, start, rounds, damping, True, prepared=True)


def rank_variant(revisions: DataFrame, variant: str, rounds: int, *,
                 cutoff: _dt.datetime | None = None, damping: float | None = None,
                 initial: float | None = None) -> DataFrame:
    """Dispatch by rule name (exact, case-sensitive)."""
    if variant == "dedup":
        return rank_dedup(revisions, rounds)
    if variant == "as_of":
        if cutoff is None:
            raise ValueError("as_of needs a cutoff")
        return rank_as_of(revisions, cutoff, rounds)
    if variant == "voted_only":
        return rank_voted_only(revisions, rounds)
    if variant == "multigraph":
        return rank_multigraph(revisions, rounds,
                               0.85 if damping is None else damping,
                               1.0 if initial is None else initial)
    raise ValueError(f"unknown ranking rule {variant!r}; expected one of {VARIANTS}")

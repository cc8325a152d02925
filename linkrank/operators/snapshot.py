"""Choosing one revision per title: the link graph at a point in time.

Both choices are single aggregations of ``max`` over a struct whose fields
are the tie-break order. Spark plans them as partial and final aggregation,
so a heavily edited title is reduced to one row per map task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _by_id_order() -> Column:
    # Greatest rev_id, then greatest links array (element-wise code-point
    # order, longer wins on a common prefix), then greatest rev_ts.
    return F.struct("rev_id", "links", "rev_ts")


def _by_time_order() -> Column:
    # Greatest rev_ts, then greatest rev_id, then greatest links array.
    return F.struct("rev_ts", "rev_id", "links")


def latest_by_id(revisions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per title (and key), the revision with the greatest ``rev_id``.

    Ties on ``rev_id`` go to the greatest links array, and rows still tied are
    equal in links and id, so the greatest time is taken. Links stay as written.
    """
    w = (revisions.groupBy(*keys, "title").agg(F.max(_by_id_order()).alias("w")))
    return w.select(*keys, "title", "w.rev_id", "w.rev_ts", "w.links")


def revisions_until(revisions: DataFrame, cutoff: _dt.datetime | Column) -> DataFrame:
    """Revisions at or before the cutoff (inclusive)."""
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return revisions.where(F.col("rev_ts") <= c)


def latest_by_time(revisions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per title (and key), the revision with the greatest ``rev_ts``; ties by
    greatest ``rev_id``, then greatest links array."""
    w = revisions.groupBy(*keys, "title").agg(F.max(_by_time_order()).alias("w"))
    return w.select(*keys, "title", "w.rev_id", "w.rev_ts", "w.links")


def both_latest(revisions: DataFrame) -> DataFrame:
    """Per title, its latest revision ``by_id`` and ``by_time``, each a struct of
    ``rev_id``, ``rev_ts`` and ``links``, from one aggregation."""
    return revisions.groupBy("title").agg(
        F.max(_by_id_order()).alias("by_id"), F.max(_by_time_order()).alias("by_time"))


def snapshot_as_of(revisions: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """The graph as it stood at ``cutoff``: per title its latest revision by
    time among those at or before it. Titles with none by then are absent."""
    return latest_by_time(revisions_until(revisions, cutoff))


def snapshots_at_cutoffs(revisions: DataFrame, cutoffs: Sequence[_dt.datetime]) -> DataFrame:
    """Point-in-time snapshots at several cutoffs in one job, keyed by
    ``cutoff``.

    Each revision is first reduced within its interval between consecutive
    cutoffs (one aggregation, no copies). Only those interval winners, at most
    one per title and interval, are then copied to the cutoffs at or after
    their interval and reduced again. The copying therefore grows with titles
    times cutoffs, not with the number of revisions.
    """
    ordered = sorted(cutoffs)
    if not ordered:
        raise ValueError("at least one cutoff is needed")
    cut_lits = [F.lit(c) for c in ordered]
    all_cuts = F.array(*cut_lits)
    # Index of the first cutoff at or after the revision (len(cutoffs) when it
    # is after all of them). The time is read once and nothing filters on the
    # index: a filter would be pushed below the projection and repeat the
    # time parsing of an unwritten revisions table for every comparison.
    bucket = F.size(F.filter(all_cuts, lambda c: c < F.col("rev_ts")))
    staged = revisions.select("title", "rev_id", "rev_ts", "links", bucket.alias("_bucket"))
    per_bucket = staged.groupBy("_bucket", "title").agg(F.max(_by_time_order()).alias("w"))
    # Winners of the interval after the last cutoff explode to no rows.
    copies = per_bucket.select(
        "title", "w",
        F.explode(F.slice(all_cuts, F.col("_bucket") + 1, len(ordered))).alias("cutoff"))
    best = copies.groupBy("cutoff", "title").agg(F.max("w").alias("w"))
    return best.select("cutoff", "title", "w.rev_id", "w.rev_ts", "w.links")

"""Editing behaviour: sessions and undone edits.

A heavily edited title may hold a large share of all revisions. Its history is
therefore worked on in slices of time, and only what touches a slice's edge is looked
at beside its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def _micros(time: str | Column) -> Column:
    return F.unix_micros(time)


def _slice(time: str, seconds: int) -> Column:
    return F.floor(_micros(F.col(time)) / (seconds * 1_000_000))


def edit_sessions(revisions: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """``(title, started_at, ended_at, revisions)``: runs of a title's distinct
    revisions of which none is more than the gap after the one before."""
    if gap_seconds < 0:
        raise ValueError("the gap can't be negative")
    width = max(DAY, gap_seconds)
    once = revisions.select("title", "rev_id", "rev_ts", "links").distinct()
    single = once.select("title", F.col("rev_ts").alias("started_at"), F.col("rev_ts").alias("ended_at"),
                         F.lit(1).cast("long").alias("revisions"), _slice("rev_ts", width).alias("slice"))
    pieces = _joined(single, ["title", "slice"], gap_seconds)
    # A session may go on in the next slice only if it reaches into the gap beside it.
    room = gap_seconds * 1_000_000
    begins, ends = F.col("slice") * (width * 1_000_000), (F.col("slice") + 1) * (width * 1_000_000)
    at_edge = (_micros("started_at") - begins <= room) | (ends - _micros("ended_at") <= room)
    split = pieces.withColumn("at_edge", at_edge)
    # Sessions inside a slice are partitioned by it, those at its edges (two a slice
    # at most) by title alone.
    whole = split.where("not at_edge").select("title", "started_at", "ended_at", "revisions")
    return whole.unionByName(_joined(split.where("at_edge").drop("at_edge", "slice"), ["title"], gap_seconds))


def _joined(pieces: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join pieces of sessions that are no more than the gap apart."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    waited = _micros("started_at") - _micros(F.lag("ended_at").over(order))
    begins = F.coalesce((waited > gap_seconds * 1_000_000).cast("int"), F.lit(1))
    number = F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return pieces.withColumn("begins", begins).withColumn("session", number).groupBy(*keys, "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("revisions").alias("revisions")).drop("session")


def undone_edits(revisions: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Revisions that put back an earlier link list no older than ``within_seconds``:
    ``(title, rev_ts, rev_id, restored_ts, restored_rev_id, undone)``, where ``undone``
    counts the revisions in between. Of revisions at one time only the greatest by id,
    then links, counts."""
    if within_seconds < 0:
        raise ValueError("the time can't be negative")
    width = max(DAY, within_seconds)
    chosen = revisions.groupBy("title", "rev_ts").agg(F.max(F.struct("rev_id", "links")).alias("w")).select(
        "title", "rev_ts", "w.rev_id", "w.links", _slice("rev_ts", width).alias("slice"))
    # A revision's place in its title's history: its place in the slice after all earlier slices.
    sizes = chosen.groupBy("title", "slice").agg(F.count(F.lit(1)).alias("n"))
    earlier = sizes.select("title", "slice", (
        F.sum("n").over(Window.partitionBy("title").orderBy("slice")) - F.col("n")).alias("earlier"))
    inside = Window.partitionBy("title", "slice").orderBy("rev_ts")
    placed = chosen.withColumn("at", F.row_number().over(inside)).join(earlier, ["title", "slice"]).select(
        "title", "links", "slice", F.struct((F.col("at") + F.col("earlier")).alias("at"), "rev_ts", "rev_id").alias("rev"))
    # The last revision with the same links may lie in the slice before, whose last one
    # therefore is looked at again.
    carried = placed.groupBy("title", "links", "slice").agg(F.max("rev").alias("rev")).select(
        "title", "links", (F.col("slice") + 1).alias("slice"), "rev", F.lit(True).alias("carried"))
    same = Window.partitionBy("title", "links", "slice").orderBy("rev")
    rows = placed.withColumn("carried", F.lit(False)).unionByName(carried).withColumn("last", F.lag("rev").over(same))
    undone = F.col("rev.at") - F.col("last.at") - 1
    recent = _micros("rev.rev_ts") - _micros("last.rev_ts") <= within_seconds * 1_000_000
    return rows.where(~F.col("carried") & (undone > 0) & recent).select(
        "title", "rev.rev_ts", "rev.rev_id", F.col("last.rev_ts").alias("restored_ts"),
        F.col("last.rev_id").alias("restored_rev_id"), undone.cast("long").alias("undone"))

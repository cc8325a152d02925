"""The edit history as dated links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.links import clean_for_as_of
from linkrank.session import checkpoint_root

DAY_SECONDS = 86_400


def link_spans(revisions: DataFrame) -> DataFrame:
    """``(src, dst, valid_from, valid_to)``: each unbroken span in which an
    article's cleaned links hold ``dst``; ``valid_to`` is null for current links.

    Of revisions with equal times only the one a snapshot chooses counts. Each
    revision is compared with the one before it, so only links that come or go
    are shuffled, not every link of every revision. Articles are cut into days for
    that comparison: the days of a heavily edited one are worked on by different
    tasks, and only one row per day is put in order for the whole article.
    """
    checkpoint_root(revisions.sparkSession)
    chosen = revisions.groupBy("title", "rev_ts").agg(F.max(F.struct("rev_id", "links")).alias("w"))
    chosen = chosen.select(
        "title", "rev_ts", F.floor(F.unix_seconds("rev_ts") / DAY_SECONDS).alias("day"),
        clean_for_as_of(F.col("w.links"), F.col("title")).alias("links")).checkpoint()
    days = chosen.groupBy("title", "day").agg(F.max_by("links", "rev_ts").alias("links"))
    carried = days.select("title", "day", F.lag("links").over(
        Window.partitionBy("title").orderBy("day")).alias("carried"))
    within = chosen.withColumn("earlier", F.lag("links").over(
        Window.partitionBy("title", "day").orderBy("rev_ts")))
    before = F.coalesce("earlier", "carried", F.array().cast("array<string>"))
    steps = within.join(carried, ["title", "day"]).select(
        F.col("title").alias("src"), "rev_ts", "links", before.alias("before"))
    changes = steps.select("src", "rev_ts", F.explode(F.concat(
        F.transform(F.array_except("links", "before"),
                    lambda x: F.struct(x.alias("dst"), F.lit(True).alias("comes"))),
        F.transform(F.array_except("before", "links"),
                    lambda x: F.struct(x.alias("dst"), F.lit(False).alias("comes"))))).alias("c"))
    # A link comes and goes in turn, so the change after its coming is its going.
    turns = Window.partitionBy("src", "c.dst").orderBy("rev_ts")
    return (changes.withColumn("valid_to", F.lead("rev_ts").over(turns)).where(F.col("c.comes"))
            .select("src", "c.dst", F.col("rev_ts").alias("valid_from"), "valid_to"))


def monthly_gains(first_links: DataFrame) -> DataFrame:
    """``(month, title, new_links, previous_links, place)`` from ``(article, page,
    since)``: how many articles start linking to a page in a UTC month, how many did in
    the month before, and the page's place in that month; ties share one."""
    month = F.trunc("since", "month")
    gains = first_links.groupBy(month.alias("month"), F.col("page").alias("title")).agg(
        F.count(F.lit(1)).alias("new"))
    # Every count stands for its own month and for the month after as the one before.
    zero = F.lit(0).cast("long")
    counts = gains.select("title", F.inline(F.array(
        F.struct("month", F.col("new").alias("new_links"), zero.alias("previous_links")),
        F.struct(F.add_months("month", 1).alias("month"), zero.alias("new_links"),
                 F.col("new").alias("previous_links")))))
    ranked = counts.groupBy("month", "title").agg(
        F.sum("new_links").alias("new_links"), F.sum("previous_links").alias("previous_links")).where("new_links > 0")
    # Places are worked out over the few different counts of a month, not its pages.
    levels = ranked.groupBy("month", "new_links").agg(F.count(F.lit(1)).alias("pages"))
    above = F.sum("pages").over(Window.partitionBy("month").orderBy(F.desc("new_links"))) - F.col("pages")
    places = levels.select("month", "new_links", (above + 1).alias("place"))
    return ranked.join(places, ["month", "new_links"]).select(
        "month", "title", "new_links", "previous_links", "place")

"""Graph tables derived from a snapshot ``(title, ..., links)``.

Titles compare exactly everywhere: case and Unicode variants are different
pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def link_edges(snapshot: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per element of each links array, repeats kept."""
    return snapshot.select(F.col("title").alias("src"), F.explode("links").alias("dst"))


def article_count(snapshot: DataFrame) -> DataFrame:
    """Number of articles (titles with a revision)."""
    return snapshot.agg(F.count(F.lit(1)).alias("articles"))


def out_degrees(snapshot: DataFrame) -> DataFrame:
    """Size of each article's links as written."""
    return snapshot.select("title", F.size("links").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edges into each linked page, repeats and self-links counted.

    A partially aggregated count, so pages linked from everywhere are summed
    map-side before the shuffle."""
    return edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_degree"))


def backlinks(edges: DataFrame) -> DataFrame:
    """Per linked page, the sources of all edges to it, sorted, one element
    per edge.

    The list of a heavily linked page is as long as its in-degree, so it is
    built for output only and never inside a ranking loop."""
    return edges.groupBy(F.col("dst").alias("title")).agg(
        F.array_sort(F.collect_list("src")).alias("sources"))


def page_mentions(snapshot: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per page an article names, itself first (``own``), then its links,
    beside ``columns`` of the article. These are worked out before the links are
    spread, once per article, so no row carries or rereads the whole list."""
    listed = snapshot.select(*columns, F.concat(F.array("title"), "links").alias("_pages"))
    kept = [c for c in listed.columns if c != "_pages"]
    return listed.select(*kept, F.posexplode("_pages").alias("pos", "page")).select(
        *kept, "page", (F.col("pos") == 0).alias("own"))


def page_table(snapshot: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every article and every link target once (per key), as ``(title,
    is_article, out_degree, in_degree)``; ``out_degree`` is null without a revision.

    One pass over the snapshot and one partially aggregated shuffle, no join."""
    rows = page_mentions(snapshot, *keys, F.size("links").alias("n_links"))
    return rows.groupBy(*keys, F.col("page").alias("title")).agg(
        F.max("own").alias("is_article"),
        F.max(F.when(F.col("own"), F.col("n_links"))).alias("out_degree"),
        F.count(F.when(~F.col("own"), True)).alias("in_degree"))


def link_only_pages(snapshot: DataFrame) -> DataFrame:
    """Targets without a revision, with in-degree and distinct linking
    articles. Links are first counted per page and source, which spreads a
    heavily linked page over many tasks."""
    rows = page_mentions(snapshot, F.col("title").alias("src"))
    per_source = rows.groupBy("page", "src").agg(
        F.count(F.lit(1)).alias("links"), F.max("own").alias("own"))
    per_page = per_source.groupBy(F.col("page").alias("title")).agg(
        F.sum("links").alias("in_degree"), F.count(F.lit(1)).alias("linking_articles"),
        F.max("own").alias("is_article"))
    return per_page.where(~F.col("is_article")).drop("is_article")


def dead_end_articles(snapshot: DataFrame) -> DataFrame:
    """Articles whose links array is empty."""
    return snapshot.where(F.size("links") == 0).select("title", "rev_id", "rev_ts")


def link_cleaning_report(snapshot: DataFrame) -> DataFrame:
    """How each cleaning rule changes an article's out-degree."""
    links, title = F.col("links"), F.col("title")
    return snapshot.select(
        "title",
        F.size(links).alias("raw_links"),
        F.size(F.array_distinct(links)).alias("distinct_links"),
        F.size(F.filter(links, lambda x: x == title)).alias("self_links"),
        F.size(F.array_distinct(F.filter(links, lambda x: x != title))).alias("clean_links"),
        F.size(F.filter(links, lambda x: F.instr(x, "|") > 0)).alias("pipe_links"))


def clean_edges_at(snapshots: DataFrame, keys: tuple[str, ...] = ("cutoff",)) -> DataFrame:
    """Edges of keyed snapshots after point-in-time cleaning (self-links
    dropped, each target once)."""
    from linkrank.functions.links import clean_for_as_of

    return snapshots.select(
        *keys, F.col("title").alias("src"),
        F.explode(clean_for_as_of(F.col("links"), F.col("title"))).alias("dst"))


def reciprocal_links(snapshot: DataFrame) -> DataFrame:
    """Pairs of different articles that link to each other, once per pair
    with ``page_a < page_b``.

    Edges are reduced to distinct pairs first, then joined with their
    reverses on both columns: an equi-join on the pair, so a hub page's
    links spread over many keys and no group's pairs are enumerated."""
    edges = (snapshot.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = edges.join(back, ["src", "dst"], "left_semi")
    return both.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"))

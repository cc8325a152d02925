"""Jobs over the current link graph and its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.folding import fold_title
from linkrank.functions.links import clean_for_as_of
from linkrank.functions.times import utc
from linkrank.operators import graph as G
from linkrank.operators.distances import distances_from
from linkrank.operators.history import link_spans
from linkrank.operators.pagerank import prepare_graph
from linkrank.operators.sketches import heavy_hitters
from linkrank.operators.snapshot import latest_by_id, snapshots_at_cutoffs
from linkrank.operators.snapshot import snapshot_as_of as choose_as_of
from linkrank.operators.topk import top_k
from linkrank.plans.common import (current_snapshot, dump_records, output_dir, parse_cutoff,
                                   revisions)
from linkrank.plans.dump_jobs import DUMP_OUTCOMES_SQL, VALID_REVISIONS_SQL
from linkrank.session import checkpoint_root
from linkrank.sources.dump import classify_records, valid_revisions, write_parsed
from linkrank.sources.sinks import new_version, write_adjacency_json, write_table

YEAR_CUTOFFS = tuple(utc(y) for y in range(2002, 2009))


def latest_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current graph: per title the revision with the greatest id, links
    as written; written as a Parquet table (a new version of ``out_dir``)."""
    out = output_dir(spark, out_dir, "latest_snapshot")
    path = write_table(current_snapshot(spark, data_dir), f"{out}/snapshot")
    return spark.read.parquet(path)


def snapshot_as_of(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """The graph at ``cutoff`` (default 2007-01-01T00:00:00Z): per title its
    latest revision by time at or before it."""
    return choose_as_of(revisions(spark, data_dir), parse_cutoff(cutoff, utc(2007)))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of the current graph as ``(src, dst)``, repeats kept."""
    return G.link_edges(current_snapshot(spark, data_dir))


def article_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of articles (titles with a valid revision) in the current graph."""
    return G.article_count(current_snapshot(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's number of links as written, repeats and self-links counted."""
    return G.out_degrees(current_snapshot(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked page's number of incoming links, repeats and self-links counted."""
    return G.in_degrees(G.link_edges(current_snapshot(spark, data_dir)))


def backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked page, the sorted sources of all links to it, one per link."""
    return G.backlinks(G.link_edges(current_snapshot(spark, data_dir)))


def all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article and every link target once, flagged by whether it has a revision."""
    return G.page_table(current_snapshot(spark, data_dir)).select("title", "is_article")


def link_only_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets without a revision, with their in-links and distinct linking articles."""
    return G.link_only_pages(current_snapshot(spark, data_dir))


def wanted_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most linked pages without a revision: most linking articles,
    then most links, then title."""
    pages = link_only_pages(spark, data_dir)
    ranked = top_k(pages, k, [F.desc("linking_articles"), F.desc("in_degree"), F.asc("title")])
    return ranked.select("position", "title", "linking_articles", "in_degree")


def most_linked_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pages with the most in-links, ties by title."""
    linked = G.page_table(current_snapshot(spark, data_dir)).where(F.col("in_degree") > 0)
    return top_k(linked, k, [F.desc("in_degree"), F.asc("title")]).select(
        "position", "title", "in_degree", "is_article")


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages have each in-degree; pages nobody links to count at 0."""
    pages = G.page_table(current_snapshot(spark, data_dir))
    return pages.groupBy("in_degree").agg(F.count(F.lit(1)).alias("pages"))


def dead_end_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose current revision links nowhere, with its id and time."""
    return G.dead_end_articles(current_snapshot(spark, data_dir))


def orphan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles no page links to (a self-link counts), with their out-degree."""
    pages = G.page_table(current_snapshot(spark, data_dir))
    return pages.where(F.col("is_article") & (F.col("in_degree") == 0)).select("title", "out_degree")


def link_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article, its link count raw, distinct, without self-links, and its self and pipe links."""
    return G.link_cleaning_report(current_snapshot(spark, data_dir))


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose titles fold (NFC, then full case folding) to the same form
    as another page's. A group holds only spellings of one title, so it is
    counted in a window rather than by a second read of the dump."""
    pages = G.page_table(current_snapshot(spark, data_dir)).select(
        fold_title(F.col("title")).alias("folded"), "title", "is_article")
    same = Window.partitionBy("folded")
    return (pages.withColumn("variants", F.count(F.lit(1)).over(same))
            .where(F.col("variants") > 1))


def export_adjacency_json(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Each article's links as written, exported as JSON lines ordered by
    title (a new version of ``out_dir``); returns the exported rows."""
    out = output_dir(spark, out_dir, "export_adjacency_json")
    snap = current_snapshot(spark, data_dir).select("title", "links")
    path = write_adjacency_json(snap, f"{out}/adjacency")
    return spark.read.schema("title string, links array<string>").json(path)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the dump and its current graph, from one check of
    every record.

    Records are grouped by title, malformed ones under a null title, keeping
    each title's record count and latest revision; the page table built from
    that holds everything the figures need."""
    # A generator keeps the record check from being copied into each use of its columns.
    classified = classify_records(dump_records(spark, data_dir)).select(
        F.inline(F.array(F.struct("title", "rev_id", "rev_ts", "links"))))
    per_title = classified.groupBy("title").agg(
        F.count(F.lit(1)).alias("records"), F.max(F.struct("rev_id", "links", "rev_ts")).alias("w"))
    links, title = F.coalesce("w.links", F.array().cast("array<string>")), F.col("title")
    snap = per_title.select("records", title, links.alias("links"))
    links = F.col("links")
    mentions = G.page_mentions(
        snap, "records", F.size(links).alias("n_links"),
        (F.size(F.array_distinct(links)) < F.size(links)).alias("repeats"),
        F.coalesce(F.array_contains(links, title), F.lit(False)).alias("self_links"))
    own = F.col("own")
    pages = mentions.groupBy("page").agg(
        F.max(own).alias("article"), F.max(~own).alias("linked"),
        *(F.max(F.when(own, F.col(c))).alias(c)
          for c in ("records", "n_links", "repeats", "self_links")))
    real, article = F.col("page").isNotNull(), F.col("article") & F.col("page").isNotNull()

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, True))

    def total(column: str, condition: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("bigint")

    return pages.agg(
        total("records").alias("records"), total("records", ~real).alias("malformed"),
        total("records", real).alias("revisions"), count(article).alias("articles"),
        count(real).alias("pages"), total("n_links").alias("edges"),
        count(article & (F.col("n_links") == 0)).alias("dangling"),
        count(real & ~F.col("article")).alias("link_only"),
        count(article & ~F.col("linked")).alias("unreferenced"),
        count(article & F.col("repeats")).alias("repeated_link_articles"),
        count(article & F.col("self_links")).alias("self_link_articles"))


def cleaned_yearly_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page tables of the cleaned point-in-time graphs at each new year 2002
    to 2008, keyed by ``cutoff``, from one pass over the dump."""
    snaps = snapshots_at_cutoffs(revisions(spark, data_dir), YEAR_CUTOFFS).select(
        "cutoff", "title", clean_for_as_of(F.col("links"), F.col("title")).alias("links"))
    return G.page_table(snaps, ["cutoff"])


def graph_size_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, pages, cleaned edges and dangling articles of the
    point-in-time graph at each new year 2002 to 2008."""
    sizes = cleaned_yearly_pages(spark, data_dir).groupBy("cutoff").agg(
        F.count(F.when(F.col("is_article"), True)).alias("articles"),
        F.count(F.lit(1)).alias("pages"), F.sum("in_degree").alias("edges"),
        F.count(F.when(F.col("out_degree") == 0, True)).alias("dangling"))
    # Years before the first revision have an empty graph, not a missing row.
    years = spark.range(1).select(F.explode(F.array(*map(F.lit, YEAR_CUTOFFS))).alias("cutoff"))
    return years.join(sizes, "cutoff", "left").select("cutoff", *(
        F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c)
        for c in ("articles", "pages", "edges", "dangling")))


def hub_pages_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages whose share of all cleaned links grew since the new year before,
    2003 to 2008; written by cutoff, fastest growing first.

    Each share is counted once for its own year and once as the next year's
    earlier share, so a page missing in one of the two years counts as 0."""
    checkpoint_root(spark)
    pages = cleaned_yearly_pages(spark, data_dir).where(F.col("in_degree") > 0).select(
        "cutoff", "title", "in_degree").checkpoint()
    totals = pages.groupBy("cutoff").agg(F.sum("in_degree").alias("links"))
    # One total per cutoff, seven at most.
    share = pages.join(F.broadcast(totals), "cutoff").withColumn(
        "share", F.col("in_degree") / F.col("links"))
    years = F.array(*map(F.lit, YEAR_CUTOFFS))
    following = F.get(years, F.array_position(years, F.col("cutoff")).cast("int"))
    none = F.lit(0.0)
    both = share.select("title", F.inline(F.array(
        F.struct("cutoff", "in_degree", "share", none.alias("previous_share")),
        F.struct(following.alias("cutoff"), F.lit(0).cast("bigint").alias("in_degree"),
                 none.alias("share"), F.col("share").alias("previous_share")))))
    grown = both.groupBy("cutoff", "title").agg(
        *(F.sum(c).alias(c) for c in ("in_degree", "share", "previous_share"))).where(
        (F.col("cutoff") > F.lit(YEAR_CUTOFFS[0])) & (F.col("share") > F.col("previous_share")))
    ordered = grown.withColumn("share_growth", F.col("share") - F.col("previous_share")).orderBy(
        "cutoff", F.desc("share_growth"), "title")
    out = output_dir(spark, out_dir, "hub_pages_by_year")
    return spark.read.parquet(write_table(ordered, f"{out}/hubs"))


def link_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cleaned link with the time span in which its article held it
    (``valid_to`` is null while it still does); written as a table."""
    out = output_dir(spark, out_dir, "link_history")
    return spark.read.parquet(write_table(link_spans(revisions(spark, data_dir)), f"{out}/links"))


def click_distances(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Links to follow from ``start`` (default: the most linked page) to every
    page of the current graph, null where no path leads."""
    # Repeated links count for the default start, so the stored graph keeps them.
    graph = prepare_graph(current_snapshot(spark, data_dir).select("title", "links"))
    if start is None:
        top = top_k(G.in_degrees(G.link_edges(graph)), 1, [F.desc("in_degree"), F.asc("title")]).first()
        start = top["title"] if top else None
    return distances_from(graph, start)


def edge_diff_between_cutoffs(spark: SparkSession, data_dir: str, before=None,
                              after=None) -> DataFrame:
    """Cleaned links present at exactly one of two instants (defaults
    2006-01-01 and 2007-01-01, UTC): ``added`` if only after, ``removed`` if
    only before."""
    b = parse_cutoff(before, utc(2006))
    a = parse_cutoff(after, utc(2007))
    snaps = snapshots_at_cutoffs(revisions(spark, data_dir), [b, a])
    edges = G.clean_edges_at(snaps)
    flags = edges.groupBy("src", "dst").agg(
        F.max(F.col("cutoff") == F.lit(b)).alias("in_before"),
        F.max(F.col("cutoff") == F.lit(a)).alias("in_after"))
    return (flags.where(F.col("in_before") != F.col("in_after"))
            .select("src", "dst", F.when(F.col("in_after"), F.lit("added"))
                    .otherwise(F.lit("removed")).alias("change")))


def merge_into_snapshot(snapshot: DataFrame, new_revisions: DataFrame) -> DataFrame:
    """Upsert new revisions into a current-graph table by title.

    Only titles the new revisions touch are re-decided, by the same order as
    :func:`latest_by_id`; untouched rows pass through unchanged. Merging the
    same revisions again changes nothing."""
    touched = new_revisions.select("title").distinct()
    kept = snapshot.join(touched, "title", "left_anti")
    contenders = snapshot.join(touched, "title", "left_semi").unionByName(
        new_revisions.select("title", "rev_id", "rev_ts", "links"))
    return kept.unionByName(latest_by_id(contenders))


def incremental_snapshot_merge(spark: SparkSession, data_dir: str,
                               boundary: str = "histdump-p000-c010.txt",
                               out_dir: str | None = None) -> DataFrame:
    """Merge the dump files sorting at or after ``boundary`` into the
    snapshot table built from the files before it.

    The base table is written first (as an earlier run would have left it);
    the new files are checked once, which also sets their malformed records
    aside, and the merged table is written as a new version of the table folder.
    """
    out = output_dir(spark, out_dir, "incremental_snapshot_merge")
    records = dump_records(spark, data_dir)
    base = valid_revisions(records.where(F.col("dump_file") < F.lit(boundary)))
    table = f"{out}/snapshot"
    base_path = write_table(latest_by_id(base), table)
    fresh = write_parsed(records.where(F.col("dump_file") >= F.lit(boundary)),
                         new_version(f"{out}/parsed"))
    merged = merge_into_snapshot(spark.read.parquet(base_path), fresh.revisions)
    return spark.read.parquet(write_table(merged, table))


def approx_distinct_pages(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct pages (articles and link targets) from a
    HyperLogLog++ sketch with relative standard deviation ``rsd``."""
    names = current_snapshot(spark, data_dir).select(
        F.explode(F.concat(F.array("title"), "links")).alias("title"))
    return names.agg(F.approx_count_distinct("title", rsd).cast("bigint").alias("pages"))


def approx_most_linked(spark: SparkSession, data_dir: str, share: float = 0.0025) -> DataFrame:
    """Heavily linked pages with estimated in-degrees, from one pass over
    the links: every page above ``2 * share`` of all links, none below ``share``."""
    edges = G.link_edges(current_snapshot(spark, data_dir))
    return heavy_hitters(edges, "dst", share).select(
        F.col("item").alias("title"), F.col("estimate").alias("in_degree_estimate"))


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of articles of the current graph that link to each other."""
    return G.reciprocal_links(current_snapshot(spark, data_dir))


# Reference SQL (DuckDB, over the input tables as views of the same names).
LATEST_SNAPSHOT_SQL = f"""
SELECT title, rev_id, rev_ts, links FROM (
  SELECT *, row_number() OVER (PARTITION BY title
      ORDER BY rev_id DESC, links DESC, rev_ts DESC) AS rn
  FROM ({VALID_REVISIONS_SQL})) WHERE rn = 1
"""


def snapshot_as_of_sql(cutoff: str) -> str:
    """Point-in-time snapshot at a UTC instant written as ``YYYY-MM-DD HH:MM:SS``."""
    return f"""
SELECT title, rev_id, rev_ts, links FROM (
  SELECT *, row_number() OVER (PARTITION BY title
      ORDER BY rev_ts DESC, rev_id DESC, links DESC) AS rn
  FROM ({VALID_REVISIONS_SQL}) WHERE rev_ts <= TIMESTAMP '{cutoff}') WHERE rn = 1
"""


SNAPSHOT_AS_OF_SQL = snapshot_as_of_sql("2007-01-01 00:00:00")

_SNAP = f"snapshot AS ({LATEST_SNAPSHOT_SQL})"
_EDGES = "edges AS (SELECT title AS src, unnest(links) AS dst FROM snapshot)"

LINK_EDGES_SQL = f"WITH {_SNAP} SELECT title AS src, unnest(links) AS dst FROM snapshot"

ARTICLE_COUNT_SQL = f"WITH {_SNAP} SELECT count(*) AS articles FROM snapshot"

OUT_DEGREES_SQL = f"WITH {_SNAP} SELECT title, CAST(len(links) AS INT) AS out_degree FROM snapshot"

IN_DEGREES_SQL = f"""
WITH {_SNAP}, {_EDGES}
SELECT dst AS title, count(*) AS in_degree FROM edges GROUP BY dst
"""

BACKLINKS_SQL = f"""
WITH {_SNAP}, {_EDGES}
SELECT dst AS title, list_sort(list(src)) AS sources FROM edges GROUP BY dst
"""

ALL_PAGES_SQL = f"""
WITH {_SNAP}, {_EDGES}
SELECT title, bool_or(is_article) AS is_article FROM (
  SELECT title, true AS is_article FROM snapshot
  UNION ALL SELECT dst, false FROM edges) GROUP BY title
"""

LINK_ONLY_PAGES_SQL = f"""
WITH {_SNAP}, {_EDGES}
SELECT dst AS title, count(*) AS in_degree, count(DISTINCT src) AS linking_articles
FROM edges WHERE dst NOT IN (SELECT title FROM snapshot) GROUP BY dst
"""

WANTED_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY linking_articles DESC, in_degree DESC, title) AS INT) AS position,
       title, linking_articles, in_degree
FROM ({LINK_ONLY_PAGES_SQL}) ORDER BY position LIMIT 100
"""

MOST_LINKED_PAGES_SQL = f"""
WITH {_SNAP}, {_EDGES}, deg AS (SELECT dst AS title, count(*) AS in_degree FROM edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, title) AS INT) AS position, title, in_degree,
       title IN (SELECT title FROM snapshot) AS is_article
FROM deg ORDER BY position LIMIT 100
"""

IN_DEGREE_DISTRIBUTION_SQL = f"""
WITH pages AS ({ALL_PAGES_SQL}), deg AS ({IN_DEGREES_SQL})
SELECT coalesce(d.in_degree, 0) AS in_degree, count(*) AS pages
FROM pages p LEFT JOIN deg d USING (title) GROUP BY 1
"""

DEAD_END_ARTICLES_SQL = f"WITH {_SNAP} SELECT title, rev_id, rev_ts FROM snapshot WHERE len(links) = 0"

ORPHAN_ARTICLES_SQL = f"""
WITH {_SNAP}, {_EDGES}
SELECT title, CAST(len(links) AS INT) AS out_degree FROM snapshot
WHERE title NOT IN (SELECT dst FROM edges)
"""

LINK_CLEANING_REPORT_SQL = f"""
WITH {_SNAP}
SELECT title, CAST(len(links) AS INT) AS raw_links,
  CAST(len(list_distinct(links)) AS INT) AS distinct_links,
  CAST(len(list_filter(links, lambda x: x = title)) AS INT) AS self_links,
  CAST(len(list_distinct(list_filter(links, lambda x: x <> title))) AS INT) AS clean_links,
  CAST(len(list_filter(links, lambda x: contains(x, '|'))) AS INT) AS pipe_links
FROM snapshot
"""

EXPORT_ADJACENCY_JSON_SQL = f"WITH {_SNAP} SELECT title, links FROM snapshot"

INCREMENTAL_SNAPSHOT_MERGE_SQL = LATEST_SNAPSHOT_SQL

GRAPH_SUMMARY_SQL = f"""
WITH outcomes AS (SELECT outcome FROM ({DUMP_OUTCOMES_SQL})),
{_SNAP}, {_EDGES},
pages AS ({ALL_PAGES_SQL})
SELECT
  (SELECT count(*) FROM dump_records) AS records,
  (SELECT count(*) FROM outcomes WHERE outcome <> 'ok') AS malformed,
  (SELECT count(*) FROM outcomes WHERE outcome = 'ok') AS revisions,
  (SELECT count(*) FROM snapshot) AS articles,
  (SELECT count(*) FROM pages) AS pages,
  (SELECT count(*) FROM edges) AS edges,
  (SELECT count(*) FROM snapshot WHERE len(links) = 0) AS dangling,
  (SELECT count(*) FROM pages WHERE NOT is_article) AS link_only,
  (SELECT count(*) FROM snapshot WHERE title NOT IN (SELECT dst FROM edges)) AS unreferenced,
  (SELECT count(*) FROM snapshot WHERE len(list_distinct(links)) < len(links)) AS repeated_link_articles,
  (SELECT count(*) FROM snapshot WHERE list_contains(links, title)) AS self_link_articles
"""

GRAPH_SIZE_BY_YEAR_SQL = f"""
WITH revisions AS ({VALID_REVISIONS_SQL}),
cuts AS (SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS cutoff FROM range(2002, 2009) t(y)),
snaps AS (
  SELECT cutoff, title, list_distinct(list_filter(links, lambda x: x <> title)) AS links FROM (
    SELECT c.cutoff, r.*, row_number() OVER (PARTITION BY c.cutoff, r.title
        ORDER BY r.rev_ts DESC, r.rev_id DESC, r.links DESC) AS rn
    FROM cuts c JOIN revisions r ON r.rev_ts <= c.cutoff) WHERE rn = 1),
pages AS (
  SELECT cutoff, count(DISTINCT title) AS pages FROM (
    SELECT cutoff, title FROM snaps UNION ALL SELECT cutoff, unnest(links) FROM snaps)
  GROUP BY cutoff)
SELECT s.cutoff, count(*) AS articles, any_value(p.pages) AS pages,
       CAST(sum(len(s.links)) AS BIGINT) AS edges,
       count(*) FILTER (WHERE len(s.links) = 0) AS dangling
FROM snaps s JOIN pages p USING (cutoff) GROUP BY s.cutoff
"""

EDGE_DIFF_BETWEEN_CUTOFFS_SQL = f"""
WITH b AS ({snapshot_as_of_sql("2006-01-01 00:00:00")}),
a AS ({SNAPSHOT_AS_OF_SQL}),
eb AS (SELECT DISTINCT title AS src, unnest(list_filter(links, lambda x: x <> title)) AS dst FROM b),
ea AS (SELECT DISTINCT title AS src, unnest(list_filter(links, lambda x: x <> title)) AS dst FROM a)
SELECT src, dst, 'added' AS change FROM (SELECT * FROM ea EXCEPT SELECT * FROM eb)
UNION ALL
SELECT src, dst, 'removed' AS change FROM (SELECT * FROM eb EXCEPT SELECT * FROM ea)
"""

RECIPROCAL_LINKS_SQL = f"""
WITH {_SNAP}, e AS (SELECT DISTINCT src, dst FROM (
  SELECT title AS src, unnest(links) AS dst FROM snapshot) WHERE src <> dst)
SELECT a.src AS page_a, a.dst AS page_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

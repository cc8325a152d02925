"""Jobs that look at how pages hang together, and at how they are edited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.folding import fold_title
from linkrank.functions.links import clean_for_as_of
from linkrank.operators import density, edits, graph, local_ranks, loops, reach, similarity, spelling, variants
from linkrank.operators.topk import top_k
from linkrank.plans.common import current_snapshot, output_dir, parse_rounds, revisions
from linkrank.plans.dump_jobs import VALID_REVISIONS_SQL
from linkrank.plans.graph_jobs import ALL_PAGES_SQL, LATEST_SNAPSHOT_SQL
from linkrank.session import checkpoint_root
from linkrank.sources.sinks import write_table


def clean_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current graph, each other page once among an article's links."""
    return current_snapshot(spark, data_dir).select(
        "title", clean_for_as_of(F.col("links"), F.col("title")).alias("links"))


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_graph(spark, data_dir).select(F.col("title").alias("src"), F.explode("links").alias("dst"))


def similar_pages(spark: SparkSession, data_dir: str, min_similarity: float = 0.3,
                  min_linkers: int = 3) -> DataFrame:
    """Pairs of pages that largely the same articles link to, for "see also" lists and
    for finding duplicate topics."""
    return similarity.similar_pages(clean_links(spark, data_dir), min_similarity, min_linkers)


def link_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages that can all reach each other, where score circulates."""
    return loops.link_loops(clean_links(spark, data_dir))


def page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages each article leads to within one, two, three and any number of
    clicks (estimates but for one click)."""
    return reach.page_reach(clean_graph(spark, data_dir))


def edit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Bursts of editing per article."""
    return edits.edit_sessions(revisions(spark, data_dir), gap_minutes * 60)


def undone_edits(spark: SparkSession, data_dir: str, within_hours: int = 24) -> DataFrame:
    """Revisions that put back an earlier link list within a day, a sign of vandalism
    or link spam that was reverted."""
    return edits.undone_edits(revisions(spark, data_dir), within_hours * 3600)


def _stored_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current graph as written, stored for jobs that read it more than once."""
    checkpoint_root(spark)
    return current_snapshot(spark, data_dir).select("title", "links").checkpoint()


def graph_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each page sits in the densely linked heart of the graph."""
    snapshot = _stored_snapshot(spark, data_dir)
    return density.graph_cores(graph.link_edges(snapshot), graph.page_table(snapshot))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each page's neighbours are linked with each other, to tell tightly
    knit topics from pages that merely collect links."""
    snapshot = _stored_snapshot(spark, data_dir)
    return density.link_triangles(graph.link_edges(snapshot), graph.page_table(snapshot))


def misspelt_wanted_pages(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Pages without a revision whose title is a letter or two away from an article's:
    links that are probably typing errors."""
    snapshot = _stored_snapshot(spark, data_dir)
    wanted = graph.link_only_pages(snapshot).select("title", "linking_articles").checkpoint()
    close = spelling.close_titles(wanted, snapshot, max_distance)
    return close.join(wanted.withColumnRenamed("title", "some"), "some").select(
        F.col("some").alias("wanted"), F.col("other").alias("article"), "distance", "linking_articles")


def ranks_from_start_pages(spark: SparkSession, data_dir: str, starts: list[str] | None = None,
                           least: float = 1e-4) -> DataFrame:
    """What matters most to a reader who sets out from ``starts`` (default: the ten
    articles with the most in-links)."""
    snapshot = _stored_snapshot(spark, data_dir)
    if starts is None:
        linked = graph.page_table(snapshot).where("is_article and in_degree > 0")
        chosen = top_k(linked, 10, [F.desc("in_degree"), F.asc("title")])
    else:
        given = spark.createDataFrame([(title,) for title in starts], "title string")
        chosen = given.join(snapshot, "title", "left_semi")
    clean = snapshot.select("title", clean_for_as_of(F.col("links"), F.col("title")).alias("links"))
    return local_ranks.ranks_from(clean, chosen, least)


def title_search_index(spark: SparkSession, data_dir: str, rounds=10, out_dir: str | None = None) -> DataFrame:
    """For each word, the articles whose title holds it, best ranked first; written as a
    table in that order. Words are runs of letters, marks and digits of the title's
    folded form, so case and accents' spelling don't matter."""
    snapshot = _stored_snapshot(spark, data_dir)
    ranks = variants.rank_dedup_snapshot(snapshot, parse_rounds(rounds))
    words = F.array_distinct(F.regexp_extract_all("folded", F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)))
    index = snapshot.select("title", fold_title(F.col("title")).alias("folded")).select(
        "title", F.explode(words).alias("word")).join(ranks, "title").select("word", "title", "rank")
    out = output_dir(spark, out_dir, "title_search_index")
    return spark.read.parquet(write_table(index.orderBy("word", F.desc("rank"), "title"), f"{out}/index"))


# Reference SQL (DuckDB, over the input tables as views of the same names).
_EDGES = f"""edges AS MATERIALIZED (
  SELECT DISTINCT src, dst FROM (
    SELECT title AS src, unnest(links) AS dst FROM ({LATEST_SNAPSHOT_SQL})) WHERE src <> dst)"""

SIMILAR_PAGES_SQL = f"""
WITH {_EDGES},
sizes AS (SELECT dst, count(*) AS n FROM edges GROUP BY dst HAVING count(*) >= 3),
shared AS (
  SELECT a.dst AS title_a, b.dst AS title_b, count(*) AS common
  FROM edges a JOIN edges b ON a.src = b.src AND a.dst < b.dst GROUP BY ALL)
SELECT title_a, title_b, common, common / (a.n + b.n - common) AS similarity
FROM shared JOIN sizes a ON a.dst = title_a JOIN sizes b ON b.dst = title_b
WHERE common / (a.n + b.n - common) >= 0.3
"""

LINK_LOOPS_SQL = f"""
WITH RECURSIVE {_EDGES},
inner_edges AS MATERIALIZED (SELECT * FROM edges WHERE dst IN (SELECT src FROM edges)),
paths AS (SELECT src, dst FROM inner_edges
  UNION SELECT p.src, e.dst FROM paths p JOIN inner_edges e ON p.dst = e.src),
mutual AS (SELECT a.src, a.dst FROM paths a JOIN paths b ON a.src = b.dst AND a.dst = b.src)
SELECT src AS title, min(dst) AS loop, count(*) AS pages FROM mutual GROUP BY src HAVING count(*) > 1
"""

EDIT_SESSIONS_SQL = f"""
WITH once AS (SELECT DISTINCT title, rev_id, rev_ts, links FROM ({VALID_REVISIONS_SQL})),
marked AS (
  SELECT title, rev_ts, coalesce(rev_ts - lag(rev_ts) OVER (PARTITION BY title ORDER BY rev_ts)
      > INTERVAL 60 MINUTE, true) AS begins FROM once),
numbered AS (
  SELECT title, rev_ts, sum(begins::INT) OVER (PARTITION BY title ORDER BY rev_ts, begins DESC
      ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT title, min(rev_ts) AS started_at, max(rev_ts) AS ended_at, count(*) AS revisions
FROM numbered GROUP BY title, session
"""

UNDONE_EDITS_SQL = f"""
WITH chosen AS (
  SELECT title, rev_ts, rev_id, links, row_number() OVER (PARTITION BY title ORDER BY rev_ts) AS turn FROM (
    SELECT *, row_number() OVER (PARTITION BY title, rev_ts ORDER BY rev_id DESC, links DESC) AS rn
    FROM ({VALID_REVISIONS_SQL})) WHERE rn = 1),
matched AS (
  SELECT *, lag(turn) OVER w AS last_turn, lag(rev_ts) OVER w AS restored_ts, lag(rev_id) OVER w AS restored_rev_id
  FROM chosen WINDOW w AS (PARTITION BY title, links ORDER BY turn))
SELECT title, rev_ts, rev_id, restored_ts, restored_rev_id, turn - last_turn - 1 AS undone
FROM matched WHERE turn - last_turn > 1 AND rev_ts - restored_ts <= INTERVAL 24 HOUR
"""

TRENDING_PAGES_SQL = f"""
WITH since AS (
  SELECT title AS article, dst, min(rev_ts) AS since FROM (
    SELECT title, rev_ts, unnest(links) AS dst FROM ({VALID_REVISIONS_SQL})) WHERE dst <> title
  GROUP BY ALL),
gains AS (
  SELECT CAST(date_trunc('month', since) AS DATE) AS month, dst AS title, count(*) AS new_links
  FROM since GROUP BY ALL)
SELECT g.month, g.title, g.new_links, coalesce(p.new_links, 0) AS previous_links,
       rank() OVER (PARTITION BY g.month ORDER BY g.new_links DESC) AS place
FROM gains g LEFT JOIN gains p ON p.title = g.title AND p.month = g.month - INTERVAL 1 MONTH
"""

LINK_TRIANGLES_SQL = f"""
WITH {_EDGES},
near AS MATERIALIZED (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
sizes AS (SELECT a AS title, count(*) AS neighbours FROM near GROUP BY a),
found AS (
  SELECT x.a AS title, count(*) AS triangles
  FROM near x JOIN near y ON x.b = y.a JOIN near z ON y.b = z.a AND z.b = x.a WHERE x.b < y.b GROUP BY x.a)
SELECT p.title, coalesce(neighbours, 0) AS neighbours, CAST(coalesce(triangles, 0) AS BIGINT) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS closeness
FROM ({ALL_PAGES_SQL}) p LEFT JOIN sizes USING (title) LEFT JOIN found USING (title)
"""

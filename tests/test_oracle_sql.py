"""Jobs against their DuckDB reference SQL on the shared test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from linkrank.functions.times import utc
from linkrank.operators import variants
from linkrank.plans import (dump_jobs, graph_jobs, network_jobs, ranking_jobs, results_jobs,
                            stream_jobs, text_jobs)
from linkrank.plans.common import revisions

TABLES = ("dump_records", "rank_results", "rank_state", "run_requests")

EXACT = {
    "parse_dump": (dump_jobs.parse_dump, dump_jobs.PARSE_DUMP_SQL),
    "dump_quality_report": (dump_jobs.dump_quality_report, dump_jobs.DUMP_QUALITY_REPORT_SQL),
    "repeated_dump_records": (dump_jobs.repeated_dump_records, dump_jobs.REPEATED_DUMP_RECORDS_SQL),
    "revisions_per_article": (dump_jobs.revisions_per_article, dump_jobs.REVISIONS_PER_ARTICLE_SQL),
    "tied_revision_times": (dump_jobs.tied_revision_times, dump_jobs.TIED_REVISION_TIMES_SQL),
    "export_revisions_utc": (dump_jobs.export_revisions_utc, dump_jobs.EXPORT_REVISIONS_UTC_SQL),
    "revisions_by_month": (dump_jobs.revisions_by_month, dump_jobs.REVISIONS_BY_MONTH_SQL),
    "reciprocal_links": (graph_jobs.reciprocal_links, graph_jobs.RECIPROCAL_LINKS_SQL),
    "snapshot_choice_conflicts": (dump_jobs.snapshot_choice_conflicts,
                                  dump_jobs.SNAPSHOT_CHOICE_CONFLICTS_SQL),
    "latest_snapshot": (graph_jobs.latest_snapshot, graph_jobs.LATEST_SNAPSHOT_SQL),
    "snapshot_as_of": (graph_jobs.snapshot_as_of, graph_jobs.SNAPSHOT_AS_OF_SQL),
    "link_edges": (graph_jobs.link_edges, graph_jobs.LINK_EDGES_SQL),
    "article_count": (graph_jobs.article_count, graph_jobs.ARTICLE_COUNT_SQL),
    "out_degrees": (graph_jobs.out_degrees, graph_jobs.OUT_DEGREES_SQL),
    "in_degrees": (graph_jobs.in_degrees, graph_jobs.IN_DEGREES_SQL),
    "backlinks": (graph_jobs.backlinks, graph_jobs.BACKLINKS_SQL),
    "all_pages": (graph_jobs.all_pages, graph_jobs.ALL_PAGES_SQL),
    "link_only_pages": (graph_jobs.link_only_pages, graph_jobs.LINK_ONLY_PAGES_SQL),
    "wanted_pages": (graph_jobs.wanted_pages, graph_jobs.WANTED_PAGES_SQL),
    "most_linked_pages": (graph_jobs.most_linked_pages, graph_jobs.MOST_LINKED_PAGES_SQL),
    "in_degree_distribution": (graph_jobs.in_degree_distribution,
                               graph_jobs.IN_DEGREE_DISTRIBUTION_SQL),
    "dead_end_articles": (graph_jobs.dead_end_articles, graph_jobs.DEAD_END_ARTICLES_SQL),
    "orphan_articles": (graph_jobs.orphan_articles, graph_jobs.ORPHAN_ARTICLES_SQL),
    "link_cleaning_report": (graph_jobs.link_cleaning_report, graph_jobs.LINK_CLEANING_REPORT_SQL),
    "export_adjacency_json": (graph_jobs.export_adjacency_json,
                              graph_jobs.EXPORT_ADJACENCY_JSON_SQL),
    "graph_summary": (graph_jobs.graph_summary, graph_jobs.GRAPH_SUMMARY_SQL),
    "graph_size_by_year": (graph_jobs.graph_size_by_year, graph_jobs.GRAPH_SIZE_BY_YEAR_SQL),
    "edge_diff_between_cutoffs": (graph_jobs.edge_diff_between_cutoffs,
                                  graph_jobs.EDGE_DIFF_BETWEEN_CUTOFFS_SQL),
    "incremental_snapshot_merge": (graph_jobs.incremental_snapshot_merge,
                                   graph_jobs.INCREMENTAL_SNAPSHOT_MERGE_SQL),
    "similar_pages": (network_jobs.similar_pages, network_jobs.SIMILAR_PAGES_SQL),
    "link_loops": (network_jobs.link_loops, network_jobs.LINK_LOOPS_SQL),
    "link_triangles": (network_jobs.link_triangles, network_jobs.LINK_TRIANGLES_SQL),
    "edit_sessions": (network_jobs.edit_sessions, network_jobs.EDIT_SESSIONS_SQL),
    "undone_edits": (network_jobs.undone_edits, network_jobs.UNDONE_EDITS_SQL),
    "trending_pages_stream": (stream_jobs.trending_pages_stream, network_jobs.TRENDING_PAGES_SQL),
    "load_rank_results": (results_jobs.load_rank_results, results_jobs.LOAD_RANK_RESULTS_SQL),
    "compare_runs": (results_jobs.compare_runs, results_jobs.COMPARE_RUNS_SQL),
    "comparison_tail": (results_jobs.comparison_tail, results_jobs.COMPARISON_TAIL_SQL),
    "word_count": (text_jobs.word_count, text_jobs.WORD_COUNT_SQL),
    "top_words": (text_jobs.top_words, text_jobs.TOP_WORDS_SQL),
}


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(rows, digits=None):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def _folders(root):
    found = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        found.append(f"{root}/odd")
    return found


@pytest.fixture(scope="module")
def duck_for(data_root):
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]
    return get


@pytest.mark.parametrize("name", sorted(EXACT))
def test_job_equals_reference_sql(spark, data_root, duck_for, name):
    job, sql = EXACT[name]
    for folder in _folders(data_root):
        expected = _rows(duck_for(folder).execute(sql).fetchall())
        got = _rows(job(spark, folder).collect())
        assert got == expected, (name, folder)


def test_describe_runs_equals_reference_sql(spark, data_root, duck_for):
    for folder in _folders(data_root):
        expected = _rows(duck_for(folder).execute(results_jobs.DESCRIBE_RUNS_SQL).fetchall(), 9)
        got = _rows(results_jobs.describe_runs(spark, folder).collect(), 9)
        assert got == expected


RANKINGS = {
    "dedup": (ranking_jobs.RANK_LATEST_DEDUP_SQL, lambda revs: variants.rank_dedup(revs, 10)),
    "voted_only": (ranking_jobs.RANK_VOTED_ONLY_SQL, lambda revs: variants.rank_voted_only(revs, 10)),
    "multigraph": (ranking_jobs.RANK_MULTIGRAPH_SQL, lambda revs: variants.rank_multigraph(revs, 20)),
    "as_of": (ranking_jobs.RANK_AS_OF_2007_SQL, lambda revs: variants.rank_as_of(revs, utc(2007), 10)),
}


@pytest.mark.parametrize("rule", sorted(RANKINGS))
def test_ranking_equals_reference_sql(spark, data_root, duck_for, rule):
    sql, run = RANKINGS[rule]
    for folder in _folders(data_root):
        expected = dict(duck_for(folder).execute(sql).fetchall())
        got = {r["title"]: r["rank"] for r in run(revisions(spark, folder)).collect()}
        assert got.keys() == expected.keys()
        assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def test_top_ranked_and_mean_rank_equal_reference_sql(spark, data_root, duck_for):
    folder = f"{data_root}/sf0.01"
    con = duck_for(folder)
    top_exp = con.execute(ranking_jobs.TOP_RANKED_AS_OF_SQL).fetchall()
    top_got = ranking_jobs.top_ranked_as_of(spark, folder).orderBy("position").collect()
    assert [r[1] for r in top_got] == [r[1] for r in top_exp]
    assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(top_got, top_exp))
    (pages, mean), = con.execute(ranking_jobs.MEAN_RANK_SQL).fetchall()
    got = ranking_jobs.mean_rank(spark, folder).first()
    assert got["pages"] == pages and abs(got["mean_rank"] - mean) < 1e-9

"""Jobs over the edit history and the current graph, against plain Python."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict, deque

import pytest
from golden import dump_text
from pyspark.sql import functions as F

from linkrank.functions.times import utc
from linkrank.operators import variants
from linkrank.operators.history import link_spans
from linkrank.plans import graph_jobs, ranking_jobs
from linkrank.plans.common import revisions

YEARS = [utc(y) for y in range(2002, 2009)]


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def history(spark, small):
    return [(r["title"], r["rev_id"], r["seconds"], r["links"]) for r in revisions(spark, small)
            .select("title", "rev_id", F.unix_seconds("rev_ts").alias("seconds"), "links").collect()]


def _clean_at(history, cutoff: dt.datetime) -> dict[str, list[str]]:
    best = {}
    for title, rev_id, seconds, links in history:
        if seconds <= cutoff.timestamp():
            best[title] = max(best.get(title, (-1 << 62, 0, [])), (seconds, rev_id, links))
    return {t: list(dict.fromkeys(x for x in w[2] if x != t)) for t, w in best.items()}


def test_link_history_gives_the_links_of_any_instant(spark, small, history):
    spans = [(r["src"], r["dst"], r["a"], r["b"]) for r in graph_jobs.link_history(spark, small)
             .select("src", "dst", F.unix_seconds("valid_from").alias("a"),
                     F.unix_seconds("valid_to").alias("b")).collect()]
    assert len({s[:3] for s in spans}) == len(spans)
    for at in [*YEARS, dt.datetime(2006, 5, 17, 12, tzinfo=dt.timezone.utc)]:
        t = at.timestamp()
        got = sorted((s, d) for s, d, a, b in spans if a <= t and (b is None or b > t))
        assert got == sorted((s, d) for s, ds in _clean_at(history, at).items() for d in ds), at


def test_link_history_joins_kept_links_and_splits_restored_ones(spark):
    times = ["2006-01-01 01:00:00", "2006-01-01 02:00:00", "2006-01-03 00:00:00",
             "2006-01-03 05:00:00", "2006-01-09 00:00:00"]
    lists = [["B", "C", "A"], ["C", "B", "B"], ["C"], ["B", "C"], ["B"]]
    rows = [("A", i, t, ls) for i, (t, ls) in enumerate(zip(times, lists))]
    df = spark.createDataFrame(rows + rows[:2], "title string, rev_id long, t string, links array<string>")
    spans = link_spans(df.withColumn("rev_ts", F.col("t").cast("timestamp")))
    got = {(r["src"], r["dst"], r["a"], r["b"]) for r in spans.select(
        "src", "dst", F.col("valid_from").cast("string").alias("a"),
        F.col("valid_to").cast("string").alias("b")).collect()}
    assert got == {("A", "B", times[0], times[2]), ("A", "B", times[3], None),
                   ("A", "C", times[0], times[4])}


def test_hub_growth(spark, small, history):
    shares = []
    for year in YEARS:
        degree = Counter(d for ds in _clean_at(history, year).values() for d in ds)
        shares.append((degree, sum(degree.values())))
    expected = {}
    for (was, n_was), (now, n_now), year in zip(shares, shares[1:], YEARS[1:]):
        for title, n in now.items():
            before = was[title] / n_was if n_was else 0.0
            if n / n_now > before:
                expected[year.year, title] = (n, pytest.approx(n / n_now), pytest.approx(before))
    rows = graph_jobs.hub_pages_by_year(spark, small).withColumn(
        "year", F.year(F.col("cutoff") + F.expr("INTERVAL 1 DAY"))).collect()
    assert {(r["year"], r["title"]): (r["in_degree"], r["share"], r["previous_share"])
            for r in rows} == expected


def test_click_distances(spark, small):
    graph = {r["title"]: r["links"] for r in graph_jobs.latest_snapshot(spark, small).collect()}
    degree = Counter(x for links in graph.values() for x in links)
    start = min(degree, key=lambda t: (-degree[t], t))
    for given, first in ((None, start), (min(graph), min(graph)), ("No such page", None)):
        clicks, queue = ({first: 0}, deque([first])) if first else ({}, deque())
        while queue:
            page = queue.popleft()
            for target in graph.get(page, []):
                if target not in clicks:
                    clicks[target] = clicks[page] + 1
                    queue.append(target)
        got = {r["title"]: r["clicks"] for r in graph_jobs.click_distances(spark, small, given).collect()}
        assert got == {page: clicks.get(page) for page in set(graph) | set(degree)}


def test_category_ranks_count_tied_records_together(spark, scratch):
    def record(rev, title, time, links, categories):
        return dump_text(rev, title, time, links).split("\n")[:1] + [categories] + \
            dump_text(rev, title, time, links).split("\n")[2:]
    t1, t2 = "2005-01-01T00:00:00Z", "2006-01-01T00:00:00Z"
    records = [record(1, "A", t1, ["B"], "CATEGORY Old"), record(2, "A", t2, ["B"], "CATEGORY X  Y\tX"),
               record(2, "A", t2, ["B"], "CATEGORY Z"), record(3, "B", t1, ["A", "C"], "CATEGORY X"),
               record(4, "D", t1, ["A"], "CATEGORY"), record(5, "E", "2007-06-01T00:00:00Z", [], "CATEGORY X")]
    spark.createDataFrame([("made-up.txt", "\n".join(r)) for r in records + records[:3]],
                          "dump_file string, record string").write.parquet(f"{scratch}/dump_records.parquet")
    rank = {r["title"]: r["rank"] for r in ranking_jobs.rank_as_of(
        spark, scratch, "2007-01-01T00:00:00Z", 10).collect()}
    got = {r["category"]: tuple(r)[1:] for r in ranking_jobs.category_ranks(spark, scratch).collect()}
    a, b = rank["A"], rank["B"]
    assert got == {"X": (2, pytest.approx(a + b), pytest.approx(max(a, b))),
                   "Y": (1, pytest.approx(a), pytest.approx(a)), "Z": (1, pytest.approx(a), pytest.approx(a))}


def test_title_variants(spark, small):
    groups = defaultdict(set)
    for r in graph_jobs.all_pages(spark, small).collect():
        groups[unicodedata.normalize("NFC", r["title"]).casefold()].add((r["title"], r["is_article"]))
    expected = {(t, a, len(g)) for g in groups.values() if len(g) > 1 for t, a in g}
    got = graph_jobs.title_variant_groups(spark, small).collect()
    assert {(r["title"], r["is_article"], r["variants"]) for r in got} == expected


def test_yearly_series_and_change_equal_single_rankings(spark, small):
    revs = revisions(spark, small).cache()
    single = {y.year: {r["title"]: r["rank"] for r in variants.rank_as_of(revs, y, 3).collect()}
              for y in (utc(2006), utc(2007))}
    series = ranking_jobs.rank_as_of_series(spark, small, 3)
    for year, expected in single.items():
        rows = series.where(F.col("cutoff") == F.lit(utc(year))).collect()
        assert {r["title"]: r["rank"] for r in rows} == pytest.approx(expected)
    for r in ranking_jobs.rank_change_between_cutoffs(spark, small, rounds=3).collect():
        before, after = single[2006].get(r["title"]), single[2007].get(r["title"])
        assert (r["rank_before"], r["rank_after"]) == (pytest.approx(before), pytest.approx(after))
        assert r["change"] == (None if before is None or after is None
                               else pytest.approx(after - before, abs=1e-12))
    revs.unpersist()


def test_reports_read_the_dump_once(spark, small):
    for report in (graph_jobs.all_pages, graph_jobs.link_only_pages, graph_jobs.most_linked_pages,
                   graph_jobs.in_degree_distribution, graph_jobs.orphan_articles,
                   graph_jobs.title_variant_groups, graph_jobs.graph_summary,
                   graph_jobs.graph_size_by_year, graph_jobs.approx_distinct_pages):
        plan = report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") + plan.count("Relation[") == 1, report.__name__

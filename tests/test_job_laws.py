"""Laws and error bounds of jobs, checked on the shared test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linkrank.functions.times import utc
from linkrank.operators import pagerank, variants
from linkrank.operators.snapshot import latest_by_time
from linkrank.plans import graph_jobs, ranking_jobs
from linkrank.plans.common import revisions


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_pages_within_two_percent(spark, small):
    est = graph_jobs.approx_distinct_pages(spark, small).first()["pages"]
    exact = graph_jobs.all_pages(spark, small).count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_most_linked_bounds(spark, small):
    edges = graph_jobs.link_edges(spark, small)
    e = edges.count()
    truth = {r["title"]: r["in_degree"] for r in graph_jobs.in_degrees(spark, small).collect()}
    got = {r["title"]: r["in_degree_estimate"]
           for r in graph_jobs.approx_most_linked(spark, small).collect()}
    assert len(got) <= 400
    for title, degree in truth.items():
        if degree > 0.005 * e:
            assert title in got, title
        if degree < 0.0025 * e:
            assert title not in got, title
    for title, est in got.items():
        assert abs(est - truth[title]) <= 0.0025 * e


def test_approx_rank_quantiles_lie_in_their_windows(spark, small):
    ranks = sorted(r["rank"] for r in variants.rank_as_of(
        revisions(spark, small), utc(2007), 10).collect())
    n = len(ranks)
    for r in ranking_jobs.approx_rank_quantiles(spark, small).collect():
        target = math.ceil(r["q"] * n)
        window = ranks[max(0, int(target - 0.01 * n) - 1): int(target + 0.01 * n)]
        assert r["value"] in window, r["q"]


def test_round_residuals_match_successive_rankings(spark, small):
    got = {r["round"]: r for r in ranking_jobs.rank_round_residuals(spark, small, rounds=3).collect()}
    g = pagerank.prepare_graph(variants.as_of_graph(latest_by_time(revisions(spark, small))))
    runs = [{r["title"]: r["rank"] for r in pagerank.iterate(
        g, variants.articles_at(g), i, prepared=True).collect()} for i in range(4)]
    for i in (1, 2, 3):
        before, after = runs[i - 1], runs[i]
        diffs = [abs(after.get(t, 0.0) - before.get(t, 0.0)) for t in set(before) | set(after)]
        row = got[i]
        assert row["pages"] == len(after)
        assert row["total_rank"] == pytest.approx(sum(after.values()), rel=1e-12)
        assert row["l1_change"] == pytest.approx(sum(diffs), rel=1e-9)
        assert row["max_change"] == pytest.approx(max(diffs), rel=1e-9)


def test_trace_last_round_equals_multigraph(spark, small):
    trace = ranking_jobs.rank_trace(spark, small, rounds=4, every=2)
    assert sorted(r[0] for r in trace.select("iteration").distinct().collect()) == [2, 4]
    last = {r["title"]: r["rank"] for r in trace.where(F.col("iteration") == 4).collect()}
    direct = {r["title"]: r["rank"] for r in variants.rank_multigraph(
        revisions(spark, small), 4).collect()}
    assert last.keys() == direct.keys()
    assert all(last[k] == pytest.approx(direct[k], abs=1e-12) for k in last)


def test_converged_ranking_stops_below_epsilon(spark, small):
    rows = ranking_jobs.rank_as_of_converged(spark, small, epsilon=1e-4, max_rounds=60).collect()
    rounds = {r["rounds"] for r in rows}
    assert len(rounds) == 1
    n = rounds.pop()
    assert 1 <= n < 60
    revs = revisions(spark, small)
    a = {r.title: r.rank for r in variants.rank_as_of(revs, utc(2007), n - 1).collect()}
    b = {r.title: r.rank for r in variants.rank_as_of(revs, utc(2007), n).collect()}
    assert max(abs(b.get(t, 0.0) - a.get(t, 0.0)) for t in set(a) | set(b)) < 1e-4
    got = {r["title"]: r["rank"] for r in rows}
    assert got.keys() == b.keys()


def test_incremental_merge_equals_full_snapshot_for_any_boundary(spark, small):
    full = sorted(tuple(r) for r in graph_jobs.latest_snapshot(spark, small).collect())
    for boundary in ("histdump-p000-c000.txt", "histdump-p000-c001.txt", "zzz"):
        merged = graph_jobs.incremental_snapshot_merge(spark, small, boundary=boundary)
        assert sorted(tuple(r) for r in merged.collect()) == full, boundary
    snap = graph_jobs.latest_snapshot(spark, small)
    again = graph_jobs.merge_into_snapshot(snap, revisions(spark, small))
    assert sorted(tuple(r) for r in again.collect()) == full


def test_ranking_from_an_earlier_parse_equals_parsing_again(spark, small, scratch):
    from linkrank.plans import dump_jobs
    from linkrank.sources.sinks import latest_version
    dump_jobs.parse_dump(spark, small, out_dir=scratch)
    parsed = latest_version(spark, f"{scratch}/parsed")
    a = ranking_jobs.rank_as_of(spark, small, cutoff="2006-01-01T00:00:00Z", rounds=3,
                                parsed=parsed)
    b = ranking_jobs.rank_as_of(spark, small, cutoff="2006-01-01T00:00:00Z", rounds=3)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    written = latest_version(spark, f"{scratch}/parsed")
    assert written == parsed


def test_requests_equal_running_each_rule_directly(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = ranking_jobs.run_ranking_requests(spark, folder).collect()
    by_request: dict[int, dict[str, float]] = {}
    for r in got:
        by_request.setdefault(r["request_id"], {})[r["title"]] = r["rank"]
    table = spark.read.parquet(f"{folder}/run_requests.parquet")
    valid = ranking_jobs.request_problems(table).where("problem IS NULL").collect()
    assert set(by_request) <= {r["request_id"] for r in valid}
    revs = revisions(spark, folder)
    from linkrank.plans.common import parse_cutoff, parse_rounds
    from linkrank.functions.times import now_utc
    for req in valid:
        expected = {r["title"]: r["rank"] for r in variants.rank_variant(
            revs, req["variant"], parse_rounds(req["iterations"]),
            cutoff=parse_cutoff(req["cutoff"], now_utc()), damping=req["damping"],
            initial=req["initial"]).collect()}
        mine = by_request.get(req["request_id"], {})
        assert mine.keys() == expected.keys(), req["request_id"]
        assert all(mine[k] == pytest.approx(expected[k], abs=1e-12) for k in mine)

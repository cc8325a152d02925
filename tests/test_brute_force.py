"""Random small histories: the Spark rules against a plain-Python version."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.functions.times import utc
from linkrank.operators import variants
from linkrank.sources.dump import REVISIONS_SCHEMA

UTC = dt.timezone.utc
# Case variants and a pipe on purpose: they are distinct pages.
NAMES = ["A", "a", "B", "C", "D|E", "E"]

revision = st.tuples(
    st.integers(min_value=1, max_value=6),          # rev_id, with ties
    st.sampled_from(NAMES[:4] + ["E"]),              # title
    st.integers(min_value=0, max_value=4),           # day, with ties
    st.lists(st.sampled_from(NAMES), max_size=5),    # links, repeats and self-links
)


def _latest_by_id(rows):
    best = {}
    for rid, t, day, links in rows:
        key = (rid, links, day)
        if t not in best or key > best[t]:
            best[t] = key
    return {t: k[1] for t, k in best.items()}


def _latest_by_time(rows, last_day):
    best = {}
    for rid, t, day, links in rows:
        if day > last_day:
            continue
        key = (day, rid, links)
        if t not in best or key > best[t]:
            best[t] = key
    return {t: k[2] for t, k in best.items()}


def _once(links):
    return list(dict.fromkeys(links))


def _run(graph, start, rounds, keep, d=0.85):
    pages = set(graph) | {v for ls in graph.values() for v in ls}
    rank = dict(start)
    for _ in range(rounds):
        sums = {}
        for u, ls in graph.items():
            if u in rank and ls:
                for v in ls:
                    sums[v] = sums.get(v, 0.0) + rank[u] / len(ls)
        targets = pages if keep else sums.keys()
        rank = {v: (1 - d) + d * sums.get(v, 0.0) for v in targets
                if keep is False or v in graph or v in sums}
    return rank


def _expected(rows, rule, rounds):
    if rule == "as_of":
        snap = _latest_by_time(rows, 99)
        graph = {t: _once([x for x in ls if x != t]) for t, ls in snap.items()}
        return _run(graph, {t: 1.0 for t in graph}, rounds, True)
    snap = _latest_by_id(rows)
    if rule == "dedup":
        graph = {t: _once(ls) for t, ls in snap.items()}
        return _run(graph, {t: 1.0 for t in graph}, rounds, True)
    if rule == "voted_only":
        return _run(dict(snap), {t: 1.0 for t in snap}, rounds, False)
    graph = {t: [p for x in ls for p in x.split("|") if p] for t, ls in snap.items()}
    pages = set(graph) | {v for ls in graph.values() for v in ls}
    return _run(graph, {p: 1.0 for p in pages}, rounds, True)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(revision, min_size=1, max_size=8), rounds=st.integers(0, 3))
def test_rules_match_brute_force(spark, rows, rounds):
    data = [(t, rid, dt.datetime(2006, 1, 1 + day, tzinfo=UTC), links)
            for rid, t, day, links in rows]
    revs = spark.createDataFrame(data, REVISIONS_SCHEMA)
    for rule in ("dedup", "as_of", "voted_only", "multigraph"):
        got = {r["title"]: r["rank"] for r in variants.rank_variant(
            revs, rule, rounds, cutoff=utc(2030)).collect()}
        want = _expected([(rid, t, day, tuple(links)) for rid, t, day, links in rows], rule, rounds)
        assert got.keys() == want.keys(), (rule, rows, rounds)
        for k in want:
            assert got[k] == pytest.approx(want[k], abs=1e-9), (rule, k)

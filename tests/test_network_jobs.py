"""Similarity, loops, reach and editing behaviour against plain Python."""

from __future__ import annotations

import itertools
import random
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.functions.times import utc
from linkrank.operators import density, pagerank
from linkrank.operators.density import _both_ways, graph_cores, link_triangles
from linkrank.operators.edits import edit_sessions, undone_edits
from linkrank.operators.local_ranks import ranks_from
from linkrank.operators.loops import link_loops
from linkrank.operators.reach import _one_click_more, page_reach
from linkrank.operators.similarity import similar_pages
from linkrank.operators.snapshot import latest_by_id
from linkrank.operators.spelling import close_titles
from linkrank.plans import graph_jobs, network_jobs, ranking_jobs
from linkrank.plans.common import revisions
from linkrank.sources.dump import REVISIONS_SCHEMA, ParsedDump
from linkrank.streaming import dump_streams as S


def _reached(links: dict, start: str) -> list[set]:
    """Pages within one, two, ... clicks of a page, itself left out."""
    seen, last, found = {start}, {start}, []
    while last:
        last = {y for x in last for y in links.get(x, ())} - seen
        seen |= last
        found.append(seen - {start})
    return found


@pytest.mark.parametrize("similarity, linkers, crowd, many", [
    (0.3, 3, 300, 64), (0.3, 3, 2, 64), (0.5, 2, 0, 64), (0.2, 1, 1, 64), (1.0, 4, 1, 64),
    (0.3, 3, 2, 6), (0.2, 1, 300, 8), (0.5, 2, 0, 1)])
def test_similar_pages_are_all_found(spark, similarity, linkers, crowd, many):
    pick = random.Random(8)
    # A few busy linkers, many rare ones, and groups of pages with nearly the same.
    linkers_of = defaultdict(set)
    for page in range(60):
        base = random.Random(page // 4)
        linkers_of[f"p{page}"] = {f"l{int(40 * base.random() ** 3)}" for _ in range(base.randint(1, 12))} ^ {
            f"l{pick.randint(0, 40)}" for _ in range(pick.randint(0, 3))}
    edges = spark.createDataFrame([(a, p) for p, all_ in linkers_of.items() for a in all_], "src string, dst string")
    expected = {}
    for a, b in itertools.combinations(sorted(linkers_of), 2):
        x, y = linkers_of[a], linkers_of[b]
        if min(len(x), len(y)) >= linkers and len(x & y) / len(x | y) >= similarity:
            expected[a, b] = (len(x & y), len(x & y) / len(x | y))
    assert expected
    found = similar_pages(edges, similarity, linkers, crowd, many).collect()
    assert len(found) == len(expected)
    assert {(r.title_a, r.title_b): (r.common, r.similarity) for r in found} == expected


def test_loops_and_reach_on_random_graphs(spark):
    for seed, (pages, links) in enumerate([(40, 45), (60, 90), (30, 0), (25, 25)]):
        pick = random.Random(seed)
        names = [f"n{i}" for i in range(pages)]
        graph = {a: {b for _ in range(pick.randint(0, 3) if links else 0) if (b := pick.choice(names)) != a}
                 for a in names[:-5]}
        if seed == 3:
            # A long chain with a loop at its end.
            graph = {names[i]: {names[i + 1]} for i in range(24)} | {names[24]: {names[20]}}
        edges = spark.createDataFrame([(a, b) for a in graph for b in graph[a]], "src string, dst string")
        reach = {a: _reached(graph, a) for a in graph}
        all_ = {a: found[-1] for a, found in reach.items()}
        expected = {}
        for a in graph:
            group = {a} | {b for b in all_[a] if a in all_.get(b, ())}
            if len(group) > 1:
                expected[a] = (min(group), len(group))
        assert {r.title: (r.loop, r.pages) for r in link_loops(edges).collect()} == expected
        table = spark.createDataFrame([(a, sorted(b)) for a, b in graph.items()], "title string, links array<string>")
        found = {r.title: tuple(r)[1:] for r in page_reach(table).collect()}
        # So few pages are counted exactly.
        assert found == {a: tuple(len(r[min(k, len(r) - 1)]) for k in (0, 1, 2, -1 % len(r))) for a, r in reach.items()}


def test_a_click_more_moves_only_what_links_pass_on(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    links = pagerank.stable_checkpoint(edges.repartition(4, "dst").sortWithinPartitions("dst"))
    one = pagerank.stable_checkpoint(edges.groupBy("src").agg(F.hll_sketch_agg("dst", F.lit(10)).alias("sketch"))
                                     .repartition(4, "src").sortWithinPartitions("src"))
    two = _one_click_more(links, one)
    assert two._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.n for r in two.select(F.hll_sketch_estimate("sketch").alias("n")).collect()} == {2}


def test_cores_and_triangles(spark):
    pick = random.Random(2)
    names = [f"n{i:02}" for i in range(50)]
    # The first pages are linked densely, the last ones hardly.
    links = [(names[min(49, int(pick.expovariate(0.1)))], names[pick.randint(0, 45)]) for _ in range(260)]
    near = {a: {b for x in links for b in x if a in x} - {a} for a in names}
    cores = {a: 0 for a in names}
    for k in range(1, 50):
        left = set(names)
        while drop := {a for a in left if len(near[a] & left) < k}:
            left -= drop
        cores |= {a: k for a in left}
    edges = spark.createDataFrame(links, "src string, dst string")
    pages = spark.createDataFrame([(a,) for a in names], "title string")
    assert {r.title: (r.neighbours, r.core) for r in graph_cores(edges, pages).collect()} == {
        a: (len(near[a]), cores[a]) for a in names}
    found = link_triangles(edges, pages).collect()
    assert {r.title: r.triangles for r in found} == {
        a: sum(c in near[b] for b, c in itertools.combinations(near[a], 2)) for a in names}
    assert sum(r.triangles for r in found) % 3 == 0
    assert all((r.closeness is None) == (r.neighbours < 2) for r in found)


def test_pairs_are_worked_out_once_for_both_ends(spark):
    both = _both_ways(spark.createDataFrame([("x", "y"), ("y", "z"), (None, "z")], "a string, b string").distinct())
    assert both.columns == ["a", "b"] and sorted(map(tuple, both.collect()), key=str) == sorted(
        [("x", "y"), ("y", "x"), ("y", "z"), ("z", "y"), (None, "z"), ("z", None)], key=str)
    assert both._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_settled_pages_leave_the_graph_of_cores(spark, monkeypatch):
    # Twenty pages with two neighbours each settle at once; a long band, each page of which
    # is linked with the next three, settles from its ends.
    links = [(f"c{i}", f"c{i}.{j}") for i in range(20) for j in range(2)]
    links += [(f"r{i:02}", f"r{i + step:02}") for step in (1, 2, 3) for i in range(12 - step)]
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    cores = {}
    for k in range(1, 7):
        left = set(near)
        while drop := {a for a in left if len(near[a] & left) < k}:
            left -= drop
        cores |= {a: k for a in left}
    sizes = []

    def kept(df):
        stored = pagerank.stable_checkpoint(df)
        if stored.columns == ["a", "b"]:
            sizes.append(stored.count())
        return stored

    monkeypatch.setattr(density, "stable_checkpoint", kept)
    edges = spark.createDataFrame(links, "src string, dst string")
    found = graph_cores(edges, spark.createDataFrame([(a,) for a in near], "title string"))
    assert {r.title: (r.neighbours, r.core) for r in found.collect()} == {a: (len(near[a]), cores[a]) for a in near}
    # All pairs, then these from both ends, then only the band's.
    assert sizes == [70, 140, 60]


def test_cores_keep_pages_out_of_the_driver(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    found = graph_cores(edges, spark.createDataFrame([(a,) for a in "abcde"], "title string"))
    assert {r.title: (r.neighbours, r.core) for r in found.collect()} == {
        "a": (2, 2), "b": (2, 2), "c": (3, 2), "d": (1, 1), "e": (0, 0)}
    # The plan as it ran: no table was gathered to be sent to every task.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_triangles_of_odd_links_and_pages(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("b", "c"), ("b", "c"), ("c", "a"), ("c", "c"), ("c", "d"), ("", "d"), (None, "a"), ("b", None)],
        "src string, dst string")
    found = link_triangles(edges, spark.createDataFrame([(a,) for a in ["a", "a", "b", "c", "d", "", "e", None]], "title string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", 2, 1, 1.0), ("a", 2, 1, 1.0), ("b", 2, 1, 1.0), ("c", 3, 1, 1 / 3), ("d", 2, 0, 0.0), ("", 1, 0, None),
        ("e", 0, 0, None), (None, 0, 0, None)], key=str)


def test_corners_of_triangles_hold_no_titles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    plan = link_triangles(edges, edges.select(F.col("src").alias("title")))._jdf.queryExecution().optimizedPlan()
    corners = [line for line in plan.toString().splitlines() if "Join LeftSemi" in line]
    # Spark marks numbers of 64 bits with an L.
    assert len(corners) == 1 and len(re.findall(r"#\d+L", corners[0])) == 4


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_close_titles_of_any_length(spark, most):
    pick = random.Random(most)
    words = ["", "a", "ab", "é", "e\u0301", "北京", "北京市", "𝔸b", "x" * 120, "x" * 119 + "y"] + [
        "".join(pick.choice("abé") for _ in range(pick.randint(1, 7))) for _ in range(60)]
    some, others = (spark.createDataFrame([(w,) for w in set(part)], "title string") for part in (words[::2], words[1::2]))
    expected = {(a, b): d for a in words[::2] for b in words[1::2] if (d := _distance(a, b)) <= most}
    found = close_titles(some, others, most).collect()
    assert len(found) == len(expected) and {(r.some, r.other): r.distance for r in found} == expected


def test_scores_around_start_pages(spark, data_root):
    small = f"{data_root}/sf0.001"
    graph = {r.title: r.links for r in network_jobs.clean_graph(spark, small).collect()}
    start = sorted(graph)[3]
    scores = {}
    for _ in range(200):
        new = {start: 0.15}
        for a, score in scores.items():
            for b in graph.get(a, ()):
                new[b] = new.get(b, 0) + 0.85 * score / len(graph[a])
        scores = new
    found = {r.title: r.score for r in network_jobs.ranks_from_start_pages(spark, small, [start, "no such page"]).collect()}
    assert found.keys() == {a for a, score in scores.items() if score >= 1e-4}
    assert all(abs(score - scores[a]) <= 1e-3 * scores[a] for a, score in found.items())
    none = ranks_from(network_jobs.clean_graph(spark, small), spark.createDataFrame([], "title string"))
    assert none.collect() == []


@pytest.fixture()
def rounds_stored(spark, monkeypatch):
    """Counts the tables stored meanwhile; jobs that repeat a step store one each time."""
    kind, stored = type(spark.range(1)), []
    real = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a, **k: stored.append(1) or real(self, *a, **k))
    return stored


def test_scores_around_start_pages_settle_soon(spark, data_root, rounds_stored):
    assert network_jobs.ranks_from_start_pages(spark, f"{data_root}/sf0.001").count() > 0
    assert len(rounds_stored) < 35
    # Nearly all that waits goes back and forth, so passing on more at once is no help.
    graph = spark.createDataFrame([("A", ["B"]), ("B", ["A"]), ("C", ["A"])], "title string, links array<string>")
    start = spark.createDataFrame([("A",)], "title string")
    found = {r.title: r.score for r in ranks_from(graph, start, damping=0.5).collect()}
    assert found == pytest.approx({"A": 2 / 3, "B": 1 / 3}, rel=1e-3)


def test_refreshed_scores_settle_soon(spark, data_root, scratch, rounds_stored):
    assert ranking_jobs.refresh_ranking(spark, f"{data_root}/sf0.01", "zzz", scratch).count() > 0
    assert len(rounds_stored) < 35


def test_search_index_lists_best_ranked_articles_first(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    found = network_jobs.title_search_index(spark, small, 2, scratch).collect()
    ranks = {r.title: r.rank for r in ranking_jobs.rank_latest_dedup(spark, small, 2).collect()}
    assert len({(r.word, r.title) for r in found}) == len(found)
    assert all(r.rank == pytest.approx(ranks[r.title]) and r.word in unicodedata.normalize("NFC", r.title).casefold()
               for r in found)
    by_word = defaultdict(list)
    for r in found:
        by_word[r.word].append((-r.rank, r.title))
    assert "museum" in by_word and "_" not in "".join(by_word)
    assert all(hits == sorted(hits) for hits in by_word.values())


def _history(spark, seed: int, step_minutes: int):
    """Revisions of a few titles, some at one time, some repeated, over several days."""
    pick = random.Random(seed)
    rows = []
    for title in ("A", "B", "C"):
        minute = pick.randint(0, 3000)
        for rev_id in range(60):
            minute += pick.choice([0, 1, step_minutes - 1, step_minutes, step_minutes + 1, 5 * step_minutes])
            rows.append((title, rev_id, minute, pick.choice([[], ["x"], ["x", "y"], ["y", "x"]])))
    rows += rows[::7]
    start = int(utc(2005).timestamp())
    revs = spark.createDataFrame([(t, i, start + 60 * m, x) for t, i, m, x in rows],
                                 "title string, rev_id long, s long, links array<string>")
    return rows, revs.select("title", "rev_id", F.timestamp_seconds("s").alias("rev_ts"), "links"), start // 60


@pytest.mark.parametrize("gap", [60, 700, 2000])
def test_sessions_end_after_the_gap(spark, gap):
    rows, revs, start = _history(spark, gap, gap)
    expected = []
    for title in "ABC":
        last = None
        for minute in sorted(m for t, _, m, _ in {(t, i, m, tuple(x)) for t, i, m, x in rows} if t == title):
            if last is None or minute - last > gap:
                expected.append([title, minute, minute, 0])
            last = minute
            expected[-1][2:] = minute, expected[-1][3] + 1
    found = edit_sessions(revs, gap * 60).select(
        "title", (F.unix_seconds("started_at") / 60 - start).cast("int"),
        (F.unix_seconds("ended_at") / 60 - start).cast("int"), "revisions").collect()
    assert sorted(map(list, found)) == sorted(expected)


@pytest.mark.parametrize("within", [300, 1440, 4000])
def test_undone_edits_restore_the_latest_equal_links(spark, within):
    rows, revs, start = _history(spark, within, within // 3)
    expected = []
    for title in "ABC":
        best = {}
        for _, rev_id, minute, links in (r for r in rows if r[0] == title):
            best[minute] = max(best.get(minute, (-1, [])), (rev_id, links))
        times = sorted(best)
        for i, minute in enumerate(times):
            same = [j for j in range(i) if best[times[j]][1] == best[minute][1]]
            if same and same[-1] < i - 1 and minute - times[same[-1]] <= within:
                expected.append((title, minute, best[minute][0], times[same[-1]], best[times[same[-1]]][0], i - same[-1] - 1))
    found = undone_edits(revs, within * 60).select(
        "title", (F.unix_seconds("rev_ts") / 60 - start).cast("int"), "rev_id",
        (F.unix_seconds("restored_ts") / 60 - start).cast("int"), "restored_rev_id", "undone").collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)


def _record(title: str, time: str, links: str) -> str:
    return "\n".join([f"REVISION 1 {abs(hash((title, time))) % 1000} {title} {time} u 1", "CATEGORY", "IMAGE", f"MAIN {links}"])


def test_first_links_move_back_and_survive_a_restart(spark, scratch):
    def arrive(name, *records):
        spark.createDataFrame([(name, r) for r in records], "dump_file string, record string").coalesce(1).write.parquet(
            f"{scratch}/in/{name}.parquet")

    def run():
        paths = S.StreamPaths(f"{scratch}/out")
        S.run_first_links(S.dump_stream(spark, f"{scratch}/in"), paths)
        kept = S.read_first_links(spark, paths).select("article", "page", F.date_format("since", "yyyy-MM-dd")).collect()
        return sorted(map(tuple, kept)), S.read_set_aside(spark, paths).count()

    arrive("b", _record("A", "2005-03-02T00:00:00Z", "x x A y"), "broken")
    assert run() == ([("A", "x", "2005-03-02"), ("A", "y", "2005-03-02")], 1)
    arrive("a", _record("A", "2005-01-31T00:00:00Z", "x"), _record("B", "2006-01-01T00:00:00Z", "x"), "broken too")
    expected = [("A", "x", "2005-01-31"), ("A", "y", "2005-03-02"), ("B", "x", "2006-01-01")]
    assert run() == (expected, 2)
    assert run() == (expected, 2)


def test_settings_return_when_the_last_action_ends(spark):
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    first, second = pagerank._fixed_partitioning(spark), pagerank._fixed_partitioning(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(setting) == "false"
    second.__exit__(None, None, None)
    assert spark.conf.get(setting) == before == "true"


def test_single_precision_scores_are_close(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    exact = {r.title: r.rank for r in ranking_jobs.rank_latest_dedup(spark, small).collect()}
    found = ranking_jobs.rank_dedup_float_exact(spark, small, out_dir=scratch)
    assert found.dtypes == [("title", "string"), ("rank", "float")]
    scores = {r.title: r.rank for r in found.collect()}
    assert scores == pytest.approx(exact, rel=1e-4)
    lines = dict(r.value.rsplit(" ", 1) for r in spark.read.text(f"{scratch}/ranks/*").collect())
    assert lines.keys() == scores.keys() and all(np.float32(lines[t]) == np.float32(s) for t, s in scores.items())


def test_jobs_read_the_revisions_once(spark, data_root, scratch, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    small = f"{data_root}/sf0.001"
    stored = revisions(spark, small).checkpoint()

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counted = stored.mapInArrow(count, REVISIONS_SCHEMA)
    monkeypatch.setattr(ranking_jobs, "revisions", lambda *_: counted)
    monkeypatch.setattr(ranking_jobs, "parse_and_quarantine", lambda *_: ParsedDump(counted, counted))
    monkeypatch.setattr(graph_jobs, "current_snapshot", lambda *_: latest_by_id(counted))
    for job in (lambda: ranking_jobs.variant_comparison(spark, small, 1),
                lambda: ranking_jobs.rank_multigraph(spark, small, 1, out_dir=scratch),
                lambda: graph_jobs.click_distances(spark, small)):
        before = seen.value
        assert job().count() > 0
        assert seen.value - before == stored.count()

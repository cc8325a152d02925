"""Smaller rules: times, tokens, snapshot ties, state lines, requests, and
the laws that tie jobs together."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from golden import GOLDEN_ROWS, golden_revisions
from pyspark.sql import functions as F

from linkrank.functions.times import format_utc, parse_instant, parse_instant_arg, utc
from linkrank.functions.tokens import space_tokens
from linkrank.operators import pagerank, variants
from linkrank.operators.snapshot import (latest_by_id, latest_by_time, snapshot_as_of,
                                         snapshots_at_cutoffs)
from linkrank.plans.ranking_jobs import rank_state_of, request_problems
from linkrank.sources.dump import REVISIONS_SCHEMA
from linkrank.sources.results import classify_result_lines, load_rank_state
from linkrank.sources.sinks import state_lines

UTC = dt.timezone.utc


def test_space_tokens(spark):
    lines = [" a  b  ", "", " ", "a\tb A"]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r["t"] for r in df.select(space_tokens(F.col("l")).alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "A"]]


def test_instants_parse_and_render_in_utc(spark):
    df = spark.createDataFrame([("2008-01-01T00:00:00Z",), ("2008-03-01T13:00:00+01:00",),
                                ("2008-01-01",), ("2008-02-30T00:00:00Z",)], "s string")
    ms = [r[0] for r in df.select(F.unix_millis(parse_instant(F.col("s")))).collect()]
    assert ms == [1199145600000, 1204372800000, None, None]
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        inst = spark.createDataFrame([(dt.datetime(2007, 7, 1, tzinfo=UTC),),
                                      (dt.datetime(2007, 3, 25, 1, 30, tzinfo=UTC),),
                                      (dt.datetime(2007, 10, 28, 1, 30, tzinfo=UTC),)],
                                     "t timestamp")
        text = [r[0] for r in inst.select(format_utc(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert text == ["2007-07-01T00:00:00Z", "2007-03-25T01:30:00Z", "2007-10-28T01:30:00Z"]


def test_bad_arguments_raise_instead_of_defaulting():
    from linkrank.plans.common import parse_rounds
    for bad in ("ten", " 10", "-2", -1, "1.5"):
        with pytest.raises(ValueError):
            parse_rounds(bad)
    assert parse_rounds("0") == 0 and parse_rounds(None) == 10
    for bad in ("2006-02-30T00:00:00Z", "2006-07-01", "yesterday"):
        with pytest.raises(ValueError):
            parse_instant_arg(bad)
    assert parse_instant_arg("2003-07-01T00:00:00+02:00") == dt.datetime(2003, 6, 30, 22, tzinfo=UTC)


def test_snapshot_tie_rules(spark):
    t = dt.datetime(2006, 1, 1, tzinfo=UTC)
    rows = [("A", 5, t, ["B"]), ("A", 5, t, ["B", "A"]), ("A", 4, t, ["Z"]),
            ("B", 1, t, ["X"]), ("B", 2, t, ["C"]), ("B", 3, t - dt.timedelta(days=1), ["D"])]
    revs = spark.createDataFrame(rows, REVISIONS_SCHEMA)
    by_id = {r["title"]: (r["rev_id"], r["links"]) for r in latest_by_id(revs).collect()}
    by_time = {r["title"]: (r["rev_id"], r["links"]) for r in latest_by_time(revs).collect()}
    assert by_id == {"A": (5, ["B", "A"]), "B": (3, ["D"])}
    assert by_time == {"A": (5, ["B", "A"]), "B": (2, ["C"])}


def test_snapshots_at_many_cutoffs_equal_one_at_a_time(spark):
    revs = golden_revisions(spark)
    cuts = [utc(2007, 1, 1), utc(2007, 3, 1), utc(2007, 5, 15), utc(2008)]
    many = {(r["cutoff"].astimezone(UTC), r["title"]): (r["rev_id"], r["links"])
            for r in snapshots_at_cutoffs(revs, cuts).collect()}
    one = {}
    for c in cuts:
        for r in snapshot_as_of(revs, c).collect():
            one[(c, r["title"])] = (r["rev_id"], r["links"])
    assert many == one


def test_state_lines_are_checked(spark):
    # Made-up state lines covering every rejection reason.
    lines = ["A\t1.5|2|B C", "A\t1.5|2|B C", "B\t0.5|0|", "C\tn/a|1|A", "D 0.7",
             "E\t1.0|3|A B", "F\t1.0|1|G|H", "G\t1.0|1|A", "G\t2.0|1|A", "H\tNaN|0|"]
    loaded = load_rank_state(spark.createDataFrame([(x,) for x in lines], "line string"))
    state = {r["title"]: (r["rank"], r["out_degree"], r["links"]) for r in loaded.state.collect()}
    assert state == {"A": (1.5, 2, ["B", "C"]), "B": (0.5, 0, []), "F": (1.0, 1, ["G|H"])}
    reasons = {r["line"]: r["problem"] for r in loaded.rejected.collect()}
    assert reasons["C\tn/a|1|A"] == "bad_rank"
    assert reasons["D 0.7"] == "no_tab"
    assert reasons["E\t1.0|3|A B"] == "degree_mismatch"
    assert reasons["G\t1.0|1|A"] == reasons["G\t2.0|1|A"] == "conflicting_lines"
    assert reasons["H\tNaN|0|"] == "bad_rank"


def test_result_lines_keep_odd_titles(spark):
    # Made-up result lines with titles that look like missing values.
    lines = [("ranks_x.txt", "NaN 1.0"), ("ranks_x.txt", '"Q\t2.5'), ("ranks_x.txt", ""),
             ("ranks_x.txt", "null 3e-1"), ("ranks_x.txt", "nospace"), ("ranks_x.txt", " 1.0"),
             ("ranks_x.txt", "A zero")]
    got = classify_result_lines(spark.createDataFrame(lines, "file_name string, line string"))
    rows = {r["line"]: (r["run"], r["title"], r["rank"], r["problem"]) for r in got.collect()}
    assert rows["NaN 1.0"] == ("x", "NaN", 1.0, None)
    assert rows['"Q\t2.5'] == ("x", '"Q', 2.5, None)
    assert rows["null 3e-1"] == ("x", "null", 0.3, None)
    assert rows[""][3] == "empty" and rows["nospace"][3] == "no_separator"
    assert rows[" 1.0"][3] == "empty_title" and rows["A zero"][3] == "bad_score"


def test_save_and_resume_equals_running_on(spark):
    revs = golden_revisions(spark)
    g = pagerank.prepare_graph(variants.dedup_graph(latest_by_id(revs)))
    three = pagerank.iterate(g, variants.articles_at(g), 3, prepared=True)
    text = [r["value"] for r in state_lines(rank_state_of(three, g)).collect()]
    loaded = load_rank_state(spark.createDataFrame([(x,) for x in text], "line string"))
    assert loaded.rejected.count() == 0
    g2 = pagerank.prepare_graph(loaded.state.select("title", "links"))
    resumed = pagerank.iterate(g2, loaded.state.select("title", "rank"), 4, prepared=True)
    direct = pagerank.iterate(g, variants.articles_at(g), 7, prepared=True)
    a = {r["title"]: r["rank"] for r in resumed.collect()}
    b = {r["title"]: r["rank"] for r in direct.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)


def test_contributions_add_up_to_the_next_round(spark):
    revs = golden_revisions(spark)
    g = pagerank.prepare_graph(variants.as_of_graph(snapshot_as_of(revs, utc(2008))))
    before = pagerank.iterate(g, variants.articles_at(g), 4, prepared=True)
    after = {r["title"]: r["rank"] for r in pagerank.step(before, g).collect()}
    votes = pagerank.rank_votes(before, g).groupBy("dst").agg(F.sum("vote").alias("s")).collect()
    sums = {r["dst"]: r["s"] for r in votes}
    for title, rank in after.items():
        assert rank == pytest.approx(0.15 + 0.85 * sums.get(title, 0.0), abs=1e-12)


def test_single_precision_matches_float32_brute_force(spark):
    revs = golden_revisions(spark)
    g = pagerank.prepare_graph(variants.dedup_graph(latest_by_id(revs)))
    got = {r["title"]: r["rank"] for r in pagerank.iterate(
        g, variants.articles_at(g), 3, prepared=True, single_precision=True).collect()}
    links = {}
    for rid, title, _, ls in sorted(GOLDEN_ROWS, key=lambda r: r[0]):
        links[title] = list(dict.fromkeys(ls))
    d = np.float32(0.85)
    rank = {t: np.float32(1.0) for t in links}
    for _ in range(3):
        sums = {}
        for u, ls in links.items():
            if u in rank and ls:
                share = np.float32(rank[u] / np.float32(len(ls)))
                for v in ls:
                    sums[v] = sums.get(v, 0.0) + float(share)
        rank = {v: np.float32(np.float32(1) - d) + np.float32(d * np.float32(sums.get(v, 0.0)))
                for v in set(links) | set(sums)}
    assert {k: np.float32(v) for k, v in got.items()} == rank


def test_request_rules(spark):
    rows = [(1, "dedup", "10", None, None, None), (2, "Dedup", "10", None, None, None),
            (3, "as_of", " 10", None, None, None), (4, "as_of", "3", "2006-02-30T00:00:00Z", None, None),
            (5, "multigraph", "5", None, 1.2, None), (6, "multigraph", "5", None, 0.5, 2.0),
            (7, "as_of", "0", "2004-06-15T12:00:00Z", None, None), (8, "dedup", "3", "junk", 7.0, None)]
    df = spark.createDataFrame(rows, "request_id bigint, variant string, iterations string, "
                                     "cutoff string, damping double, initial double")
    ok = {r["request_id"] for r in request_problems(df).where("problem IS NULL").collect()}
    assert ok == {1, 6, 7, 8}


def test_rank_plan_has_no_python_and_one_shuffle_per_round(spark):
    revs = golden_revisions(spark)
    g = pagerank.prepare_graph(variants.dedup_graph(latest_by_id(revs)))
    # Scores after one round: what every later round starts from.
    start = pagerank.iterate(g, variants.articles_at(g), 1, prepared=True)
    saved = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = pagerank.step(start, g)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", saved)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1

"""Jobs that start from files: text dumps, saved states and result files."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from golden import dump_text
from pyspark.sql import functions as F

from linkrank.plans import graph_jobs, ranking_jobs, results_jobs
from linkrank.sources.dump import read_dump_text
from linkrank.sources.sinks import latest_version


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _ranks(df):
    return {r["title"]: r["rank"] for r in df.collect()}


def test_text_dump_ranks_like_the_table(spark, small, scratch):
    spark.read.parquet(f"{small}/dump_records.parquet").select(
        F.concat("record", F.lit("\n"))).repartition(3).write.text(f"{scratch}/dump")
    got = _ranks(ranking_jobs.rank_text_dump(spark, f"{scratch}/dump", rounds=3, out_dir=f"{scratch}/out"))
    assert got == pytest.approx(_ranks(ranking_jobs.rank_as_of(spark, small, "2007-01-01T00:00:00Z", 3)))
    lines = spark.read.text(latest_version(spark, f"{scratch}/out/ranks")).count()
    assert lines == len(got)


@pytest.mark.parametrize("extra", [0, 1, 4])
def test_no_text_record_is_lost_or_cut_wherever_a_file_is_divided(spark, scratch, extra):
    records = [dump_text(i, f"P{i}", "2006-01-01T00:00:00Z", ["Q"] * (i % 4)) for i in range(40)]
    records[7] = "\n".join(records[7].split("\n")[:3])
    text = "".join(r + "\n" * (2 + i % (extra + 1)) for i, r in enumerate(records))
    with open(f"{scratch}/dump.txt", "w") as f:
        f.write(text)
    key = "spark.sql.files.maxPartitionBytes"
    before, cost = spark.conf.get(key), "spark.sql.files.openCostInBytes"
    try:
        spark.conf.set(cost, "1")
        for size in (*range(211, 231), 1000, 100_000):
            spark.conf.set(key, str(size))
            got = [r["record"].lstrip("\n") for r in read_dump_text(spark, f"{scratch}/dump.txt").collect()]
            assert set(got) == set(records), size
            # Only at runs of empty lines may a division repeat a record.
            assert extra or len(got) == len(records), size
    finally:
        spark.conf.set(key, before)
        spark.conf.unset(cost)


def test_two_runs_equal_one_and_keep_odd_titles(spark, scratch):
    t = "2006-01-01T00:00:00Z"
    texts = [dump_text(1, "A\tb", t, ["B|x|y", "C", "C"]), dump_text(2, "B|x|y", t, ["C", "B|x|y"]),
             dump_text(3, "C", t, ["B|x|y"]), dump_text(4, "D", t, [])]
    spark.createDataFrame([("made-up.txt", x) for x in texts], "dump_file string, record string") \
        .write.parquet(f"{scratch}/dump_records.parquet")
    whole = _ranks(ranking_jobs.rank_latest_dedup(spark, scratch, 5))
    for first in (1, 4):
        rows = ranking_jobs.rank_across_restart(spark, scratch, first, 5 - first).collect()
        assert {r["title"]: r["rank"] for r in rows} == pytest.approx(whole, rel=1e-14)
        assert {r["title"]: r["links"] for r in rows} == {
            "A\tb": ["B|x|y", "C"], "B|x|y": ["C", "B|x|y"], "C": ["B|x|y"], "D": []}


def test_refreshed_scores_solve_the_equations(spark, small, scratch):
    graph = {r["title"]: list(dict.fromkeys(r["links"]))
             for r in graph_jobs.latest_snapshot(spark, small).collect()}
    pages = sorted(set(graph).union(*graph.values()))
    at = {p: i for i, p in enumerate(pages)}
    votes = np.zeros((len(pages), len(pages)))
    for page, links in graph.items():
        for target in links:
            votes[at[target], at[page]] = 0.85 / len(links)
    exact = dict(zip(pages, np.linalg.solve(np.eye(len(pages)) - votes, np.full(len(pages), 0.15))))
    for boundary in ("", "histdump-p000-c001.txt", "zzz"):
        out = f"{scratch}/at-{boundary}"
        got = _ranks(ranking_jobs.refresh_ranking(spark, small, boundary, out))
        assert got == pytest.approx(exact, rel=1e-3), boundary
    again = _ranks(ranking_jobs.refresh_ranking(spark, small, "zzz", out))
    assert again == pytest.approx(exact, rel=1e-3)


def test_result_files_are_compared_pair_by_pair(spark, scratch):
    runs = {"a": {"P": 1.0, "Q": 2.0, "𝔸b": 1.25}, "b": {"P": 1.000001, "Q": 3.0, "R": 1.0}, "c": {"Z": 4.0}}
    for name, scores in runs.items():
        # Run b is a folder of part files, the others are single files.
        target = f"{scratch}/ranks_{name}.txt"
        if name == "b":
            os.mkdir(target)
            target += "/part-00000"
        with open(target, "w") as f:
            f.write("".join(f"{t} {s}\n{t} {s - 0.5}\n" for t, s in scores.items()) + "bad\nN NaN\n")
    with open(f"{scratch}/ranks_empty.txt", "w") as f:
        f.write("nothing\n")
    out = f"{scratch}/out"
    rows = results_jobs.compare_result_files(spark, f"{scratch}/ranks_*.txt", out).collect()
    expected = {}
    for a, b in itertools.combinations(runs, 2):
        both = runs[a].keys() & runs[b].keys()
        gaps = [abs(runs[a][t] - runs[b][t]) for t in both]
        expected[a, b] = (len(both), len(runs[a]) - len(both), len(runs[b]) - len(both),
                          sum(g <= 1e-5 for g in gaps), pytest.approx(np.mean(gaps)) if gaps else None,
                          pytest.approx(max(gaps)) if gaps else None)
    assert {(r["run_a"], r["run_b"]): tuple(r)[2:] for r in rows} == expected
    rejected = spark.read.parquet(latest_version(spark, f"{out}/rejected"))
    assert {(r["file_name"], r["problem"]) for r in rejected.collect()} >= {
        ("ranks_b.txt", "no_separator"), ("ranks_b.txt", "not_finite"), ("ranks_empty.txt", "no_separator")}


def test_recorded_run_is_checked_against_fresh_scores(spark, small):
    fresh = _ranks(ranking_jobs.rank_latest_dedup(spark, small, 2))
    recorded = {}
    for r in results_jobs.load_rank_results(spark, small).where(F.col("run") == "mr_r10").collect():
        recorded[r["title"]] = max(r["rank"], recorded.get(r["title"], r["rank"]))
    rows = {r["title"]: r for r in ranking_jobs.check_run_against_file(spark, small, rounds=2).collect()}
    assert rows.keys() == fresh.keys() | recorded.keys()
    for title, r in rows.items():
        a, b = fresh.get(title), recorded.get(title)
        if a is None or b is None:
            assert r["status"] == ("only_recorded" if a is None else "only_computed")
        else:
            assert r["status"] == ("match" if abs(a - b) <= 1e-5 * max(1.0, abs(b)) else "differs")

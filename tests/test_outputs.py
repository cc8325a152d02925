"""What the jobs write: line formats, order, versions and new-folder rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from linkrank.plans import graph_jobs, ranking_jobs, text_jobs
from linkrank.sources.results import load_rank_state
from linkrank.sources.sinks import latest_version


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8", newline="") as fh:
                text = fh.read()
            # Tokens may hold carriage returns and other line-like characters,
            # so only \n separates written lines.
            out.extend(text.split("\n")[:-1] if text else [])
    return out


def test_point_in_time_scores_are_written_highest_first(spark, folder, scratch):
    ranks = ranking_jobs.rank_as_of(spark, folder, cutoff="2006-01-01T00:00:00Z", rounds=3,
                                    out_dir=scratch)
    lines = _lines(latest_version(spark, f"{scratch}/ranks"))
    parsed = [(line.rsplit(" ", 1)[0], float(line.rsplit(" ", 1)[1])) for line in lines]
    assert parsed == sorted(parsed, key=lambda t: (-t[1], t[0]))
    assert dict(parsed) == {r["title"]: r["rank"] for r in ranks.collect()}


def test_rerun_writes_a_new_version_and_keeps_the_old(spark, folder, scratch):
    ranking_jobs.rank_latest_dedup(spark, folder, rounds=1, out_dir=scratch)
    first = latest_version(spark, f"{scratch}/ranks")
    ranking_jobs.rank_latest_dedup(spark, folder, rounds=2, out_dir=scratch)
    second = latest_version(spark, f"{scratch}/ranks")
    assert first != second and os.path.isdir(first)


def test_pairs_go_to_a_new_folder_only(spark, folder, scratch):
    counts = text_jobs.word_count(spark, folder, out_dir=scratch)
    lines = _lines(f"{scratch}/pairs")
    assert len(lines) == counts.count()
    assert all(line.startswith("(") and line.endswith(")") for line in lines)
    with pytest.raises(AnalysisException):
        text_jobs.word_count(spark, folder, out_dir=scratch)


def test_saved_state_lines_read_back(spark, folder, scratch):
    state = ranking_jobs.checkpoint_rank_state(spark, folder, rounds=2, out_dir=scratch)
    lines = _lines(latest_version(spark, f"{scratch}/state"))
    loaded = load_rank_state(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert loaded.rejected.count() == 0
    want = {r["title"]: (r["rank"], r["out_degree"], r["links"]) for r in state.collect()}
    got = {r["title"]: (r["rank"], r["out_degree"], r["links"]) for r in loaded.state.collect()}
    assert got == want


def test_adjacency_json_is_ordered_by_title(spark, folder, scratch):
    rows = graph_jobs.export_adjacency_json(spark, folder, out_dir=scratch).collect()
    lines = _lines(latest_version(spark, f"{scratch}/adjacency"))
    objs = [json.loads(x) for x in lines]
    titles = [o["title"] for o in objs]
    assert titles == sorted(titles, key=lambda t: t.encode("utf-8"))
    assert {o["title"]: o["links"] for o in objs} == {r["title"]: r["links"] for r in rows}


def test_text_readers_for_results_and_state(spark, scratch):
    from linkrank.sources.results import (load_rank_results, read_result_files,
                                          read_state_files)
    # Made-up result and state files.
    with open(f"{scratch}/ranks_demo_r3.txt", "w", encoding="utf-8") as fh:
        fh.write("NaN 1.5\nB\t2.0\n\nbroken\n")
    os.makedirs(f"{scratch}/state", exist_ok=True)
    with open(f"{scratch}/state/part-00000", "w", encoding="utf-8") as fh:
        fh.write("A\t1.0|2|B C\nC\t0.5|0|\n")
    loaded = load_rank_results(read_result_files(spark, f"{scratch}/ranks_*.txt"))
    assert sorted(tuple(r) for r in loaded.scores.collect()) == [
        ("demo_r3", "B", 2.0), ("demo_r3", "NaN", 1.5)]
    assert loaded.rejected.count() == 2
    state = load_rank_state(read_state_files(spark, f"{scratch}/state")).state
    assert sorted(r["title"] for r in state.collect()) == ["A", "C"]


def test_word_count_of_text_files_matches_java_style_split(spark, scratch):
    from collections import Counter

    from linkrank.plans.text_jobs import word_count_files
    # Made-up text with leading, doubled and trailing spaces, tabs and blank lines.
    lines = ["a  b ", "", "   ", "A a\tb", " x"]
    with open(f"{scratch}/made-up.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r["word"]: r["count"] for r in
           word_count_files(spark, f"{scratch}/made-up.txt", f"{scratch}/pairs").collect()}
    want = Counter()
    for line in lines:
        if line == "":
            want[""] += 1
        elif line.strip(" "):
            want.update(line.rstrip(" ").split(" "))
    assert got == dict(want)

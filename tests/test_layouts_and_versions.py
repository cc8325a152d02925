"""Tables stored as folders, rare characters in titles, and unfinished outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linkrank.plans import graph_jobs, stream_jobs
from linkrank.sources.results import load_rank_results
from linkrank.sources.sinks import latest_version, new_version


@pytest.mark.parametrize("parts", [1, 5])
def test_streams_read_files_and_folders_of_part_files(spark, scratch, data_root, parts):
    records = spark.read.parquet(f"{data_root}/sf0.001/dump_records.parquet")
    records.repartition(parts).write.parquet(f"{scratch}/dump_records.parquet")
    streamed = stream_jobs.stream_latest_snapshot(spark, scratch, f"{scratch}/a").select("title", "rev_id")
    batch = graph_jobs.latest_snapshot(spark, f"{data_root}/sf0.001").select("title", "rev_id")
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).isEmpty()


def test_titles_beyond_the_basic_plane_keep_their_score(spark):
    lines = spark.createDataFrame(
        [("ranks_x.txt", "𝔸b 1.25"), ("ranks_x.txt", "𠀀\t0.5"), ("ranks_x.txt", "alone"), ("ranks_x.txt", "")],
        "file_name string, line string")
    loaded = load_rank_results(lines)
    assert {(r.title, r["rank"]) for r in loaded.scores.collect()} == {("𝔸b", 1.25), ("𠀀", 0.5)}
    assert {r.problem for r in loaded.rejected.collect()} == {"no_separator", "empty"}


def test_latest_version_is_the_last_finished_one(spark, scratch):
    for value in range(3):
        spark.range(value, value + 1).write.parquet(new_version(scratch))
        assert spark.read.parquet(latest_version(spark, scratch)).first()[0] == value
    os.makedirs(new_version(scratch))  # as a stopped run leaves it
    assert spark.read.parquet(latest_version(spark, scratch)).first()[0] == 2


def test_years_before_the_first_revision_are_empty(spark, scratch):
    record = "\n".join(["REVISION 1 10 A 2005-06-01T00:00:00Z u 1", "CATEGORY", "IMAGE", "MAIN B", "TALK", "USER",
                        "USER_TALK", "OTHER", "EXTERNAL", "TEMPLATE", "COMMENT x", "MINOR 0", "TEXTDATA 1"])
    spark.createDataFrame([("f", record)], "dump_file string, record string").write.parquet(
        f"{scratch}/dump_records.parquet")
    rows = sorted(graph_jobs.graph_size_by_year(spark, scratch).collect())
    assert len(rows) == 7 and isinstance(rows[0].cutoff, dt.datetime)
    assert [r.pages for r in rows] == [0, 0, 0, 0, 2, 2, 2]

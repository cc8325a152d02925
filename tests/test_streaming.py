"""Streaming jobs: files arriving in phases, stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkrank.plans import graph_jobs, text_jobs
from linkrank.plans.common import dump_records, revisions
from linkrank.sources.dump import parse_dump
from linkrank.streaming import dump_streams as S


def _split_into_files(data_dir: str, landing: str, pieces: int) -> list[list[str]]:
    """Cut the dump table into ``pieces`` files, round robin by row, and
    return them grouped into two arrival phases (test input only)."""
    table = pq.read_table(f"{data_dir}/dump_records.parquet")
    os.makedirs(landing, exist_ok=True)
    names = []
    n = table.num_rows
    for i in range(pieces):
        idx = list(range(i, n, pieces))
        name = f"{landing}/part-{i:03d}.parquet.staged"
        pq.write_table(table.take(idx), name)
        names.append(name)
    return [names[: pieces // 2], names[pieces // 2:]]


def _arrive(files):
    for f in files:
        os.rename(f, f[: -len(".staged")])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("compact_every", [2, 1000])
def test_restart_neither_loses_nor_repeats(spark, data_root, scratch, monkeypatch, compact_every):
    monkeypatch.setattr(S, "COMPACT_EVERY", compact_every)
    data_dir = f"{data_root}/sf0.001"
    landing = f"{scratch}/landing"
    phases = _split_into_files(data_dir, landing, 6)
    jobs = {
        "snapshot": (S.run_latest_snapshot, S.read_latest_snapshot,
                     graph_jobs.latest_snapshot(spark, data_dir)),
        "in_degrees": (S.run_in_degrees, S.read_in_degrees, graph_jobs.in_degrees(spark, data_dir)),
        "words": (S.run_word_count, S.read_word_count, text_jobs.word_count(spark, data_dir)),
        "counts": (S.run_revision_counts, S.read_revision_counts,
                   revisions(spark, data_dir).groupBy("title").agg(
                       F.count(F.lit(1)).alias("records"), F.max("rev_ts").alias("last_ts"))),
    }
    paths = {name: S.StreamPaths(f"{scratch}/{name}") for name in jobs}
    for phase in phases:
        _arrive(phase)
        for name, (run, _, _) in jobs.items():
            run(S.dump_stream(spark, landing, "*.parquet", max_files_per_trigger=1), paths[name])
    # A further run with nothing new must not change anything either.
    for name, (run, _, _) in jobs.items():
        run(S.dump_stream(spark, landing, "*.parquet", max_files_per_trigger=1), paths[name])
    set_aside = parse_dump(dump_records(spark, data_dir)).quarantine
    assert _rows(S.read_set_aside(spark, paths["snapshot"])) == _rows(set_aside) != []
    for name, (_, read, expected) in jobs.items():
        assert _rows(read(spark, paths[name])) == _rows(expected), name

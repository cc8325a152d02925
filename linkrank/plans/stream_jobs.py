"""Streaming jobs run over a data folder's dump table until it is read.

Each job streams the dump Parquet files of ``data_dir`` (in production, the
folder dump files land in), runs to the end of the available files, and
returns the current table. Given the same ``out_dir`` again it resumes from
its checkpoint and reads only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.history import monthly_gains
from linkrank.plans.common import output_dir
from linkrank.streaming import dump_streams as S

DUMP_FILES = "dump_records*.parquet"


def _paths(spark: SparkSession, out_dir: str | None, job: str) -> S.StreamPaths:
    return S.StreamPaths(output_dir(spark, out_dir, job))


def stream_latest_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           file_glob: str = DUMP_FILES) -> DataFrame:
    """Current graph kept by upserting each title's winning revision."""
    paths = _paths(spark, out_dir, "stream_latest_snapshot")
    S.run_latest_snapshot(S.dump_stream(spark, data_dir, file_glob), paths)
    return S.read_latest_snapshot(spark, paths)


def stream_revision_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           file_glob: str = DUMP_FILES) -> DataFrame:
    """Running valid-record count and latest time per title."""
    paths = _paths(spark, out_dir, "stream_revision_counts")
    S.run_revision_counts(S.dump_stream(spark, data_dir, file_glob), paths)
    return S.read_revision_counts(spark, paths)


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      file_glob: str = DUMP_FILES) -> DataFrame:
    """Running token counts of the dump text."""
    paths = _paths(spark, out_dir, "stream_word_count")
    S.run_word_count(S.dump_stream(spark, data_dir, file_glob), paths)
    return S.read_word_count(spark, paths)


def stream_in_degrees(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      file_glob: str = DUMP_FILES) -> DataFrame:
    """Running in-link counts of the current graph."""
    paths = _paths(spark, out_dir, "stream_in_degrees")
    S.run_in_degrees(S.dump_stream(spark, data_dir, file_glob), paths)
    return S.read_in_degrees(spark, paths)


def trending_pages_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          file_glob: str = DUMP_FILES) -> DataFrame:
    """Pages by the number of articles that start linking to them, per month."""
    paths = _paths(spark, out_dir, "trending_pages_stream")
    S.run_first_links(S.dump_stream(spark, data_dir, file_glob), paths)
    return monthly_gains(S.read_first_links(spark, paths))

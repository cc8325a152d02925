"""Structured Streaming jobs that keep dump-derived tables current as dump
files arrive.

Every job reads dump files (Parquet files of ``dump_file, record`` rows) from
a folder as a file stream, checks records by the batch rules and writes what each
micro-batch adds into an upsert log (:mod:`linkrank.streaming.upsert_log`).
Running counts are kept in Spark's state store. Greatest and least values need no
state: each micro-batch writes its own, and readers take the best of them.

Stopping and restarting a job with the same checkpoint folder continues where it
stopped: the file source remembers which files it has read, the state store holds
the running counts, and the log skips micro-batches it already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.links import clean_for_as_of
from linkrank.functions.tokens import record_tokens
from linkrank.operators.snapshot import latest_by_id
from linkrank.sources.dump import DUMP_SCHEMA, by_outcome, checked_rows, valid_revisions
from linkrank.streaming import upsert_log as log

SNAPSHOT_SCHEMA = "title string, rev_id bigint, rev_ts timestamp, links array<string>"
COUNTS_SCHEMA = "title string, records bigint, last_ts timestamp"
WORDS_SCHEMA = "word string, count bigint"
FIRST_LINKS_SCHEMA = "article string, page string, since timestamp"
DELTA_SCHEMA = "title string, delta bigint"
SET_ASIDE_SCHEMA = "dump_file string, record string, outcome string"
#: Folders that stored revisions are dealt to by title, so that a micro-batch reads only
#: those of its own titles.
BUCKETS = 64


@dataclass
class StreamPaths:
    """Folders of one streaming job: its checkpoints and its output table."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"


def dump_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Dump files arriving in ``folder`` as a stream of ``(dump_file,
    record)`` rows; ``file_glob`` picks the files, or folders of part files,
    that hold dump records."""
    reader = spark.readStream.schema(DUMP_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


# Micro-batches between compactions of an upsert log.
COMPACT_EVERY = 16


def _upsert_sink(table: str, schema: str, keys: list[str]):
    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if not log.is_committed(spark, table, epoch):
            attempt = log.new_attempt()
            log.write_epoch(batch, table, "rows", epoch, attempt)
            log.commit(spark, table, epoch, attempt)
        if (epoch + 1) % COMPACT_EVERY == 0:
            log.compact(spark, table, "rows", schema, epoch, lambda rows: log.current(rows, keys))
    return sink


def _run_checked(records: DataFrame, name: str, paths: StreamPaths, schema: str,
                 fold: Callable[[DataFrame], DataFrame], rows_of: Callable[[DataFrame], DataFrame]) -> None:
    """Check each record once, and store under one commit the rows that a micro-batch's
    revisions give, folded, and its malformed records with their reason."""
    def sink(batch: DataFrame, epoch: int) -> None:
        spark, table = batch.sparkSession, paths.table
        if not log.is_committed(spark, table, epoch):
            attempt = log.new_attempt()
            checked = checked_rows(batch).persist(StorageLevel.DISK_ONLY)
            dump = by_outcome(checked)
            log.write_epoch(fold(rows_of(dump.revisions)), table, "rows", epoch, attempt)
            log.write_epoch(dump.quarantine, table, "set_aside", epoch, attempt)
            checked.unpersist()
            log.commit(spark, table, epoch, attempt)
        if (epoch + 1) % COMPACT_EVERY == 0:
            log.compact(spark, table, "rows", schema, epoch, fold)

    _run(records.writeStream.foreachBatch(sink).option("checkpointLocation", f"{paths.checkpoint}/{name}")
         .trigger(availableNow=True).start())


def read_set_aside(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Malformed records that a job has met, each as often as it came."""
    return log.read_part(spark, paths.table, "set_aside", SET_ASIDE_SCHEMA).drop("_epoch")


def _start(agg: DataFrame, name: str, paths: StreamPaths, sink) -> StreamingQuery:
    return (agg.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", f"{paths.checkpoint}/{name}")
            .trigger(availableNow=True).start())


def run_latest_snapshot(records: DataFrame, paths: StreamPaths) -> None:
    """Store each title's winning revision of every micro-batch as records arrive, and
    set malformed records aside. Runs until the available files are read."""
    _run_checked(records, "latest", paths, SNAPSHOT_SCHEMA, latest_by_id, lambda revisions: revisions)


def read_latest_snapshot(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_by_id(log.read_part(spark, paths.table, "rows", SNAPSHOT_SCHEMA))\
        .select("title", "rev_id", "rev_ts", "links")


def run_revision_counts(records: DataFrame, paths: StreamPaths) -> None:
    """Running count of valid records and latest time per title."""
    counts = valid_revisions(records).groupBy("title").agg(
        F.count(F.lit(1)).alias("records"), F.max("rev_ts").alias("last_ts"))
    _run(_start(counts, "counts", paths, _upsert_sink(paths.table, COUNTS_SCHEMA, ["title"])))


def read_revision_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rows = log.read_part(spark, paths.table, "rows", COUNTS_SCHEMA)
    return log.current(rows, ["title"]).select("title", "records", "last_ts")


def run_word_count(records: DataFrame, paths: StreamPaths) -> None:
    """Running token counts of the dump text, tokenised as the batch job."""
    words = (records.select(F.explode(record_tokens(F.col("record"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    _run(_start(words, "words", paths, _upsert_sink(paths.table, WORDS_SCHEMA, ["word"])))


def read_word_count(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rows = log.read_part(spark, paths.table, "rows", WORDS_SCHEMA)
    return log.current(rows, ["word"]).select("word", "count")


def _dated_links(revisions: DataFrame) -> DataFrame:
    return revisions.select(
        F.col("title").alias("article"), F.col("rev_ts").alias("since"),
        F.explode(clean_for_as_of(F.col("links"), F.col("title"))).alias("page"))


def _earliest(links: DataFrame) -> DataFrame:
    return links.groupBy("article", "page").agg(F.min("since").alias("since"))


def run_first_links(records: DataFrame, paths: StreamPaths) -> None:
    """Since when each article has linked to each page: the least time of its
    revisions that list it. A revision that arrives late but is earlier moves that
    time back. Malformed records are set aside."""
    _run_checked(records, "links", paths, FIRST_LINKS_SCHEMA, _earliest, _dated_links)


def read_first_links(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _earliest(log.read_part(spark, paths.table, "rows", FIRST_LINKS_SCHEMA))


def _in_degree_sink(table: str):
    """Compare a micro-batch's winning revisions with the stored ones; store those
    that win, and the links they add and take away, under one commit. Only the folders
    that hold the micro-batch's titles are read."""
    schema = f"{SNAPSHOT_SCHEMA}, bucket int"

    def fold(rows: DataFrame) -> DataFrame:
        return log.current(rows, ["bucket", "title"]).repartition("bucket")

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if not log.is_committed(spark, table, epoch):
            attempt = log.new_attempt()
            best = latest_by_id(batch).withColumn(
                "bucket", F.pmod(F.xxhash64("title"), F.lit(BUCKETS)).cast("int")).persist(StorageLevel.DISK_ONLY)
            touched = [row["bucket"] for row in best.select("bucket").distinct().collect()]
            stored = log.current(log.read_part(spark, table, "winners", schema, before_epoch=epoch)
                                 .where(F.col("bucket").isin(touched)), ["title"])
            old = stored.select("title", F.struct("rev_id", "links", "rev_ts").alias("old"))
            fresh = best.join(old, "title", "left")
            won = fresh.where(F.col("old").isNull()
                              | (F.struct("rev_id", "links", "rev_ts") > F.col("old")))
            log.write_epoch(won.select("title", "rev_id", "rev_ts", "links", "bucket",
                                       F.col("old.links").alias("replaced")).repartition("bucket"),
                            table, "winners", epoch, attempt, ["bucket"])
            best.unpersist()
            written = spark.read.schema(f"{SNAPSHOT_SCHEMA}, replaced array<string>").parquet(
                log.attempt_path(table, "winners", epoch, attempt))
            changes = (written.select(F.explode("links").alias("title"), F.lit(1).alias("delta"))
                       .unionByName(written.select(F.explode("replaced").alias("title"),
                                                   F.lit(-1).alias("delta")))
                       .groupBy("title").agg(F.sum("delta").alias("delta"))
                       .where(F.col("delta") != 0))
            log.write_epoch(changes, table, "changes", epoch, attempt)
            log.commit(spark, table, epoch, attempt)
        if (epoch + 1) % COMPACT_EVERY == 0:
            log.compact(spark, table, "winners", schema, epoch, fold, ["bucket"])
            log.compact(spark, table, "changes", DELTA_SCHEMA, epoch,
                        lambda rows: rows.groupBy("title").agg(F.sum("delta").alias("delta")))
    return sink


def run_in_degrees(records: DataFrame, paths: StreamPaths) -> None:
    """In-link counts of the current graph, kept up to date as winning revisions
    are replaced. A title's revisions are reduced to one within each task before
    the shuffle, so a heavily edited title costs one row per task."""
    query = (valid_revisions(records).writeStream.foreachBatch(_in_degree_sink(paths.table))
             .option("checkpointLocation", f"{paths.checkpoint}/in_degrees")
             .trigger(availableNow=True).start())
    _run(query)


def read_in_degrees(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current in-degrees: the in-link changes summed per page (partial sums
    per task, so a hub page costs one row per task)."""
    deltas = log.read_part(spark, paths.table, "changes", DELTA_SCHEMA)
    return (deltas.groupBy("title").agg(F.sum("delta").cast("bigint").alias("in_degree"))
            .where(F.col("in_degree") > 0))

"""A keyed table kept current by streaming micro-batches, on plain files.

Each micro-batch (epoch) writes its changed rows to a new attempt folder,
``<table>/<part>/epoch=<n>/attempt=<id>``, and then creates the empty marker
file ``<table>/_commits/<n>.<id>`` naming that attempt. Readers see only committed
attempts, and the current value of a key is its row from the greatest epoch.

A micro-batch replayed after a restart finds its marker and writes nothing,
so the table is exactly-once together with the stream's own checkpoint. An
attempt that died before committing stays unreferenced; nothing is deleted.

Compaction folds every committed epoch up to some epoch ``u`` into a base,
``<table>/<part>-base/upto=<u>/attempt=<id>``, committed by the marker
``<table>/_bases/<part>.<u>.<id>``. Readers start from the greatest base and
add only the epochs after it, so reading cost follows the size of the table,
not the length of its history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _marker_glob(table: str, epoch: int) -> str:
    return f"{table.rstrip('/')}/_commits/{epoch:020d}.*"


def is_committed(spark: SparkSession, table: str, epoch: int) -> bool:
    fs, pattern = _fs(spark, _marker_glob(table, epoch))
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def attempt_path(table: str, part: str, epoch: int, attempt: str) -> str:
    return f"{table.rstrip('/')}/{part}/epoch={epoch}/attempt={attempt}"


def new_attempt() -> str:
    return uuid.uuid4().hex


def commit(spark: SparkSession, table: str, epoch: int, attempt: str) -> None:
    """Create the epoch's marker file, named ``<epoch>.<attempt>``."""
    fs, path = _fs(spark, f"{table.rstrip('/')}/_commits/{epoch:020d}.{attempt}")
    fs.create(path, False).close()


def committed_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """Epoch number to committed attempt id, from the marker file names.

    Should two attempts of one epoch both have committed, they wrote the same
    rows (a micro-batch replays the same input), and the smaller id is taken.
    """
    fs, path = _fs(spark, f"{table.rstrip('/')}/_commits")
    if not fs.exists(path):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(path):
        epoch_text, _, attempt = status.getPath().getName().partition(".")
        if not epoch_text.isdigit() or not attempt:
            continue
        epoch = int(epoch_text)
        if epoch not in found or attempt < found[epoch]:
            found[epoch] = attempt
    return found


def write_epoch(batch: DataFrame, table: str, part: str, epoch: int, attempt: str,
                folders: Sequence[str] = ()) -> None:
    """Write one part of a micro-batch into its attempt folder, with a folder for each
    value of the columns in ``folders``."""
    batch.write.mode("errorifexists").partitionBy(*folders).parquet(attempt_path(table, part, epoch, attempt))


def _bases(spark: SparkSession, table: str, part: str) -> dict[int, str]:
    fs, path = _fs(spark, f"{table.rstrip('/')}/_bases")
    if not fs.exists(path):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(path):
        pieces = status.getPath().getName().split(".")
        if len(pieces) != 3 or pieces[0] != part or not pieces[1].isdigit():
            continue
        upto, attempt = int(pieces[1]), pieces[2]
        if upto not in found or attempt < found[upto]:
            found[upto] = attempt
    return found


def _base_path(table: str, part: str, upto: int, attempt: str) -> str:
    return f"{table.rstrip('/')}/{part}-base/upto={upto}/attempt={attempt}"


def read_part(spark: SparkSession, table: str, part: str, schema: str,
              before_epoch: int | None = None) -> DataFrame:
    """Committed rows of one part with their ``_epoch``: the greatest base
    before ``before_epoch`` (its rows carry the base's epoch) and every
    committed epoch after it."""
    limit = before_epoch if before_epoch is not None else 1 << 62
    bases = {u: a for u, a in _bases(spark, table, part).items() if u < limit}
    frames = []
    start = -1
    if bases:
        start = max(bases)
        base = _base_path(table, part, start, bases[start])
        frames.append(spark.read.schema(schema).parquet(base).withColumn("_epoch", F.lit(start)))
    attempts = committed_attempts(spark, table)
    frames += [spark.read.schema(schema).parquet(attempt_path(table, part, e, a))
               .withColumn("_epoch", F.lit(e))
               for e, a in sorted(attempts.items()) if start < e < limit]
    if not frames:
        return spark.createDataFrame([], f"{schema}, _epoch int")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact(spark: SparkSession, table: str, part: str, schema: str, upto: int,
            fold: Callable[[DataFrame], DataFrame], folders: Sequence[str] = ()) -> None:
    """Fold the committed epochs up to ``upto`` into a base, by the rule with which the
    part is read: the ``current`` row of each key, a sum, a least value.
    Running it again for the same ``upto`` does nothing.
    """
    if upto in _bases(spark, table, part):
        return
    folded = fold(read_part(spark, table, part, schema, before_epoch=upto + 1))
    attempt = new_attempt()
    folded.write.mode("errorifexists").partitionBy(*folders).parquet(_base_path(table, part, upto, attempt))
    fs, path = _fs(spark, f"{table.rstrip('/')}/_bases/{part}.{upto:020d}.{attempt}")
    fs.create(path, False).close()


def current(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the greatest epoch."""
    values = [c for c in rows.columns if c != "_epoch" and c not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("_epoch", *values)).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


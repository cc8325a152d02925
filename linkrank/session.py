"""Session helpers: a tuned local session, and where jobs may write.

Jobs write lineage cuts (checkpoints) and their outputs under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage, so the
written data survives the loss of any executor. Every run takes a fresh,
uniquely named subfolder; nothing here deletes an existing path.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app_name: str = "linkrank",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: adaptive execution on,
    the UI off, times in UTC, checkpoints removed once nothing refers to them,
    and running results of streams kept on disk instead of the heap. Cluster deployments set these in their own
    configuration instead."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context)
    and makes sure the context uses it. Raises when neither is set: a job must
    never fall back to a machine-local folder on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if current:
        # The context keeps checkpoints in a uuid subfolder of the configured one.
        return configured or current.rsplit("/", 1)[0]
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    sc.setCheckpointDir(configured)
    return configured


def run_id() -> str:
    """A unique name for one run of a job; later runs sort after earlier ones."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/linkrank/{purpose}/{run_id()}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of hash partitions for graph tables: the session's shuffle
    partition count, so that aggregation outputs line up with the graph."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

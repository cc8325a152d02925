"""Writers for ranks, pairs, rank state and adjacency JSON.

Jobs that "replace earlier output" never delete anything: each run writes a
new version folder ``<out_dir>/v-<run id>`` and readers take the greatest
version (:func:`latest_version`). Jobs whose output folder must be new write
straight to it and fail if it exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import run_id


def new_version(out_dir: str) -> str:
    """Path of a new version folder under ``out_dir``."""
    return f"{out_dir.rstrip('/')}/v-{run_id()}"


def latest_version(spark: SparkSession, out_dir: str) -> str | None:
    """The newest finished ``v-*`` folder under ``out_dir``, or None. A run that
    stopped half-way leaves no ``_SUCCESS`` file and doesn't count."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    for name in sorted((n for n in names if n.startswith("v-")), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{name}/_SUCCESS")):
            return f"{out_dir.rstrip('/')}/{name}"
    return None


def score_lines(ranks: DataFrame, order: str | None = None) -> DataFrame:
    """``title score`` lines; ``order`` is None, ``"rank"`` (highest first,
    ties by title) or ``"title"`` (code-point order)."""
    if order == "rank":
        ranks = ranks.orderBy(F.desc("rank"), F.asc("title"))
    elif order == "title":
        ranks = ranks.orderBy("title")
    elif order is not None:
        raise ValueError(f"unknown order {order!r}")
    return ranks.select(F.concat_ws(" ", "title", F.col("rank").cast("string")).alias("value"))


def write_ranks(ranks: DataFrame, out_dir: str, order: str | None = None) -> str:
    """Write ``title score`` lines as a new version of ``out_dir``. A global
    order uses Spark's range-partitioned sort, so part files follow each other
    in order. Returns the folder written."""
    target = new_version(out_dir)
    score_lines(ranks, order).write.mode("errorifexists").text(target)
    return target


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> str:
    """Write unordered ``(key,value)`` lines; ``path`` must not exist yet."""
    lines = df.select(F.format_string("(%s,%s)", F.col(key).cast("string"),
                                      F.col(value).cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)
    return path


def state_lines(state: DataFrame) -> DataFrame:
    """``title<TAB>rank|out_degree|targets joined by spaces`` lines."""
    body = F.concat_ws("|", F.col("rank").cast("string"), F.col("out_degree").cast("string"),
                       F.array_join("links", " "))
    return state.select(F.concat(F.col("title"), F.lit("\t"), body).alias("value"))


def write_rank_state(state: DataFrame, out_dir: str) -> str:
    """Write a saved ranking state as a new version of ``out_dir``."""
    target = new_version(out_dir)
    state_lines(state).write.mode("errorifexists").text(target)
    return target


def write_adjacency_json(snapshot: DataFrame, out_dir: str) -> str:
    """Write ``{"title":...,"links":[...]}`` lines ordered by title, as a new
    version of ``out_dir``."""
    target = new_version(out_dir)
    (snapshot.select("title", "links").orderBy("title")
     .write.mode("errorifexists").json(target))
    return target


def write_table(df: DataFrame, out_dir: str) -> str:
    """Write a Parquet table as a new version of ``out_dir``."""
    target = new_version(out_dir)
    df.write.mode("errorifexists").parquet(target)
    return target

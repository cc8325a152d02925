"""Exact k-means over whole-numbered vectors, skipping most distances by geometry.

Every vector keeps an upper bound on the distance to its own centroid and a lower
bound on that to any other. When centroids move, the lower bound must give way, but
rarely by as much as a centroid moved: seen from the middle of its way, the sphere
that holds a cluster's vectors fills a cone, and a centroid comes nearer to them only
by the part of its way that points into the cone. Vectors whose bounds still lie
apart keep their centroid unseen; the others are compared with all centroids exactly.

Vectors are packed into blocks, written once and never moved again. Between rounds
only the bounds travel, and a fixed number of sums reaches the driver.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.pagerank import stable_checkpoint

BLOCK = 4096
#: Components are held to this size, so that sums of squares stay within 64 bits.
LARGEST = 1 << 26
#: Slack for rounding when bounds are compared.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of vectors (rows) to centroids (columns)."""
    return np.column_stack([np.einsum("ij,ij->i", gap, gap) for gap in (vectors - c for c in centroids)])


def loosening(radius: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much, at most, a centroid other than the own one came nearer to any
    vector of each cluster, whose vectors lie within ``radius`` of its centroid before.

    For a way from p to q with the middle m, |x - p| - |x - q| is at most |p - q|
    times the cosine of the angle at m between x and q."""
    before, after = before.astype(float), after.astype(float)
    most = np.zeros(len(before))
    for i, (centre, r) in enumerate(zip(before, radius)):
        for j in range(len(before)):
            way = after[j] - before[j]
            length = np.linalg.norm(way)
            if i == j or not length:
                continue
            sight = centre - (before[j] + after[j]) / 2
            away = np.linalg.norm(sight)
            share = 1.0
            if r < away:
                angle = np.arccos(np.clip(sight @ way / (away * length), -1, 1)) - np.arcsin(r / away)
                share = max(0.0, np.cos(max(0.0, angle)))
            most[i] = max(most[i], length * share)
    return most


def scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the first of equals), the distance to it, and
    that to the next."""
    squares = squared_distances(vectors, centroids)
    own = squares.argmin(1)
    best = np.take_along_axis(squares, own[:, None], 1)[:, 0]
    other = np.sqrt(np.partition(squares, 1, 1)[:, 1]) if len(centroids) > 1 else np.full(len(own), np.inf)
    return own, np.sqrt(best), other


def reassign(vectors: np.ndarray, own: np.ndarray, upper: np.ndarray, lower: np.ndarray, before: np.ndarray,
             after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroids and bounds once the centroids have moved, and how many
    vectors had to be compared with all of them."""
    radius = np.zeros(len(before))
    np.maximum.at(radius, own, upper * (1 + SLACK))
    lower = lower - loosening(radius, before, after)[own] * (1 + SLACK)
    upper = upper + np.linalg.norm((after - before).astype(float), axis=1)[own]

    def unclear(upper, lower):
        return upper * (1 + SLACK) + SLACK >= lower

    open_ = np.flatnonzero(unclear(upper, lower))
    gap = vectors[open_] - after[own[open_]]
    upper[open_] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    open_ = open_[unclear(upper[open_], lower[open_])]
    if len(open_):
        own = own.copy()
        own[open_], upper[open_], lower[open_] = scan(vectors[open_], after)
    return own, upper, lower, len(open_)


def packed_vectors(table: DataFrame, id_col: str, vector_col: str, components: int, scale: int) -> DataFrame:
    """``ids`` and ``vectors`` (32-bit numbers) of up to BLOCK rows each. Rows whose
    vector is null, has another length, or holds a null or non-finite component are
    left out; the others become floor(scale * component), held to LARGEST."""

    def pack(batches):
        for batch in batches:
            lists = batch.column("vector")
            lengths = lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
            right = np.flatnonzero(lengths == components)
            rows = lists.take(pa.array(right)).flatten().cast(pa.float64()).fill_null(np.nan)
            values = rows.to_numpy(zero_copy_only=False).reshape(-1, components)
            finite = np.isfinite(values).all(1)
            ids = batch.column("id").take(pa.array(right[finite]))
            whole = np.clip(np.floor(scale * values[finite]), -LARGEST, LARGEST).astype("<i4")
            for start in range(0, len(whole), BLOCK):
                some = ids.slice(start, BLOCK)
                yield pa.record_batch({"ids": pa.ListArray.from_arrays([0, len(some)], some),
                                       "vectors": pa.array([whole[start:start + BLOCK].tobytes()], pa.binary())})

    source = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(pack, f"ids array<{kind}>, vectors binary")


def first_centroids(blocks: DataFrame, clusters: int, components: int, seed: str) -> np.ndarray:
    """The vectors with the smallest SHA-256 of the seed and their id; equal ids go by
    their vectors. At most ``clusters`` rows leave a block."""

    def smallest(batches):
        for batch in batches:
            for ids, data in zip(batch.column("ids").to_pylist(), batch.column("vectors").to_pylist()):
                hashes = [sha256(f"{seed}{'' if i is None else i}".encode()).hexdigest() for i in ids]
                limit = sorted(hashes)[:clusters][-1]
                vectors = np.frombuffer(data, "<i4").reshape(-1, components)
                found = sorted((h, vectors[i].tolist()) for i, h in enumerate(hashes) if h <= limit)[:clusters]
                yield pa.record_batch({"hash": [h for h, _ in found],
                                       "vector": pa.array([v for _, v in found], pa.list_(pa.int32()))})

    rows = blocks.mapInArrow(smallest, "hash string, vector array<int>").orderBy("hash", "vector").limit(clusters)
    return np.array([r["vector"] for r in rows.collect()], np.int64).reshape(-1, components)


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 8,
                    rounds: int = 10, components: int = 64, scale: int = 1024, seed: str = "3:") -> DataFrame:
    """``id_col``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and
    ``centroid`` of every usable vector after ``rounds`` rounds and a last assignment.

    Centroids are the rounded-down means of their vectors; one without vectors stays.
    Repeated rows count each time, other columns are ignored, and a table without
    usable vectors gives no rows."""
    spark = table.sparkSession
    packed = packed_vectors(table, id_col, vector_col, components, scale)
    blocks = stable_checkpoint(packed.withColumn("block", F.monotonically_increasing_id()).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "block"))
    after = first_centroids(blocks, clusters, components, seed)
    state = "block long, own array<int>, upper array<double>, lower array<double>, sums array<long>"
    before, states = None, None
    for step in range(rounds + 1):
        joined = blocks if states is None else blocks.join(
            states.select("block", "own", "upper", "lower").hint("merge"), "block")
        states = joined.mapInArrow(_round(before, after, components), state).checkpoint()
        if step == rounds or not len(after):
            break
        sums = np.zeros(len(after) * (components + 1), np.int64)
        for row in (states.select(F.posexplode("sums").alias("place", "value")).groupBy("place")
                    .agg(F.sum("value").alias("value")).collect()):
            sums[row["place"]] = row["value"]
        sums = sums.reshape(len(after), components + 1)
        filled = sums[:, -1] > 0
        before, after = after, after.copy()
        after[filled] = sums[filled, :-1] // sums[filled, -1:]
    return _described(blocks, states, after, id_col, components)


def _round(before: np.ndarray | None, after: np.ndarray, components: int):
    """Assign the vectors of each block, and add them up by centroid."""

    def assign(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                vectors = np.frombuffer(batch.column("vectors")[row].as_buffer(), "<i4").reshape(-1, components)
                vectors = vectors.astype(np.int64)
                if before is None:
                    own, upper, lower = scan(vectors, after)
                else:
                    held = (batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                            for name in ("own", "upper", "lower"))
                    own, upper, lower, _ = reassign(vectors, *held, before, after)
                sums = np.zeros((len(after), components + 1), np.int64)
                for cluster in range(len(after)):
                    mine = own == cluster
                    sums[cluster, :-1], sums[cluster, -1] = vectors[mine].sum(0), mine.sum()
                yield pa.record_batch({"block": batch.column("block").slice(row, 1)} | {
                    name: pa.ListArray.from_arrays([0, values.size], pa.array(values.ravel()))
                    for name, values in (("own", own.astype(np.int32)), ("upper", upper), ("lower", lower),
                                         ("sums", sums))})
    return assign


def _described(blocks: DataFrame, states: DataFrame, centroids: np.ndarray, id_col: str, components: int) -> DataFrame:
    """One row per vector with the exact distance to its centroid and the sums of these."""

    def measure(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.column("own")[row].values
                vectors = np.frombuffer(batch.column("vectors")[row].as_buffer(), "<i4").reshape(-1, components)
                gap = vectors - centroids[own.to_numpy()]
                yield pa.record_batch({"id": batch.column("ids")[row].values, "cluster": own,
                                       "distance": np.einsum("ij,ij->i", gap, gap)})

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    rows = blocks.join(states.select("block", "own").hint("merge"), "block").mapInArrow(
        measure, f"id {kind}, cluster int, distance long").checkpoint()
    totals = {r["cluster"]: r["total"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = rows.sparkSession.createDataFrame(
        [(i, totals.get(i, 0), sum(totals.values()), c.tolist()) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster.
    return rows.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings, with a digest of each vector's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")

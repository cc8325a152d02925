"""A Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each group form a tree in which every three neighbours share a parent,
and the roots of the groups form another. A proof for a row is the digests beside
its path to the root; whoever holds a copy of the row can fold them to the root
without seeing other rows.

Trees are built in aligned blocks of 729 neighbours, each by one task, which appends
every node to the block's log as soon as it is complete: children before their
parent. The place of any node in such a log follows from the sizes of the subtrees
before it, so proofs read siblings by position and no node keeps a pointer. The
blocks' own roots are built up in the same way, one tier above the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Neighbours that share a parent, and levels within a block.
ARITY, LEVELS = 3, 6
BLOCK = ARITY**LEVELS
PATH = "array<struct<before:string,after:string>>"


def combined(nodes: list[str]) -> str:
    """Digest of a parent: SHA-256 over its children's digests as text."""
    return sha256("".join(nodes).encode()).hexdigest()


def completed(leaves: list[str], levels: int) -> list[str]:
    """All nodes over the leaves, ``levels`` high, in the order of completion. The
    last parent of a level may have fewer children, even one."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(node: str, level: int) -> None:
        while True:
            log.append(node)
            waiting[level].append(node)
            if level == levels or len(waiting[level]) < ARITY:
                return
            node = combined(waiting[level])
            waiting[level] = []
            level += 1

    for leaf in leaves:
        append(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            rest, waiting[level] = waiting[level], []
            append(combined(rest), level + 1)
    return log


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Place in the log of the node number ``index`` of a level. Before it come the
    nodes up to its level that end with its own subtree, itself the last, and the
    higher ones that were complete when its subtree began."""
    last = min((index + 1) * ARITY**level, leaves)
    return (sum(-(-last // ARITY**k) for k in range(level + 1)) - 1
            + sum(index // ARITY**(k - level) for k in range(level + 1, levels + 1)))


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while ARITY**levels < leaves:
        levels += 1
    return levels


def _digest_paths(nodes: list[str], leaves: int, levels: int) -> tuple[list[str], list[str], list[range]]:
    """Digests before and after every node among its siblings, level by level, and
    the stretch of these lists that each level fills."""
    before, after, places = [], [], []
    for level in range(levels):
        width = -(-leaves // ARITY**level)
        row = [nodes[position(level, index, leaves, levels)] for index in range(width)]
        places.append(range(len(before), len(before) + width))
        for index in range(width):
            first = index - index % ARITY
            before.append("".join(row[first:index]))
            after.append("".join(row[index + 1:first + ARITY]))
    return before, after, places


@dataclass(frozen=True)
class Manifest:
    """Logs of the groups' trees and of the tree over their roots, one table a tier;
    ``root`` is None if there are no rows."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def _in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with their place ``at`` within their group, the group's number of rows
    ``total``, and its own place ``tree`` among the groups (null first).

    Rows are sorted over all tasks; a row's place is its place within its task plus
    the rows of its group in earlier tasks. So no task needs a whole group."""
    tree = F.col(group)
    placed = (rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("place", 33)
    runs = placed.groupBy(part.alias("part"), tree.alias("group")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    same, earlier = Window.partitionBy("group"), Window.partitionBy("group").orderBy("part")
    runs = runs.select("part", "group", "first", F.sum("rows").over(same).alias("total"), (
        F.sum("rows").over(earlier) - F.col("rows")).alias("earlier")).checkpoint()
    # Groups that begin in a task are numbered on from those that begin in earlier tasks.
    begun = runs.where("earlier = 0")
    per_part = begun.groupBy("part").agg(F.count(F.lit(1)).alias("groups"))
    offsets = per_part.select("part", (F.sum("groups").over(Window.orderBy("part")) - F.col("groups")).alias("offset"))
    trees = begun.join(offsets, "part").select(F.col("group").alias("named"), (
        F.col("offset") + F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1).alias("tree"))
    runs = runs.join(trees, F.col("group").eqNullSafe(F.col("named"))).drop("named")
    return placed.join(runs, (part == F.col("part")) & tree.eqNullSafe(F.col("group"))).select(
        "tree", (F.col("place") - F.col("first") + F.col("earlier")).alias("at"), "total", *order)


def _grow(entries: DataFrame) -> list[DataFrame]:
    """Logs of all blocks of all trees, tier by tier. ``entries`` has the columns tree,
    at, total, id, node and claim. A block is ``whole`` if nothing is above it."""
    kind = entries.schema["id"].dataType.simpleString()
    schema = (f"tree long, block long, total long, whole boolean, ids array<{kind}>, claims array<string>, "
              "nodes array<string>")

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        total = table["total"][0].as_py()
        levels = height(total) if total <= BLOCK else LEVELS
        lists = {"ids": table["id"].combine_chunks(), "claims": table["claim"].combine_chunks(),
                 "nodes": pa.array(completed(table["node"].to_pylist(), levels), pa.string())}
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "total": table["total"][:1],
                         "whole": [total <= BLOCK]}
                        | {name: pa.ListArray.from_arrays([0, len(values)], values) for name, values in lists.items()})

    tiers: list[DataFrame] = []
    while True:
        blocks = entries.withColumn("block", F.floor(F.col("at") / BLOCK)).groupBy("tree", "block").applyInArrow(
            build, schema).checkpoint()
        tiers.append(blocks)
        below = blocks.where("not whole")
        if below.isEmpty():
            return tiers
        entries = below.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"),
                               F.lit(None).cast(kind).alias("id"), F.element_at("nodes", -1).alias("node"),
                               F.lit(None).cast("string").alias("claim"))


def _paths(tiers: list[DataFrame], outside: DataFrame) -> DataFrame:
    """``tree, at, id, claim, node, subroot, path`` of every entry of the lowest tier.
    ``outside`` has each tree's subroot and the path above it."""
    kind = tiers[0].schema["ids"].dataType.elementType.simpleString()

    def extract(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                ids, nodes = block.column("ids").flatten(), block.column("nodes").flatten().to_pylist()
                leaves, above = len(ids), block.column("path")[0].as_py()
                levels = height(leaves) if block.column("whole")[0].as_py() else LEVELS
                before, after, places = _digest_paths(nodes, leaves, levels)
                rest = range(len(before), len(before) + len(above))
                steps = pa.array([place for leaf in range(leaves) for place in (
                    *(places[level][leaf // ARITY**level] for level in range(levels)), *rest)], pa.int32())
                pairs = pa.StructArray.from_arrays([
                    pa.array([*before, *(step["before"] for step in above)], pa.string()).take(steps),
                    pa.array([*after, *(step["after"] for step in above)], pa.string()).take(steps)], ["before", "after"])
                ends = range(0, leaves * (levels + len(above)) + 1, levels + len(above)) if len(steps) else [0] * (leaves + 1)
                first = block.column("block")[0].as_py() * BLOCK
                yield pa.record_batch({
                    "tree": pa.repeat(block.column("tree")[0], leaves), "at": pa.array(range(first, first + leaves)),
                    "id": ids, "claim": block.column("claims").flatten(),
                    "node": pa.array([nodes[position(0, leaf, leaves, levels)] for leaf in range(leaves)], pa.string()),
                    "subroot": pa.repeat(block.column("subroot")[0], leaves),
                    "path": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)})

    above, rows = outside.withColumns({"block": F.lit(0).cast("long"), "whole": F.lit(True)}), None
    for blocks in reversed(tiers):
        if rows is not None:
            above = above.unionByName(rows.select(
                "tree", "subroot", "path", F.col("at").alias("block"), F.lit(False).alias("whole")))
        rows = blocks.join(above, ["tree", "block", "whole"]).mapInArrow(extract, (
            f"tree long, at long, id {kind}, claim string, node string, subroot string, path {PATH}"))
        above = above.where("whole")
    return rows


def build_manifest(leaves: DataFrame, group_col: str = "source") -> Manifest:
    """Build the trees over ``leaves``, which has the group column, ``id``, ``node``
    (the row's digest) and ``claim`` (the digest of a copy to be checked).

    Within a group, rows go by id, null first; rows with equal ids by digest, so that
    repeated rows are leaves of their own in a fixed order."""
    groups = _grow(_in_order(leaves, group_col, ["id", "node", "claim"]))
    spark = leaves.sparkSession
    roots = groups[0].where("whole")
    for tier in groups[1:]:
        roots = roots.unionByName(tier.where("whole"))
    count = roots.count()
    none = F.lit(None).cast("string")
    top = _grow(roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                             F.lit(count).cast("long").alias("total"), F.col("tree").alias("id"),
                             F.element_at("nodes", -1).alias("node"), none.alias("claim")))
    last = top[-1].where("whole").select(F.element_at("nodes", -1)).first() if count else None
    return Manifest(groups, top, last[0] if last else None)


def proofs(manifest: Manifest) -> DataFrame:
    """``id, claim, node, subroot, path`` of every row: its digest, its group's root, and
    from the row up to the root the digests before and after its own at each level."""
    spark = manifest.groups[0].sparkSession
    nothing = spark.range(1).select(F.lit(0).cast("long").alias("tree"), F.lit(None).cast("string").alias("subroot"),
                                    F.array().cast(PATH).alias("path"))
    top = _paths(manifest.top, nothing).select(F.col("at").alias("tree"), F.col("node").alias("subroot"), "path")
    return _paths(manifest.groups, top).select("id", "claim", "node", "subroot", "path")


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a digest leads to along a path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over a row's values as text, each led by its length in bytes, so that
    no two rows run together alike; ``-`` stands for null."""
    fields = []
    for column in columns:
        text = F.col(column).cast("string")
        fields.append(F.when(text.isNull(), F.lit("-")).otherwise(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*fields), 256)


def audit(docs: DataFrame, columns: list[str], received: dict[str, str], id_col: str = "doc_id",
          group_col: str = "source") -> DataFrame:
    """Check received copies of rows against the manifest of the originals.

    ``columns`` are the values a digest covers; ``received`` names, for some of them,
    the column with the value as received. Returns for every row its ``leaf``,
    ``subroot``, ``root``, a digest of its proof, the root folded from the copy, and
    whether that is the true root. Other columns are ignored; an empty table gives no
    rows."""
    leaves = docs.select(
        F.col(group_col).alias("source"), F.col(id_col).alias("id"), row_digest(columns).alias("node"),
        row_digest([received.get(column, column) for column in columns]).alias("claim")).checkpoint()
    manifest = build_manifest(leaves)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    root = F.lit(manifest.root).cast("string")
    found = proofs(manifest).select(
        F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), folded("claim", "path").alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))

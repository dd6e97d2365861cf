"""A manifest of a dataset as Merkle trees, with the witness of every document.

The documents of a group are the leaves of one tree, in order. They are appended in aligned blocks,
each by one task. A tree under construction holds an open run on every level. A node that is
appended gets a witness that lists the siblings before it; each later sibling extends the witnesses
of the run, and a full run becomes a node of the level above. The roots of the blocks are appended
in the same way, and at last the roots of the groups, so every witness leads to one root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponflow.llm.storage import stored

#: Children of a node.
WIDTH = 8

_PROOF = "array<struct<before: string, after: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row: SHA-256 of its values as text, each after its length in bytes and a colon; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its siblings: the manifest's, unless the row was changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


class Node:
    """A digest with its siblings so far, and the node above once its run is closed."""

    __slots__ = ("above", "after", "before", "digest")

    def __init__(self, digest: str, before: str):
        self.digest, self.before, self.after, self.above = digest, before, "", None


class Tree:
    """A tree that grows by appending; ``levels`` limits how far full runs are closed."""

    def __init__(self, levels: int):
        self.levels = levels
        self.open: list[list[Node]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, level: int = 0) -> Node:
        run = self.open[level]
        node = Node(digest, "".join([x.digest for x in run]))
        for sibling in run:
            sibling.after += digest
        run.append(node)
        if len(run) == WIDTH and level < self.levels:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        above = self.append(sha256("".join([x.digest for x in run]).encode()).hexdigest(), level + 1)
        for node in run:
            node.above = above

    def finish(self) -> str:
        """Close what is open on every level and return the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._close(level)
        return self.open[self.levels][0].digest


def _proof(node: Node) -> list[dict[str, str]]:
    steps = []
    while node.above is not None:
        steps.append({"before": node.before, "after": node.after})
        node = node.above
    return steps


def _height(count: int) -> int:
    """Levels above ``count`` leaves until one node remains."""
    levels = 0
    while count > 1:
        count, levels = -(-count // WIDTH), levels + 1
    return levels


def _grown(nodes: pa.Table, levels: int) -> tuple[pa.Table, Tree, list[Node]]:
    """The rows of one block in order, and the tree that appending them gives."""
    nodes = nodes.sort_by("place")
    tree = Tree(min(levels, _height(nodes["count"][0].as_py())))
    return nodes, tree, [tree.append(digest) for digest in nodes["digest"].to_pylist()]


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``place`` in the order of their ``tree``, and its ``count``.

    Rows are sorted in ranges that cut large trees; a range's rows start after those of earlier ranges.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_range", F.spark_partition_id()), "ordered-leaves")
    ranges = ranged.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("tree", "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(Window.partitionBy("tree")).alias("count"))
    return ranged.join(starts, ["tree", "_range"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def _proved(nodes: DataFrame, levels: int, grouped: bool) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``count``, ``digest`` and more) with ``proof``, ``subroot`` and ``root``.

    First the roots of all blocks are built, and proved as nodes of a smaller stage; then each block
    is built again to hand their proofs down. If ``grouped``, the trees' roots form a tree themselves.
    """
    size = WIDTH**levels

    def block_root(nodes: pa.Table) -> pa.Table:
        nodes, tree, _ = _grown(nodes, levels)
        place, count = nodes["place"][0].as_py(), nodes["count"][0].as_py()
        return pa.table({"tree": nodes["tree"].slice(0, 1), "place": [place // size], "count": [-(-count // size)], "digest": [tree.finish()]})

    def hand_down(nodes: pa.Table, root: pa.Table) -> pa.Table:
        nodes, tree, own = _grown(nodes.drop_columns("block"), levels)
        tree.finish()
        above = root["proof"][0].as_py()
        nodes = nodes.append_column("proof", pa.array([_proof(node) + above for node in own], _PROOF_ARROW))
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([root[name][0].as_py()] * len(own)))
        return nodes

    blocks = nodes.withColumn("block", F.floor(F.col("place") / size))
    roots = stored(blocks.select("tree", "place", "count", "digest", "block").groupBy("tree", "block").applyInArrow(block_root, "tree string, place bigint, count bigint, digest string"), "block-roots")
    if (roots.agg(F.max("count")).first()[0] or 1) > 1:
        above = _proved(roots, levels, grouped)
    elif grouped and not roots.isEmpty():
        groups = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
        above = _proved(groups, levels, False).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    else:
        above = roots.select("tree", "place", F.array().cast(_PROOF).alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    above = stored(above.select("tree", F.col("place").alias("block"), "proof", "subroot", "root"), "proved-roots")
    schema = StructType([*nodes.schema.fields, *StructType.fromDDL(f"proof {_PROOF}, subroot string, root string").fields])
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(hand_down, schema)


def build_manifest(leaves: DataFrame, group: str, key: str, leaf: str = "leaf", levels: int = 3) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``; columns of these names are replaced.

    ``leaf`` has the digest of each row. The rows of each ``group`` form a tree, by ascending ``key``;
    nulls come first, and rows of equal key follow their digest. ``WIDTH`` neighbours at a time are
    hashed together, the last run of a level may be shorter, until one digest remains, the
    ``subroot``. The subroots, ordered by group in the same way, lead to the ``root``. ``proof``
    lists for each level the siblings ``before`` and ``after`` the node on the way, so a row can be
    checked by itself (``folded_root``). One task builds ``levels`` levels of a tree at a time.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows = leaves.select(tree, F.col(key).alias("key"), F.col(leaf).alias("digest"), row)
    placed = _placed(stored(rows, "leaves"), ["key", "digest"])
    return _proved(stored(placed.drop("key"), "placed-leaves"), levels, True).select("row.*", "subroot", "root", "proof")

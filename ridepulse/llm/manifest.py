"""A Merkle manifest of a dataset: one root digest, and for each row a witness that ties it to the root.

Rows of a group, in order, are the leaves of a tree in which every RUN nodes in a
row have their joint digest as parent.  The groups' roots, in order, are the leaves
of the tree above.

Leaves are appended one by one.  A leaf's witness is attached to the subtree it
belongs to while this is open, and grows with each sibling that is completed
later.  So a tree is built in aligned blocks of leaves, whole subtrees of a fixed
height, and the blocks' roots are appended to the next tree in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.operators.lineage import materialize

RUN = 8
#: Height of the subtree that one task builds at a time, of 4,096 leaves.
HEIGHT = 4
#: Blocks whose witnesses, of a few kilobytes each, are broadcast.  More are joined by a shuffle.
BROADCAST_BLOCKS = 10_000

WITNESS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


@dataclass
class Step:
    """Digests of a node's siblings, joined: those before it and those after it."""

    before: str
    after: str = ""


class OpenTree:
    """A tree that grows by appending leaves, with a witness for each of them."""

    def __init__(self) -> None:
        self.witnesses: list[list[Step]] = []
        #: By height, the nodes without a parent: digest, number of the first leaf below, step of its witnesses.
        self.open: list[list[tuple[str, int, Step]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, height: int, digest: str, first: int) -> None:
        if height == len(self.open):
            self.open.append([])
        siblings = self.open[height]
        for _, _, earlier in siblings:
            earlier.after += digest
        step = Step("".join(s[0] for s in siblings))
        siblings.append((digest, first, step))
        for witness in self.witnesses[first:]:
            witness.append(step)
        if len(siblings) == RUN:
            self._close(height)

    def _close(self, height: int) -> None:
        siblings, self.open[height] = self.open[height], []
        self._add(height + 1, sha256("".join(s[0] for s in siblings).encode()).hexdigest(), siblings[0][1])

    def finish(self, height: int | None = None) -> str:
        """Close what is open up to ``height``, or until one node is left, and return its digest."""
        at = 0
        while at < height if height is not None else len(self.open[at]) != 1 or any(self.open[at + 1:]):
            if self.open[at]:
                self._close(at)
            at += 1
        (digest, _, last), = self.open[at]
        for witness in self.witnesses:  # the last node has no siblings and no parent
            assert witness.pop() is last
        return digest


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as text after its number of bytes, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with this witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness, joined in order."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves (grp, place, digest, row) with their ``position`` in the group and its ``total``.

    They are sorted in ranges, so a large group takes many tasks.  Row numbers
    within the ranges become positions with the ranges' counts.
    """
    ordered = materialize(leaves.repartitionByRange("grp", "place", "digest").sortWithinPartitions("grp", "place", "digest").select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("number")))
    ranges = ordered.groupBy(F.col("grp").alias("g"), F.col("range").alias("r")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("g")
    ranges = ranges.select("g", "r", (F.sum("n").over(group.orderBy("r")) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(group).alias("total"))
    joined = ordered.join(_small(ranges), F.col("grp").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r")))
    return joined.select("grp", (F.col("number") + F.col("shift")).alias("position"), "total", "digest", "row")


def _small(rows: DataFrame) -> DataFrame:
    """The rows, computed once, and marked for a broadcast if they are few."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_BLOCKS else rows


def _grown(nodes: DataFrame, height: int) -> DataFrame:
    """Nodes with their ``block``, the witness within it, and its ``top`` digest."""
    size = RUN ** height

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = OpenTree()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        top = tree.finish(height if block["total"][0].as_py() > size else None)
        steps = [step for witness in tree.witnesses for step in witness]
        ends = [0, *accumulate(map(len, tree.witnesses))]
        texts = [pa.array([s.before for s in steps], pa.string()), pa.array([s.after for s in steps], pa.string())]
        witnesses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(texts, ["before", "after"]))
        return block.append_column("witness", witnesses).append_column("top", pa.array([top] * len(block), pa.string()))

    placed = nodes.withColumn("block", F.floor(F.col("position") / size))
    schema = T.StructType([*placed.schema, T.StructField("witness", WITNESS), T.StructField("top", T.StringType())])
    return placed.groupBy("grp", "block").applyInArrow(grow, schema)


def _tops(grown: DataFrame, height: int) -> DataFrame:
    """The blocks' roots, as the nodes of the next tree."""
    size = RUN ** height
    return materialize(grown.where(F.col("position") % size == 0).select(
        "grp", F.col("block").alias("position"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("digest"), F.col("block").alias("row")))


def _under(grown: DataFrame, above: DataFrame, *carried: str) -> DataFrame:
    """Nodes whose witness goes on with that of their block in ``above`` (grp, position, witness and ``carried``)."""
    blocks = above.select(F.col("grp").alias("g"), F.col("position").alias("b"), F.col("witness").alias("rest"), *carried)
    joined = grown.drop(*carried).join(_small(blocks), F.col("grp").eqNullSafe(F.col("g")) & (F.col("block") == F.col("b")))
    return joined.withColumn("witness", F.concat("witness", "rest")).drop("g", "b", "rest")


def _trees(nodes: DataFrame, height: int) -> DataFrame:
    """Nodes with the witness that leads to their group's root, which is ``top``."""
    grown = _grown(nodes, height)
    if nodes.where(F.col("total") > RUN ** height).isEmpty():
        return grown
    return _under(grown, _trees(_tops(grown, height), height), "top")


def build_manifest(rows: DataFrame, group_col: str, order_col: str, leaf_col: str, height: int = HEIGHT) -> DataFrame:
    """The columns of ``rows`` in ``row``, with leaf, witness, subroot and root.

    Groups are ordered by name, null first, and rows within them by
    ``order_col``, null first, then by leaf.  Equal rows have a leaf each.  A group
    of one row has its leaf as root.  An empty table has no root and no rows.
    """
    leaves = materialize(rows.select(F.col(group_col).alias("grp"), F.col(order_col).alias("place"), F.col(leaf_col).alias("digest"),
                                     F.struct("*").alias("row")))
    nodes = _numbered(leaves)
    blocks = _trees(_tops(_grown(nodes, height), height), height).withColumnRenamed("top", "subroot")
    groups = blocks.where("position = 0").select(F.lit(0).alias("grp"), F.col("grp").alias("place"), F.col("subroot").alias("digest"),
                                                 F.struct("grp").alias("row"))
    above = _trees(_numbered(groups), height).select("row.grp", F.col("witness").alias("last"), F.col("top").alias("root")).withColumnRenamed("grp", "g")
    blocks = blocks.join(_small(above), F.col("grp").eqNullSafe(F.col("g"))).withColumn("witness", F.concat("witness", "last"))
    return _under(_grown(nodes, height), blocks, "subroot", "root").select("row", F.col("digest").alias("leaf"), "witness", "subroot", "root")

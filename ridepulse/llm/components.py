"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.lineage import materialize


def _point_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself.

    ``larger_only`` ties only neighbours above the node; otherwise those below
    it, and the node.  The least node is an aggregate, so a node with very many
    links is combined before the shuffle.
    """
    both = links.union(links.select("b", "a")) if larger_only else links
    near = both if larger_only else both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = near.join(least, "a")
    if larger_only:
        return tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the links (a, b); a component is named by its least node.

    Links to larger and to smaller neighbours are contracted in turn until
    every node is tied to the least of its component.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct())
    state = None
    while True:
        links = _point_to_least(links, larger_only=True).where("a != b").distinct()
        links = materialize(_point_to_least(links, larger_only=False).where("a != b").distinct())
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())

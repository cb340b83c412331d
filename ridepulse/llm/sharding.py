"""Assign documents to storage shards by a weighted hash tree.

Regions hold racks and racks hold shards.  A document descends the tree; at
each level every branch draws a number from the hash of the document's id and
the branch's name, scaled by the branch's weight, and the largest draw wins.
Draws of other branches never change, so a changed weight moves documents only
into or out of that branch, and a shard that joins in a branch of its own takes
documents only for itself.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.operators.lineage import materialize
from ridepulse.sources.tables import read_table

SLOT_BUCKETS = 4096


@dataclass(frozen=True)
class Branch:
    """A region, rack or shard; only shards have a number, and the others' weight is their content's."""

    name: str
    shard: int | None = None
    capacity: float = 1.0
    branches: tuple[Branch, ...] = ()

    @property
    def weight(self) -> float:
        return sum(b.weight for b in self.branches) if self.branches else self.capacity


def balanced_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> Branch:
    """A tree of equal shards, numbered from 0."""
    def rack(r: int, k: int) -> Branch:
        first = (r * racks + k) * shards
        return Branch(f"r{r}/k{k}", branches=tuple(Branch(f"r{r}/k{k}/s{n}", shard=n) for n in range(first, first + shards)))
    return Branch("", branches=tuple(Branch(f"r{r}", branches=tuple(rack(r, k) for k in range(racks)))
                                     for r in range(regions)))


def with_new_shard(tree: Branch, shard: int, capacity: float = 1.0) -> Branch:
    """The tree with one more shard, in a region of its own."""
    return replace(tree, branches=(*tree.branches, Branch(f"new{shard}", shard=shard, capacity=capacity)))


def _draw(key: Column, branch: Branch) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(branch.name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(branch.weight) / -F.log(uniform)


def shard_of(key: Column, tree: Branch) -> Column:
    """The shard that the hash ``key`` descends to."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    options = [F.struct(_draw(key, b).alias("draw"), shard_of(key, b).alias("shard")) for b in tree.branches if b.weight > 0]
    return F.array_max(F.array(*options))["shard"]


def assign_shards(docs: DataFrame, tree: Branch, grown: Branch, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, size in bytes (text and one separator), checksum, shard, slot, shard in ``grown``.

    Slots number a shard's rows from 0 without gaps.  They follow (hash
    bucket, id); small counts per bucket give the offsets, so no task holds a
    whole shard.  A row without an id draws by its text; a null text has size
    1 and the checksum of no bytes.  Repeated rows get a slot each.
    """
    doc_id, data = F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.xxhash64(doc_id, F.when(doc_id.isNull(), F.col(text_col)))
    placed = materialize(docs.select(
        doc_id.alias("doc_id"), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), key.alias("key"),
    ).select("doc_id", "size", "text_crc32", shard_of(F.col("key"), tree).alias("shard"), shard_of(F.col("key"), grown).alias("grown_shard"),
             F.pmod(F.xxhash64("key"), F.lit(SLOT_BUCKETS)).alias("bucket")))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "bucket").count()
               .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    # The offsets have at most SLOT_BUCKETS rows per shard, whatever the number of documents.
    return (placed.withColumn("within", within).join(F.broadcast(offsets), ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("offset") + F.col("within") - 1).cast("long").alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over eight equal shards, and where each would be with a ninth."""
    tree = balanced_tree()
    return assign_shards(read_table(spark, folder, "documents"), tree, with_new_shard(tree, 8))

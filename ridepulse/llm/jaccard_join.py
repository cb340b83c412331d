"""Join documents whose sets of word shingles are similar.

Two documents link when the Jaccard similarity of their sets of distinct
5-word shingles is 0.8 or more.

1. Equal sets become one.  Each set keeps *marks*: its shingles whose hash ends
   in enough zero bits, about a hundred at most, all of them for small sets.
   A set whose marks hardly occur in other sets cannot link and is left out.
2. The rest are ranked by how many of these sets hold each shingle.  Two linked
   sets share one of the rarest shingles of both.
3. Each set is compared with the one set, among those that lead its marks, that
   shares most marks.  Linked sets form a group, as do unlinked ones with the
   same leader; large groups are divided into parts.
4. The token-group matrix tells which parts hold a set's rarest shingles.  Such a
   part gives a bound, the set's overlap with the union of the part's shingles.
   Only parts above the bound are opened, and their members compared.

Steps 2 to 4 use whole sets and are exact.  Step 1 expects 80 percent of a sample
of at least 38 marks and leaves a set out when the share found lies 5.5 standard
deviations below.  Of links exactly at the limit, this loses up to five in ten
million.  With ``exact``, no set is left out, and the shingles of all different
texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import bit_filter
from ridepulse.llm import byte_words as bw
from ridepulse.llm.components import connected_components
from ridepulse.operators.batches import map_batches
from ridepulse.operators.lineage import materialize
from ridepulse.sources.tables import read_table

WORDS = 5
PERCENT = 80
MARKS = 96
DEVIATIONS = 5.5
#: Members of a group's part, and sets compared with a part at once, on average.
PART, BLOCK = 256, 256

_VALUES = bw.byte_values(bw.SPACES)


def text_shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, without words none."""
    for _, data, offsets in bw.slices(column):
        starts = bw.word_starts(bw.SPACES[data], offsets)
        words = bw.word_hashes(data, starts, _VALUES)
        windows = bw.window_hashes(words, WORDS)
        bounds = np.searchsorted(starts, offsets)
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - first >= WORDS:
                yield np.unique(windows[first:end - WORDS + 1])
            else:
                yield bw.window_hashes(words[first:end], WORDS)[:1]


def _zero_bits(size: float) -> int:
    """Zero bits that leave at most MARKS of ``size`` shingles, on average."""
    return max(0, int(np.ceil(np.log2(max(size, 1) / MARKS))))


def _set_key(hashes: np.ndarray) -> int | None:
    """A hash of the whole set; none for the empty set."""
    return int(bw.mix(hashes.sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0]) if len(hashes) else None


def _mark_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            sizes, keys, masks, tested, marks = [], [], [], [], []
            for hashes in text_shingles(part.column(1)):
                n = len(hashes)
                # Sets that may link have at least 0.8 and at most 1.25 times the size,
                # so the marks that both of them keep are those of the larger size.
                keep = hashes[hashes & np.uint64((1 << _zero_bits(n * PERCENT / 100)) - 1) == 0]
                mask = (1 << _zero_bits(n * 100 / PERCENT)) - 1
                sizes.append(n)
                keys.append(_set_key(hashes))
                masks.append(mask)
                tested.append(int((keep & np.uint64(mask) == 0).sum()))
                marks.append(keep.view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(m) for m in marks])])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(masks, pa.int64()), pa.array(tested, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(marks)))],
                ["doc_id", "n_shingles", "set_key", "mask", "tested", "marks"])


def _whole_sets(rows: DataFrame, first: DataFrame) -> DataFrame:
    """The shingles of the sets in ``first`` (set_key, first_id), read from the document with that id.

    A bit filter of the ids picks the documents, so that no other text moves.
    """
    shared = rows.sparkSession.sparkContext.broadcast(bit_filter.build(first, F.xxhash64("first_id")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(bit_filter.may_hold(shared.value, batch.column(0).to_numpy())))
            for at in range(0, chosen.num_rows, 1024):
                sets = list(text_shingles(chosen.column(1).slice(at, 1024)))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets], pa.int64()), lists], ["set_key", "shingles"])

    hashed = rows.select(F.xxhash64("doc_id").alias("id"), "text")
    return map_batches(hashed, read, "set_key long, shingles array<long>").join(first.select("set_key"), "set_key").dropDuplicates(["set_key"])


def _is_link(both: np.ndarray | int, x: int, y: np.ndarray | int) -> np.ndarray | bool:
    return 100 * both >= PERCENT * (x + y - both)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            keep.append(_is_link(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _sets_of(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    keys, components, sets = rows.values.flatten()
    return keys.to_numpy(), components.to_numpy(), [s.values.to_numpy() for s in sets]


def _root(joined: dict[int, int], node: int) -> int:
    while node in joined:
        joined[node] = joined.get(joined[node], joined[node])
        node = joined[node]
    return node


def _open_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between asking sets and members of a part, as few as connect the same components."""
    for batch in batches:
        links: list[tuple[int, int]] = []
        for asking, members in zip(batch.column(0), batch.column(1), strict=True):
            joined: dict[int, int] = {}
            keys, components, sets = _sets_of(members)
            sizes = np.array([len(s) for s in sets])
            held = np.concatenate(sets)
            order = np.argsort(held, kind="stable")
            held, owner = held[order], np.repeat(np.arange(len(sets)), sizes)[order]
            for key, component, own in zip(*_sets_of(asking), strict=True):
                low, high = np.searchsorted(held, own, "left"), np.searchsorted(held, own, "right")
                if not _is_link(int((high > low).sum()), len(own), len(own)):
                    continue  # the union bounds the overlap with each member of at least this size
                spans = (high - low)[high > low]
                at = np.repeat(low[high > low] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
                both = np.bincount(owner[at], minlength=len(sets))
                found = np.flatnonzero(_is_link(both, len(own), sizes) & (components != component))
                for i in found[np.unique(components[found], return_index=True)[1]]:
                    one, other = _root(joined, int(component)), _root(joined, int(components[i]))
                    if one != other:
                        joined[one] = other
                        links.append((int(key), int(keys[i])))
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _enough_marks(shared: Column, tested: Column, mask: Column) -> Column:
    """Whether a set with so many shared marks among those tested may link."""
    share = PERCENT / 100
    sampled = shared >= share * tested - DEVIATIONS * F.sqrt(share * (1 - share) * tested)
    return F.when(mask == 0, 100 * shared >= PERCENT * tested).otherwise(sampled)


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exact: bool = False) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, the least id reachable over links.

    Null and empty texts have no shingles and link with nothing, not even each
    other.  Rows with equal ids count as documents of their own.  ``exact`` also finds
    the few links that the sampled shingles of step 1 miss.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    marked = materialize(map_batches(
        rows, _mark_sets, f"doc_id {id_type}, n_shingles long, set_key long, mask long, tested long, marks array<long>"))
    marks = marked.select("set_key", "mask", "tested", F.explode("marks").alias("mark"))
    common = marks.groupBy("mark").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high").select("mark")
    tested = F.filter("marks", lambda m: m.bitwiseAND(F.col("mask")) == 0)
    able = materialize(marks.join(common, "mark").groupBy("set_key", "mask", "tested").agg(F.collect_set("mark").alias("marks"))
                       .where(_enough_marks(F.size(tested), F.col("tested"), F.col("mask"))))
    first = marked.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    sets = materialize(_whole_sets(rows, first if exact else first.join(able.select("set_key"), "set_key")))

    near = _ranked(sets)
    leaders = _leaders(able.join(near.select("set_key"), "set_key"))
    links = materialize(_compare(leaders, sets))
    groups = (near.select("set_key").join(connected_components(links).withColumnRenamed("node", "set_key"), "set_key", "left")
              .join(leaders.select(F.col("a").alias("set_key"), F.col("b").alias("leader")), "set_key", "left")
              # Both kinds of groups are named by hashes of sets; the inverted ones keep unlinked sets out of linked groups.
              .select("set_key", F.coalesce("component", "set_key").alias("component"), F.col("component").isNotNull().alias("linked"),
                      F.coalesce("component", F.bitwise_not(F.coalesce("leader", "set_key"))).alias("grp")))
    links = links.union(_links_between(near, sets, groups))

    components = connected_components(links)
    named = components.join(first, F.col("node") == F.col("set_key")).groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = components.join(named, "component").select(F.col("node").alias("set_key"), "component_id")
    return (marked.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left").join(linked, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id")))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    one = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))
    return map_batches(pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y"), _linked, "a long, b long")


def _ranked(sets: DataFrame) -> DataFrame:
    """Sets that can link, with the shingles to find them by: ``asks`` as the smaller set of a link, ``answers`` as the larger.

    Of a set's shingles, ranked by how many sets hold them, a link can miss as
    many as its least overlap allows, so it has one of the next.  Shingles of
    one set come first and match nothing; they only use up the allowance.
    """
    shingles = sets.select("set_key", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ranked = shingles.join(held, "shingle").groupBy("set_key", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("held"))

    def rarest(least: Column) -> Column:
        return F.slice(F.col("held.shingle"), F.lit(1), F.greatest(F.size("held") - F.ceil(least).cast("int") + 1, F.lit(0)))

    smaller = F.col("n") * F.lit(2 * PERCENT) / F.lit(100 + PERCENT)
    larger = F.col("n") * F.lit(PERCENT) / F.lit(100)
    return materialize(ranked.where(F.size("held") >= larger).select("set_key", rarest(smaller).alias("asks"), rarest(larger).alias("answers")))


def _leaders(able: DataFrame) -> DataFrame:
    """Pairs (a, b) of a set and the leading set that shares most of its marks."""
    marks = able.select("set_key", F.explode("marks").alias("mark"))
    leaders = marks.groupBy("mark").agg(F.min_by("set_key", F.xxhash64("set_key")).alias("leader"))
    shared = marks.join(leaders, "mark").where("set_key != leader").groupBy("set_key", "leader").count()
    return materialize(shared.groupBy(F.col("set_key").alias("a")).agg(F.max_by("leader", F.struct("count", "leader")).alias("b")))


def _links_between(near: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between sets of different components."""
    parts = groups.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    placed = materialize(groups.join(parts, "grp").withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts"))).drop("parts"))
    keyed = near.join(placed, "set_key")
    matrix = keyed.select(F.explode("answers").alias("shingle"), F.col("grp").alias("in_grp"), F.col("part").alias("in_part")).distinct()
    asking = keyed.select("set_key", "grp", "linked", F.explode("asks").alias("shingle"))
    # Members of a linked group need no further links among themselves.
    opened = materialize(asking.join(matrix, "shingle").where("grp != in_grp or not linked").select("set_key", "in_grp", "in_part").distinct())
    blocks = opened.groupBy("in_grp", "in_part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    whole = placed.join(sets, "set_key").select("set_key", "grp", "part", F.struct("set_key", "component", "shingles").alias("row"))
    asked = (opened.join(blocks, ["in_grp", "in_part"]).join(whole.select("set_key", "row"), "set_key")
             .groupBy("in_grp", "in_part", F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks")).alias("block")).agg(F.collect_list("row").alias("asking")))
    members = (whole.join(blocks, (F.col("grp") == F.col("in_grp")) & (F.col("part") == F.col("in_part")), "left_semi")
               .groupBy(F.col("grp").alias("in_grp"), F.col("part").alias("in_part")).agg(F.collect_list("row").alias("members")))
    return map_batches(asked.join(members, ["in_grp", "in_part"]).select("asking", "members"), _open_parts, "a long, b long")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents among all stored ones."""
    return similar_components(read_table(spark, folder, "documents"))

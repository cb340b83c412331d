from __future__ import annotations

import zlib
from collections import Counter

from ridepulse.llm.sharding import assign_shards, balanced_tree, with_new_shard
from tests.llm.odd_rows import documents, no_documents

TREE = balanced_tree()
GROWN = with_new_shard(TREE, 8)


def test_slots_sizes_and_checksums(spark):
    docs = documents(spark)
    rows = assign_shards(docs, TREE, GROWN).collect()
    data = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in data)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(no_documents(spark), TREE, GROWN).count() == 0


def test_a_new_shard_takes_rows_only_for_itself(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "'text' as text")
    counts = {(r.shard, r.grown_shard): r["count"] for r in assign_shards(docs, TREE, GROWN).groupBy("shard", "grown_shard").count().collect()}
    assert all(grown in (shard, 8) for shard, grown in counts)
    for shard in range(8):
        assert abs(counts[shard, shard] + counts[shard, 8] - 5000) < 400
    assert abs(sum(n for (_, grown), n in counts.items() if grown == 8) - 40_000 / 9) < 400


def test_a_changed_weight_moves_rows_only_in_its_branch(spark):
    """A heavier region gains rows; no row moves between the other regions."""
    from dataclasses import replace

    tree = balanced_tree(regions=3)
    heavy = replace(tree, branches=(with_new_shard(tree.branches[0], 99, 2.0), *tree.branches[1:]))
    docs = spark.range(5000).selectExpr("id as doc_id", "'text' as text")
    for r in assign_shards(docs, tree, heavy).collect():
        assert r.grown_shard == r.shard or r.grown_shard < 4 or r.grown_shard == 99

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from ridepulse.llm import manifest
from ridepulse.llm.manifest import OpenTree, build_manifest, fold, leaf_digest, siblings
from tests.llm.odd_rows import documents, no_documents


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def brute(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings, level by level."""
    proofs, nodes = [""] * len(leaves), [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[at:at + 8] for at in range(0, len(nodes), 8)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for i in below:
                    proofs[i] += "".join(d for other, (d, _) in enumerate(run) if other != place)
        nodes = [(digest("".join(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


def test_witnesses_of_growing_trees():
    for size in [*range(1, 20), 63, 64, 65, 511, 512, 513, 600]:
        leaves = [digest(str(i)) for i in range(size)]
        tree = OpenTree()
        for leaf in leaves:
            tree.append(leaf)
        root, proofs = brute(leaves)
        assert tree.finish() == root
        assert ["".join(s.before + s.after for s in w) for w in tree.witnesses] == proofs


def check(rows, expected_rows: list[tuple], height: int = 4) -> None:
    """``expected_rows`` holds (group, order, leaf)."""
    groups: dict = {}
    for group, order, leaf in sorted(expected_rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((order, leaf))
    subroots = {group: brute([leaf for _, leaf in members]) for group, members in groups.items()}
    root, above = brute([subroot for subroot, _ in subroots.values()])
    want = Counter()
    for (group, (subroot, proofs)), rest in zip(subroots.items(), above, strict=True):
        want.update((group, order, leaf, proof + rest, subroot, root, root) for (order, leaf), proof in zip(groups[group], proofs, strict=True))
    found = build_manifest(rows, "grp", "place", "digest", height)
    got = found.select("row.grp", "row.place", "leaf", siblings(F.col("witness")), "subroot", "root", fold(F.col("leaf"), F.col("witness")))
    assert Counter(tuple(r) for r in got.collect()) == want


def test_manifest_of_groups_of_many_sizes(spark, monkeypatch):
    """Small blocks, so that the largest group takes three trees one above the other."""
    rng = random.Random(2)
    sizes = {None: 9, "": 1, "a": 600, "é": 8, "z": 64, "~": 65} | {f"g{i}": i % 5 + 1 for i in range(20)}
    rows = [(group, rng.choice([None, *range(1000)]), digest(str(rng.random()))) for group, size in sizes.items() for _ in range(size)]
    frame = spark.createDataFrame(rows, "grp string, place long, digest string")
    check(frame, rows, height=1)
    monkeypatch.setattr(manifest, "BROADCAST_BLOCKS", 2)
    check(frame, rows, height=1)


def test_odd_documents_and_a_changed_one(spark):
    docs = documents(spark)

    def part(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    leaves = docs.select(F.col("lang").alias("grp"), F.col("doc_id").alias("place"),
                         leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("digest"))
    want = [(r.lang, r.doc_id, digest("".join(map(part, (r.doc_id, r.source, r.lang, r.n_chars, r.text))))) for r in docs.collect()]
    check(leaves, want)
    found = build_manifest(leaves, "grp", "place", "digest")
    assert found.where(fold(F.sha2("leaf", 256), F.col("witness")) == F.col("root")).count() == 0
    assert build_manifest(no_documents(spark).withColumn("digest", F.lit("")), "lang", "doc_id", "digest").count() == 0

from __future__ import annotations

import random
import re
from collections import Counter

from ridepulse.llm.components import connected_components
from ridepulse.llm.jaccard_join import similar_components
from tests.llm.odd_rows import documents, no_documents


def shingles(text: str | None) -> frozenset:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute(rows: list[tuple]) -> Counter:
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                parent[root(i)] = root(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return Counter((doc_id, len(sets[i]), least.get(root(i))) for i, (doc_id, _) in enumerate(rows))


def result(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def near_copies() -> list[tuple]:
    """Families of edited copies around the limit, chains of edits, and a passage that unrelated texts share."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    passage = " ".join(word() for _ in range(60))
    texts = []
    for size in (4, 12, 40, 150, 700):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, size // 60 + 1, size // 45 + 1, size // 30 + 1):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
            for _ in range(8):
                base = list(base)
                base[rng.randrange(size)] = word()
                texts.append(" ".join(base).upper())
    texts += [f"{passage} " + " ".join(word() for _ in range(rng.choice((5, 14, 60)))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(similar_components(docs)) == result(similar_components(docs, exact=True)) == brute(rows)


def test_growing_versions_of_a_text(spark):
    rng = random.Random(3)
    texts = [["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(69)] for _ in range(60)]
    rows = list(enumerate(" ".join(text[:size]) for text in texts for size in (54, 60, 69)))
    assert result(similar_components(spark.createDataFrame(rows, "doc_id long, text string"))) == brute(rows)


def test_odd_and_no_rows(spark):
    docs = documents(spark)
    assert result(similar_components(docs)) == brute([(r.doc_id, r.text) for r in docs.collect()])
    assert similar_components(no_documents(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 129), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 131), 100), 200: 200, 201: 200}

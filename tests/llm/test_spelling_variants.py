from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ridepulse.llm import bit_filter, spelling_variants
from ridepulse.llm.spelling_variants import count_words, group_variants, portions
from tests.llm.odd_rows import TEXTS, documents, no_documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def variants(words) -> set[tuple]:
    rows = group_variants(words).collect()
    assert len(rows) == len({r.word for r in rows})
    return {tuple(r) for r in rows}


def test_words_and_their_edits(spark, monkeypatch):
    """Random words over few letters, many of them near each other, with counts that make chains and ties."""
    rng = random.Random(1)
    letters = "abcéÿ×z"
    counts = {"".join(rng.choices(letters, k=rng.randint(1, 9))): 10 ** rng.randint(0, 5) for _ in range(1500)}
    counts |= {"word" * 5000: 1, "word" * 5000 + "s": 10, "aaaaaaaaaa": 2, "aaaaaaaaa": 20, "aaaaaaaaaaa": 200}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = brute(counts)
    assert variants(words) == want
    # A filter that lets everything pass changes nothing.
    monkeypatch.setattr(bit_filter, "build", lambda rows, hashed, bits: np.full((1 << bits) // 8, 255, np.uint8))
    short = {w: n for w, n in counts.items() if len(w) < 100}
    assert variants(spark.createDataFrame(list(short.items()), "word string, n long")) == brute(short)


def test_counts_of_odd_texts(spark, monkeypatch):
    texts = TEXTS + ["Standing STANDING stANDing ÉCOLIERS écoliers", TEXTS[6], "no id here"]
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    want = {(w, n) for w, n in words.items() if len(w) >= 7 and n >= 2}
    docs = documents(spark).select("text", "window").union(spark.createDataFrame([(texts[-3], "x")], "text string, window string"))
    assert {tuple(r) for r in count_words(docs).collect()} == want
    monkeypatch.setattr(spelling_variants, "TABLE_WORDS", 3)
    assert {tuple(r) for r in count_words(docs).collect()} == want


def test_portions_end_between_words(monkeypatch):
    monkeypatch.setattr(spelling_variants, "PORTION", 10)
    for text in filter(None, TEXTS):
        parts = list(portions(text))
        assert "".join(parts) == text
        assert not any(a[-1].isalpha() and b[0].isalpha() and b[0] < "Ā" for a, b in zip(parts, parts[1:]))


def test_no_words(spark):
    assert group_variants(count_words(no_documents(spark))).count() == 0

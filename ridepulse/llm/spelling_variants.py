"""Group spelling variants: rare words that are one edit away from a far more frequent one.

Letters are hashed to a few symbols, which turns words into reduced words.  If
two words differ by one inserted, deleted or replaced letter, then so do their
reduced words, or these are equal.  The neighbourhood of a reduced word is small
enough to be generated in full, which its words' own neighbourhoods are not:

1. Words are counted over all texts, first within each task.
2. Each reduced word's neighbours are generated and joined with the reduced
   words that exist.  Every pair is generated from one end: replacements by a
   higher symbol, and deletions, which stand for the other end's insertions.
3. The words behind a pair are compared as they are written.

Reduced words are kept as 64-bit hashes.  Two that share a hash only add words to
compare.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm import bit_filter
from ridepulse.operators.lineage import materialize

#: A word is a longest run of these.
LETTERS = "A-Za-zÀ-ÿ"
SYMBOLS = 8
#: Characters that are searched for words at once, and distinct words that a task counts before it passes them on.
PORTION, TABLE_WORDS = 1 << 20, 400_000
#: The filter of existing reduced words has 8 bits for each, from 2 MB to 64 MB in all.
FILTER_BITS = (24, 29)

_NO_LETTER = re.compile(f"[^{LETTERS}]")
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def portions(text: str) -> Iterator[str]:
    """A long text in portions that end between words."""
    at = 0
    while at < len(text):
        gap = _NO_LETTER.search(text, at + PORTION)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): words of at least ``min_length`` letters with their number in all texts, if at least ``min_count``.

    A-Z count as a-z.  Null texts hold no words.
    """
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return rows

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                texts = batch.column(0).slice(at, 256).drop_null().to_pylist()
                for portion in portions("\n".join(texts)):
                    seen.update(word.findall(lower_ascii(portion)))
                    if len(seen) > TABLE_WORDS:
                        yield counted()
        yield counted()

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class ReducedWords:
    """The reduced words of a list of words, and their neighbours, as hashes."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.symbols = ((letters * np.uint64(_BASE)) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        self.word = np.repeat(np.arange(len(words)), lengths)
        self.place = np.arange(len(letters)) - starts[self.word]
        powers = np.full(lengths.max(initial=0), _BASE, np.uint64)
        powers[:1] = 1
        self.power = np.cumprod(powers)[self.place]
        self.terms = self.symbols * self.power
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.terms)])
        self.first = self.sums[starts]
        self.keys = self.sums[starts + lengths] - self.first

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(index of a word, hash of a neighbour) in portions; each word is also its own neighbour."""
        yield np.arange(len(self.keys)), self.keys
        # Deleting any of several equal symbols in a row gives the same word.
        new = (self.place == 0) | (self.symbols != np.roll(self.symbols, 1))
        word = self.word[new]
        before = self.sums[:-1][new] - self.first[word]
        yield word, before + (self.keys[word] - before - self.terms[new]) * _BACK
        for up in range(1, SYMBOLS):
            higher = self.symbols + np.uint64(up) <= SYMBOLS
            yield self.word[higher], self.keys[self.word[higher]] + np.uint64(up) * self.power[higher]


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = ReducedWords(batch.column(0).to_pylist()).keys
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of words that differ by one letter, each pair once; ``words`` has word, n and key."""
    bits = int(np.clip(np.ceil(np.log2(8 * max(words.count(), 1))), *FILTER_BITS))
    existing = words.sparkSession.sparkContext.broadcast(bit_filter.build(words, F.col("key"), bits))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                reduced = ReducedWords(batch.column(0).slice(at, 4096).to_pylist())
                for word, near in reduced.neighbours():
                    may = bit_filter.may_hold(existing.value, near)
                    yield pa.RecordBatch.from_arrays([pa.array(reduced.keys[word[may]].view(np.int64)), pa.array(near[may].view(np.int64))],
                                                     ["key", "near_key"])

    pairs = words.select("word").mapInArrow(generate, "key long, near_key long").distinct()
    one = words.select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = words.select(F.col("key").alias("near_key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    return (pairs.join(other, "near_key").join(one, "key").where("key != near_key or a < b")
            .where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms, given (word, form) without circles."""
    chains = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = materialize(chains.join(ahead, "root", "left")
                             .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if chains.where("moved").isEmpty():
            return chains.select("word", "root")
        chains = chains.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``n_near`` counts the words one edit away.  The most frequent of them, among
    equals the first in code point order, is the ``form`` if it is at least
    ``ratio`` times as frequent as the word.  ``root`` is where the forms lead,
    or the word itself.  An empty table gives an empty one.
    """
    words = materialize(words.select("word", "n").mapInArrow(_with_keys, "word string, n long, key long"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = near_words(words).select(ends.alias("end")).groupBy("end.word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("end.near_n"), "end.near")).alias("best"))
    frequent = -F.col("best.col1") >= ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.col1")).alias("form_n")))
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

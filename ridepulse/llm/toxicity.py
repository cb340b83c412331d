"""Score the toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples; the terms that toxic
examples hold far more often than others weigh more than the rest.  An inverted
index of the examples keeps, for each term and block of examples, the highest
weight; blocks whose bound cannot reach the best found so far are skipped, and the
neighbours are exact.  Their votes, weighted by cosine similarity, are calibrated
on the examples themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import byte_words as bw
from ridepulse.llm.samples import held_out, labelled_texts
from ridepulse.operators.batches import map_batches
from ridepulse.sources.tables import read_table

SAMPLE_ROWS = 4000
REJECT = 0.3
NEIGHBOURS = 15
EVIDENCE = 3
BLOCK = 64
#: A term must lie so many standard deviations above chance, in so many toxic examples.
MIN_DEVIATIONS, MIN_TEXTS = 5.0, 4
#: Weight that stands for all words but the telling terms, so that one weak term is not the whole vector, and what these words weigh together.
REST, OTHERS = 4.0, 2.0
#: Blocks opened at first, and terms that examples are put in order by.
FIRST_BLOCKS, ORDER_TERMS = 4, 12
#: Share of the examples that hold a common term, and texts compared with the common terms at once.
COMMON, TEXTS_AT_ONCE = 0.05, 256
#: Ranges of votes, each with a probability of its own.
BINS = 10

_SPACE = np.arange(256) == 32
_VALUES = bw.byte_values(_SPACE)


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case with one space in between; null counts as empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "))


def telling_terms(texts: list[str], labels: list[int]) -> list[str]:
    """Terms that occur in toxic examples far more often than in others, and between different words.

    Copies of one toxic text share all their words; a term that only ever stands
    between the same two words says no more than a single text does.
    """
    counts = (Counter(), Counter())
    for text, label in zip(texts, labels, strict=True):
        counts[int(label)].update(set(text.split()))
    rate = sum(labels) / max(len(labels), 1)
    frequent = {t: n + counts[0][t] for t, n in counts[1].items() if n >= MIN_TEXTS and rate < 1}
    between: dict[str, set] = {t: set() for t, n in frequent.items()
                               if counts[1][t] - n * rate >= MIN_DEVIATIONS * np.sqrt(n * rate * (1 - rate))}
    for text, label in zip(texts, labels, strict=True):
        words = ["", *text.split(), ""] if label else []
        for before, word, after in zip(words, words[1:], words[2:], strict=False):
            if word in between:
                between[word].add((before, after))
    return sorted(t for t, places in between.items() if 2 * len(places) >= counts[1][t] and len(places) >= MIN_TEXTS)


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hash of each word, number of words of each text) of consecutive texts."""
    for _, data, offsets in bw.slices(column):
        starts = bw.word_starts(_SPACE[data], offsets)
        yield bw.word_hashes(data, starts, _VALUES), np.diff(np.searchsorted(starts, offsets))


@dataclass
class Vocabulary:
    """Numbers of the words of the examples, which are known by their hashes.

    Telling terms come first, then the number REST stands for, then the other words.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    telling: int
    size: int

    @classmethod
    def build(cls, texts: list[str], telling: list[str]) -> Vocabulary:
        held = [words for words, _ in _words(pa.array([*texts, " ".join(telling)], pa.large_string()))]
        hashes, times = np.unique(np.concatenate(held), return_counts=True)
        first = np.isin(hashes, held[-1][len(held[-1]) - len(telling):])
        numbers = np.empty(len(hashes), np.int64)
        numbers[np.lexsort((-times, ~first))] = np.arange(len(hashes)) + (np.arange(len(hashes)) >= len(telling))
        return cls(hashes, numbers, len(telling), len(hashes) + 1)

    def count(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(numbers of the known words, how often each stands there) of each text."""
        for words, sizes in _words(column):
            at = np.searchsorted(self.hashes, words).clip(max=max(len(self.hashes) - 1, 0))
            known = self.hashes[at] == words if len(self.hashes) else np.zeros(len(words), bool)
            text = np.repeat(np.arange(len(sizes)), sizes)[known]
            held, times = np.unique(text * self.size + self.numbers[at[known]], return_counts=True)
            bounds = np.searchsorted(held, np.arange(len(sizes) + 1) * self.size)
            for first, end in zip(bounds[:-1], bounds[1:], strict=True):
                yield held[first:end] % self.size, times[first:end]


def text_frequency(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Texts that hold each numbered word; the number that stands for REST has the number of all texts."""
    size, every = vocabulary.value.size, vocabulary.value.telling

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(size, np.int64)
        for batch in batches:
            for terms, _ in vocabulary.value.count(batch.column(0)):
                texts[terms] += 1
            texts[every] += batch.num_rows
        held = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(texts[held])], ["term", "texts"])

    # One row per word, and the words come from the bounded sample.
    counted = map_batches(texts.select("text"), count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    frequency = np.zeros(size)
    frequency[counted["term"].to_numpy()] = counted["texts"].to_numpy()
    return frequency


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class ExampleIndex:
    """Block-max inverted index of labelled examples.

    The examples that hold a term are its postings.  Those in one block of examples form a
    run, and the highest weight of each run is kept.  Terms that more than COMMON of the examples
    hold have a row in ``table`` instead, with their weight in every example.
    """

    ids: list
    labels: np.ndarray
    row_of: np.ndarray
    table: np.ndarray
    runs_of: np.ndarray
    run_block: np.ndarray
    run_highest: np.ndarray
    run_start: np.ndarray
    run_size: np.ndarray
    example: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(cls, ids: list, labels: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> ExampleIndex:
        """Index unit vectors (terms, weights); like ones stand together, so that few blocks hold a term."""
        order = sorted((i for i, v in enumerate(vectors) if len(v[0])), key=lambda i: (vectors[i][0][:ORDER_TERMS].tolist(), i))
        term = np.concatenate([vectors[i][0] for i in order] or [np.zeros(0, np.int64)])
        weight = np.concatenate([vectors[i][1] for i in order] or [np.zeros(0)])
        example = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        common = np.bincount(term, minlength=terms) > COMMON * len(order)
        row_of = np.where(common, np.cumsum(common) - 1, -1)
        table = np.zeros((common.sum(), -(-len(order) // BLOCK) * BLOCK), np.float32)
        often = common[term]
        table[row_of[term[often]], example[often]] = weight[often]
        by_term = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
        term, weight, example = term[by_term], weight[by_term], example[by_term]
        block = example // BLOCK
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        start = np.flatnonzero(new)
        highest = np.maximum.reduceat(weight, start) if len(start) else weight
        return cls([ids[i] for i in order], np.array([labels[i] for i in order], float), row_of, table, np.searchsorted(term[start], np.arange(terms + 1)),
                   block[start], highest, start, np.diff(start, append=len(term)), example, weight)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector, (positions, cosines) of the ``count`` nearest examples with a cosine above zero, nearest first."""
        for at in range(0, len(vectors), TEXTS_AT_ONCE):
            part = vectors[at:at + TEXTS_AT_ONCE]
            asked = np.zeros((len(part), len(self.table)), np.float32)
            for row, (terms, weights) in zip(asked, part, strict=True):
                common = self.row_of[terms] >= 0
                row[self.row_of[terms[common]]] = weights[common]
            for (terms, weights), scores in zip(part, asked @ self.table, strict=True):
                rare = self.row_of[terms] < 0
                yield self._search(terms[rare], weights[rare], scores.astype(float), count)

    def _search(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the rarer terms to the scores of the common ones, in blocks that can hold one of the nearest."""
        first, end = self.runs_of[terms], self.runs_of[terms + 1]
        runs, asked = _ranges(first, end), np.repeat(weights, end - first)
        blocks = self.run_block[runs]
        bounds = scores.reshape(-1, BLOCK).max(axis=1) + np.bincount(blocks, asked * self.run_highest[runs], minlength=len(scores) // BLOCK)
        # First the blocks of the highest bounds, then the others whose bounds pass the least of the best cosines.
        some = np.zeros(len(bounds), bool)
        some[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        least = 0.0
        for chosen in (some, ~some):
            held = (chosen & (bounds >= least))[blocks]
            start, sizes = self.run_start[runs[held]], self.run_size[runs[held]]
            at = _ranges(start, start + sizes)
            if len(at):
                scores += np.bincount(self.example[at], np.repeat(asked[held], sizes) * self.weight[at], minlength=len(scores))
            least = np.partition(scores, -count)[-count] * (1 - 1e-9) if len(scores) >= count else 0.0
        found = np.flatnonzero(scores >= max(least, 1e-12))
        best = found[np.lexsort((found, -scores[found]))][:count]
        return best, scores[best]


@dataclass
class ToxicityModel:
    """Inverse frequencies of the words, the examples, and the calibrated probability of each range of votes."""

    telling: int
    weights: np.ndarray
    index: ExampleIndex | None = None
    calibrated: np.ndarray | None = None
    unknown: float = 0.0

    def vector(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text's unit vector; without a known word it has none."""
        if not len(terms):
            return terms, np.zeros(0)
        values = (1 + np.log(times)) * self.weights[terms]
        at = int(np.searchsorted(terms, self.telling))
        if at < len(terms):
            values[at:] *= OTHERS / np.linalg.norm(values[at:])
        values = np.concatenate([values[:at], [REST], values[at:]])
        return np.concatenate([terms[:at], [self.telling], terms[at:]]), values / np.linalg.norm(values)

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> int:
        """Range of the examples' votes for toxic, weighted by cosine."""
        return min(int(cosines @ self.index.labels[near] / cosines.sum() * BINS), BINS - 1)

    def judge(self, texts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list]]:
        """(probability, ids of the nearest examples) of each text, given the words it holds and how often."""
        for near, cosines in self.index.nearest([self.vector(*held) for held in texts], NEIGHBOURS):
            if len(near):
                yield float(self.calibrated[self.vote(near, cosines)]), [self.index.ids[i] for i in near[:EVIDENCE]]
            else:
                yield self.unknown, []


def fit(examples: list[tuple], vocabulary: Vocabulary, frequency: np.ndarray) -> ToxicityModel:
    """Index the examples (id, text, label) and calibrate the votes, each example judged by the others."""
    ids, texts, labels = zip(*examples, strict=True) if examples else ((), (), ())
    model = ToxicityModel(vocabulary.telling, np.log((1 + frequency[vocabulary.telling]) / (1 + frequency)) + 1)
    vectors = [model.vector(*held) for held in vocabulary.count(pa.array(texts, pa.large_string()))]
    model.index = ExampleIndex.build(ids, labels, vectors, vocabulary.size)
    totals = np.zeros((BINS, 2))
    for doc_id, label, (near, cosines) in zip(ids, labels, model.index.nearest(vectors, NEIGHBOURS + 1), strict=True):
        others = np.array([model.index.ids[i] != doc_id for i in near], bool)
        if others.any():
            totals[model.vote(near[others], cosines[others])] += (label, 1)
    middles = (np.arange(BINS) + 0.5) / BINS
    model.calibrated = np.maximum.accumulate((totals[:, 0] + 2 * middles) / (totals[:, 1] + 2))
    model.unknown = float((sum(labels) + 0.01) / (len(labels) + 1))
    return model


def score_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """One row per input row: doc_id, held_out, score, predicted, evidence (ids of the nearest examples).

    Learns from at most SAMPLE_ROWS different texts with a label that are not held out, so that a
    text with many copies weighs no more than others; word frequencies are those of all documents.
    Null and empty texts, and those without a word of any example, get the share of toxic examples.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), spaced_words(F.col(text_col)).alias("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    sample = labelled_texts(texts, known, "label", SAMPLE_ROWS, distinct=True)
    held = [r[1] for r in sample]
    share = docs.sparkSession.sparkContext.broadcast
    vocabulary = share(Vocabulary.build(held, telling_terms(held, [r[2] for r in sample])))
    model = share(fit(sample, vocabulary.value, text_frequency(texts, vocabulary)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(model.value.judge(vocabulary.value.count(batch.column(1))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in rows], pa.float64()), pa.array([e for _, e in rows], pa.list_(batch.column(0).type))],
                ["doc_id", "score", "evidence"])

    id_type = texts.schema[0].dataType.simpleString()
    scored = map_batches(texts, judge, f"doc_id {id_type}, score double, evidence array<{id_type}>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"), "evidence")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document."""
    return score_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

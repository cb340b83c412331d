"""Score the quality of texts with random-indexing word vectors and a small network.

Every known token has a fixed sparse random vector.  Its word vector adds those
of its neighbours in the training texts.  A document is the mean of its tokens'
vectors; a two-layer network turns it into a probability, whose temperature is
set on training texts that the network has not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.samples import held_out, labelled_texts
from ridepulse.sources.tables import read_table

SAMPLE_ROWS = 6000
ACCEPT = 0.7
SIZE, NONZERO, NEIGHBOURS, MIN_TEXTS = 64, 6, 2, 5
HIDDEN, STEPS, RATE, DECAY = 32, 500, 0.01, 1e-3
ROWS_AT_ONCE = 256
#: Pairs of neighbours, or tokens of a text, whose vectors are held at once.
PAIRS_AT_ONCE = 100_000

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
#: Tokens that stand for a word in capitals, a word equal to the one before, and other unknown tokens.
CAPITALS, AGAIN, RARE_WORD, RARE_SIGN = 0, 1, 2, 3


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature."""

    tokens: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is of good quality."""
        pooled = (np.stack([pool(self.vectors, token_ids(t, self.tokens)) for t in texts]) - self.mean) / self.scale
        return _sigmoid(_forward(self.weights, pooled)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def token_ids(text: str, tokens: dict[str, int]) -> list[int]:
    """Ids of a text's tokens; repeats and capitals have ids of their own."""
    words = TOKEN.findall(text)
    return [AGAIN if word == before else CAPITALS if len(word) > 1 and word.isupper() else
            tokens.get(word) or tokens.get(word.lower()) or (RARE_WORD if word[0].isalnum() else RARE_SIGN)
            for word, before in zip(words, ["", *words], strict=False)]


def frequent_tokens(texts: list[str]) -> list[str]:
    """Tokens in lower case that stand in MIN_TEXTS texts or more.

    Texts are first counted by hash, so that only tokens that may be frequent
    are held in memory.
    """
    def hashes(found: set[str]) -> np.ndarray:
        return np.array([hash(t) & 0xFFFFF for t in found], np.int64)

    def tokens_of(text: str) -> set[str]:
        return {w.lower() for w in TOKEN.findall(text)}

    by_hash = np.zeros(1 << 20, np.int32)
    for text in texts:
        by_hash[hashes(tokens_of(text))] += 1
    seen: Counter = Counter()
    for text in texts:
        found = tokens_of(text)
        seen.update(t for t, n in zip(found, by_hash[hashes(found)], strict=True) if n >= MIN_TEXTS)
    return sorted(t for t, n in seen.items() if n >= MIN_TEXTS)


def pool(vectors: np.ndarray, ids: list[int] | np.ndarray) -> np.ndarray:
    """Mean vector of the tokens; a text without tokens is the zero vector."""
    total = np.zeros(vectors.shape[1])
    for at in range(0, len(ids), PAIRS_AT_ONCE):
        total += vectors[ids[at:at + PAIRS_AT_ONCE]].sum(axis=0)
    return total / max(len(ids), 1)


def word_vectors(texts: list[np.ndarray], size: int, rng: np.random.Generator) -> np.ndarray:
    """Random vector of each token, plus the damped sum of its neighbours' random vectors."""
    index = np.zeros((size, SIZE), np.float32)
    for row in index:
        row[rng.choice(SIZE, NONZERO, replace=False)] = rng.choice([-1.0, 1.0], NONZERO)
    ids = np.concatenate([part for text in texts for part in (text, [-1])] or [[]]).astype(np.int64)
    context = np.zeros_like(index)
    for shift in range(1, NEIGHBOURS + 1):
        for near, far in ((ids[:-shift], ids[shift:]), (ids[shift:], ids[:-shift])):
            pairs, times = np.unique((near * size + far)[(near >= 0) & (far >= 0)], return_counts=True)
            for at in range(0, len(pairs), PAIRS_AT_ONCE):
                token, other = np.divmod(pairs[at:at + PAIRS_AT_ONCE], size)
                starts = np.flatnonzero(np.diff(token, prepend=-1))
                weights = np.log1p(times[at:at + PAIRS_AT_ONCE]).astype(np.float32)
                context[token[starts]] += np.add.reduceat(weights[:, None] * index[other], starts)
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return index / np.sqrt(NONZERO) + context / np.maximum(length, 1e-6)


def _forward(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, bias, second, last = weights
    hidden = np.tanh(x @ first + bias)
    return hidden, hidden @ second + last[0]


def train_network(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Fit the network to probabilities by gradient descent with momentum and scaled steps."""
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1):
        hidden, logit = _forward(weights, x)
        error = (_sigmoid(logit) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + DECAY * weights[0], back.sum(axis=0), hidden.T @ error + DECAY * weights[2], error.sum(keepdims=True)]
        for w, slope, (m, v) in zip(weights, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope ** 2 - v)
            w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit(texts: list[str], labels: list[int], seed: int = 7) -> QualityModel:
    """Train on texts labelled 1 (good) or 0.  Without both labels, every text gets the share of label 1."""
    rng = np.random.default_rng(seed)
    tokens = {token: i for i, token in enumerate(frequent_tokens(texts), start=4)}
    ids = [np.array(token_ids(text, tokens), np.int32) for text in texts]
    vectors = word_vectors(ids, len(tokens) + 4, rng)
    x, y = np.stack([pool(vectors, i) for i in ids]) if ids else np.zeros((0, SIZE)), np.array(labels, float)
    if len(set(labels)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        constant = [np.zeros((SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
        return QualityModel(tokens, vectors, np.zeros(SIZE), np.ones(SIZE), constant, 1.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    calibrate = rng.random(len(y)) < 0.2
    weights = train_network(x[~calibrate], y[~calibrate], rng)
    logit = _forward(weights, x[calibrate])[1]
    choices = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(y[calibrate] == 1, -logit, logit) / t).mean() if len(logit) else 0 for t in choices]
    return QualityModel(tokens, vectors, mean, scale, weights, float(choices[int(np.argmin(loss))]))


def score_texts(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, held_out, score, predicted.  Null texts count as empty and have a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                scores = shared.value.score([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"doc_id {rows.schema[0].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every stored document, learned from a sample of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    sample = labelled_texts(docs, read_table(spark, folder, "labels"), "quality", SAMPLE_ROWS)
    return score_texts(docs, fit([r[1] for r in sample], [r[2] for r in sample]))

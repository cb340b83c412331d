"""Identify the language of texts with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes forwards and backwards and labels every
position with language probabilities.  A document's probabilities pool those of
all its positions.  State starts anew at each word, so a word that occurs often is
read once and counted as often as it stands in the text.  Training goes back
through time, on words of documents with a known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.samples import held_out, labelled_texts
from ridepulse.sources.tables import read_table

SAMPLE_ROWS = 4000
UNKNOWN = "und"
HIDDEN, STEPS, BATCH, RATE = 16, 400, 1024, 0.01
#: Bytes read from one state on; longer words are read in pieces.
PIECE = 24
#: Words that a task remembers, and words read at once.
TABLE_WORDS, READ_WORDS = 200_000, 20_000
ROWS_AT_ONCE = 256


def _cell_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Input rows per byte and recurrent weights, for the gate and the candidate side by side."""
    return {"bytes": rng.normal(0, 0.3, (256, 2 * HIDDEN)).astype(np.float32),
            "gate": rng.normal(0, HIDDEN ** -0.5, (HIDDEN, HIDDEN)).astype(np.float32),
            "state": rng.normal(0, HIDDEN ** -0.5, (HIDDEN, HIDDEN)).astype(np.float32)}


def _step(cell: dict[str, np.ndarray], data: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gate, candidate, next state): the gate says how much of the state the candidate replaces."""
    into = cell["bytes"][data]
    gate = 0.5 * np.tanh(0.5 * (into[:, :HIDDEN] + state @ cell["gate"])) + 0.5
    candidate = np.tanh(into[:, HIDDEN:] + (gate * state) @ cell["state"])
    return gate, candidate, state + gate * (candidate - state)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


@dataclass
class LanguageModel:
    """Languages, the two reading directions, and their weights in each position's label."""

    languages: list[str]
    cells: list[dict[str, np.ndarray]]
    out: list[np.ndarray]
    bias: np.ndarray

    def read_words(self, words: list[bytes]) -> np.ndarray:
        """Sum over each word's positions of the languages' log probabilities."""
        pieces = [(w[at:at + PIECE], i) for i, w in enumerate(words) for at in range(0, len(w), PIECE)]
        pieces.sort(key=lambda p: -len(p[0]))
        sizes = np.array([len(p) for p, _ in pieces])
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join([p for p, _ in pieces]), np.uint8)
        labels = np.tile(self.bias, (len(data), 1))
        reading = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # pieces longer than each step
        for backwards, (cell, out) in enumerate(zip(self.cells, self.out, strict=True)):
            state = np.zeros((len(pieces), HIDDEN), np.float32)
            for step, active in enumerate(reading):
                at = starts[:active] + (sizes[:active] - 1 - step if backwards else step)
                state = _step(cell, data[at], state[:active])[2]
                labels[at] += state @ out
        total = np.zeros((len(words), len(self.languages)))
        np.add.at(total, [i for _, i in pieces], np.add.reduceat(_log_softmax(labels), starts))
        return total


def train(words: list[bytes], labels: list[int], languages: list[str], seed: int = 3) -> LanguageModel:
    """Fit the network to words labelled with their text's language."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, [_cell_weights(rng), _cell_weights(rng)],
                          [np.zeros((HIDDEN, len(languages)), np.float32) for _ in range(2)], np.zeros(len(languages), np.float32))
    if not words:
        return model
    data = np.zeros((len(words), PIECE), np.uint8)
    for row, word in zip(data, words, strict=True):
        row[:len(word[:PIECE])] = np.frombuffer(word[:PIECE], np.uint8)
    sizes, labels = np.array([min(len(w), PIECE) for w in words]), np.array(labels)
    params = [w for cell in model.cells for w in cell.values()] + [*model.out, model.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in params]
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(words), BATCH)
        slopes = _slopes(model, data[chosen], sizes[chosen], labels[chosen])
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for w, slope, (m, v) in zip(params, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return model


def _slopes(model: LanguageModel, data: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean loss over all positions, by going back through time."""
    rows, steps = np.arange(len(data))[:, None], np.arange(sizes.max())
    inside = steps < sizes[:, None]
    mirror = np.where(inside, sizes[:, None] - 1 - steps, steps)  # a position as the other direction counts it
    data = data[:, :len(steps)]
    inputs, passes = (data, data[rows, mirror]), []
    for cell, read in zip(model.cells, inputs, strict=True):
        states, gates, candidates = [np.zeros((len(data), HIDDEN), np.float32)], [], []
        for t in steps:
            gate, candidate, state = _step(cell, read[:, t], states[-1])
            gates.append(gate), candidates.append(candidate), states.append(state)
        passes.append((np.stack(states, axis=1), gates, candidates))
    ahead, behind = passes[0][0][:, 1:], passes[1][0][:, 1:][rows, mirror]
    error = np.exp(_log_softmax(ahead @ model.out[0] + behind @ model.out[1] + model.bias))
    error[rows, steps, labels[:, None]] -= 1
    error *= (inside / inside.sum())[:, :, None]
    found = []
    for cell, read, out, own, (states, gates, candidates) in zip(
            model.cells, inputs, model.out, (error, error[rows, mirror]), passes, strict=True):
        slope = {name: np.zeros_like(w) for name, w in cell.items()}
        back = np.zeros((len(data), HIDDEN), np.float32)
        for t in steps[::-1]:
            before, gate, candidate = states[:, t], gates[t], candidates[t]
            back = back + own[:, t] @ out.T
            to_candidate = back * gate * (1 - candidate ** 2)
            kept = to_candidate @ cell["state"].T
            to_gate = (back * (candidate - before) + kept * before) * gate * (1 - gate)
            slope["state"] += (gate * before).T @ to_candidate
            slope["gate"] += before.T @ to_gate
            np.add.at(slope["bytes"], read[:, t], np.concatenate([to_gate, to_candidate], axis=1))
            back = back * (1 - gate) + kept * gate + to_gate @ cell["gate"].T
        found += slope.values()
    flat = error.reshape(-1, error.shape[-1])
    return [*found, ahead.reshape(-1, HIDDEN).T @ flat, behind.reshape(-1, HIDDEN).T @ flat, flat.sum(axis=0)]


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Train on texts of known language; every language gives as many words, long ones in the pieces that are read at once."""
    names = sorted(set(languages))
    by_language: list[list[bytes]] = [[] for _ in names]
    for text, language in zip(texts, languages, strict=True):
        words = [w for w in text.lower().encode("utf-8", "replace").split() if any(b > 64 for b in w)]
        by_language[names.index(language)] += [w[at:at + PIECE] for w in words for at in range(0, len(w), PIECE)]
    rng = np.random.default_rng(1)
    words, labels = [], []
    for label, known in enumerate(by_language):
        if known:
            words += [known[i] for i in rng.integers(0, len(known), 60_000)]
            labels += [label] * 60_000
    return train(words, labels, names)


class DocumentReader:
    """Pools the labels of all positions of whole texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.table: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(self.model.languages)))

    def read(self, texts: list[str]) -> list[tuple[str, float]]:
        """(language, probability) of each text; ``und`` and 0 without a letter."""
        if len(self.table) > TABLE_WORDS:
            self._forget()
        split = [text.lower().encode("utf-8", "replace").split() for text in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.table]
        self.table.update(zip(new, range(len(self.table), len(self.table) + len(new)), strict=True))
        self.sums = np.concatenate([self.sums, *[self.model.read_words(new[at:at + READ_WORDS]) for at in range(0, len(new), READ_WORDS)]])
        found = []
        for text, words in zip(texts, split, strict=True):
            if not self.model.languages or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
                continue
            pooled = np.exp(_log_softmax(self.sums[[self.table[w] for w in words]].sum(axis=0) / sum(map(len, words))))
            found.append((self.model.languages[int(pooled.argmax())], float(pooled.max())))
        return found


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, held_out, lang_pred, score.  Null texts and those without a letter are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = DocumentReader(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                languages, scores = zip(*reader.read([t or "" for t in part.column(1).to_pylist()]), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(read, f"doc_id {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored document, learned from a sample of those whose language is known."""
    docs = read_table(spark, folder, "documents")
    sample = labelled_texts(docs, docs, "lang", SAMPLE_ROWS)
    return identify(docs, fit([r[1] for r in sample], [r[2] for r in sample]))

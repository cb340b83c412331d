"""Find and mask e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns with checks give the base spans.  Looser patterns propose more
spans, which may overlap: addresses spelled out, national phone numbers, numbers
that run into the next one.  Boosted trees judge these by format and context, and
proposals above a threshold set on held-out examples are added.  Spans are found
and judged by SQL functions.

The trees learn from spans that the strict patterns confirm, as they are and
rewritten in looser forms, each in its real context.  Other proposals may be
personal data too.  Only those that look less like it than nearly all examples do
count as something else; the rest are not used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.boosted_trees import Trees, fit_trees
from ridepulse.llm.expressions import matches
from ridepulse.operators.lineage import materialize
from ridepulse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:int,start:bigint,stop:bigint>>"
#: Documents to learn from, and proposals found in them.
SAMPLE_ROWS, EXAMPLES = 10_000, 200_000
PRECISION = 0.95
#: Share of the examples' forms that may look less like personal data than what counts as something else.
DOUBTFUL = 0.05
#: Numbers that describe a proposal.
FEATURES, HAS_CONTEXT = 10, 7
#: Made-up sentences that are learned from too, for corpora without any confirmed span.
SEEDS = tuple(f"{before} {value}{after}"
              for value in ("+1 (212) 555-0143", "+1 212 555 0143", "+1-212-555-0143", "jo@mail.example.com", "10.20.30.40",
                            "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111")
              for before in ("contact us at", "here it is:", "please use", "and then", "my new one is") for after in (" today", ".", ", thanks", ""))

#: A match can only start where its run of characters does, or where the last match ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}+){1,6}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
CONTEXT = "(?i)mail|contact|phone|tel|call|mobile|card|visa|pay|address|host|server"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    padded = F.concat(F.lit("0"), digits)  # changes no sum, and no digits count as one

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(padded, -i, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(padded)), F.lit(0), add) % 10 == 0


def _confirmed(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
            "card": F.when(size.between(16, 19), passes_luhn(_digits(value))).otherwise(F.lit(False)), "phone": size.between(8, 15)}[kind]


def _found(text: Column, patterns: dict[str, str], kind: str) -> Column:
    possible = text.rlike(r"@|\((?:at|dot)\)|\[(?:at|dot)\]") if kind == "email" else F.contains(text, F.lit("+")) if patterns[kind].startswith(r"\+") else text.rlike("[0-9]")
    return F.when(possible, matches(text, patterns[kind])).otherwise(F.array().cast("array<struct<start:bigint,stop:bigint,value:string>>"))


def strict_spans(text: Column, kind: str) -> Column:
    """Checked matches of one kind, leftmost first and without overlaps."""
    kept = F.filter(_found(text, STRICT, kind), lambda m: _confirmed(kind, m["value"]))
    return F.transform(kept, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))


def proposals(text: Column, kind: str) -> Column:
    """Loose matches of one kind with their format and context as numbers.

    What says nothing about a kind is 0 for it: the digits in an address, or whether a phone number passes as a card.
    """
    none = F.lit(0)

    def described(m: Column) -> Column:
        value, start = m["value"], m["start"].cast("int")
        before = F.substring(text, F.greatest(start - 24, F.lit(0)) + 1, F.least(start, F.lit(24)))
        after = F.substring(text, m["stop"].cast("int") + 1, F.lit(2))
        numbers = [F.lit(KINDS.index(kind)), F.length(_digits(value)) if kind in ("card", "phone") else none, F.contains(value, F.lit(" ")),
                   none if kind == "email" else value.rlike("[.-]"), value.rlike(r"[\[(]"), F.startswith(value, F.lit("+")),
                   passes_luhn(_digits(value)) if kind == "card" else none, before.rlike(CONTEXT), before.rlike(r"[\w.-]$"), after.rlike(r"^\w")]
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop"),
                        F.array(*[n.cast("int").cast("double") for n in numbers]).alias("features"))

    return F.transform(_found(text, LOOSE, kind), described)


@dataclass
class SpanModel:
    """Trees that judge proposals, and the probability that each kind must reach."""

    trees: Trees
    thresholds: tuple[float, ...]


def _loosened(kind: str, value: Column) -> Column:
    """A confirmed value as people also write it; a phone number without separators becomes empty."""
    if kind == "email":
        return F.concat(F.substring_index(value, "@", 1), F.lit(" (at) "), F.replace(F.substring_index(value, "@", -1), F.lit("."), F.lit(" (dot) ")))
    return F.regexp_replace(value, r"^\+[0-9]+[ .-]*", "") if kind == "phone" else value


def _examples(texts: DataFrame) -> DataFrame:
    """(features, confirmed) of proposals: those at confirmed spans, as found and rewritten, and those that touch none."""
    text = F.col("text")
    spans = texts.select("text", F.concat(*[strict_spans(text, k) for k in KINDS]).alias("spans"))
    # Outer explodes: the inner ones add filters that would search all documents before the sample is taken.
    around = spans.select("text", F.explode_outer("spans").alias("s")).select(
        "s.kind", F.substring(text, F.greatest(F.col("s.start") - 30, F.lit(0)).cast("int") + 1, F.least("s.start", F.lit(30)).cast("int")).alias("before"),
        F.substring(text, F.col("s.start").cast("int") + 1, (F.col("s.stop") - F.col("s.start")).cast("int")).alias("value"),
        F.substring(text, F.col("s.stop").cast("int") + 1, F.lit(10)).alias("after"))
    found = []
    for number, kind in enumerate(KINDS):
        forms = F.explode_outer(F.array_distinct(F.array("value", _loosened(kind, F.col("value"))))).alias("value")
        written = around.where(F.col("kind") == number).select("before", forms, "after").select(
            F.length("before").alias("start"), F.length("value").alias("size"), F.concat("before", "value", "after").alias("text"))
        there = F.filter(proposals(text, kind), lambda p: (p["start"] == F.col("start")) & (p["stop"] == F.col("start") + F.col("size")))
        found.append(written.select(F.explode_outer(there).alias("p"), F.lit(True).alias("confirmed")))
    free = F.filter(F.concat(*[proposals(text, k) for k in KINDS]),
                    lambda p: ~F.exists("spans", lambda s: (s["start"] < p["stop"]) & (p["start"] < s["stop"])))
    rows = spans.select(F.explode_outer(free).alias("p"), F.lit(False).alias("confirmed"))
    for more in found:
        rows = rows.union(more)
    return rows.select("p.features", "confirmed")


def fit_proposals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SpanModel:
    """Learn from at most EXAMPLES proposals in at most SAMPLE_ROWS documents, chosen by hash, and in SEEDS."""
    chosen = docs.select(F.col(id_col).alias("id")).where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    # At most SAMPLE_ROWS ids are broadcast.
    texts = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text").union(
        docs.sparkSession.createDataFrame([(seed,) for seed in SEEDS], "text string")))
    examples = _examples(texts).where("features is not null").orderBy(F.xxhash64("features"), "features", "confirmed").limit(EXAMPLES)
    rows = [(r.features, r.confirmed) for r in examples.collect()]
    x, known = np.array([f for f, _ in rows]).reshape(len(rows), FEATURES), np.array([c for _, c in rows], bool)
    # Personal data stays so next to a telling word, so each known example counts with one too.
    told = x[known].copy()
    told[:, HAS_CONTEXT] = 1
    return _fit(np.concatenate([x[known], told]), x[~known])


def _probability(trees: Trees, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-trees.log_odds(x)))


def _fit(known: np.ndarray, other: np.ndarray) -> SpanModel:
    """Trees that tell the known examples from those of the others that are unlike them.

    A first model tells known from other.  What it gives to known examples that it
    has not seen shows what personal data can get at least.
    """
    learn, test = known[::2], known[1::2]

    def fitted(rest: np.ndarray) -> Trees:
        return fit_trees(np.concatenate([learn, rest]), np.repeat([1.0, 0.0], [len(learn), len(rest)]))

    first = fitted(other)
    forms = np.unique(test, axis=0)  # a rare form counts as much as a common one
    seen, likely = _probability(first, forms), _probability(first, other)
    unlike = np.zeros(len(other), bool)
    for kind in range(len(KINDS)):
        if (examples := forms[:, 0] == kind).any():
            unlike |= (other[:, 0] == kind) & (likely < np.quantile(seen[examples], DOUBTFUL, method="lower"))
    rest = other[unlike]
    trees = fitted(rest[::2])
    x, confirmed = np.concatenate([test, rest[1::2]]), np.repeat([1.0, 0.0], [len(test), len(rest[1::2])])
    p = _probability(trees, x)
    return SpanModel(trees, tuple(_threshold(p[x[:, 0] == kind], confirmed[x[:, 0] == kind]) for kind in range(len(KINDS))))


def _threshold(probability: np.ndarray, confirmed: np.ndarray) -> float:
    """A limit, one half at least, above which PRECISION of the proposals are confirmed; 2 if there is none.

    It lies midway between the last proposal above it and the next one below.
    """
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(confirmed[order]) / np.arange(1, len(order) + 1)
    last = np.append(np.diff(probability[order]) != 0, True) if len(order) else np.zeros(0, bool)
    good = np.flatnonzero((right >= PRECISION) & last & (probability[order] >= 0.5))
    if not len(good):
        return 2.0
    above, below = np.append(probability[order], 0.0)[good[-1]:good[-1] + 2]
    return max(0.5, float(above + below) / 2)


def find_spans(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, text, base and added spans, each by kind and start.

    Positions count code points, stops are exclusive.  Null texts count as empty.
    Added spans do not touch base spans, nor added spans of an earlier kind.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with_base = rows.select("doc_id", "text", F.concat(*[strict_spans(text, k) for k in KINDS]).alias("base"))

    def apart(taken: Column):
        return lambda p: ~F.exists(taken, lambda t: (t["start"] < p["stop"]) & (p["start"] < t["stop"]))

    limits = F.array(*[F.lit(t) for t in model.thresholds])
    likely = {}
    for kind in KINDS:
        free = F.filter(proposals(text, kind), apart(F.col("base")))
        chosen = F.filter(free, lambda p: model.trees.probability(p["features"]) >= limits[p["kind"]])
        spans = F.transform(chosen, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["stop"].alias("stop")))
        likely[kind] = F.when(text.rlike("[0-9]|@|[(\\[]at[)\\]]"), spans).otherwise(F.array().cast(SPANS))
    judged = with_base.select("*", *[spans.alias(kind) for kind, spans in likely.items()])
    added = [F.filter(kind, apart(F.concat(*KINDS[:k]))) if k else F.col(kind) for k, kind in enumerate(KINDS)]
    return judged.select("doc_id", "text", "base", F.concat(*added).alias("added"))


def mask_text(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by the kind in brackets."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        parts = F.concat(done["parts"], F.array(F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), names[s["kind"]]))
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.when(s["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, finish)).otherwise(text)


def _as_text(spans: Column) -> Column:
    ordered = F.sort_array(spans)
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["stop"])), ",")


def span_report(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Counts of base spans by kind, their digest, and all spans as text."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(len(KINDS))]
    counts = [(F.size("base") - rest).cast("long").alias(f"n_{kind}") for rest, kind in zip(counts, KINDS, strict=True)]
    return find_spans(docs, model).select("doc_id", *counts, F.sha2(_as_text(F.col("base")), 256).alias("base_sha256"),
                                          _as_text(F.concat("base", "added")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document."""
    docs = read_table(spark, folder, "documents")
    return span_report(docs, fit_proposals(docs))

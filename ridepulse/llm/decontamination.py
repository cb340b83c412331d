"""Find benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders,
other words lose case and punctuation.  Windows of a template are hashed and
joined with the benchmark's windows; those with few plain words must agree in
their own words.  A name of several words is one placeholder.  A matched window still holds its own
values, the slots.  A question counts as found when more than half of its windows
stand at one place, so that a stock phrase is not enough, and one value in it
always stands for the same value in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import bit_filter
from ridepulse.llm import byte_words as bw
from ridepulse.operators.batches import map_batches
from ridepulse.operators.lineage import materialize
from ridepulse.sources.tables import read_table

WINDOW = 8
#: Plain words of a window that may have other values.  Questions of fewer words must be sentences of their own.
LITERALS = 5
#: A question is found when more than this share of its windows is.
SHARE = 0.5
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years percent dollar dollars cent cents euro euros pound pounds").split()

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER_OR_DIGIT = _DIGIT | _UPPER
_LETTER_OR_DIGIT[97:123] = True
_LETTER_OR_DIGIT[128:] = True
_POINT = np.zeros(256, dtype=bool)
_POINT[[44, 46]] = True
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[10, 33, 46, 58, 63]] = True
_VALUES = bw.byte_values(~(_LETTER_OR_DIGIT | _POINT))
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return bw.word_hashes(data, bw.word_starts(data == 32, np.array([0, len(data)])), _VALUES)


_UNIT_HASHES = np.sort(_hashes_of(UNITS))


def template_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(own hash of each word, its hash in the template, whether it opens a sentence, first word of each text and the end).

    Names with only spaces in between count as one word.
    """
    digit = _DIGIT[data]
    inside = _LETTER_OR_DIGIT[data]
    inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]  # 1,000.5 is one word
    starts = bw.word_starts(~inside, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), bounds
    up, down = bw.powers(len(data))
    own = bw.mix(np.add.reduceat(np.where(inside, _VALUES[data], np.uint64(0)) * up, starts) * down[starts])
    number = np.maximum.reduceat(digit, starts)
    second = np.minimum(starts + 1, len(data) - 1)
    ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data] & ~inside)])[starts]
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = ends[1:] > ends[:-1]
    opens[bounds[:-1][bounds[:-1] < len(starts)]] = True
    name = _UPPER[data[starts]] & ~_UPPER[data[second]] & ~opens
    unit = np.zeros(len(starts), dtype=bool)
    unit[1:] = number[:-1] & (_UNIT_HASHES[np.searchsorted(_UNIT_HASHES, own[1:]).clip(max=len(_UNIT_HASHES) - 1)] == own[1:])
    name &= ~number & ~unit
    signs = np.cumsum(~inside & (data != 32))[starts]
    first = np.ones(len(starts), dtype=bool)
    first[1:] = ~(name[1:] & name[:-1] & (signs[1:] == signs[:-1]))
    kept = np.flatnonzero(first)
    within = np.arange(len(starts)) - np.repeat(kept, np.diff(kept, append=len(starts)))
    own = np.add.reduceat(own * up[within], kept)
    return own, np.select([number[kept], unit[kept], name[kept]], [NUMBER, UNIT, NAME], own), opens[kept], np.searchsorted(starts[kept], offsets)


def template_windows(texts: DataFrame, id_col: str, text_col: str, only: np.ndarray | None = None,
                     forms: list[tuple[int, bool]] | None = None) -> DataFrame:
    """Rows (id, position, windows of the text, size, exact, window hash, own words, template words) of the windows of each text.

    Windows are hashed by their template, or if ``exact`` by their own words.
    Those of a question have WINDOW words, or all words of a shorter question, and
    are exact if fewer than LITERALS words are plain.  With ``forms``, the pairs
    (size, exact) to look for, windows of these sizes start at every word, but those
    of fewer than LITERALS words only where they are whole sentences.  ``only`` is a bit filter of window hashes; others are left out.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(only) if only is not None else None
    wanted = [(size, exact) for size in range(1, WINDOW + 1) for exact in (False, True)] if forms is None else forms

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in bw.slices(batch.column(1)):
                own, template, opens, bounds = template_words(data, offsets)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                at, words_in = np.arange(len(own)), np.diff(bounds)[text]
                opens = np.append(opens, True)
                plain = np.concatenate([[0], np.cumsum(template > UNIT)])
                for size, exact in wanted:
                    keep = at + size <= bounds[1:][text]
                    if size < LITERALS:
                        end = np.minimum(at + size, len(own))
                        keep &= opens[:-1] & (opens[end] | (end == bounds[1:][text]))
                    telling = plain[np.minimum(at + size, len(own))] - plain[at] >= LITERALS
                    if forms is None:
                        keep &= (telling != exact) & ((size == WINDOW) | (words_in == size))
                    elif not exact:
                        keep &= telling
                    hashes = bw.window_hashes(own if exact else template, size)
                    if shared is not None:
                        keep &= bit_filter.may_hold(shared.value, hashes)
                    found = np.flatnonzero(keep)
                    if not len(found):
                        continue
                    lists = pa.array(np.arange(len(found) + 1) * size, pa.int32())
                    inner = (found[:, None] + np.arange(size)).ravel()
                    words = [pa.ListArray.from_arrays(lists, pa.array(x[inner].view(np.int64))) for x in (own, template)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + text[found])), pa.array(found - bounds[:-1][text[found]], pa.int64()),
                         pa.array(words_in[found] - size + 1, pa.int64()), pa.array(np.full(len(found), size), pa.int32()), pa.array(np.full(len(found), exact)),
                         pa.array(hashes[found].view(np.int64)), *words], ["id", "position", "total", "size", "exact", "window", "own", "template"])

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, windows, f"id {rows.schema[0].dataType.simpleString()}, position long, total long, size int, exact boolean, window long, "
                                    "own array<long>, template array<long>")


def find_questions(docs: DataFrame, questions: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark question found in it.

    Columns: doc_id, item_id, windows (question windows found, more than SHARE of all), changed_slots
    (values that differ).  Null and empty texts match nothing; repeated rows
    count once; questions with fewer than LITERALS words are found where they are whole sentences.
    """
    asked = materialize(template_windows(questions, item_id, item_text).dropDuplicates(["id", "position", "window"]))
    # At most two forms for each size up to WINDOW.
    forms = sorted(tuple(r) for r in asked.select("size", "exact").distinct().collect())
    found = template_windows(docs, doc_id, doc_text, bit_filter.build(asked, F.col("window")), forms).alias("d")
    words = F.arrays_zip(F.col("q.own").alias("asked"), F.col("d.own").alias("given"), F.col("q.template").alias("kind"))
    slots = F.transform(F.filter(words, lambda x: x["kind"].between(1, 3)), lambda x: F.struct(x["asked"].alias("asked"), x["given"].alias("given")))
    same = F.when(F.col("q.exact"), F.col("d.own") == F.col("q.own")).otherwise(F.col("d.template") == F.col("q.template"))
    pairs = (found.join(asked.alias("q"), (F.col("d.window") == F.col("q.window")) & (F.col("d.exact") == F.col("q.exact")) & same)
             .select(F.col("d.id").alias("doc_id"), F.col("q.id").alias("item_id"), F.col("q.position").alias("position"), "q.total",
                     (F.col("d.position") - F.col("q.position")).alias("shift"), slots.alias("slots")))
    # A question found at one place has one shift, so its slots are as many as its words at most.
    values = F.array_distinct(F.flatten(F.collect_set("slots")))
    places = (pairs.groupBy("doc_id", "item_id", "shift").agg(F.count_distinct("position").alias("windows"), F.max("total").alias("total"), values.alias("slots"))
              .where(F.col("windows") > SHARE * F.col("total"))
              .where(F.size("slots") == F.size(F.array_distinct("slots.asked"))))
    changed = F.size(F.filter("slots", lambda x: x["asked"] != x["given"]))
    return (places.groupBy("doc_id", "item_id")
            .agg(F.max("windows").alias("windows"), F.min_by(changed, -F.col("windows")).alias("changed_slots")))


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in the stored documents."""
    return find_questions(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

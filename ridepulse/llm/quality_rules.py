"""Quality rules with thresholds learned per language and source.

Counts of words, symbols, repeated lines and repeated word windows describe
each text.  Mergeable quantile sketches of their rates per language and source
give each group its own limits, which are joined back to the documents.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.expressions import bind, total
from ridepulse.operators.lineage import materialize
from ridepulse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Rates with limits, and how far a rate may pass its group's usual range in any case.
RATES = {"symbol_rate": 0.1, "repeat_rate": 0.1, "dup_line_rate": 0.2, "upper_rate": 0.1, "mean_word": 2.0}
#: Quartile distances beyond the upper quartile at which a rate is an outlier.
SPREADS = 3.0
#: Rows of a group whose own limits weigh as much as those of its language; the more rows, the more its own weigh.
EVEN_ROWS = 20


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, "")).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that a text has at least twice."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda p: F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                                                | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))))
        return bind(F.sort_array(F.transform(twice, lambda x: x["i"])), lambda at: total(
            F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))).cast("long"))))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    return bind(bind(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """Counts of each text.  Null and empty texts have no words; repeated rows are counted each."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: _without(line, SPACES) > 0)
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), text.alias("text"))
            .select("doc_id", "lang", "source", _without(F.col("text"), SPACES).alias("word_chars"),
                    (F.length("text") - _without(F.col("text"), SYMBOLS)).alias("n_symbols"),
                    (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]", ""))).cast("long").alias("n_upper"),
                    bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                                   (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
                    bind(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.struct(
                        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("words"))
            .select("doc_id", "lang", "source", "word_chars", "n_symbols", "n_upper", "lines.*", "words.*"))


def _rates(counts: DataFrame) -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_rate": F.col("n_symbols") / words,
        "repeat_rate": F.col("n_repeat_words") / words,
        "dup_line_rate": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "upper_rate": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
        "mean_word": F.col("word_chars") / words,
    }


def _limit(sketch: Column, slack: float) -> Column:
    """Upper limit of a rate: its upper quartile, some quartile distances, and the slack."""
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + F.lit(SPREADS) * (high - low) + F.lit(slack)


def learned_limits(rated: DataFrame) -> DataFrame:
    """One row per language and source with the upper limit of each rate.

    Sketches per source are merged into those of the language.  A source's limits lie between its
    own and those of the language, nearer to its own the more rows it has.
    """
    sketches = materialize(rated.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]))
    languages = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATES])
    joined = sketches.alias("s").join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    own = F.col("n") / (F.col("n") + EVEN_ROWS)
    return joined.select("s.lang", "s.source", *[
        (own * _limit(F.col(r), slack) + (1 - own) * _limit(F.col(f"lang_{r}"), slack)).alias(f"max_{r}") for r, slack in RATES.items()])


def apply_rules(docs: DataFrame, **columns: str) -> DataFrame:
    """One row per input row: counts, ``base_failed`` for texts that are too short or repetitive, and ``kept``.

    A document is kept if it passes the base rule and no rate is above the
    limit learned for its language and source.  Rows with a null language or
    source form groups of their own.
    """
    counts = text_counts(docs, **columns)
    rated = materialize(counts.withColumns(_rates(counts)))
    limits = learned_limits(rated).alias("m")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    outlier = F.lit(False)
    for rate in RATES:
        outlier = outlier | (F.col(rate) > F.col(f"max_{rate}"))
    return (rated.alias("r").join(limits, F.col("r.lang").eqNullSafe(F.col("m.lang")) & F.col("r.source").eqNullSafe(F.col("m.source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    (~failed & ~F.coalesce(outlier, F.lit(False))).alias("kept")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    return apply_rules(read_table(spark, folder, "documents"))

"""Documents made up for the tests: nulls, empty and long texts, repeated rows, odd characters, a clashing column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROSE = "the river ran slowly past the old mill and nobody in the village could say how long it had been standing there"
TEXTS: list[str | None] = [
    None, "", " ", "\n\n", "a", "one two three four", PROSE, PROSE, f"{PROSE} now", "  leading and  double   spaces ",
    "tab\tand\r\nline\x0bfeeds\x0c", "naïve café ñandú 東京 😀 \x00 ▁mark", "no break spaces\x85here",
    "la la la la la la la la la la", "x " * 3000, "word" * 5000, "same line\nsame line\nother\nsame line\n",
    " ".join(f"w{i}" for i in range(4000)), "ends with space ", "</turn>\n<turn user>", r"<\/turn> \\ <turn",
]


def documents(spark: SparkSession) -> DataFrame:
    rows = [(i, text, [None, "en", "fr"][i % 3], ["a", "b", None][i % 3], i, "x") for i, text in enumerate(TEXTS)]
    rows += [rows[6], (None, "no id here", "en", "a", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, window string")


def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark).limit(0)

"""Render conversations as training text that a parser turns back into the same turns.

A turn is written as ``<turn ROLE>TEXT</turn>``.  The rendered text is parsed again and compared with the source turns; where they differ,
because a text holds such marks itself, the texts are escaped and the result is
compared once more.  Escaping puts a backslash after the ``<`` of every mark, also
of marks that are already escaped, so it can always be undone.  Everything is
built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.expressions import bind, sums_before

END = "</turn>"
TRAINED_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def render(turns: Column, escaped: bool) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<turn "), F.url_encode(t["role"]), F.lit(">"), escape(t["text"]) if escaped else t["text"], F.lit(END))), "")


def pieces(formatted: Column) -> Column:
    """The marked turns of a rendered text: (encoded role, escaped text, start of the text)."""
    def read(parts: Column) -> Column:
        starts = sums_before(F.transform(parts, lambda p: F.length(p).cast("long") + len(END)))
        return bind(starts, lambda at: F.transform(parts, lambda p, i: bind(
            F.regexp_extract(p, "^<turn ([^>]*)>", 1), lambda role: F.struct(
                role.alias("role"), F.substring(p, F.length(role) + 8, F.length(p)).alias("text"),
                (F.get(at, i) + F.length(role) + 7).alias("start")))))

    return bind(F.split(formatted, END, -1), lambda all_parts: bind(F.slice(all_parts, F.lit(1), F.size(all_parts) - 1), read))


def parse(formatted: Column) -> Column:
    """The turns (role, text) that a rendered text stands for."""
    return F.transform(pieces(formatted), lambda p: F.struct(F.try_url_decode(p["role"]).alias("role"), unescape(p["text"]).alias("text")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, formatted text, loss_spans, exact.

    Turns go by number, then role and text; null numbers come first, null roles
    and texts count as empty, repeated rows stay.  ``loss_spans`` holds (start,
    stop) of the assistant's texts in code points of ``formatted``.  ``exact``
    says that parsing gives the source turns.  A conversation becomes one text,
    so its turns meet in one task.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    source = grouped.select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    formatted = bind(render(F.col("turns"), False), lambda plain: F.when(parse(plain) == F.col("turns"), plain)
                     .otherwise(render(F.col("turns"), True)))
    spans = F.transform(F.filter("pieces", lambda p: p["role"] == TRAINED_ROLE), lambda p: F.struct(
        p["start"].alias("start"), (p["start"] + F.length(p["text"])).alias("stop")))
    return (source.select("conv_id", "turns", formatted.alias("formatted"))
            .select("conv_id", "formatted", (parse(F.col("formatted")) == F.col("turns")).alias("exact"), pieces(F.col("formatted")).alias("pieces"))
            .select("conv_id", "formatted", spans.alias("loss_spans"), "exact"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained texts, read back from the formatted conversations."""
    text = F.col("formatted")
    trained = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(text, (s["start"] + 1).cast("int"), (s["stop"] - s["start"]).cast("int")))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(turns).select("conv_id", parse(text).alias("turns"), trained.alias("trained"), F.length(text).alias("chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.col("chars").cast("long").alias("formatted_chars")))

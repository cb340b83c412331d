"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a quarter, by the checksum of its id.  Null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id",
                   text_col: str = "text", distinct: bool = False) -> list[tuple]:
    """At most ``rows`` rows (id, text, label) of labelled documents that are not held out.

    Which ones depends only on the hash of their ids.  The ids are chosen first,
    so that only the texts of the sample move.  With ``distinct``, copies of a
    text count as one document with the label that most of them have.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label is not null")
    known = known.where(~held_out(F.col("id"))).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keys = ["id"]
    if distinct:
        keys, texts = ["id", "copy"], texts.withColumn("copy", F.xxhash64("text"))
        known = (known.join(texts.select(keys), "id").groupBy("copy")
                 .agg(F.min_by("id", F.xxhash64("id")).alias("id"), F.mode("label", True).alias("label")))
    chosen = known.orderBy(F.xxhash64("id"), *keys).limit(rows)
    # At most ``rows`` pairs of id and label are broadcast.
    found = texts.join(F.broadcast(chosen), keys)
    found = found.dropDuplicates(keys) if distinct else found
    return sorted((tuple(r) for r in found.select("id", "text", "label").collect()), key=lambda r: (str(r[0]), r[1]))

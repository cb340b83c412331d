"""Prepare a text corpus for training in five stages.

Toxic documents go, one document of each group of similar ones stays, documents
with benchmark questions go, personal data is masked, and what is left is
encoded.  Each stage takes the documents that its predecessor kept, with the
columns of ``documents``, and is written before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import decontamination, jaccard_join, personal_data, piece_tokens, toxicity
from ridepulse.operators.lineage import shared_folder
from ridepulse.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents judged toxic by their nearest labelled examples."""
    scored = toxicity.score_texts(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scored.where("predicted = 1"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of similar ones."""
    return _without(docs, jaccard_join.similar_components(docs).where("component_id < doc_id"))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark question."""
    return _without(docs, decontamination.find_questions(docs, read_table(spark, sf_dir, "benchmark")))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = personal_data.find_spans(rows, personal_data.fit_proposals(docs), id_col="row")
    masked = found.select("doc_id.*", personal_data.mask_text(F.col("text"), F.concat("base", "added")).alias("masked"))
    text = F.when(F.col("text").isNotNull(), F.col("masked"))
    return masked.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    rows = docs.select(F.struct("doc_id", "lang", "source", "text").alias("row"), "text")
    encoded = piece_tokens.encode_texts(rows, piece_tokens.read_model(), id_col="row")
    ids = F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(F.split("ids", ",").cast("array<int>"))
    return encoded.select("doc_id.doc_id", "doc_id.lang", "doc_id.source", "n_tokens", ids.alias("ids"),
                          (F.coalesce("doc_id.text", F.lit("")) == F.col("decoded")).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark questions", drop_leaked),
    ("personal data", mask_personal),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written to the session's shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

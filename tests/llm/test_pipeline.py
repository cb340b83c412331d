"""Each stage of the pipeline on odd rows, and on a text made up for it."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from ridepulse.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.odd_rows import PROSE, documents, no_documents

STAGES = dict(corpus_pipeline.STAGES)
FOLDER = "sf0.001"


def apply(spark, stage: str, docs):
    return STAGES[stage](spark, docs, data_dir(FOLDER))


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def added(spark, docs, text: str):
    return docs.union(spark.createDataFrame([(900, text, "en", "a", len(text), "x")], docs.schema))


@pytest.mark.parametrize("stage", STAGES)
def test_no_rows(spark, stage):
    assert apply(spark, stage, no_documents(spark)).count() == 0


def test_toxic_documents_go_and_clean_ones_stay(spark):
    folder = data_dir("sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    kept = STAGES["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    gone = {r.doc_id for r in docs.select("doc_id").exceptAll(kept.select("doc_id")).collect()}
    assert len(gone & toxic) > 0.5 * len(toxic) and len(gone - toxic) < 0.05 * docs.count()


def test_one_of_similar_documents_stays(spark):
    docs = documents(spark)
    kept = apply(spark, "similar documents", docs)
    # 7 and 8 repeat the text of 6, whose row stands there twice
    assert rows(kept) == rows(docs.where("doc_id is null or doc_id not in (7, 8)"))


def test_documents_with_questions_go(spark):
    docs = documents(spark)
    question = read_table(spark, data_dir(FOLDER), "benchmark").where("text is not null").first().text
    assert rows(apply(spark, "benchmark questions", added(spark, docs, f"{PROSE}. {question} {PROSE}"))) == rows(docs)


def test_personal_data_is_masked(spark):
    docs = documents(spark)
    found = apply(spark, "personal data", added(spark, docs, "write to jo@example.org today"))
    assert found.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in found.collect()}
    assert found.count() == docs.count() + 1 and texts[0] == (None, None) and texts[6] == (PROSE, len(PROSE))
    assert "jo@example.org" not in texts[900][0] and texts[900][0].startswith("write to ")


def test_texts_are_encoded(spark):
    docs = documents(spark)
    found = apply(spark, "encoding", docs).collect()
    assert len(found) == docs.count() and all(len(r.ids) == r.n_tokens for r in found)
    assert all(r.restored for r in found if r.doc_id in (0, 1, 4, 5, 6))

"""Classifiers on texts made up for the tests; accuracy counts on texts they have not seen."""

from __future__ import annotations

import random
import zlib

import numpy as np

from ridepulse.llm import language_id, quality_classifier, toxicity
from ridepulse.llm.samples import held_out, labelled_texts
from tests.llm.odd_rows import documents, no_documents

RNG = random.Random(1)
WORDS = {"xx": "ab cade fig hij kole mun".split(), "yy": "zu vrot wex qir tzol yp".split()}


def text(lang: str, extra: str = "") -> str:
    words = ["".join(RNG.choices(WORDS[lang], k=RNG.randint(1, 3))) for _ in range(60)]
    for word in extra.split():
        words[RNG.randrange(60)] = word
    return " ".join(words)


def corpus(spark):
    rows = []
    for i in range(900):
        toxic, good = i % 5 == 0, i % 3 > 0
        body = text("xx" if i % 2 else "yy", " ".join(RNG.sample(["vile", "scorn", "wretch", "spite"], 3)) if toxic else "")
        rows.append((i, body if good else body.replace(" ", "### "), "xx" if i % 2 else "yy", int(toxic), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    return docs.select("doc_id", "text", "lang"), docs.select("doc_id", "toxic", "quality"), {r[0]: r for r in rows}


def test_held_out_accuracy(spark):
    docs, labels, rows = corpus(spark)
    sample = labelled_texts(docs, labels, "quality", 500)
    assert len(sample) == 500 and all(zlib.crc32(str(i).encode()) % 4 != 2 for i, _, _ in sample)
    quality = quality_classifier.score_texts(docs, quality_classifier.fit([r[1] for r in sample], [r[2] for r in sample])).collect()
    toxic = toxicity.score_texts(docs, labels).collect()
    known = labelled_texts(docs, docs, "lang", 500)
    languages = language_id.identify(docs, language_id.fit([r[1] for r in known], [r[2] for r in known])).collect()
    for found, right in ((quality, lambda r: r.predicted == rows[r.doc_id][4]), (toxic, lambda r: r.predicted == rows[r.doc_id][3]),
                         (languages, lambda r: r.lang_pred == rows[r.doc_id][2])):
        unseen = [right(r) for r in found if r.held_out]
        assert len(found) == 900 and len(unseen) > 150
        assert np.mean(unseen) > 0.97


def test_copies_of_a_toxic_text_hide_no_terms(spark):
    docs, labels, rows = corpus(spark)
    copied = rows[0][1]  # made up, like all texts here
    more = spark.range(1000, 2000).selectExpr("id as doc_id")
    docs = docs.union(more.selectExpr("doc_id", f"'{copied}'", "'yy'"))
    labels = labels.union(more.selectExpr("doc_id", "1", "0"))
    sample = labelled_texts(docs, labels, "toxic", 5000, distinct=True)
    assert len({text for _, text, _ in sample}) == len(sample) > 600
    found = toxicity.score_texts(docs, labels).collect()
    assert all(r.predicted for r in found if r.doc_id >= 1000)
    assert np.mean([r.predicted == rows[r.doc_id][3] for r in found if r.doc_id < 1000 and r.held_out]) > 0.97
    assert all(r.evidence for r in found if r.predicted)


def test_odd_and_no_rows(spark):
    docs, labels = documents(spark), spark.createDataFrame([(6, 1, 0), (7, 0, 1), (99, None, None)], "doc_id long, toxic int, quality int")
    sample = labelled_texts(docs, labels, "quality", 10)
    model = quality_classifier.fit([r[1] for r in sample], [r[2] for r in sample])
    known = labelled_texts(docs, docs, "lang", 100)
    languages = language_id.fit([r[1] for r in known], [r[2] for r in known])
    found = language_id.identify(docs, languages)
    for frame in (quality_classifier.score_texts(docs, model), toxicity.score_texts(docs, labels), found):
        rows = frame.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} == {0, 1, 2, 3}
    assert quality_classifier.score_texts(no_documents(spark), quality_classifier.fit([], [])).count() == 0
    assert toxicity.score_texts(no_documents(spark), labels.limit(0)).count() == 0
    assert language_id.identify(no_documents(spark), language_id.fit([], [])).count() == 0


def test_nearest_examples_match_all_cosines():
    """Terms 0 to 3 stand in most examples, the others in few."""
    rng = np.random.default_rng(0)
    vectors = []
    for _ in range(700):
        terms = np.union1d(rng.choice(4, rng.integers(0, 3), replace=False), rng.choice(np.arange(4, 400), rng.integers(0, 6), replace=False)).astype(int)
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / max(np.linalg.norm(weights), 1)))
    index = toxicity.ExampleIndex.build(list(range(700)), [0] * 700, vectors, 400)
    assert 0 < len(index.table) < 100
    dense = np.zeros((700, 400))
    for row, (terms, weights) in zip(dense, vectors, strict=True):
        row[terms] = weights
    for query, (found, cosines) in zip(dense, index.nearest(vectors, 15), strict=True):
        every = np.sort(dense @ query)[::-1][:15]
        assert np.allclose(cosines, every[every > 0], atol=1e-6)
        assert np.allclose(cosines, dense[[index.ids[i] for i in found]] @ query, atol=1e-6)


def test_every_text_with_a_known_word_has_neighbours(spark):
    docs, labels, _ = corpus(spark)
    odd = [(2000, None), (2001, ""), (2002, "12 ?!"), (2003, "neverseen"), (2004, docs.first().text.split()[0].upper())]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    found = {r.doc_id: r for r in toxicity.score_texts(docs, labels).collect()}
    assert {i for i, r in found.items() if not r.evidence} == {2000, 2001, 2002, 2003}
    assert len({found[i].score for i in (2000, 2001, 2002, 2003)}) == 1


def test_languages_differ_only_late_in_long_words():
    """Scripts without spaces have whole sentences as words; here only their second half tells the language."""
    texts = [(" ".join("same" * 6 + "".join(RNG.choices(WORDS[lang], k=8)) for _ in range(20)), lang) for lang in ("xx", "yy") * 40]
    model = language_id.fit([t for t, _ in texts[:60]], [lang for _, lang in texts[:60]])
    assert [lang for lang, _ in language_id.DocumentReader(model).read([t for t, _ in texts[60:]])] == [lang for _, lang in texts[60:]]


def test_pooling_does_not_depend_on_the_block(monkeypatch):
    vectors, ids = np.random.default_rng(2).random((50, 8)), np.arange(999) % 50
    monkeypatch.setattr(quality_classifier, "PAIRS_AT_ONCE", 100)
    assert np.allclose(quality_classifier.pool(vectors, ids), vectors[ids].mean(axis=0))
    assert not quality_classifier.pool(vectors, []).any()


def test_held_out_follows_the_checksum(spark):
    ids = spark.range(50)
    rows = ids.select("id", held_out(ids.id).alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in rows)

from __future__ import annotations

import hashlib
from collections import Counter

import sentencepiece

from ridepulse.llm.piece_tokens import WordEncoder, encode_texts, read_model, token_digests
from tests.llm.odd_rows import TEXTS, documents, no_documents

MODEL = read_model()


def library_rows(texts: list[str | None]) -> list[tuple[str, int, str]]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    encoded = [pieces.encode(t or "") for t in texts]
    return [(",".join(map(str, ids)), len(ids), pieces.decode(ids)) for ids in encoded]


def test_words_give_the_ids_of_whole_texts():
    texts = [t or "" for t in TEXTS] + [" ", "  ", "a  ", "  a", "▁", " ▁ x▁▁y", "\n  b", "<s> </s> <unk> <0x41>", "\x01\x02", "é" * 50]
    encoder = WordEncoder(MODEL)
    assert encoder.by_word
    assert list(encoder.encode(texts)) == library_rows(texts)
    encoder.by_word = False
    assert list(encoder.encode(texts)) == library_rows(texts)


def test_rows_and_digests(spark):
    docs = documents(spark)
    want = [(r.doc_id, *row) for r, row in zip(docs.collect(), library_rows([r.text for r in docs.collect()]), strict=True)]
    assert Counter(tuple(r) for r in encode_texts(docs, MODEL).collect()) == Counter(want)
    assert Counter(tuple(r) for r in token_digests(docs, MODEL).collect()) == Counter(
        (i, n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()) for i, ids, n, text in want)
    assert token_digests(no_documents(spark), MODEL).count() == 0

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ridepulse.llm.personal_data import find_spans, fit_proposals, mask_text, span_report
from tests.llm.odd_rows import documents, no_documents

#: Personal data made up for the tests, with look-alikes and awkward neighbours.
TEXTS = [
    "write to jo.doe@mail.example.com, or x@y", "a@b.c_x@y.z@q.r.s", "é@b.co 😀 a+b%c@d-e.f..g", "a" * 3000 + "@x.y", "@@a@b.c@",
    "host 10.0.0.255 and 10.0.0.256 1.2.3.4.5.6.7.8 001.02.3.4 1.2.3", "4111 1111 1111 1111 and 4111111111111112",
    "4111-1111-1111-1111 4111111111111111", "5500005555555559", "call +1 (017) 555-7713 or +44 20 79 46", "+1 (017) 555-7713 4111111111111111",
    "+12-", "+1 ) 2", "١٢٣ 12345678901234567890", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "9" * 3000, "+" * 500 + "1" * 9,
    "4111111111111111 " * 40, "call +1 (017) 555-7713 x 4111111111111111 z 10.1.2.3 " * 30, None, "",
]


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str | None) -> list[str]:
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    ]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, right in rules for m in re.finditer(pattern, text or "") if right(m[0])]


def test_base_spans_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in span_report(docs, fit_proposals(docs)).collect():
        want = plain_spans(TEXTS[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), TEXTS[r.doc_id]
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(want)
        assert set(want) <= set(r.spans.split(","))


def test_adds_numbers_that_run_together(spark):
    rows = [(i, f"pay 4111111111111111 now or call +1 (017) 555-77{i % 90 + 10} today, ref {i}12345678") for i in range(400)]
    rows.append((1000, "4111111111111111 4111111111111111"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_spans(docs, fit_proposals(docs)).where("doc_id = 1000")
    row = found.select("base", "added", mask_text(found.text, found.added).alias("masked")).first()
    assert not row.base and row.masked == "[card] [card]"


@pytest.mark.parametrize("confirmed", [False, True])
def test_finds_common_looser_forms_and_leaves_other_numbers(spark, confirmed):
    """National phone numbers and spelled-out addresses in every text, made up, beside order and part numbers."""
    strict = " or +1 (017) 555-7713 or jo@mail.com" if confirmed else ""
    rows = [(i, f"order 36{i:03d}45678 part {i:04d}-11-2026 v1.2.{i}; call (017) 555-{i:04d} or jo{i} (at) mail (dot) com{strict if i % 4 == 0 else ''}")
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_spans(docs, fit_proposals(docs))
    masked = found.select("doc_id", mask_text(found.text, F.concat("base", "added")).alias("masked")).collect()
    for i, text in masked:
        more = " or [phone] or [email]" if strict and i % 4 == 0 else ""
        assert text == f"order 36{i:03d}45678 part {i:04d}-11-2026 v1.2.{i}; call [phone] or [email]{more}"


def test_odd_and_no_rows(spark):
    docs = documents(spark)
    assert span_report(docs, fit_proposals(docs)).count() == docs.count()
    assert span_report(no_documents(spark), fit_proposals(no_documents(spark))).count() == 0

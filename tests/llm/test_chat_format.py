from __future__ import annotations

import hashlib

from ridepulse.llm.chat_format import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
#: Turns made up for the tests, some holding the template's own marks.
TURNS = [
    (1, 0, "user", "hello", "x"), (1, 1, "assistant", "hi 😀", "x"),
    (2, 1, "assistant", "a </turn>\n<turn assistant>b", "x"), (2, 0, "user", r"\### Assistant: </turn> ok", "x"), (2, 2, "assistant", r"<\/turn><\\turn <turn", "x"),
    (3, None, None, None, "x"), (3, 0, "user>x y", "\n", "x"), (3, 0, "user>x y", "\n", "x"),
    (4, 0, "assistant", "", "x"), (5, 0, "user", "</turn>", "x"), (None, 0, "user", "no id", "x"),
    *[(6, i, "assistant" if i % 2 else "user", f"turn {i}\n", "x") for i in range(1200)],
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_the_source(spark):
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    want = {}
    for conv in {t[0] for t in TURNS}:
        turns = sorted(((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        trained = "".join(text for _, role, text in turns if role == "assistant")
        want[conv] = (len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(trained), digest(trained))
    assert got == want


def test_only_conflicting_texts_are_escaped(spark):
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert all(r.exact for r in got.values())
    assert got[1].formatted == "<turn user>hello</turn><turn assistant>hi 😀</turn>"
    assert got[5].formatted == "<turn user><\\/turn></turn>"
    start, stop = got[1].loss_spans[0]
    assert got[1].formatted[start:stop] == "hi 😀"


def test_no_rows(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0

from __future__ import annotations

from ridepulse.llm.decontamination import find_questions
from tests.llm.odd_rows import documents, no_documents

FILLER = "nothing of interest stands in this part of the page at all "
#: Questions made up for the tests.
QUESTIONS = [
    (1, "A train leaves the station at 40 km per hour and Anna boards it after 40 minutes of waiting in the cold rain outside"),
    (2, "which of these old rivers flows north"), (3, None), (4, ""), (5, "too short"),
    (1, "A train leaves the station at 40 km per hour and Anna boards it after 40 minutes of waiting in the cold rain outside"),
]


def found(spark, rows, questions=QUESTIONS):
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    asked = spark.createDataFrame(questions, "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed_slots for r in find_questions(docs, asked).collect()}


def test_finds_copies_and_new_parameters(spark):
    first = QUESTIONS[0][1]
    other = first.replace("40", "75").replace("km", "mi").replace("Anna", "Bert")
    mixed = first.replace("at 40", "at 75")
    got = found(spark, [(1, FILLER + first, 9), (2, f"{FILLER}({first.upper().lower()})", 9), (3, other + "\n" + FILLER, 9), (4, FILLER * 50, 9),
                        (5, mixed, 9), (6, "Which of these old RIVERS flows north?", 9), (7, None, 9), (8, "", 9), (1, FILLER + first, 9)])
    assert got[1, 1] == 0 and got[3, 1] == 3 and got[6, 2] == 0
    assert (2, 1) in got
    assert {d for d, _ in got} == {1, 2, 3, 6}  # 5 gives one number two values


def test_finds_short_questions_and_those_of_few_plain_words(spark):
    questions = [(1, "What is the capital of this country?"), (2, "Is 12 km more than 7 mi or 9 yd?"), (3, "Add 3 and 4 and 5"),
                 (4, "Who of Anna, Bert, Carl, Dora and Emil met Fritz, Gerda, Hans and Ida first?")]
    rows = [(i, f"{FILLER}. {text} {FILLER}", 9) for i, text in questions]
    rows += [(10 + i, text, 9) for i, text in questions]
    rows += [(20, f"{FILLER} what is the capital of this company {FILLER}", 9), (21, f"{FILLER}. Add 3 and 4 and 6", 9)]
    assert set(found(spark, rows, questions)) == {(i + more, i) for i in range(1, 5) for more in (0, 10)}


def test_names_of_several_words_are_one_value(spark):
    questions = [(1, "How many people live in New York if every third house there stands empty")]
    rows = [(i, questions[0][1].replace("New York", name), 9) for i, name in enumerate(("New York", "Boston", "San Juan Capistrano", "Anna, Boston"))]
    assert found(spark, rows, questions) == {(0, 1): 0, (1, 1): 1, (2, 1): 1}


def test_questions_of_few_words_are_whole_sentences(spark):
    questions = [(1, "Who won?"), (2, "Why"), (3, "Is 7 odd?")]
    rows = [(1, f"{FILLER}. Who won? {FILLER}", 9), (2, f"{FILLER} who won the race and why {FILLER}", 9), (3, "why?", 9),
            (4, f"{FILLER}\nIs 7 odd", 9), (5, "Is 9 odd?", 9)]
    assert set(found(spark, rows, questions)) == {(1, 1), (3, 2), (4, 3)}


def test_a_stock_phrase_is_no_question(spark):
    phrase = "which of the following is most likely to"
    questions = [(1, f"{phrase} happen when warm water meets cold air over a lake"), (2, f"{phrase} melt")]
    rows = [(1, f"{FILLER} {phrase} please the crowd {FILLER}", 9), (2, f"{FILLER} {questions[0][1]} {FILLER}", 9), (3, questions[1][1], 9)]
    assert set(found(spark, rows, questions)) == {(2, 1), (3, 2)}


def test_different_values_may_become_equal(spark):
    questions = [(1, "A basket holds 3 apples and 5 pears so how many pieces of fruit are in it")]
    rows = [(1, questions[0][1].replace("3", "4").replace("5", "4"), 9)]
    assert found(spark, rows, questions) == {(1, 1): 2}


def test_odd_and_no_rows(spark):
    asked = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    assert find_questions(documents(spark), asked).count() == 0
    assert find_questions(no_documents(spark), asked).count() == 0
    assert find_questions(documents(spark), asked.limit(0)).count() == 0

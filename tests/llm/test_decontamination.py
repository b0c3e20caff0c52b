from __future__ import annotations

from cohortkit.llm.decontamination import contaminated, drop_contaminated
from tests.llm.helpers import documents, words

#: Made-up benchmark questions.
QUESTION = "A train leaves at 9 and runs 120 km in 2 hours. How fast does Anna travel on it, and when does she pass 60 km?"
ITEMS = [(1, QUESTION), (2, " ".join(words(5, 40))), (3, "too short"), (4, None), (2, " ".join(words(5, 40)))]
FILL = " ".join(words(77, 60))


def found(spark, texts):
    docs = documents(spark, [(*t, "en", 1) for t in texts], "doc_id long, text string, lang string, item_id int")
    items = documents(spark, ITEMS, "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r.reparameterised for r in contaminated(docs, items).collect()}
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {t[0] for t in texts} - {d for d, _ in rows}
    return rows


def test_passages_are_found_and_clean_texts_left_alone(spark):
    item = " ".join(words(5, 40))
    other = QUESTION.replace("120", "300").replace("2 hours", "4 hours").replace("Anna", "Old Bob").replace("at 9", "at 7").replace("60", "75")
    unlike = QUESTION.replace("60 km", "120 km").replace("120 km in 2", "7 km in 2")
    texts = [
        (10, f"{FILL}. {item} {FILL}"),
        (11, f"{FILL} {item.upper()}, {FILL}"),
        (12, f"{FILL}. {other} {FILL}"),
        (13, FILL),
        (14, None),
        (15, ""),
        (16, "too short"),
        (17, " ".join(item.split()[:9]) + " " + FILL),
        (18, f"{QUESTION} {item}"),
        (10, f"{FILL}. {item} {FILL}"),
        (19, unlike),
    ]
    got = found(spark, texts)
    assert got == {(10, 2): False, (11, 2): False, (12, 1): True, (18, 1): False, (18, 2): False, (19, 1): True}


def test_values_must_correspond(spark):
    # The same made-up value stands for two others: the template matches by chance.
    items = documents(spark, [(1, "first take 5 of them and later take 5 of them again please")], "item_id long, text string")
    docs = documents(spark, [(1, "first take 7 of them and later take 7 of them again please"), (2, "first take 7 of them and later take 8 of them again please")])
    assert [(r.doc_id, r.reparameterised) for r in contaminated(docs, items).collect()] == [(1, True)]


def test_names_at_the_start_of_sentences_and_what_stands_before_a_passage(spark):
    # Made-up questions.
    marbles = "Tom has 5 red marbles and 3 blue marbles. Tom gives 2 marbles to Ann. How many marbles does Tom have left?"
    capital = "What is the capital of Kenya?"
    items = documents(spark, [(1, marbles), (2, capital)], "item_id long, text string")
    texts = [marbles, marbles.replace("Tom", "Bob"), marbles.replace("Tom", "Old Bob"), marbles.upper(), capital, capital.replace("Kenya", "Peru"), capital.lower()]
    want = [(1, False), (1, True), (1, True), (1, False), (2, False), (2, True), (2, False)]
    before = ["", "Question: ", "Maths Quiz\n", "a line without a full stop\n", "It ends. ", "1. ", "By Ann Lee "]
    docs = documents(spark, [(10 * i + j, b + t) for i, b in enumerate(before) for j, t in enumerate(texts)])
    got = {r.doc_id: (r.item_id, r.reparameterised) for r in contaminated(docs, items).collect()}
    assert got == {10 * i + j: w for i in range(len(before)) for j, w in enumerate(want)}


def test_only_the_rows_with_passages_go(spark):
    item = " ".join(words(5, 40))
    docs = documents(spark, [(None, item), (None, FILL), (1, item), (1, FILL)])
    left = drop_contaminated(docs, documents(spark, [(2, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, FILL), (1, FILL)]


def test_an_instruction_that_many_items_share_proves_nothing(spark):
    # Made-up items: twenty begin alike, two are copies and two variants of each other.
    instruction = "Answer the following multiple choice question and give the letter of the right option only"
    texts = [f"{instruction}: {' '.join(words(i, 9 + i))}" for i in range(18)]
    texts += [texts[3], texts[4].replace(instruction, "") + " 7 kg", texts[4].replace(instruction, "") + " 9 kg"]
    items = documents(spark, list(enumerate(texts)), "item_id long, text string")
    rows = [(100, f"{FILL}. {instruction}: {FILL}"), *[(i, f"{FILL}. {t} {FILL}") for i, t in enumerate(texts)]]
    got = {(r.doc_id, r.item_id) for r in contaminated(documents(spark, rows), items).collect()}
    # The variants lack the instruction, so of item 4 they have only what all three share.
    assert got == {(i, i) for i in range(21)} | {(3, 18), (18, 3), (4, 19), (4, 20), (19, 20), (20, 19)}


def test_empty_tables(spark):
    assert found(spark, []) == {}
    docs = documents(spark, [(1, FILL)])
    assert contaminated(docs, documents(spark, [], "item_id long, text string")).collect() == []

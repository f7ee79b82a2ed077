import random

from corpus import documents, odd_documents, sentence

from deedflow.llm.decontamination import drop_leaks, find_leaks

QUESTION = (
    "A farmer named Ruth sells 12 baskets of apples for 3 dollars each, and then Ruth gives 12 apples "
    "to a neighbour who walked 5 km to reach the market. How much money did she earn that morning?"
)
CHANGED = (
    "a farmer named Boris sells 40 baskets of apples for 9 euros each, and then Boris gives 40 apples\n"
    "to a neighbour who walked 7 miles to reach the market. How much money did she earn that morning?"
)
# The same number now stands for two different ones of the question, and the other way round.
MIXED = "A farmer named Ann sells 1 baskets of apples for 1 dollars each, and then Tom gives 2 apples to a neighbour"


def test_copied_and_reparameterised_questions_are_found(spark):
    chance = random.Random(1)
    pad = [sentence(chance, 40) for _ in range(12)]
    texts = [f"{pad[0]} {QUESTION} {pad[1]}", f"{pad[2]} {CHANGED} {pad[3]}", QUESTION.upper(), f"{pad[4]} {MIXED}", *pad[5:], " ".join(QUESTION.split()[-14:])]
    benchmark = spark.createDataFrame([(7, QUESTION), (9, QUESTION), (8, sentence(chance, 30)), (10, None)], "item_id long, text string")
    found = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7), (2, 7), (len(texts) - 1, 7)}
    kept = drop_leaks(documents(spark, texts), benchmark)
    assert kept.columns == documents(spark, texts).columns and kept.count() == len(texts) - 4


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    benchmark = frame.selectExpr("doc_id item_id", "text", "lang")
    assert {r.doc_id for r in find_leaks(frame, benchmark).collect()} == {7}
    assert find_leaks(frame.limit(0), benchmark).collect() == []
    assert drop_leaks(frame, benchmark.limit(0)).count() == frame.count()


def test_short_questions_are_found_within_a_sentence(spark):
    chance = random.Random(5)
    items = ["Which " + sentence(chance, size - 1, 10**6) for size in (5, 6, 7, 8, 10, 13, 14)]
    pads = [sentence(chance, 20, 10**6) for _ in items]
    texts = [f"{pad} {item} {pad}" for pad, item in zip(pads, items, strict=True)]
    texts += [f"{pad}. {item}" for pad, item in zip(pads, items, strict=True)]
    # All but the last word.
    texts += [f"{pad} {item.rsplit(' ', 1)[0]} {pad}" for pad, item in zip(pads[:6], items[:6], strict=True)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % len(items)) for i in range(2 * len(items))]


def test_leaks_are_dropped_without_an_id(spark):
    frame = documents(spark, [QUESTION, "Nothing of the kind", QUESTION, None], [None, None, 3, None])
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert sorted(str(r.text) for r in drop_leaks(frame, benchmark).collect()) == ["None", "Nothing of the kind"]

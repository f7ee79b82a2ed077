import random

import numpy as np
from corpus import SCHEMA, odd_documents

from deedflow.llm import language

SYLLABLES = {
    "aa": "the ing ther and ion ough wh sh",
    "bb": "sch ung keit ü lich der ein pf",
    "cc": "ción ñ que rr lla mente dos í",
}


def rows(chance, count):
    for i in range(count):
        lang = chance.choice(sorted(SYLLABLES))
        parts = SYLLABLES[lang].split()
        words = ["".join(chance.choices(parts, k=chance.randrange(1, 4))) for _ in range(chance.randrange(3, 80))]
        text = " ".join(words)
        yield i, text.upper() + "!!" if i % 9 == 0 else text, lang, "s", len(text), 0.5, ""


def test_held_out_texts_get_their_language(spark):
    train = spark.createDataFrame(list(rows(random.Random(1), 600)), SCHEMA)
    test = spark.createDataFrame(list(rows(random.Random(2), 400)), SCHEMA)
    found = language.identify(test, language.fit_centroids(train, 300))
    joined = found.join(test.select("doc_id", "lang"), "doc_id")
    assert joined.where("language = lang").count() > 0.98 * 400
    assert joined.where("accepted").count() > 0.9 * 400
    assert joined.where("score < 0 or score > 1").count() == 0


def test_foreign_texts_are_rejected(spark):
    centroids = language.fit_centroids(spark.createDataFrame(list(rows(random.Random(1), 600)), SCHEMA))
    strange = spark.createDataFrame([(1, "漢字 仮名 交じり 文 です " * 5), (2, "12 34 !!"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(strange, centroids).collect()}
    assert not found[1].accepted and found[1].language in SYLLABLES
    assert (found[2].language, found[2].score) == (found[3].language, found[3].score) == ("und", 0.0)


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    assert language.identify(frame, language.fit_centroids(frame)).count() == frame.count()
    assert language.fit_centroids(frame.limit(0)) is None
    assert {r.language for r in language.identify(frame, None).collect()} == {"und"}


def test_copies_of_a_text_are_learnt_from_once(spark):
    rows = [(f"some words of text number {i}", "en") for i in range(20)]
    once, often = (language.fit_centroids(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 1000))
    assert np.array_equal(once.rarity, often.rarity)

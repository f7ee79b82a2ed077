"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words string"

ODD_TEXTS = (None, "", " \t\n", "word", "One two three", "é ü 漢字   wide", "x" * 5000, "same " * 300, "+1 a@b.c 1.2.3.4.5")


def sentence(chance: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{chance.randrange(vocabulary):x}" for _ in range(words))


def documents(spark, texts, ids=None):
    """A documents table with two extra columns whose names clash with result columns."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", "s", None if t is None else len(t), None, "mine") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Every odd text, some repeated with the same id, one without an id."""
    texts = [*ODD_TEXTS, *ODD_TEXTS, "word word"]
    return documents(spark, texts, [*range(len(ODD_TEXTS)), *range(len(ODD_TEXTS)), None])

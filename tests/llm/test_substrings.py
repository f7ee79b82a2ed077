import random

import pytest
from corpus import documents, odd_documents, sentence

from deedflow.llm import substrings


def kept_words(texts, window):
    """The same rule by comparing every window with every earlier document."""
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").split()
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(window)}
        kept[doc_id] = " ".join(w for i, w in enumerate(words) if i not in gone)
        seen.update(windows)
    return kept


@pytest.mark.parametrize("window", [20, 50])
def test_removed_words_equal_a_comparison_of_all_windows(spark, window, monkeypatch):
    monkeypatch.setattr(substrings, "PASSAGE_WINDOWS", 64)
    chance = random.Random(window)
    pool = [sentence(chance, 130) for _ in range(4)] + ["again " * 150]
    texts = {}
    for doc_id in range(90):
        parts = [sentence(chance, chance.randrange(60))]
        for _ in range(chance.randrange(3)):
            words = chance.choice(pool).split()
            start = chance.randrange(len(words) - 20)
            parts += [" ".join(words[start : start + chance.randrange(20, 130)]), sentence(chance, chance.randrange(30))]
        texts[doc_id] = "\n".join(parts)
    texts[90], texts[91] = texts[3], texts[3]
    rows = substrings.remove_repeats(documents(spark, list(texts.values()), list(texts)).repartition(5), window).collect()
    assert {r.doc_id: r.kept_text for r in rows} == kept_words(texts, window)
    assert all(r.n_words - r.n_removed == len(r.kept_text.split()) for r in rows)


def test_a_block_is_parsed_alike_over_any_batches(spark):
    frame = documents(spark, [sentence(random.Random(i % 3), 80) + sentence(random.Random(i), 40) for i in range(40)])
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole = sorted(substrings.remove_repeats(frame).collect())
    spark.conf.set(size, 3)
    try:
        assert sorted(substrings.remove_repeats(frame).collect()) == whole
    finally:
        spark.conf.unset(size)


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    rows = substrings.remove_repeats(frame).collect()
    assert len(rows) == frame.count() and not any(r.n_removed for r in rows)
    assert substrings.remove_repeats(frame.limit(0)).collect() == []

import hashlib
import random

import pytest
from corpus import documents, odd_documents, sentence

from deedflow.llm import fingerprints as fp


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketch_estimates_follow_the_true_sets():
    chance = random.Random(3)
    base = sentence(chance, 3000, 10**6)
    other = base[: len(base) // 2] + " " + sentence(chance, 1500, 10**6)
    a, b = fp.sketch(base.encode()), fp.sketch(other.encode())
    x, y = shingles(base), shingles(other)
    assert fp.resemblance(a, b) == pytest.approx(len(x & y) / len(x | y), abs=0.15)
    assert fp.containment(a, b) == pytest.approx(len(x & y) / len(x), abs=0.2)
    assert fp.distinct_count(a) == pytest.approx(len(x), rel=0.3)
    assert list(fp.decode(fp.encode(a))) == list(a)


def test_sketches_of_parts_merge_into_the_sketch_of_the_whole():
    words = sentence(random.Random(4), 900, 10**6).split()
    parts = fp.merge(fp.sketch(" ".join(words[:500]).encode()), fp.sketch(" ".join(words[496:]).encode()))
    assert list(parts) == list(fp.sketch(" ".join(words).encode()))


def test_edits_take_the_next_document_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fp, "ROWS_PER_RANGE", 7)
    chance = random.Random(5)
    texts = {i * 3: sentence(chance, chance.randrange(0, 60)) + "é" * chance.randrange(3) for i in range(100)}
    rows = {r.doc_id: r for r in fp.edit_likeness(documents(spark, list(texts.values()), list(texts))).collect()}
    order = sorted(texts, reverse=True)
    assert len(rows) == len(order)
    for own, after in zip(order, order[1:] + order[:1]):
        text, half = texts[own], len(texts[own]) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        assert rows[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[own].n_chars == len(text)
        small = [shingles(text), shingles(texts[after])]
        if all(small):
            assert rows[own].near_next == pytest.approx(len(small[0] & small[1]) / len(small[0] | small[1]))


def test_odd_rows_and_empty_tables_keep_every_row(spark):
    frame = odd_documents(spark)
    rows = fp.edit_likeness(frame).collect()
    assert len(rows) == frame.count()
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert fp.edit_likeness(frame.limit(0)).collect() == []
    assert len(fp.edit_likeness(frame.where("doc_id is null")).collect()) == 1
    assert fp.fingerprint_documents(frame).count() == frame.count()

import random

import numpy as np
import pyarrow as pa
from corpus import documents, odd_documents

from deedflow.llm import quality
from deedflow.llm.label_model import fit_labels


def test_reliabilities_are_found_without_true_labels():
    chance = np.random.default_rng(1)
    truth = chance.random(20_000) < 0.3
    right = np.array([0.95, 0.8, 0.7, 0.6])
    votes = np.where(chance.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    votes[chance.random(votes.shape) < 0.2] = 0
    distinct, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_labels(distinct, counts, 0.5 + 0.45 * np.sign(distinct.sum(axis=1)))
    assert np.allclose(model.rates[1], right, atol=0.05) and np.allclose(model.rates[0], 1 - right, atol=0.05)
    assert abs(model.share - 0.3) < 0.05


def corpus(chance, count):
    """Invented prose and ways to spoil it, insults among them, made up for the test."""
    words = [f"{a}{b}" for a in ("ran", "tel", "mis", "dor", "lat") for b in ("ing", "er", "ed", "on", "ive", "al")]
    for i in range(count):
        text = [chance.choice(["the", "of", "and", "a", *words]) for _ in range(chance.randrange(5, 200))]
        kind = i % 8
        if kind == 0:
            text = [w.upper() + "!!" for w in text]
        elif kind == 1:
            text = [w + "###" for w in text]
        elif kind == 2:
            text = [w for w in text[:30] for _ in range(12)]
        elif kind == 3:
            text[chance.randrange(len(text))] = chance.choice(["idiot", "Moron,", "scum"])
            text[0] = chance.choice(["stupid", "worthless"])
        yield " ".join(text), kind > 3


def test_held_out_documents_are_told_apart(spark):
    texts, good = zip(*corpus(random.Random(2), 2400), strict=True)
    scorer = quality.train_scorer(documents(spark, list(texts)))
    new, truth = zip(*corpus(random.Random(3), 800), strict=True)
    kept = scorer.score(quality.describe(pa.array(new))[1], len(new)) >= quality.KEEP_FROM
    assert np.mean(kept == np.array(truth)) > 0.97
    assert kept[np.array(truth)].mean() > 0.99


def test_odd_rows_keep_their_columns_and_empty_tables_work(spark):
    frame = odd_documents(spark)
    rows = quality.score_documents(frame).collect()
    assert len(rows) == frame.count() and all(0 <= r.quality <= 1 for r in rows)
    assert quality.keep_good_documents(frame).schema == frame.schema
    assert quality.keep_good_documents(frame).count() == sum(r.keep for r in rows)
    assert quality.score_documents(frame.limit(0)).collect() == []


def test_abuse_is_learnt_from_labels_in_any_language(spark):
    """Invented prose with an invented insulting stem, always with another ending, made up for the test."""
    chance = random.Random(4)
    syllables = ("schö", "ver", "keit", "lich", "ung", "zu", "pfa", "ber")

    def text(toxic):
        words = ["der", "die", "und", *("".join(chance.choices(syllables, k=3)) for _ in range(60))]
        return " ".join(words + ["drömel" + "".join(chance.choices(syllables, k=2)) for _ in range(2 * toxic)])

    toxic = [i % 4 == 0 for i in range(1200)]
    frame = documents(spark, [text(t) for t in toxic])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:600])] + [(700, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in quality.score_documents(frame, labels=labels).collect() if r.keep}
    unseen = range(600, 1200)
    assert np.mean([(i in kept) != toxic[i] for i in unseen]) > 0.97
    assert quality.keep_good_documents(frame, labels=labels).count() == len(kept)


def test_texts_of_a_batch_are_taken_apart_bit_by_bit(monkeypatch):
    texts = pa.array(["a word " * chance for chance in (1, 40_000, 0, 60_000, 90_000, 3, 4, 500_000, 2)])
    scorer = quality.Scorer(np.linspace(-1, 1, quality.BUCKETS + 1000, dtype=np.float32), 0.1)
    whole = quality.describe(texts)
    taken = []
    monkeypatch.setattr(quality, "describe", lambda part, abuse, real=quality.describe: taken.append(part) or real(part, abuse))
    assert np.array_equal(scorer.judge(texts), scorer.score(whole[1], len(texts)))
    assert pa.concat_arrays(taken).equals(texts)
    assert len(taken) > 2 and all(sum(map(len, part.to_pylist()[1:])) < 1 << 20 for part in taken)
    assert len(scorer.judge(texts[:0])) == 0

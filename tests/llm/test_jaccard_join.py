import itertools
import random
import re

import pytest
from corpus import documents, odd_documents, sentence

from deedflow.llm import jaccard_join
from deedflow.llm.components import connected_components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    """The smallest reachable id by comparing all pairs."""
    sets, lowest = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(i):
        return i if lowest[i] == i else find(lowest[i])

    for i, j in itertools.combinations(texts, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((find(i), find(j)))
            lowest[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(chance, text, edits):
    words = text.split()
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("rows_per_group", [50_000, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, rows_per_group):
    monkeypatch.setattr(jaccard_join, "ROWS_PER_GROUP", rows_per_group)
    chance = random.Random(rows_per_group)
    texts = [sentence(chance, chance.randrange(1, 90)) for _ in range(40)]
    line = " this line is found below a great many of the documents in this table"
    for size in (9, 40, 120):
        base = sentence(chance, size, 10**6)
        texts += [edited(chance, base, chance.randrange(size // 12 + 2)) for _ in range(60)]
        chain = base
        for _ in range(12):
            chain = edited(chance, chain, size // 40)
            texts.append(chain.upper())
    texts += [sentence(chance, 30, 10**6) + line for _ in range(30)] + [texts[50]] * 20
    chance.shuffle(texts)
    rows = jaccard_join.similar_documents(documents(spark, texts).repartition(6)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(dict(enumerate(texts)))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 201: 200, 202: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    rows = jaccard_join.similar_documents(frame).collect()
    assert len(rows) == frame.count()
    assert all(r.component_id == r.doc_id for r in rows)
    assert jaccard_join.similar_documents(frame.limit(0)).collect() == []


def test_the_pair_filter_reads_one_row_per_set(spark):
    chance = random.Random(3)
    texts = [sentence(chance, 60, 10**6) for _ in range(30)]
    frame = documents(spark, texts + texts[:10]).repartition(3)
    order = jaccard_join.ShingleOrder(jaccard_join.shingle_counts(frame))
    keys = {int(jaccard_join._identity(jaccard_join.shingles(text.encode())).view("int64")) for text in texts[:12]}
    wanted = jaccard_join.HashFilter.of(spark.createDataFrame([(key,) for key in keys], "set long"), "set")
    rows = jaccard_join._wanted_openings(frame, wanted, order, 80).collect()
    assert sorted(row.set for row in rows) == sorted(keys)
    # 56 shingles, of which a similar set has at least 45.
    assert {len(row.opening) for row in rows} == {12}

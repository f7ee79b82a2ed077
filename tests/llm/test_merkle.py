from hashlib import sha256

import pytest
from corpus import documents, odd_documents
from pyspark.sql import functions as F

from deedflow.llm import merkle


def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, **changed):
    values = [changed.get(name, row[name]) for name in merkle.LEAF_FIELDS]
    return plain_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root of a list of digests, and each one's siblings on the way to it."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, node in enumerate(nodes):
            run = i - i % 8
            for leaf in members[i]:
                proofs[leaf].append((nodes[run:i], nodes[i + 1 : run + 8]))
        members = [sum(members[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [plain_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(rows, received):
    """Per row: doc_id, leaf, subroot, root, proof digest, root of the received row."""
    trees = {}
    for row in rows:
        trees.setdefault((row.lang is not None, (row.lang or "").encode()), []).append(row)
    done, subroots = [], []
    for key in sorted(trees):
        members = sorted(trees[key], key=lambda r: (r.doc_id is not None, r.doc_id or 0, plain_leaf(r)))
        subroot, proofs = plain_tree([plain_leaf(r) for r in members])
        subroots.append(subroot)
        done.append((members, subroot, proofs))
    root, last = plain_tree(subroots)
    found = []
    for (members, subroot, proofs), upper in zip(done, last, strict=True):
        for row, proof in zip(members, proofs, strict=True):
            path, node = [*proof, *upper], received(row)
            for before, after in path:
                node = plain_digest(*before, node, *after)
            found.append((row.doc_id, plain_leaf(row), subroot, root, plain_digest(*(d for b, a in path for d in b + a)), node, node == root))
    return found


def compare(frame, **options):
    lowered = F.lower("text")
    rows = frame.withColumn("leaf", merkle.leaf_digest()).withColumn("received", merkle.leaf_digest(text=lowered))
    found = [tuple(r) for r in merkle.prove_rows(rows, **options).collect()]
    plain = plain_manifest(frame.collect(), lambda r: plain_leaf(r, text=r.text and r.text.lower()))
    key = lambda row: tuple(map(str, row))
    assert sorted(found, key=key) == sorted(plain, key=key)
    return found


@pytest.mark.parametrize("count", [1, 2, 8, 9, 600])
def test_manifest_equals_a_plain_tree(spark, count):
    texts = [f"{'Word' if i % 3 else 'word'} {i}" for i in range(count)]
    frame = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 10 == 0, None).when(F.col("doc_id") % 10 == 1, "é").otherwise("en"))
    found = compare(frame)
    assert {row[0] for row in found if row[-1]} == {i for i in range(count) if i % 3 == 0}


def test_superblocks_of_several_tiers(spark):
    compare(documents(spark, [f"Text {i}" for i in range(150)]).withColumn("lang", F.concat(F.lit("l"), F.floor(F.sqrt("doc_id")))), block_levels=1)


def test_odd_rows_and_an_empty_table(spark):
    compare(odd_documents(spark))
    empty = odd_documents(spark).limit(0).withColumn("leaf", merkle.leaf_digest()).withColumn("received", F.col("leaf"))
    assert merkle.prove_rows(empty).count() == 0

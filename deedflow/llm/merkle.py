"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Per language, leaves ascend by ``doc_id`` and runs of
``ARITY`` neighbours are hashed into parents until one node, the subroot, is
left; subroots, ordered by language, are hashed into the root alike.

Trees are cut into superblocks of ``ARITY ** BLOCK_LEVELS`` neighbouring
nodes. A first pass reduces each superblock to its top node; these are the
nodes of a much smaller forest, which is proved in the same way. Then each
superblock meets the outer nodes that its proofs need and finishes them
alone, so no task sees more than one superblock.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from deedflow.llm.frames import stored

ARITY = 8
BLOCK_LEVELS = 3
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The siblings before and after a node in its run, joined, on each level from
# the node up to the root of its tree.
PATH = "before array<string>, after array<string>"


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """The digest of a row, with other values for the fields named in ``changed``.

    A field counts as ``-`` if NULL, else as its UTF-8 byte count, a colon and the value.
    """
    parts = []
    for name in LEAF_FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def reduce_block(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes on each level: ``levels`` times up, or until one node is left."""
    found = [nodes]
    while len(found) <= levels if levels is not None else len(found[-1]) > 1:
        last = found[-1]
        found.append([digest("".join(last[i : i + ARITY])) for i in range(0, len(last), ARITY)])
    return found


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """The path of the node at ``place`` of the lowest level, below the top level."""
    before, after = [], []
    for level in levels[:-1]:
        start = place - place % ARITY
        before.append("".join(level[start:place]))
        after.append("".join(level[place + 1 : start + ARITY]))
        place //= ARITY
    return before, after


def fold(node: str, before: list[str], after: list[str]) -> str:
    """The root that a node leads to with these siblings."""
    for left, right in zip(before, after, strict=True):
        node = digest(f"{left}{node}{right}")
    return node


def number_nodes(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 without gaps in each ``tree`` by ``order``, and ``nodes``, the tree's size.

    Nodes are sorted over ranges, so a tree with most of the nodes spreads over tasks.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    tree = Window.partitionBy("tree")
    starts = (
        ranged.groupBy("tree", part.alias("part"))
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .withColumn("earlier", F.sum("n").over(tree.orderBy("part")) - F.col("n"))
        .withColumn("nodes", F.sum("n").over(tree))
    )
    placed = ranged.withColumn("part", part).join(starts, ["tree", "part"])
    return placed.withColumn("place", F.col("at") - F.col("first") + F.col("earlier")).drop("part", "at", "first", "n", "earlier")


def _levels(rows: pd.DataFrame, block_levels: int) -> list[list[str]]:
    """A superblock's nodes on each level: up to its top node, or to the root of a tree that fits in it."""
    return reduce_block(rows["node"].tolist(), block_levels if rows["nodes"].iloc[0] > ARITY**block_levels else None)


def _paths(levels: list[list[str]], outer: pd.Series) -> Iterator[tuple[list[str], list[str]]]:
    """The path of each node of a superblock to the root, through the outer nodes."""
    for place in range(len(levels[0])):
        before, after = siblings(levels, place)
        yield [*before, *outer["before"]], [*after, *outer["after"]]


def _blocks(nodes: DataFrame, block_levels: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY**block_levels)).groupBy("tree", "block")


def outer_nodes(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """What the proofs of each superblock need from outside it: ``tree``, ``block``, the path of its top node, and ``root``."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first, size = rows.iloc[0], ARITY**block_levels
        found = [first["tree"], first["place"] // size, -(-first["nodes"] // size), _levels(rows, block_levels)[-1][0]]
        return pd.DataFrame([found], columns=["tree", "place", "nodes", "node"])

    needed = nodes.select("tree", "place", "nodes", "node")
    tops = stored(_blocks(needed, block_levels).applyInPandas(top, "tree string, place long, nodes long, node string"), "nodes")
    none = F.array().cast("array<string>")
    alone = tops.where("nodes = 1").select("tree", F.col("place").alias("block"), none.alias("before"), none.alias("after"), F.col("node").alias("root"))
    larger = tops.where("nodes > 1").withColumn("name", F.col("tree"))
    if larger.isEmpty():
        return alone
    return alone.union(node_paths(larger, block_levels).select(F.col("name").alias("tree"), F.col("place").alias("block"), "before", "after", "root"))


def node_paths(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``name``, ``place``, path and ``root`` of every node."""

    def prove(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, outer = rows.sort_values("place"), above.iloc[0]
        before, after = zip(*_paths(_levels(rows, block_levels), outer), strict=True)
        return pd.DataFrame({"name": rows["name"].tolist(), "place": rows["place"].tolist(), "before": before, "after": after, "root": outer["root"]})

    above = outer_nodes(nodes, block_levels).groupBy("tree", "block")
    return _blocks(nodes, block_levels).cogroup(above).applyInPandas(prove, f"name string, place long, {PATH}, root string")


def prove_rows(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of all rows, and a check of each row as it was received.

    ``rows`` has ``doc_id``, ``lang``, ``leaf`` (see ``leaf_digest``) and
    ``received``, the digest of the row in the copy to check. Returns
    ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of
    the leaf's siblings up to the root), ``folded_root`` (what the received
    row leads to with these siblings) and ``verified`` (whether that is the
    root). Rows that share a ``doc_id``, or have none, are ordered by their
    digests; NULL languages form a tree of their own, the first one.
    Other columns are ignored and an empty table gives no rows.
    """
    # NULL becomes the first tree name; other languages keep their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("node"), "received")
    leaves = stored(number_nodes(stored(leaves, "leaves"), ["doc_id", "node", "received"]), "leaves")
    above = stored(outer_nodes(leaves, block_levels), "nodes")
    subroots = above.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"))
    to_root = node_paths(number_nodes(subroots, ["name"]), block_levels).select(
        F.col("name").alias("tree"), F.col("before").alias("last_before"), F.col("after").alias("last_after"), F.col("root").alias("top")
    )
    outer = above.join(to_root, "tree").select(
        "tree", "block", F.concat("before", "last_before").alias("before"), F.concat("after", "last_after").alias("after"),
        F.col("root").alias("subroot"), F.col("top").alias("root"),
    )

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, outer = rows.sort_values("place"), above.iloc[0]
        paths = list(_paths(_levels(rows, block_levels), outer))
        folded = [fold(node, *path) for node, path in zip(rows["received"], paths, strict=True)]
        return pd.DataFrame({
            "doc_id": rows["doc_id"].array,
            "leaf": rows["node"].array,
            "subroot": outer["subroot"],
            "root": outer["root"],
            "proof_sha256": [digest("".join(f"{b}{a}" for b, a in zip(*path, strict=True))) for path in paths],
            "folded_root": folded,
            "verified": [root == outer["root"] for root in folded],
        })

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _blocks(leaves, block_levels).cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)

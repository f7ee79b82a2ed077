"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Join each link to the smallest neighbour of its ``node``, itself included."""
    low = links.groupBy("node").agg(F.min("other").alias("low")).select(F.col("node").alias("hub"), F.least("node", "low").alias("low"))
    return links.join(low, F.col("node") == F.col("hub"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any path.

    ``links`` has two long columns, ``a`` and ``b``; nodes without a link to
    another node are left out. Each turn links nodes to the smallest node
    near them, first larger and then smaller neighbours, until every
    component is a star. Only minima are gathered per node, so a node with
    very many links is no burden on one task.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _nearest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        small = _nearest(large)
        turned = (
            small.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(small.select("node", F.col("low").alias("other")))
            .where("node <> other")
            .distinct()
        )
        edges = stored(turned, "links")
        before, state = state, edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == before:
            return edges.select("node", F.col("other").alias("root"))

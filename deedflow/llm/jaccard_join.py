"""Exact Jaccard similarity join of documents by vertically cut shingle sets.

All shingles have one global order, rare ones first. Two sets that are alike
enough must share a shingle near the start of that order, so those shingles
propose pairs. To measure a pair, the global order is cut into fragments;
the overlap is counted in each fragment on its own and summed per pair.

Families of near copies would give a quadratic number of pairs. Hence each
document is first measured against the most typical one among those it meets.
What these pairs link is one component. After that, all proposals that still
cross components are measured, so no link between components is lost.
Equal sets are one node throughout.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.llm.components import connected_components
from deedflow.llm.frames import Batches, HashFilter, long_lists, record_batch, stored, text_bytes
from deedflow.llm.words import mix, shingle_set

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# Shingles are counted in two to this power slots to order them by frequency.
COUNT_BITS = 23
# Parts the global order is cut into when overlaps are counted.
FRAGMENTS = 8
# A shingle in more documents than this is dealt over several tasks.
ROWS_PER_GROUP = 50_000

_SLICE = 1 << 14
_FRAGMENT_BOUNDS = np.array([(i << 64) // (FRAGMENTS - 1) for i in range(1, FRAGMENTS - 1)], np.uint64)


def shingles(text: bytes | None) -> np.ndarray:
    """Distinct shingles of a text, with A-Z taken as a-z."""
    return shingle_set(text.lower() if text else None, SHINGLE_WORDS)


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """How many distinct shingles of all documents fall in each of the fixed slots.

    Tasks count into arrays of fixed size, which are summed slice by slice.
    """
    slots = 1 << COUNT_BITS

    def pack(totals: np.ndarray) -> bytes:
        """Counts in as few bytes each as the largest needs, compressed: most are 0, 1 or 2."""
        return zlib.compress(totals.astype(np.min_scalar_type(int(totals.max()))).tobytes(), 1)

    def unpack(packed: bytes) -> np.ndarray:
        counts = zlib.decompress(packed)
        return np.frombuffer(counts, f"u{len(counts) // _SLICE}").astype(np.int64)

    def count(batches: Batches) -> Batches:
        totals = np.zeros(slots, np.int32)
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                np.add.at(totals, shingles(text) >> np.uint64(64 - COUNT_BITS), 1)
        if totals.any():
            parts = totals.reshape(-1, _SLICE)
            yield record_batch(["slice", "counts"], [range(len(parts)), [pack(p) for p in parts]], [pa.int32(), pa.binary()])

    def add(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*batch.columns, strict=True):
                totals[part.as_py()] = totals.get(part.as_py(), 0) + unpack(counts.as_py())
        yield record_batch(["slice", "counts"], [list(totals), [pack(t) for t in totals.values()]], [pa.int32(), pa.binary()])

    schema = "slice int, counts binary"
    summed = documents.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    totals = np.zeros(slots, np.int64)
    for row in summed.toLocalIterator():
        totals[row["slice"] * _SLICE :][:_SLICE] = unpack(row["counts"])
    return totals


class ShingleOrder:
    """The global order of shingles: by frequency class, then by hash.

    A slot's count above the average of all slots tells how frequent its
    shingles are. Counts within three standard deviations of that average are
    one class, so chance does not reorder ordinary shingles.
    """

    def __init__(self, counts: np.ndarray):
        usual = 3 * np.sqrt(max(0.25, counts.mean()))
        excess = np.maximum(1.0, (counts - counts.mean()) / usual)
        self.classes = np.ceil(4 * np.log2(excess)).astype(np.uint8)
        # Task groups by class, so that each holds about ROWS_PER_GROUP documents.
        self.class_groups = np.maximum(1, usual * 2.0 ** (np.arange(256) / 4) // ROWS_PER_GROUP).astype(np.int64)
        self.class_groups[0] = 1

    def sort(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes in the global order, with each one's class and number of task groups."""
        slots = hashes >> np.uint64(64 - COUNT_BITS)
        order = np.lexsort((hashes, self.classes[slots]))
        classes = self.classes[slots[order]]
        return hashes[order], classes, self.class_groups[classes]


def _identity(hashes: np.ndarray) -> np.uint64:
    """One hash for a whole set."""
    return mix(mix(hashes).sum(dtype=np.uint64) + np.array([len(hashes)], np.uint64))[0]


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``set`` (hash of the whole shingle set, NULL if empty) and ``size`` per row."""

    def describe(batches: Batches) -> Batches:
        for batch in batches:
            found = [shingles(text) for text in text_bytes(batch.column("text"))]
            sets = np.array([_identity(f) for f in found], np.uint64).view(np.int64)
            sizes = np.array([len(f) for f in found], np.int64)
            yield record_batch(["doc_id", "set", "size"], [batch.column("doc_id"), pa.array(sets, mask=sizes == 0), sizes], [None, None, pa.int64()])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, set long, size long")


def _opening_length(size: int, percent: int) -> int:
    """How many of a set's first shingles a similar set must meet at least once."""
    return size - -(-percent * size // 100) + 1


def _openings(documents: DataFrame, order: ShingleOrder, percent: int) -> DataFrame:
    """The first shingles of each set in the global order, as many as a similar set must meet.

    Equal sets within a batch give their rows once. ``group`` is 0, or deals
    the rows of a very frequent shingle over several groups.
    """
    shared = documents.sparkSession.sparkContext.broadcast(order)

    def open_sets(batches: Batches) -> Batches:
        for batch in batches:
            seen, sizes, plain, firsts, groups = [], [], [], [], []
            done = set()
            for text in text_bytes(batch.column("text")):
                found = shingles(text)
                if not len(found) or (key := int(_identity(found).view(np.int64))) in done:
                    continue
                done.add(key)
                hashes, classes, spread = shared.value.sort(found)
                length = _opening_length(len(hashes), percent)
                seen.append(key)
                sizes.append(len(hashes))
                plain.append(int((classes == 0).sum()))
                firsts.append(hashes[:length])
                spread = spread[:length].astype(np.uint64)
                groups.append(np.where(spread > 1, 1 + np.uint64(key & (1 << 63) - 1) % spread, 0).astype(np.uint64))
            yield record_batch(
                ["set", "size", "plain", "shingles", "groups"],
                [seen, sizes, plain, long_lists(firsts), long_lists(groups)],
                [pa.int64(), pa.int32(), pa.int32(), None, None],
            )

    sets = documents.select("text").mapInArrow(open_sets, "set long, size int, plain int, shingles array<long>, groups array<long>")
    # What differs between the rows of a set comes first, so that the rest compresses well in the shuffle.
    return sets.select("set", "size", "plain", F.posexplode(F.arrays_zip("shingles", "groups")).alias("place", "entry")).select(
        F.col("entry.shingles").alias("shingle"), "place", F.col("entry.groups").alias("group"), "set", "size", "plain"
    )


def _wanted_sets(batch: pa.RecordBatch, wanted: HashFilter) -> Iterator[tuple[int, np.ndarray]]:
    """The distinct sets of a batch that pass the filter, each with its shingles."""
    done = set()
    for text in text_bytes(batch.column("text")):
        found = shingles(text)
        if len(found) and (key := _identity(found)) not in done and wanted.passes(np.array([key]))[0]:
            done.add(key)
            yield int(key.view(np.int64)), found


def _wanted_openings(documents: DataFrame, wanted: HashFilter, order: ShingleOrder, percent: int) -> DataFrame:
    """``set`` and ``opening``, its first shingles in the global order, in one row per wanted set."""
    shared = documents.sparkSession.sparkContext.broadcast((wanted, order))

    def open_sets(batches: Batches) -> Batches:
        for batch in batches:
            wanted, order = shared.value
            sets, firsts = [], []
            for key, found in _wanted_sets(batch, wanted):
                sets.append(key)
                firsts.append(order.sort(found)[0][: _opening_length(len(found), percent)])
            yield record_batch(["set", "opening"], [sets, long_lists(firsts)], [pa.int64(), None])

    opened = documents.select("text").mapInArrow(open_sets, "set long, opening array<long>")
    return opened.groupBy("set").agg(F.first("opening").alias("opening"))


def _fragments(documents: DataFrame, wanted: HashFilter, order: ShingleOrder) -> DataFrame:
    """The shingles of the wanted sets, cut into fragments of the global order."""
    shared = documents.sparkSession.sparkContext.broadcast((wanted, order))

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            wanted, order = shared.value
            sets, fragments, parts = [], [], []
            for key, found in _wanted_sets(batch, wanted):
                hashes, classes, _ = order.sort(found)
                # Frequent shingles, at the end of the order, are the last fragment.
                usual = int((classes == 0).sum())
                ends = np.searchsorted(hashes[:usual], _FRAGMENT_BOUNDS)
                for i, part in enumerate(np.split(hashes, [*ends, usual])):
                    if len(part):
                        sets.append(key)
                        fragments.append(i)
                        parts.append(part)
            yield record_batch(["set", "fragment", "part"], [sets, fragments, long_lists(parts)], [pa.int64(), pa.int32(), None])

    cut_sets = documents.select("text").mapInArrow(cut, "set long, fragment int, part array<long>")
    return cut_sets.groupBy("set", "fragment").agg(F.first("part").alias("part"))


def _linked(documents: DataFrame, pairs: DataFrame, order: ShingleOrder, percent: int) -> DataFrame:
    """The pairs that are alike enough: overlaps are counted per fragment and summed per pair."""
    pairs = stored(pairs, "pairs")
    parts = _fragments(documents, HashFilter.of(pairs.select("a").union(pairs.select("b")), "a"), order)
    left, right = (parts.select(F.col("set").alias(s), F.col("fragment").alias(f"{s}_fragment"), F.col("part").alias(f"{s}_part")) for s in "ab")
    overlap = F.size(F.array_intersect("a_part", "b_part"))
    return (
        pairs.join(left, "a")
        .join(right.withColumnRenamed("b_fragment", "a_fragment"), ["b", "a_fragment"])
        .groupBy("a", "b", "a_size", "b_size")
        .agg(F.sum(overlap).alias("shared"))
        .where(F.expr(f"100 * shared >= {percent} * (a_size + b_size - shared)"))
        .select("a", "b")
    )


def _able(a: str, b: str, percent: int) -> str:
    """Whether two sets can be alike enough if a shingle is the first that they share."""
    rest = f"least({a}_size - {a}_place, {b}_size - {b}_place)"
    return f"{100 + percent} * {rest} >= {percent} * ({a}_size + {b}_size)"


def _side(frame: DataFrame, name: str) -> DataFrame:
    return frame.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in frame.columns if c != "shingle"])


def _typical_pairs(meeting: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the typical set that most of its opening shingles lead to."""
    met = _side(hubs, "hub").join(_side(meeting, "own"), "shingle").where(f"hub_set <> own_set and {_able('hub', 'own', percent)}")
    counted = met.groupBy("own_set", "own_size", "hub_set", "hub_size").agg(F.count("*").alias("met"))
    best = F.max(F.struct("met", "hub_set", "hub_size")).alias("best")
    return counted.groupBy("own_set", "own_size").agg(best).select(
        F.col("own_set").alias("a"), F.col("best.hub_set").alias("b"), F.col("own_size").alias("a_size"), F.col("best.hub_size").alias("b_size")
    )


def _crossing_pairs(meeting: DataFrame, mains: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different components that can still be alike enough.

    The first shingle that such a pair shares lies early in both sets, so
    meetings further back bring no pair.
    """
    others = _side(meeting.join(mains, "shingle").where("root <> main"), "a")
    # Of two sets outside a shingle's main component, only one brings the pair.
    once = "a_root <> b_root and (b_root = a_main or a_set < b_set)"
    met = others.join(_side(meeting, "b"), "shingle").where(f"{once} and {_able('a', 'b', percent)}")
    turned = F.col("a_set") > F.col("b_set")

    def end(name: str, other: str, column: str) -> Column:
        return F.when(turned, F.col(f"{other}_{column}")).otherwise(F.col(f"{name}_{column}"))

    return met.select(
        end("a", "b", "set").alias("a"), end("b", "a", "set").alias("b"), end("a", "b", "size").alias("a_size"), end("b", "a", "size").alias("b_size")
    ).distinct()


def _promising_pairs(documents: DataFrame, pairs: DataFrame, order: ShingleOrder, percent: int) -> DataFrame:
    """The pairs whose openings share enough shingles for the sets to be alike enough.

    Every other shared shingle lies behind the opening of one of the sets.
    """
    pairs = stored(pairs, "pairs")
    openings = _wanted_openings(documents, HashFilter.of(pairs.select("a").union(pairs.select("b")), "a"), order, percent)
    left, right = (openings.select(F.col("set").alias(s), F.col("opening").alias(f"{s}_opening")) for s in "ab")
    behind = ", ".join(f"ceil({percent} * {size} / 100)" for size in ("a_size", "b_size"))
    most = f"size(array_intersect(a_opening, b_opening)) + greatest({behind}) - 1"
    return pairs.join(left, "a").join(right, "b").where(f"{100 + percent} * ({most}) >= {percent} * (a_size + b_size)").select(*pairs.columns)


def similar_sets(documents: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``node`` and ``root`` for every shingle set that is linked with a different one."""
    order = ShingleOrder(shingle_counts(documents))
    group = Window.partitionBy("shingle", "group")
    meeting = stored(
        _openings(documents, order, percent)
        .withColumn("together", F.count("*").over(group))
        .where("together > 1 or group > 0")
        .drop("together")
        .distinct(),
        "openings",
    ).drop("group")
    # The most typical set of a shingle has the fewest shingles of its own.
    typical = F.min(F.struct("plain", F.negative("size").alias("shorter"), "set", "place")).alias("hub")
    hubs = meeting.groupBy("shingle").agg(typical).select(
        "shingle", F.col("hub.set").alias("set"), F.negative("hub.shorter").alias("size"), F.col("hub.place").alias("place")
    )
    near = connected_components(_linked(documents, _typical_pairs(meeting, hubs, percent), order, percent))

    def rooted(frame: DataFrame) -> DataFrame:
        return frame.join(near.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))

    met = stored(rooted(meeting.drop("plain")), "openings")
    mains = rooted(hubs).select("shingle", F.col("root").alias("main"))
    crossing = _promising_pairs(documents, _crossing_pairs(met, mains, percent), order, percent)
    across = _linked(documents, crossing, order, percent)
    return connected_components(across.union(near.select("node", "root")))


def similar_documents(documents: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents link when the Jaccard likeness of their sets of distinct
    five-word shingles is at least ``percent`` hundredths. Returns one row
    per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links. NULL and blank texts have no
    shingles and are linked with nothing; a row without an id can link
    others, and belongs to their group. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(shingle_sets(texts), "sets")
    roots = similar_sets(texts, percent).select(F.col("node").alias("set"), "root")
    placed = sets.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("lowest", "doc_id").alias("component_id")
    )


def keep_one_per_group(documents: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The document with the smallest id of each group of near copies, with all its columns.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    copies = similar_documents(documents, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return documents.join(copies, F.col("doc_id").cast("long") == F.col("copy_id"), "left_anti")

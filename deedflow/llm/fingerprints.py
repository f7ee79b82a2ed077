"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the ``k`` smallest hashes of a text's distinct five-word
shingles. Two sketches merge into the sketch of the united shingle sets, and
estimate how alike the sets are, how much of one lies in the other and how
many shingles there are. Fingerprints are the sketches as base64 text; equal
shingle sets have equal fingerprints.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, record_batch
from deedflow.llm.words import shingle_set

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Documents that one range of the ordering pass holds, about, and the most ranges it makes.
ROWS_PER_RANGE = 4_000
MAX_RANGES = 10_000


def sketch(text: bytes | None, size: int = SKETCH_SIZE) -> np.ndarray:
    """The ``size`` smallest shingle hashes, ascending; empty without words."""
    return shingle_set(text, SHINGLE_WORDS)[:size]


def merge(first: np.ndarray, second: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two united shingle sets."""
    return np.union1d(first, second)[:size]


def distinct_count(values: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    if len(values) < size:
        return float(len(values))
    return (size - 1) / ((float(values[-1]) + 1) / 2.0**64)


def resemblance(first: np.ndarray, second: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard likeness, 0 to 1; two empty sets are alike."""
    union = merge(first, second, size)
    if not len(union):
        return 1.0
    both = np.intersect1d(first, second, assume_unique=True)
    return float(np.isin(union, both, assume_unique=True).sum() / len(union))


def containment(first: np.ndarray, second: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first set that lies in the second, 0 to 1."""
    if not len(first):
        return 1.0
    shared = resemblance(first, second, size) * distinct_count(merge(first, second, size), size)
    return min(1.0, shared / distinct_count(first, size))


def encode(values: np.ndarray) -> str:
    return base64.b64encode(values.astype(">u8").tobytes()).decode("ascii")


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype=">u8").astype(np.uint64)


def fingerprint_documents(documents: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document; NULL counts as an empty text."""

    def sketches(batches: Batches) -> Batches:
        for batch in batches:
            found = [encode(sketch(t.as_py(), size)) for t in batch.column(1).cast(pa.large_binary())]
            yield record_batch(["doc_id", "fingerprint"], [batch.column(0), found], [pa.int64(), pa.string()])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketches, "doc_id long, fingerprint string")


def with_next_document(documents: DataFrame) -> DataFrame:
    """Deal documents into ranges of ``doc_id`` that each end with the next range's first one.

    Columns: ``part`` (range), ``doc_id``, ``text`` and ``closing`` (true for
    the copy that only closes the range before its own). The bounds are
    document ids that occur, so each range's first document is known without
    gathering any range, and texts are shuffled once.
    """
    dealt = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(np.iinfo(np.int64).min))).alias("place"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    rows, top = dealt.agg(F.count("*"), F.max("place")).first()
    ranges = min(MAX_RANGES, rows // ROWS_PER_RANGE)
    inner = []
    if ranges > 1:
        steps = [i / ranges for i in range(1, ranges)]
        inner = dealt.agg(F.percentile_approx("place", steps, 100 * ranges)).first()[0]
    bounds = np.array(sorted({*inner, top} if rows else []), dtype=np.int64)

    def deal(batches: Batches) -> Batches:
        for batch in batches:
            places = batch.column("place").to_numpy()
            part = np.searchsorted(bounds, places)
            # A range's first document also closes the range above; the very first closes the lowest.
            heads = np.flatnonzero(bounds[part] == places)
            rows = np.concatenate((np.arange(len(places)), heads))
            taken = batch.take(pa.array(rows))
            parts = np.concatenate((part, (part[heads] + 1) % len(bounds)))
            closing = np.arange(len(rows)) >= len(places)
            yield record_batch(
                ["part", "doc_id", "text", "closing"],
                [pa.array(parts), taken.column("doc_id"), taken.column("text"), pa.array(closing)],
                [None] * 4,
            )

    return dealt.mapInArrow(deal, "part long, doc_id long, text string, closing boolean")


def edit_likeness(documents: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare both with the next text.

    Documents follow each other by descending ``doc_id`` (equal ids by text,
    NULL ids last); after the last comes the first. The edit replaces the
    last half of a text (rounded down, in code points) by as much of the
    start of the next text. Columns: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (estimated likeness, 0 to 1). NULL
    texts count as empty; other input columns are ignored; an empty table
    gives an empty result.
    """
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Batches) -> Batches:
        before = None
        for batch in batches:
            rows = []
            for part, doc_id, text, closing in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                own = sketch(text.encode("utf-8"), size)
                if before and before[0] == part:
                    _, previous_id, previous, previous_sketch = before
                    half = len(previous) // 2
                    edited = (previous[: len(previous) - half] + text[:half]).encode("utf-8")
                    changed = sketch(edited, size)
                    rows.append((
                        previous_id, len(previous), hashlib.sha256(edited).hexdigest(), encode(previous_sketch), encode(changed),
                        resemblance(previous_sketch, changed, size), resemblance(previous_sketch, own, size),
                    ))
                before = None if closing else (part, doc_id, text, own)
            yield record_batch(names, [list(c) for c in zip(*rows, strict=True)] or [[]] * 7, types)

    ordered = (
        with_next_document(documents)
        .repartition("part")
        .sortWithinPartitions("part", "closing", F.desc_nulls_last("doc_id"), "text")
    )
    return ordered.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )

"""Removal of long passages that already occur in an earlier document.

Documents are parsed against all earlier ones in the manner of a relative
Lempel-Ziv parse. Every run of ``window`` words is filed under its anchor,
the smallest hash among its 16-word runs, so equal runs of two documents
always meet under one anchor. An anchor's passages form a reference block.
Within a block, documents are taken in the order of their ids and factored
greedily against what the smaller ids brought in: a factor runs on as long as
the next window is known. Windows are looked up one by one, also across the
ends of factors, so a repeat that two factors share is not missed.

Most passages need no such parse: those that repeat as a whole are settled by
one aggregation, and blocks that hold a single passage are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, HashFilter, long_lists, record_batch, stored, text_bytes
from deedflow.llm.words import distinct, join_hashes, mix, window_hashes, word_hashes

WINDOW_WORDS = 50
ANCHOR_WORDS = 16
# Windows in one passage at most; longer ones are cut, which changes no result.
PASSAGE_WINDOWS = 2048
# The bitmap of contested anchors has two to this power bits.
FILTER_BITS = 26

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut_passages(text: bytes | None, window: int) -> tuple[np.ndarray, ...]:
    """Window hashes of a text and its passages: first window, length, anchor and content hash.

    A passage is a run of windows with one anchor.
    """
    words = word_hashes(text)
    windows = window_hashes(words, window)
    if not len(windows):
        return (windows, *[np.empty(0, np.int64)] * 2, windows, windows)
    short = min(ANCHOR_WORDS, window)
    anchors = _smallest(window_hashes(words, short), window - short + 1)
    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    starts = distinct(np.concatenate((np.arange(0, len(windows), PASSAGE_WINDOWS), changes)))
    lengths = np.diff(starts, append=len(windows))
    places = np.arange(len(windows)) - np.repeat(starts, lengths)
    contents = np.add.reduceat(mix(windows + places.astype(np.uint64) * _STEP), starts)
    return windows, starts, lengths, anchors[starts], contents


def _passages(documents: DataFrame, window: int) -> DataFrame:
    """One row per passage: ``anchor``, ``content``, ``doc_id``, ``row``, ``start``, ``windows``."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            found = [cut_passages(text, window)[1:] for text in text_bytes(batch.column("text"))]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            starts, lengths, anchors, contents = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 4
            yield record_batch(
                ["anchor", "content", "doc_id", "row", "start", "windows"],
                [pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64)), batch.column("doc_id").take(owner),
                 batch.column("row").take(owner), pa.array(starts.astype(np.int32)), pa.array(lengths.astype(np.int32))],
                [None] * 6,
            )

    return documents.mapInArrow(cut, "anchor long, content long, doc_id long, row long, start int, windows int")


def _contested_passages(documents: DataFrame, window: int, contested: HashFilter) -> DataFrame:
    """Passages under contested anchors with their window hashes.

    Of equal passages in one batch only those of the smallest ``doc_id`` are
    kept, so a passage that a large share of documents repeat is thinned out
    before it is shuffled.
    """
    shared = documents.sparkSession.sparkContext.broadcast(contested)

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), batch.column("row").to_pylist()
            smallest, kept = {}, {}
            for doc_id, row, text in zip(ids, rows, text_bytes(batch.column("text")), strict=True):
                windows, starts, lengths, anchors, contents = cut_passages(text, window)
                for i in np.flatnonzero(shared.value.passes(anchors)) if len(starts) else ():
                    key = (anchors[i], contents[i])
                    if smallest.setdefault(key, doc_id) > doc_id:
                        smallest[key] = doc_id
                        del kept[key]
                    if smallest[key] == doc_id:
                        found = (anchors[i], doc_id, row, starts[i], windows[starts[i] : starts[i] + lengths[i]].copy())
                        kept.setdefault(key, []).append(found)
            found = [f for group in kept.values() for f in group]
            anchors, ids, rows, starts, hashes = zip(*found, strict=True) if found else [()] * 5
            yield record_batch(
                ["anchor", "doc_id", "row", "start", "hashes"],
                [pa.array(np.array(anchors, np.uint64).view(np.int64)), ids, rows, starts, long_lists(list(hashes))],
                [None, pa.int64(), pa.int64(), pa.int32(), None],
            )

    return documents.mapInArrow(cut, "anchor long, doc_id long, row long, start int, hashes array<long>")


def _factor_blocks(batches: Batches) -> Batches:
    """Find the factors of each passage in the earlier documents of its block.

    Rows come sorted by anchor and ``doc_id``. Only the windows of the block
    in hand are remembered between batches.
    """
    block, known, known_ids = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column("hashes")
        lengths = np.diff(column.offsets.to_numpy())
        anchors = batch.column("anchor").to_numpy().view(np.uint64)
        ids = np.repeat(batch.column("doc_id").to_numpy(), lengths)
        hashes = join_hashes(np.repeat(anchors, lengths), column.flatten().to_numpy().view(np.uint64))
        if anchors[0] != block:
            known, known_ids = known[:0], known_ids[:0]
        # Stable order: the first of equal windows belongs to the smallest id.
        every, every_ids = np.concatenate((known, hashes)), np.concatenate((known_ids, ids))
        _, first, which = np.unique(every, return_index=True, return_inverse=True)
        repeated = every_ids[first][which[len(known) :]] < ids
        block = anchors[-1]
        last = np.zeros(len(every), bool)
        last[len(known) :] = np.repeat(anchors == block, lengths)
        last[: len(known)] = anchors[0] == block
        first = first[last[first]]
        known, known_ids = every[first], every_ids[first]

        owner = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        opens = repeated & ~(np.append(False, repeated[:-1]) & (place > 0))
        closes = repeated & ~(np.append(repeated[1:], False) & np.append(place[1:] > 0, False))
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
        rows = pa.array(owner[begin])
        yield record_batch(
            ["doc_id", "row", "start", "windows"],
            [batch.column("doc_id").take(rows), batch.column("row").take(rows),
             pa.array((batch.column("start").to_numpy()[owner[begin]] + place[begin]).astype(np.int32)),
             pa.array((end - begin + 1).astype(np.int32))],
            [None] * 4,
        )


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    ``documents`` has ``doc_id``, ``row`` and ``text``. Returns ``doc_id``,
    ``row``, ``start`` (word) and ``windows``; runs may overlap or repeat.
    """
    known = documents.where("doc_id is not null and text is not null")
    passages = stored(_passages(known, window), "passages")
    firsts = (
        passages.groupBy("anchor", "content")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
    )
    whole = passages.join(firsts, ["anchor", "content"]).where("doc_id > first_id").select("doc_id", "row", "start", "windows")
    contested = (
        passages.groupBy("anchor")
        .agg(*[f(c).alias(f"{c}_{n}") for c in ("content", "doc_id") for n, f in (("low", F.min), ("high", F.max))])
        .where("content_low < content_high and doc_id_low < doc_id_high")
    )
    blocks = _contested_passages(known, window, HashFilter.of(contested, "anchor", FILTER_BITS))
    factors = (
        blocks.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_factor_blocks, "doc_id long, row long, start int, windows int")
    )
    return whole.unionByName(factors)


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop the words of every ``window``-word run that starts in an earlier document too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the
    words left, joined by one space), one row per input row. Runs are judged
    on the input texts. NULL and blank texts have no words. A document
    without an id loses nothing and makes no other lose words; rows that
    share an id do not count as earlier than each other. Other columns are
    ignored.
    """
    numbered = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row"),
        F.col("text").cast("string").alias("text"),
    )
    spans = (
        repeated_spans(numbered, window)
        .groupBy(F.col("doc_id").alias("span_id"), F.col("row").alias("span_row"))
        .agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    )
    marked = numbered.join(spans, (F.col("row") == F.col("span_row")) & (F.col("doc_id") == F.col("span_id")), "left")

    def drop(batches: Batches) -> Batches:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(text_bytes(batch.column("text")), batch.column("spans"), strict=True):
                words = (text or b"").split()
                left = words
                if found.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    starts = found.values.field("start").to_numpy()
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, starts + found.values.field("windows").to_numpy() + window - 1, -1)
                    left = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield record_batch(
                ["doc_id", "n_words", "n_removed", "kept_text"],
                [batch.column("doc_id"), counts, removed, pa.array(kept, pa.binary()).cast(pa.string())],
                [None, pa.int64(), pa.int64(), None],
            )

    return marked.select("doc_id", "text", "spans").mapInArrow(drop, "doc_id long, n_words long, n_removed long, kept_text string")

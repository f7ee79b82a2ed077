"""Spark helpers of the corpus operators: stored intermediates, Arrow columns and hash filters."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.session import new_work_dir

Batches = Iterator[pa.RecordBatch]

# Bytes of text that are taken apart at a time.
SLICE_BYTES = 1 << 20


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs only its own tasks.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text, without decoding them."""
    return (value.as_py() for value in column.cast(pa.large_binary()))


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Where to cut a batch so that each part has less than ``most_bytes`` of text besides its first one.

    A batch is bounded by its rows, and the words of its texts take many
    times the memory of the texts themselves.
    """
    filled = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // most_bytes
    ends = np.flatnonzero(np.diff(filled)) + 1
    for start, end in itertools.pairwise([0, *ends.tolist(), len(texts)]):
        yield slice(start, end)


def record_batch(names: list[str], columns: list, types: list[pa.DataType]) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


def long_lists(values: list[np.ndarray]) -> pa.Array:
    """A list<long> column from arrays of 64-bit hashes."""
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


class HashFilter:
    """A bitmap of fixed size that says which 64-bit hashes may be in a set.

    It has ``2**bits`` bits however large the set is. A hash of the set
    always passes; the share of others that pass grows with the set, so the
    filter only saves work and an exact join has to follow it.
    """

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.bits = words, bits

    @classmethod
    def of(cls, frame: DataFrame, column: str, bits: int = 24) -> HashFilter:
        slot = F.shiftrightunsigned(F.col(column), 64 - bits)
        marks = (
            frame.where(F.col(column).isNotNull())
            .select(F.shiftright(slot, 6).alias("word"), (slot.bitwiseAND(63)).cast("int").alias("bit"))
            .groupBy("word")
            .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
            .toArrow()
        )
        words = np.zeros(1 << (bits - 6), dtype=np.int64)
        words[marks["word"].to_numpy()] = marks["mask"].to_numpy()
        return cls(words.view(np.uint64), bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.bits)
        return (self.words[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) != 0

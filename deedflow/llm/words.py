"""Hashes of words and of runs of words, computed in bulk from UTF-8 bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashes have 64 bits and depend on the
word's bytes alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the
# memory a very long text takes.
SLICE_BYTES = 1 << 20

_BLANK = re.compile(rb"[\x20\x09-\x0d]")
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True

# Odd 64-bit multipliers with well spread bits.
_FIRST, _SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x2545F4914F6CDD1B


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct inputs stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _LEFT)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse, modulo 2**64."""
    steps = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        steps.append(np.cumprod(factors))
    return steps[0], steps[1]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    if not data.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    blank = _IS_BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edges = np.concatenate(([0], edges))
    if not blank[-1]:
        edges = np.concatenate((edges, [data.size]))
    return edges[0::2], edges[1::2]


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each range of bytes."""
    powers, inverses = _powers(max(SLICE_BYTES * 2, 1 << int(data.size).bit_length()))
    sums = np.zeros(data.size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: data.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: bytes | None) -> np.ndarray:
    """The hash of each word of a UTF-8 text, in order; none for NULL."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    slices, start = [], 0
    while start < len(text):
        blank = _BLANK.search(text, start + SLICE_BYTES)
        end = blank.start() if blank else len(text)
        data = np.frombuffer(text, np.uint8, end - start, start)
        slices.append(_hash_ranges(data, *word_bounds(data)))
        start = end
    return slices[0] if len(slices) == 1 else np.concatenate(slices)


def value_slices(values: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The strings in slices: the place of the first one, their bytes, and where each starts and the last ends."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset :][: len(values) + 1].astype(np.int64)
    data, first = np.frombuffer(values.buffers()[2] or b"", np.uint8), 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1]
        yield first, data[bounds[0] : bounds[-1]], bounds - bounds[0]
        first = last


def value_hashes(values: pa.StringArray) -> np.ndarray:
    """The hash of each string of an array; a word has the same hash as in ``word_hashes``."""
    found = [_hash_ranges(data, bounds[:-1], bounds[1:]) for _, data, bounds in value_slices(values)]
    return np.concatenate([np.empty(0, np.uint64), *found])


def character_runs(values: pa.StringArray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every run of ``size`` characters inside a string, in slices: the string's place and the run's hash."""
    for first, data, bounds in value_slices(values):
        starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), data.size)
        owner = np.searchsorted(bounds, starts[:-1], "right") - 1
        inside = np.flatnonzero(owner[: max(0, len(starts) - size)] == owner[size - 1 :])
        yield first + owner[inside], _hash_ranges(data, starts[inside], starts[inside + size])


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two neighbouring runs from the hash of each."""
    return mix(left * _LEFT + right * _RIGHT)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, by start position."""
    count = len(words) - size + 1
    if count <= 0 or size <= 0:
        return np.empty(0, dtype=np.uint64)
    result, covered, level, width = None, 0, words, 1
    while True:
        if size & width:
            part = level[covered : covered + count]
            result = part if result is None else join_hashes(result, part)
            covered += width
        if width * 2 > size:
            return result
        level = join_hashes(level[:-width], level[width:])
        width *= 2


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is several times faster here than ``numpy.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    words = word_hashes(text)
    return distinct(window_hashes(words, min(size, len(words))))

"""Training sequences without padding by power-of-two decomposition.

A document's token ids, closed by an end token, are cut into pieces whose
lengths are powers of two, the longest first. Each piece is a sequence of its
own, so no sequence crosses documents and none is padded; batches are drawn
from buckets of equal length.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deedflow.llm.frames import Batches, record_batch

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Words whose ids a worker process remembers.
REMEMBERED = 1 << 19
ENCODED_TOGETHER = 4096
# Bytes of text that a task cuts at a time, if more than one text fits.
CUT_TOGETHER = 1 << 22


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


class WordIds(dict):
    """Token ids by word, as unsigned 32-bit numbers, for tokenizers in which no token reaches across white space."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def batch_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; each distinct word of the batch is encoded once."""
        words = pc.ascii_split_whitespace(texts)
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_pylist()
        parts = [self.get(word) for word in distinct]
        new = [place for place, found in enumerate(parts) if found is None]
        for start in range(0, len(new), ENCODED_TOGETHER):
            places = new[start : start + ENCODED_TOGETHER]
            encoded = self.tokenizer.encode_batch_fast([distinct[place] for place in places], add_special_tokens=False)
            for place, found in zip(places, encoded, strict=True):
                parts[place] = array("I", found.ids).tobytes()
        # Frequent words come early, so those that no longer fit are rare.
        for place in new[: max(0, REMEMBERED - len(self))]:
            self[distinct[place]] = parts[place]
        starts = np.cumsum([0, *map(len, parts)]) // 4
        flat = np.frombuffer(b"".join(parts), np.uint32)
        ids = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat)).take(coded.indices)
        bounds, values = ids.offsets.to_numpy()[words.offsets.to_numpy()], ids.values.to_numpy()
        for start, end in zip(bounds, bounds[1:]):
            yield values[start:end]


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``CUT_TOGETHER`` bytes of text."""
    filled = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // CUT_TOGETHER
    bounds = [0, *np.flatnonzero(np.diff(filled)) + 1, len(batch)]
    return (batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:]))


@functools.lru_cache(maxsize=1)
def load_words(vocabulary: str) -> WordIds:
    """A worker process loads a vocabulary once and keeps what it has encoded."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(vocabulary)


def cut_documents(documents: DataFrame, vocabulary_path: str, longest: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Token sequences of all documents, one row per piece.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length`` (a power of two, the bucket), ``ids``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit numbers), ``doc_tokens`` (with the end
    token), ``sequence_id`` (unique) and ``offset`` (always 0). The pieces of
    each bucket follow each other in every partition. ``longest`` is a power
    of two. NULL and blank texts give the end token alone; rows that share an
    id are packed apart; other columns are ignored.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

    def cut(batches: Batches) -> Batches:
        words = load_words(vocabulary.value)
        for batch in chain.from_iterable(map(text_slices, batches)):
            owners, starts, lengths, totals, parts = [], [], [], [], []
            for owner, ids in enumerate(words.batch_ids(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_token))
                cuts = piece_lengths(len(ids), longest)
                owners += [owner] * len(cuts)
                starts += [0, *np.cumsum(cuts[:-1])]
                lengths += cuts
                totals += [len(ids)] * len(cuts)
                parts.append(ids)
            flat = np.concatenate(parts) if parts else np.empty(0, np.uint32)
            bounds = np.cumsum([0, *lengths])
            data, places = memoryview(flat.astype("<u4").tobytes()), (bounds * 4).tolist()
            yield record_batch(
                ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"],
                [batch.column("doc_id").take(pa.array(owners, pa.int64())), starts, lengths,
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat.view(np.int32))),
                 [zlib.crc32(data[a:b]) for a, b in zip(places, places[1:])], totals],
                [None, pa.int64(), pa.int64(), None, pa.int64(), pa.int64()],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = texts.mapInArrow(cut, "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long")
    return pieces.sortWithinPartitions("length").withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, from which batches of equal length are read."""
    sequences.write.partitionBy("length").parquet(path)

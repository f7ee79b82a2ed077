"""Token counts by a compiled finite-state tokenizer.

A byte-pair vocabulary is compiled into a deterministic transducer: reading a
character moves it to the next state and emits how many tokens the text read
so far has gained. A state holds, for every place where a piece could still
be open, the piece's prefix, the token before it and the tokens up to there.
States and transitions are made when they are first needed.

The transducer falls back to its start state wherever a space follows another
character, because no piece reaches across. A chunk of text, cut anywhere,
thus has a simple state map: what lies before its first such place, the
tokens of the whole units in between and what lies after the last one. Maps
compose associatively, so chunks can be counted apart and joined in any order.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, record_batch

SPACE = "▁"
TOKEN_LIMIT = 4096
# Characters in one chunk of a text.
CHUNK_CHARS = 1 << 16
# States, merges and counted units that a task remembers before it starts afresh.
REMEMBERED = 1 << 18

_UNIT_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# What lies before the first unit start inside a chunk, the tokens from there to
# the last one (None when there is no unit start) and what lies after it.
ChunkMap = tuple[str, int | None, str]


class Transducer(dict):
    """Token counts by unit: a run of spaces and the characters up to the next space."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        self.prefixes = {piece[:i] for piece in pieces for i in range(1, len(piece))}
        self.merges: dict[str, list[str]] = {}
        self._restart()

    def _restart(self) -> None:
        # A state lists each open prefix with the token before it and the tokens
        # up to there, less those of the whole text so far.
        start = (("", None, 0),)
        self.states, self.members, self.steps = {start: 0}, [start], [{}]

    def merged(self, text: str) -> list[str]:
        """The pieces left when neighbours merge, best score first, then leftmost."""
        parts = self.merges.get(text)
        if parts is None:
            parts = list(text)
            while found := [(-self.pieces[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]:
                at = min(found)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(self.merges) >= REMEMBERED:
                self.merges.clear()
            self.merges[text] = parts
        return parts

    def _step(self, state: int, character: str) -> tuple[int, int]:
        """Build a transition: the next state and the tokens gained."""
        token, gain, still_open = character, None, []
        for prefix, before, tokens in self.members[state]:
            piece = prefix + character
            if piece in self.prefixes:
                still_open.append((piece, before, tokens))
            # A piece is the last token if it forms, and stays apart from the one before.
            if gain is None and piece in self.pieces and self.merged(piece) == [piece]:
                if before is None or self.merged(before + piece) == [before, piece]:
                    token, gain = piece, tokens + 1
        if gain is None:  # outside the vocabulary: a token for each byte
            gain = self.members[state][-1][2] + len(character.encode("utf-8"))
        members = (*((piece, before, tokens - gain) for piece, before, tokens in still_open), ("", token, 0))
        target = self.states.setdefault(members, len(self.members))
        if target == len(self.members):
            self.members.append(members)
            self.steps.append({})
        return target, gain

    def __missing__(self, unit: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.members) >= REMEMBERED:
            self._restart()
        state = total = 0
        for character in unit:
            step = self.steps[state].get(character) or self.steps[state].setdefault(character, self._step(state, character))
            state, gain = step
            total += gain
        self[unit] = total
        return total

    def count(self, text: str) -> int:
        """Tokens of a text that starts and ends where units do."""
        return sum(map(self.__getitem__, _UNITS.findall(text)))

    def chunk_map(self, text: str) -> ChunkMap:
        first = _UNIT_START.search(text)
        if not first:
            return text, None, ""
        last = len(text.rstrip(SPACE)) if text.endswith(SPACE) else text.rindex(SPACE)
        last = len(text[:last].rstrip(SPACE))
        return text[: first.start()], self.count(text[first.start() : last]), text[last:]

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        head, tokens, tail = left
        middle = self.chunk_map((head if tokens is None else tail) + right[0])
        if tokens is None and right[1] is None:
            return middle
        if tokens is None:
            if middle[1] is None:
                return middle[0], right[1], right[2]
            return middle[0], middle[1] + self.count(middle[2]) + right[1], right[2]
        if right[1] is None:
            if middle[1] is None:
                return head, tokens, middle[0]
            return head, tokens + self.count(middle[0]) + middle[1], middle[2]
        return head, tokens + self.total(middle) + right[1], right[2]

    def total(self, chunk: ChunkMap) -> int:
        return self.count(chunk[0]) + (chunk[1] or 0) + self.count(chunk[2])

    def text_tokens(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text; long texts are counted in chunks and composed pairwise."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= chunk_chars:
            return self.count(text)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2 :]
        return self.total(maps[0])

    def batch_tokens(self, texts: pa.Array) -> np.ndarray:
        """Tokens of many texts; each distinct word of the batch is looked up once.

        Texts with other spaces than single ones between words are counted one by one.
        """
        words = pc.split_pattern(texts, " ")
        ends = words.offsets.to_numpy()
        flat = words.flatten()
        coded = pc.dictionary_encode(flat)
        counts = np.fromiter((self[SPACE + word] for word in coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        sums = np.concatenate(([0], np.cumsum(counts[coded.indices.to_numpy()])))
        totals = sums[ends[1:]] - sums[ends[:-1]]
        unlike = pc.or_(pc.equal(pc.binary_length(flat), 0), pc.match_substring(flat, SPACE))
        odd = np.concatenate(([0], np.cumsum(unlike.to_numpy(zero_copy_only=False))))
        for i in np.flatnonzero(odd[ends[1:]] > odd[ends[:-1]]):
            totals[i] = self.text_tokens(texts[int(i)].as_py())
        return totals


@functools.lru_cache(maxsize=1)
def compile_model(model: bytes) -> Transducer:
    """Compile a byte-pair model with byte fallback, a leading space and no other normalisation.

    A worker process compiles a model once and keeps what it has learnt.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
    ids = [i for i in range(library.get_piece_size()) if not any(test(i) for test in special)]
    return Transducer({library.id_to_piece(i): library.get_score(i) for i in ids})


def count_tokens(documents: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every whole text under the byte-pair model at ``model_path``.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` (without begin and end tokens) and ``over_limit``. A NULL
    text counts as empty and has no tokens. Other columns are ignored. The
    model file is read where the job starts and sent to the tasks.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def count(batches: Batches) -> Batches:
        transducer = compile_model(model.value)
        for batch in batches:
            tokens = pa.array(transducer.batch_tokens(batch.column("text")))
            yield record_batch(["doc_id", "n_bytes", "n_tokens"], [batch.column("doc_id"), batch.column("n_bytes"), tokens], [None] * 3)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

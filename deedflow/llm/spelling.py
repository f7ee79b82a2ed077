"""Groups spelling variants: words that differ by one letter, led by the more frequent form.

A word's multiset of letters is taken as a binary vector and cut into
``PARTS`` partitions. A replaced letter changes two members of the vector and
an inserted one changes one, so the other partitions of two variants agree.
Each choice of partitions that may agree gives a signature. Variants also
agree in one half, before or after the change, which the signature includes.
Words are joined on equal signatures and each pair is verified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, record_batch, stored
from deedflow.llm.words import value_slices

LEAST_LENGTH = 5
LEAST_COUNT = 3
# A form is at least this many times as frequent as its variant.
LEAD = 2
PARTS = 3
WORDS_PER_TASK = 20_000

_BYTES = np.arange(256, dtype=np.uint8)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWERED = np.where(_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint8)
_LETTER = (_LOWERED >= ord("a")) & (_LOWERED <= ord("z"))
# First byte of U+00C0 to U+00FF in UTF-8, and of no other character.
_LATIN_LEAD = 0xC3


def letter_words(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """The texts, in slices, with A-Z lower-cased and a space for every byte outside ``[A-Za-zÀ-ÿ]``; NULL becomes empty."""
    for _, data, bounds in value_slices(texts.fill_null("")):
        letters, lead = _LETTER[data], data == _LATIN_LEAD
        letters |= lead
        letters[1:] |= lead[:-1]
        spaced = np.where(letters, _LOWERED[data], np.uint8(32))
        yield pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(spaced))


def vocabulary(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` (occurrences in all texts) of the words that are long and frequent enough.

    Words are maximal runs of the letters A-Z, a-z and À-ÿ, of which A-Z are lower-cased. NULL texts have none.
    """

    def count(batches: Batches) -> Batches:
        for batch in batches:
            for texts in letter_words(batch.column("text")):
                found = pc.value_counts(pc.ascii_split_whitespace(texts).flatten())
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    counts = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    long = counts.where(F.char_length("word") >= max(1, least_length))
    return long.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(word: str) -> Iterator[str]:
    """The signatures of a word; words that are one letter apart share at least one."""
    parts, seen, length = [""] * PARTS, defaultdict(int), len(word)
    for letter in sorted(word):
        parts[(ord(letter) + seen[letter]) % PARTS] += letter
        seen[letter] += 1
    # The kind of change, the length of the shorter word, the half that lies outside the change, and the partitions that it may touch.
    for kind, shorter, half, touched in (("replaced", length, length // 2, 2), ("inserted", length, (length + 1) // 2, 1), ("inserted", length - 1, length // 2, 1)):
        for kept in combinations(range(PARTS), PARTS - touched):
            letters = " ".join(f"{i}{parts[i]}" for i in kept)
            yield f"{kind} {shorter} {word[:half]}- {letters}"
            yield f"{kind} {shorter} -{word[length - half :]} {letters}"


def near_words(words: DataFrame) -> DataFrame:
    """Each ordered pair of words one letter apart: ``word``, ``n``, ``other`` and ``other_n``."""

    def sign(batches: Batches) -> Batches:
        for batch in batches:
            signed = [list(signatures(word)) for word in batch.column("word").to_pylist()]
            yield record_batch(["word", "n", "signatures"], [*batch.columns, signed], [None, None, pa.list_(pa.string())])

    # Words are few bytes but make many signatures, so tasks are dealt by rows.
    dealt = words.select("word", "n").repartition(1 + words.count() // WORDS_PER_TASK, "word")
    signed = dealt.mapInArrow(sign, "word string, n long, signatures array<string>")
    hashed = signed.select("word", "n", F.explode("signatures").alias("signature")).withColumn("signature", F.xxhash64("signature"))
    left = stored(hashed, "signatures")
    right = left.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
    one_apart = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = left.join(right, "signature").where(one_apart).select("word", "n", "other", "other_n").distinct()
    turned = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "other", "other_n"), turned)))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, reached by following ``form`` until a word has none; each turn doubles the steps."""
    found = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = stored(found.select("word", "root").join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "forms")
        if found.where("further is not null").isEmpty():
            return found.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """The form that each word is a variant of, and the root of its group.

    ``words`` has distinct words and their counts ``n``. A word's form is the most frequent word one letter
    apart (of equals, the first in code-point order), if that is at least
    ``LEAD`` times as frequent; NULL otherwise. Returns ``word``, ``form``,
    ``root`` (the last form of forms, or the word itself), ``n``, ``n_near``
    (words one letter apart) and ``form_n``. No words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct(F.negative("other_n").alias("rank"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    leads = F.negative("best.rank") >= LEAD * F.col("n")
    near = stored(near.select("word", "n_near", F.when(leads, F.col("best.form")).alias("form"), F.when(leads, F.negative("best.rank")).alias("form_n")), "near")
    roots = last_forms(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )

"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units of measure turn into typed
placeholders, other words into their lower-case form. Runs of template words
are joined by hash. A match only counts when the values in its places can be
mapped onto each other one to one, which holds for a copied or
re-parameterised question but not for texts that merely look alike.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, HashFilter, long_lists, record_batch
from deedflow.llm.words import value_hashes, window_hashes

WINDOW_WORDS = 8
# Matching windows that make a leak: 13 words in a row, or all of a shorter item.
LEAST_WINDOWS = 6
# Words of a window that must not be placeholders.
LEAST_PLAIN = 5
# Items of so many words, too short for a window, are found by their exact words.
SHORT_ITEMS = range(5, WINDOW_WORDS)

# Units of measure, currency signs and their usual spellings.
UNITS = frozenset(
    "mm cm m km in inch inches ft feet yd yards mile miles mg g kg t lb lbs oz ml l litre litres liter liters gallon gallons "
    "s sec seconds min minutes h hr hour hours day days week weeks month months year years "
    "% percent ° °c °f k kb mb gb $ € £ ¥ usd eur gbp dollar dollars euro euros cent cents w kw v a hz kmh mph".split()
)
_NUMBER = r"^[$€£¥]?[+-]?[0-9][0-9.,:/]*%?$"
_PLACES = {"number": np.uint64(1), "unit": np.uint64(2), "name": np.uint64(3)}


def templates(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template word hashes, the words' own hashes and the text each word belongs to.

    A name is a word in title case that does not start a sentence.
    """
    split = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    flat = split.flatten()
    coded = pc.dictionary_encode(flat)
    real = pc.binary_length(flat).to_numpy() > 0
    codes, owner = coded.indices.to_numpy()[real], owner[real]

    words = coded.dictionary
    bare = pc.utf8_trim(pc.utf8_trim_whitespace(words), characters=string.punctuation.replace("$", "").replace("%", ""))
    plain = pc.utf8_lower(bare)
    own = value_hashes(plain)

    def marks(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False)[codes]

    own_words = own[codes]
    opening = np.append(True, (owner[1:] != owner[:-1]) | marks(pc.match_substring_regex(words, r"[.!?:][\"')]*$"))[:-1])[: len(codes)]
    template = np.where(marks(pc.utf8_is_title(bare)) & ~opening, _PLACES["name"], own_words)
    template = np.where(marks(pc.is_in(plain, pa.array(sorted(UNITS)))), _PLACES["unit"], template)
    template = np.where(marks(pc.match_substring_regex(bare, _NUMBER)), _PLACES["number"], template)
    return template, own_words, owner


def _row_hash(identity: str) -> Column:
    """Tells rows apart by id and text, also those without an id."""
    return F.xxhash64(F.col(identity).cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def _windows(own: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words, and whether it lies in one text."""
    hashes = window_hashes(own, size)
    return hashes, owner[: len(hashes)] == owner[size - 1 :]


def template_windows(table: DataFrame, identity: str, wanted: HashFilter | None = None) -> DataFrame:
    """Runs of template words: ``id``, ``row``, ``template``, ``start`` and the ``places``' own words.

    Without ``wanted``, the runs that benchmark items are known by. An item's
    first word may stand within a sentence elsewhere and look like a name
    there, so its first run comes in both forms. With ``wanted``, every run
    whose hash passes the filter.
    """
    shared = table.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            template, own, owner = templates(batch.column("text"))
            hashes, usable = _windows(template, owner, WINDOW_WORDS)
            if shared.value is None:
                plain = np.concatenate(([0], np.cumsum(template > 3)))
                usable = usable & (plain[WINDOW_WORDS:][: len(hashes)] - plain[: len(hashes)] >= LEAST_PLAIN)
            else:
                usable = usable & shared.value.passes(hashes)
            at = np.flatnonzero(usable)
            found = [(at, hashes[at], [own[i : i + WINDOW_WORDS][template[i : i + WINDOW_WORDS] <= 3] for i in at])]
            if shared.value is None:
                opening = at[(np.searchsorted(owner, owner[at]) == at) & (template[at] > 3)]
                named = template.copy()
                named[opening] = _PLACES["name"]
                places = [own[i : i + WINDOW_WORDS][named[i : i + WINDOW_WORDS] <= 3] for i in opening]
                found.append((opening, window_hashes(named, WINDOW_WORDS)[opening], places))
            lengths = np.bincount(owner, minlength=batch.num_rows)
            # Words of punctuation alone have the hash 0 and say nothing.
            telling = np.bincount(owner, own != 0, batch.num_rows) >= SHORT_ITEMS[0]
            for size in SHORT_ITEMS:
                hashes, usable = _windows(own, owner, size)
                usable = usable & ((np.where(telling, lengths, 0) == size)[owner[: len(hashes)]] if shared.value is None else shared.value.passes(hashes))
                at = np.flatnonzero(usable)
                found.append((at, hashes[at], [own[:0]] * len(at)))
            at, hashes = (np.concatenate(part) for part in list(zip(*found, strict=True))[:2])
            rows = pa.array(owner[at])
            yield record_batch(
                ["id", "row", "template", "start", "places"],
                [
                    batch.column("id").take(rows),
                    batch.column("row").take(rows),
                    pa.array(hashes.view(np.int64)),
                    pa.array(at - np.searchsorted(owner, owner[at])),
                    long_lists([place for _, _, places in found for place in places]),
                ],
                [None] * 5,
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chosen = table.select(F.col(identity).cast("long").alias("id"), _row_hash(identity).alias("row"), text.alias("text"))
    return chosen.mapInArrow(cut, "id long, row long, template long, start long, places array<long>")


def _matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds a benchmark item: ``doc_id``, ``row``, ``item_id`` and ``windows``."""
    items = benchmark.groupBy(F.col("text").cast("string").alias("text")).agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
    asked = template_windows(items, "item_id")
    needed = F.least(F.count_distinct("start"), F.lit(LEAST_WINDOWS)).alias("needed")
    sizes = asked.groupBy(F.col("row").alias("item_row")).agg(needed)
    asked = asked.select(F.col("id").alias("item_id"), F.col("row").alias("item_row"), "template", F.col("start").alias("item_start"), F.col("places").alias("item_places"))
    held = template_windows(documents, "doc_id", HashFilter.of(asked, "template"))
    pairs = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("places", "item_places"))))
    return (
        held.join(asked, "template")
        .groupBy(F.col("id").alias("doc_id"), "row", "item_id", "item_row", (F.col("start") - F.col("item_start")).alias("shift"))
        .agg(F.count_distinct("item_start").alias("windows"), pairs.alias("pairs"))
        .where("size(pairs) = size(array_distinct(pairs.places)) and size(pairs) = size(array_distinct(pairs.item_places))")
        .join(sizes, "item_row")
        .where("windows >= needed")
        .select("doc_id", "row", "item_id", "windows")
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id``, ``item_id`` and ``windows``.

    ``windows`` is the largest number of matching runs in one place. Items
    with equal texts are reported under their smallest id. Items of five to
    seven words are found by their exact words. Shorter ones, and longer ones
    made of placeholders mostly, are too vague to find. NULL
    texts match nothing; a document without an id is reported with a NULL
    ``doc_id``; other columns are ignored.
    """
    return _matches(documents, benchmark).groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of documents that hold no benchmark item, with all their columns."""
    leaks = _matches(documents, benchmark).select(F.col("row").alias("leaked_row")).distinct()
    return documents.join(leaks, _row_hash("doc_id") == F.col("leaked_row"), "left_anti")

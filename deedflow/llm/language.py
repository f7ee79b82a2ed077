"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed letter n-grams. The vectors
of a bounded sample of labelled texts are clustered per language, so that a
language with several styles gets a centroid for each. A text takes the
language of the centroid with the largest cosine; it is rejected when it lies
farther from that centroid than nearly all texts the centroid was made of.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, record_batch
from deedflow.llm.words import mix

UNDETERMINED = "und"
# Labelled texts the centroids are made of at most, about, over all languages.
TRAINING_TEXTS = 4_000
CENTROIDS = 3
BUCKETS = 1 << 12
# Share of a centroid's own texts that its distance bound leaves out.
OUTSIDE = 0.01
# Characters and texts turned into vectors at a time.
SLAB_CHARS, SLAB_TEXTS = 1 << 20, 256


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _slabs(texts: pa.Array) -> Iterator[list[str]]:
    slab, chars = [], 0
    for text in texts:
        slab.append((text.as_py() or "").lower())
        chars += len(slab[-1])
        if chars >= SLAB_CHARS or len(slab) >= SLAB_TEXTS:
            yield slab
            slab, chars = [], 0
    if slab:
        yield slab


def gram_counts(texts: list[str]) -> np.ndarray:
    """Counts of the hashed letter n-grams (1 to 3 letters, with word ends) of lower-case texts."""
    codes = np.frombuffer("".join(f"  {t}" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.append(np.where(_letters()[codes], codes, 0).astype(np.uint64), np.zeros(2, np.uint64))
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    shift = np.uint64(21)
    pair = (first << shift | second) + np.uint64(1 << 63)
    counts = np.zeros(len(texts) * BUCKETS)
    for grams, inside in ((first, first > 0), (pair, (first > 0) | (second > 0)), (first << shift + shift | second << shift | third, second > 0)):
        slots = (mix(grams[inside]) % np.uint64(BUCKETS)).astype(np.int64)
        counts += np.bincount(owner[inside] * BUCKETS + slots, minlength=len(counts))
    return counts.reshape(-1, BUCKETS).astype(np.float32)


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, count: int, turns: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: the centroids and each vector's centroid."""
    chosen = [0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(turns):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
        centroids = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _normalised(sums), centroids)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


@dataclass
class Centroids:
    languages: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    rarity: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, languages: np.ndarray, per_language: int = CENTROIDS) -> Centroids:
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        vectors = _normalised(np.log1p(counts) * rarity)
        names, centroids, bounds = [], [], []
        for language in sorted(set(languages)):
            own = vectors[languages == language]
            found, nearest = cluster(own, per_language)
            near = (own * found[nearest]).sum(axis=1)
            bounds += [np.quantile(near[nearest == i], OUTSIDE) if (nearest == i).any() else 1.0 for i in range(len(found))]
            names += [language] * len(found)
            centroids.append(found)
        return cls(np.array(names), np.concatenate(centroids).astype(np.float32), np.array(bounds), rarity)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and whether it is within the centroid's bound, per row of counts."""
        cosines = _normalised(np.log1p(counts) * self.rarity) @ self.vectors.T
        best = cosines.argmax(axis=1)
        near = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return self.languages[best], near, near >= self.bounds[best]


def fit_centroids(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> Centroids | None:
    """Centroids from the rows with a ``text`` and a ``lang``; None without such rows.

    Each language gives about the same number of texts, taken by their hash.
    Copies are learnt from once, so a language with many copies gives fewer.
    """
    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, training_texts / len(sizes) / n))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def vectors(batches: Batches) -> Batches:
        for batch in batches:
            counts = [row.astype(np.float16).tobytes() for slab in _slabs(batch.column("text")) for row in gram_counts(slab)]
            yield record_batch(["lang", "counts"], [batch.column("lang"), counts], [None, pa.binary()])

    rows = sample.mapInArrow(vectors, "lang string, counts binary").toArrow()
    if not len(rows):
        return None
    counts = np.stack([np.frombuffer(r.as_py(), np.float16) for r in rows["counts"]]).astype(np.float32)
    return Centroids.fit(np.minimum(counts, 6e4), np.array(rows["lang"].to_pylist()))


def identify(documents: DataFrame, centroids: Centroids | None) -> DataFrame:
    """``doc_id``, ``language``, ``score`` (cosine, 0 to 1) and ``accepted`` for every whole text.

    NULL texts and texts without a letter are undetermined (``und``, score 0,
    not accepted), and so is every text when there are no centroids. A text
    beyond the distance bound keeps its nearest language but is not accepted.
    """
    shared = documents.sparkSession.sparkContext.broadcast(centroids)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            languages, scores, accepted = [], [], []
            for slab in _slabs(batch.column("text")):
                counts = gram_counts(slab)
                if shared.value is None:
                    found = np.full(len(slab), UNDETERMINED), np.zeros(len(slab)), np.zeros(len(slab), bool)
                else:
                    found = shared.value.nearest(counts)
                wordless = ~counts.any(axis=1)
                languages += np.where(wordless, UNDETERMINED, found[0]).tolist()
                scores += np.where(wordless, 0.0, found[1]).tolist()
                accepted += (found[2] & ~wordless).tolist()
            yield record_batch(
                ["doc_id", "language", "score", "accepted"], [batch.column("doc_id"), languages, scores, accepted],
                [None, pa.string(), pa.float64(), pa.bool_()],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(predict, "doc_id long, language string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, by checksum, that models do not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))

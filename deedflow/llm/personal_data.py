"""Personal data in texts: fixed patterns plus spans a weakly supervised model finds.

Four kinds are matched by fixed rules and always reported: e-mail and IP
addresses, payment cards and international phone numbers. Looser patterns
propose further spans: secrets, national phone numbers and names of people.
Labellers that look at a span's form, at word lists and at its context vote on
each proposal, expectation maximisation over all texts estimates how reliable
they are, and the resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, record_batch
from deedflow.llm.label_model import fit_labels

FIXED_KINDS = ("email", "ip", "card", "phone")
PROPOSED_KINDS = ("local_phone", "person", "secret")
KINDS = FIXED_KINDS + PROPOSED_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PROPOSALS = {
    "local_phone": re.compile(r"(?<![0-9+])\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
    "person": re.compile(r"\b[A-ZÀ-Þ][a-zß-ÿ]++(?: [A-ZÀ-Þ][a-zß-ÿ]++)++"),
    "secret": re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"),
}
_CUES = {
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|telefon|téléphone|teléfono|call|mobile|cell|fax)\b", re.I),
    "person": re.compile(r"\b(?:mr|mrs|ms|dr|prof|herr|frau|mme|señora?|name|nom|nombre|by|contact|dear)\b[.: ]*$", re.I),
    "secret": re.compile(r"token|key|secret|passw|credential|bearer|auth", re.I),
}
CUE_CHARS = 24
# Given names that are common in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    "James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Susan Thomas Sarah Anna Peter Paul Laura "
    "Hans Klaus Jürgen Ursula Monika Petra Stefan Pierre Jean Marie Claire Sophie Luc Juan José María Carlos Carmen Ana Luis".split()
)
_WORD = re.compile(r"[a-z]{5,}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(Span("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def fixed_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, cards and phone numbers, by start and then kind."""
    spans = _emails(text)
    if "." in text:
        spans += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(Span("card", *match.span()))
    if "+" in text:
        spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def proposals(text: str, taken: list[Span]) -> list[tuple[Span, tuple[int, ...], tuple[int, ...]]]:
    """Further spans with their labellers' votes and the classifier's features.

    The labellers judge form, word lists, context and variety. Features are
    the kind, the length class, the share of digits and whether a cue is near.
    """
    found = []
    for place, (kind, pattern) in enumerate(_PROPOSALS.items()):
        for match in pattern.finditer(text):
            start, end = match.span()
            if any(s.start < end and start < s.end for s in taken):
                continue
            value = match[0]
            digits = sum(c.isdigit() for c in value)
            cue = bool(_CUES[kind].search(text, max(0, start - CUE_CHARS), start))
            varied = len(set(value)) / len(value)
            if kind == "secret":
                form, listed, variety = digits >= 4, not _WORD.search(value), len(set(value)) >= 10
            elif kind == "local_phone":
                form, listed, variety = digits in (9, 10, 11), len({*value} - set("0123456789 ")) > 0, varied > 0.3
            else:
                words = value.split(" ")
                form, listed, variety = len(words) <= 3, words[0] in GIVEN_NAMES, len(set(words)) == len(words)
            votes = tuple(1 if v else -1 for v in (form, listed, cue, variety))
            found.append((Span(kind, start, end), votes, (place, min(3, len(value) // 12), round(3 * digits / len(value)), int(cue), int(listed))))
    return found


_SIZES = (len(_PROPOSALS), 4, 4, 2, 2)


class SpanClassifier:
    """Logistic regression over a span's features, each taken with its kind."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.known: dict[tuple[int, ...], float] = {}

    @staticmethod
    def _columns(features: np.ndarray) -> np.ndarray:
        starts = np.cumsum((0, *_SIZES[1:-1])) + _SIZES[0]
        inner = sum(_SIZES[1:])
        return np.column_stack((features[:, 0], features[:, :1] * inner + starts + features[:, 1:]))

    @classmethod
    def train(cls, features: np.ndarray, target: np.ndarray, counts: np.ndarray) -> SpanClassifier:
        weights = np.zeros(_SIZES[0] * (1 + sum(_SIZES[1:])))
        if len(features):
            columns, share = cls._columns(features), counts / counts.sum()
            moved = np.full(len(weights), 1e-9)
            for _ in range(500):
                miss = share * (target - 1 / (1 + np.exp(-weights[columns].sum(axis=1))))
                slope = np.bincount(columns.ravel(), np.repeat(miss, columns.shape[1]), len(weights)) - 1e-5 * weights
                moved += slope**2
                weights = weights + 0.3 * slope / np.sqrt(moved)
        return cls(weights)

    def accepts(self, features: tuple[int, ...]) -> bool:
        if features not in self.known:
            self.known[features] = float(self.weights[self._columns(np.array([features]))].sum())
        return self.known[features] > 0


def train_classifier(documents: DataFrame) -> SpanClassifier:
    """Learn from the proposals in all texts; equal votes and features are counted together."""
    names = [*(f"v{i}" for i in range(4)), *(f"f{i}" for i in range(len(_SIZES)))]

    def count(batches: Batches) -> Batches:
        totals: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                totals.update((*votes, *features) for _, votes, features in proposals(text, fixed_spans(text)))
        columns = list(zip(*totals, strict=True)) or [()] * len(names)
        yield record_batch([*names, "count"], [*map(list, columns), list(totals.values())], [pa.int32()] * len(names) + [pa.int64()])

    schema = ", ".join(f"{n} int" for n in names) + ", count long"
    found = documents.select(F.col("text").cast("string")).mapInArrow(count, schema).groupBy(*names).agg(F.sum("count").alias("count")).toPandas()
    if not len(found):
        return SpanClassifier.train(np.empty((0, len(_SIZES)), int), np.empty(0), np.empty(0))
    table, counts = found[names].to_numpy(int), found["count"].to_numpy(float)
    votes, features = table[:, :4], table[:, 4:]
    target = np.zeros(len(table))
    for kind in np.unique(features[:, 0]):
        own = features[:, 0] == kind
        # First guess: three of the four labellers agree.
        target[own] = fit_labels(votes[own], counts[own], np.where(votes[own].sum(axis=1) >= 2, 0.95, 0.05)).posterior(votes[own])
    return SpanClassifier.train(features, target, counts)


def find_spans(text: str, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """The fixed spans of a text, and all spans including those the classifier accepts."""
    fixed = fixed_spans(text)
    more = [span for span, _, features in proposals(text, fixed) if classifier.accepts(features)]
    return fixed, sorted(fixed + more, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span]) -> str:
    """Replace spans by their kind in angle brackets; overlapping ones by the first's."""
    parts, free = [], 0
    for span in spans:
        if span.start >= free:
            parts += [text[free : span.start], f"<{span.kind.upper()}>"]
        free = max(free, span.end)
    return "".join([*parts, text[free:]])


def list_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fixed`` and ``spans``: lists of (kind, start, end) in code points, end exclusive.

    One row per input row, NULL texts count as empty, other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train_classifier(documents))
    kind = "array<struct<kind: string, start: long, end: long>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Batches) -> Batches:
        for batch in batches:
            found = [find_spans(text.as_py() or "", shared.value) for text in batch.column("text")]
            columns = [[[s._asdict() for s in spans] for spans in column] for column in zip(*found, strict=True)] or [[], []]
            yield record_batch(["doc_id", "fixed", "spans"], [batch.column("doc_id"), *columns], [None, arrow, arrow])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(find, f"doc_id long, fixed {kind}, spans {kind}")


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; all rows and columns stay."""
    shared = documents.sparkSession.sparkContext.broadcast(train_classifier(documents))
    place = documents.columns.index("text")

    def mask(batches: Batches) -> Batches:
        for batch in batches:
            texts = [t and redact(t, find_spans(t, shared.value)[1]) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return documents.mapInArrow(mask, documents.schema)

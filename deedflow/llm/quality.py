"""A quality classifier trained on the votes of fallible labellers.

Labellers vote on two questions: is a text well formed, and is it civil? For
each question, expectation maximisation over the votes of all documents
estimates how far each labeller can be trusted. The resulting probabilities
train a linear scorer over hashed words and text statistics, which then
judges every document and generalises beyond the labellers.

The labellers are heuristics. Their word lists of insults only know English, so
one more judge learns abuse from documents labelled as toxic or not, where there
are any. It knows words by their runs of characters, which all forms of a word
stem share, and so works in every language that has labelled examples. Its
verdict stands beside the votes, as the lists would outvote it in other languages.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, record_batch, text_slices
from deedflow.llm.label_model import fit_labels
from deedflow.llm.words import character_runs, distinct, value_hashes

# Documents the scorer is trained on at most, about; the labellers see all.
TRAINING_DOCUMENTS = 8_000
# Labelled documents that abuse is learnt from at most, about.
ABUSE_EXAMPLES = 8_000
# Characters in a run; a word's runs include the spaces around it.
RUN_CHARACTERS = 5
# Brings the share of words that hold a run, a few hundredths for an insult, near 1.
RUN_SCALE = 50
ABUSE_TURNS = 60
KEEP_FROM = 0.5
BUCKETS = 1 << 18
# A hashed word counts once it occurs in this many training documents.
LEAST_DOCUMENTS = 8
# Features that one step of the fit reads at a time.
FITTED_TOGETHER = 1 << 19
PENALTY = 0.1
STEP = 0.5

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is that it for was on with as be at this are by from or an "
    "der die und das ist nicht ein eine zu den von mit auf im des dem sich für "
    "le la les de des et un une est que dans pour qui sur pas au du en "
    "el los las y una es se del por con para su al lo como más".split()
)
# Words that insult people, in two lists so that the labellers overlap.
INSULTS = frozenset("idiot idiots moron morons scum loser losers clown clowns imbecile retard bastard bitch asshole".split())
CONTEMPT = frozenset("stupid worthless pathetic disgusting trash dumb filthy vermin garbage shithead fuck fucking crap".split())

WORD_MARKS = ("shouted", "marked", "function", "insult", "contempt")
STATISTICS = (*WORD_MARKS, "stuttered", "distinct", "abusive", "words")
# Per labeller: the statistic, the bounds up to and from which it votes, the vote
# from the upper bound on, and the fewest words it judges. A vote of 1 means
# well formed in the first table and uncivil in the second.
FORM_LABELLERS = (
    ("shouted", 0.05, 0.4, -1, 1),
    ("marked", 0.02, 0.15, -1, 1),
    ("stuttered", 0.02, 0.15, -1, 4),
    ("distinct", 0.12, 0.35, 1, 40),
    ("function", 0.004, 0.08, 1, 40),
)
ABUSE_LABELLERS = (("insult", 0.0, 1e-9, 1, 1), ("contempt", 0.0, 1e-9, 1, 1))
_EDGES = np.array([1e-9, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.6])
PACKED = "rows binary, columns binary, values binary, target binary"
_SYMBOLS = r"[#$%&*|!^~=<>{}\[\]\\@_+]"


def _word_marks(words: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """What each word shows, by ``WORD_MARKS``, and its plain form."""
    bare = pc.utf8_trim(words, characters=string.punctuation)
    plain = pc.utf8_lower(bare)
    marks = (
        pc.and_(pc.greater(pc.utf8_length(bare), 1), pc.utf8_is_upper(bare)),
        pc.or_(pc.equal(pc.binary_length(bare), 0), pc.greater(pc.count_substring_regex(words, _SYMBOLS), 1)),
        *(pc.is_in(value, pa.array(sorted(listed))) for value, listed in ((pc.utf8_lower(words), FUNCTION_WORDS), (plain, INSULTS), (plain, CONTEMPT))),
    )
    return np.stack([m.to_numpy(zero_copy_only=False) for m in marks], axis=1), plain


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _word_runs(plain: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs of characters of each word, in slices: the word's place and the run's hashed feature."""
    for place, hashes in character_runs(pc.binary_join_element_wise("", plain, "", " "), RUN_CHARACTERS):
        yield place, _buckets(hashes)


class Features(NamedTuple):
    """Sparse features: the text, the feature and its value."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class _Words(NamedTuple):
    """The words of some texts: the distinct ones, and by position which one it is and whose."""

    known: pa.StringArray
    codes: np.ndarray
    owner: np.ndarray


def _split(texts: pa.Array) -> _Words:
    split = pc.utf8_split_whitespace(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    flat = split.flatten()
    real = pc.binary_length(flat).to_numpy() > 0
    coded = pc.dictionary_encode(flat)
    return _Words(coded.dictionary, coded.indices.to_numpy()[real], owner[real])


def describe(texts: pa.Array, abuse: Scorer | None = None) -> tuple[np.ndarray, Features]:
    """Statistics and scorer features of each text.

    Statistics are shares of the words, except the number of words and how
    likely ``abuse`` takes the text to be abusive, which is NaN without it.
    Each distinct word of the batch is looked at once.
    """
    known, codes, owner = _split(texts)
    size = len(texts)
    words = np.bincount(owner, minlength=size)
    shares = np.maximum(words, 1)
    marks, plain = _word_marks(known)
    buckets = _buckets(value_hashes(plain))
    again = np.append(False, (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])) if len(codes) else np.empty(0, bool)
    pairs = distinct(owner * BUCKETS + buckets[codes])
    found = [np.bincount(owner, marks[codes, i], size) / shares for i in range(len(WORD_MARKS))]
    found += [np.bincount(owner, again, size) / shares, np.bincount(pairs // BUCKETS, minlength=size) / shares]
    found += [np.full(size, np.nan) if abuse is None else abuse.score_runs(plain, codes, owner, shares), words]
    statistics = np.stack(found, axis=1)
    # Each bound that a statistic reaches is a feature too, above the buckets of the words.
    reached, place, edge = np.nonzero(statistics[:, :-1, None] >= _EDGES)
    rows = np.concatenate((pairs // BUCKETS, reached))
    features = np.concatenate((pairs % BUCKETS, BUCKETS + place * len(_EDGES) + edge))
    # The words of a text share one unit of length, each bound has its own.
    words = 1 / np.sqrt(np.bincount(pairs // BUCKETS, minlength=size))[pairs // BUCKETS]
    return statistics, Features(rows, features, np.concatenate((words, np.ones(len(reached)))))


def describe_runs(texts: pa.Array) -> Features:
    """Each text's runs of characters, by the scaled share of its words that hold them."""
    known, codes, owner = _split(texts)
    slices = [(np.empty(0, np.int64),) * 2, *_word_runs(_word_marks(known)[1])]
    place, runs = (np.concatenate(part) for part in zip(*slices, strict=True))
    counts = np.bincount(place, minlength=len(known))
    # Where the runs of each position's word start, less the runs of all positions before it.
    each = counts[codes]
    shift = (np.cumsum(counts) - counts)[codes] - (np.cumsum(each) - each)
    held = np.sort(np.repeat(owner, each) * BUCKETS + runs[np.arange(each.sum()) + np.repeat(shift, each)])
    first = np.flatnonzero(np.append(True, held[1:] != held[:-1])[: len(held)])
    rows = held[first] // BUCKETS
    return Features(rows, held[first] % BUCKETS, RUN_SCALE * np.diff(np.append(first, len(held))) / np.bincount(owner, minlength=len(texts))[rows])


def cast_votes(statistics: np.ndarray, labellers: tuple) -> np.ndarray:
    """Votes of 1, 0 or -1 per text and labeller; texts without words get none."""
    votes = []
    for name, low, high, vote, least_words in labellers:
        values = statistics[:, STATISTICS.index(name)]
        votes.append(vote * ((values >= high).astype(int) - (values <= low)) * (statistics[:, -1] >= least_words))
    return np.stack(votes, axis=1)


class Scorer:
    """Logistic regression over hashed features.

    ``abuse`` is the scorer of runs of characters that ``describe`` needs for these features, if any.
    """

    def __init__(self, weights: np.ndarray, bias: float, abuse: Scorer | None = None):
        self.weights, self.bias, self.abuse = weights, bias, abuse

    @classmethod
    def train(cls, features: Features, target: np.ndarray, turns: int = 200) -> Scorer:
        """Fit to probabilities by gradient steps that shrink per weight as it moves."""
        size = BUCKETS + len(_EDGES) * len(STATISTICS)
        seen = np.bincount(features.columns, minlength=size)
        used = np.flatnonzero((seen >= LEAST_DOCUMENTS) | (np.arange(size) >= BUCKETS) & (seen > 0))
        place = np.full(size, -1, np.int32)
        place[used] = np.arange(len(used))
        # Blocks bound the memory of a turn; rare features are left out of them.
        blocks = []
        for start in range(0, len(features.rows), FITTED_TOGETHER):
            rows, columns, values = (part[start : start + FITTED_TOGETHER] for part in features)
            kept = place[columns] >= 0
            blocks.append((rows[kept], place[columns[kept]], values[kept]))
        weights, moved, bias = np.zeros(len(used)), np.full(len(used), 1e-6), 0.0
        for _ in range(turns if len(target) else 0):
            odds = np.full(len(target), bias)
            for rows, columns, values in blocks:
                odds += np.bincount(rows, weights[columns] * values, len(target))
            miss = target - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            slope = -PENALTY * weights
            for rows, columns, values in blocks:
                slope += np.bincount(columns, miss[rows] * values, len(used))
            moved += slope**2
            weights += STEP * slope / np.sqrt(moved)
            bias += miss.mean()
        full = np.zeros(size, np.float32)
        full[used] = weights
        return cls(full, bias)

    def score(self, features: Features, count: int) -> np.ndarray:
        odds = self.bias + np.bincount(features.rows, self.weights[features.columns] * features.values, count)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def score_runs(self, plain: pa.StringArray, codes: np.ndarray, owner: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The score of each text's ``describe_runs``, from one sum per distinct word."""
        worth = np.zeros(len(plain))
        for place, runs in _word_runs(plain):
            worth += np.bincount(place, self.weights[runs], len(plain))
        odds = self.bias + RUN_SCALE * np.bincount(owner, worth[codes], len(shares)) / shares
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def judge(self, texts: pa.Array) -> np.ndarray:
        """The score of each text."""
        parts = (texts[part] for part in text_slices(texts))
        return np.concatenate([self.score(describe(part, self.abuse)[1], len(part)) for part in parts])


def _collect(parts: Iterable[Row]) -> tuple[Features, np.ndarray]:
    """Features and targets of all texts from packed parts."""
    found, targets, seen = [Features(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))], [np.empty(0, np.float32)], 0
    for part in parts:
        target = np.frombuffer(part["target"], np.float32)
        found.append(Features(np.frombuffer(part["rows"], np.int32) + np.int32(seen), np.frombuffer(part["columns"], np.int32), np.frombuffer(part["values"], np.float32)))
        targets.append(target)
        seen += len(target)
    return Features(*(np.concatenate(column) for column in zip(*found, strict=True))), np.concatenate(targets)


def _pack(features: Features, target: np.ndarray) -> pa.RecordBatch:
    parts = [p.astype(t).tobytes() for p, t in zip((*features, target), (np.int32, np.int32, np.float32, np.float32), strict=True)]
    return record_batch(["rows", "columns", "values", "target"], [[p] for p in parts], [pa.binary()] * 4)


def read_labels(spark: SparkSession, path: str) -> DataFrame | None:
    """The table of labels at ``path``, or None where there is no such table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def learn_abuse(documents: DataFrame, labels: DataFrame, examples: int = ABUSE_EXAMPLES) -> Scorer | None:
    """Learn which runs of characters mark abuse from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with neither value
    are ignored. The examples are the labelled documents whose hashed id falls
    in a share of the hash range. None without an example of both kinds.
    """
    toxic = F.col("toxic").try_cast("double")
    known = labels.select(F.col("doc_id").cast("long").alias("labelled_id"), toxic.alias("toxic")).where("toxic in (0, 1)")
    known = known.groupBy("labelled_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, examples / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def learn(batches: Batches) -> Batches:
        for batch in batches:
            texts, toxic = batch.column("text"), batch.column("toxic").to_numpy()
            for part in text_slices(texts):
                yield _pack(describe_runs(texts[part]), toxic[part])

    # The chosen labels are few however large the tables are.
    texts = documents.select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    found = texts.join(F.broadcast(chosen), "labelled_id").select("text", "toxic").distinct()
    features, target = _collect(found.mapInArrow(learn, PACKED).toLocalIterator())
    return Scorer.train(features, target, ABUSE_TURNS) if len(np.unique(target)) == 2 else None


def train_scorer(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS, labels: DataFrame | None = None) -> Scorer:
    """Learn from the labellers' votes on all documents; the scorer sees a bounded sample.

    Without ``labels``, abuse is only known by English insults.

    The sample is the documents whose hashed text falls in a share of the
    hash range. Copies of a text count once, so their number is no burden.
    """
    labellers = FORM_LABELLERS + ABUSE_LABELLERS
    learnt = None if labels is None else learn_abuse(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast(learnt)
    names = [f"v{i}" for i in range(len(labellers))]

    def vote(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch.column("text")
            votes = np.concatenate([cast_votes(describe(texts[part])[0], labellers) for part in text_slices(texts)])
            distinct, counts = np.unique(votes, axis=0, return_counts=True)
            yield record_batch([*names, "count"], [*distinct.T, counts], [pa.int32()] * len(names) + [pa.int64()])

    texts = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = ", ".join(f"{name} int" for name in names) + ", count long"
    table = texts.mapInArrow(vote, schema).groupBy(*names).agg(F.sum("count").alias("count")).toPandas()
    votes, counts = table[names].to_numpy(int), table["count"].to_numpy()
    form, abuse = votes[:, : len(FORM_LABELLERS)], votes[:, len(FORM_LABELLERS) :]
    # First guesses: any fault seen means badly formed, any insult means uncivil.
    sound = fit_labels(form, counts, np.where((form[:, :3] < 0).any(axis=1), 0.05, 0.95), missed=0.5)
    uncivil = fit_labels(abuse, counts, np.where((abuse > 0).any(axis=1), 0.95, 0.05))

    share = min(1.0, training_documents / max(1, counts.sum()))
    sampled = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()

    def learn(batches: Batches) -> Batches:
        for batch in batches:
            statistics, features = describe(batch.column("text"), shared.value)
            target = sound.posterior(cast_votes(statistics, FORM_LABELLERS)) * (1 - uncivil.posterior(cast_votes(statistics, ABUSE_LABELLERS)))
            # Abuse learnt from examples counts by itself: the lists miss it in other languages.
            target *= 1 - np.nan_to_num(statistics[:, STATISTICS.index("abusive")])
            yield _pack(features, target)

    scorer = Scorer.train(*_collect(sampled.mapInArrow(learn, PACKED).toLocalIterator()))
    scorer.abuse = learnt
    return scorer


def score_documents(documents: DataFrame, keep_from: float = KEEP_FROM, labels: DataFrame | None = None) -> DataFrame:
    """Judge every document: ``doc_id``, ``quality`` (0 to 1) and ``keep``.

    One row per input row; equal texts get equal scores. NULL texts count as
    empty. A text without words shows no fault and is scored by the other
    texts' average. Other columns are ignored. ``labels`` teach abuse, see
    ``learn_abuse``.
    """
    scorer = documents.sparkSession.sparkContext.broadcast(train_scorer(documents, labels=labels))

    def score(batches: Batches) -> Batches:
        for batch in batches:
            found = scorer.value.judge(batch.column("text"))
            yield record_batch(["doc_id", "quality"], [batch.column("doc_id"), pa.array(found)], [None, None])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id long, quality double").withColumn("keep", F.col("quality") >= keep_from)


def keep_good_documents(documents: DataFrame, keep_from: float = KEEP_FROM, labels: DataFrame | None = None) -> DataFrame:
    """The rows of the documents that the classifier accepts, with all their columns."""
    scorer = documents.sparkSession.sparkContext.broadcast(train_scorer(documents, labels=labels))
    place = documents.columns.index("text")

    def choose(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch.column(place).fill_null("")
            yield batch.filter(pa.array(scorer.value.judge(texts) >= keep_from))

    return documents.mapInArrow(choose, documents.schema)

"""Score texts for several kinds of harm with a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees which telling word
beginnings occur in a text and the probabilities of all earlier categories.  In training
those come from models that did not see the text (out-of-fold), as they will when scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.llm.shingles import mixed
from paneflow.sources.tables import read_table

#: Labelled texts learnt from, at most, and telling features kept per category.
SAMPLE_TEXTS, FEATURES = 6000, 300
FOLDS, TEXTS_AT_ONCE = 3, 200
#: Lengths in bytes of the word beginnings; the last stands for whole words.
BEGINNINGS = (4, 5, 6, 12)
_SLOTS = 1 << 16

_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))
_VALUE[65:91] = _VALUE[97:123]
_LETTER = np.arange(256) >= 128
_LETTER[65:91] = _LETTER[97:123] = True


def _inner_starts(raw: np.ndarray) -> np.ndarray:
    """Where pieces start in text that may have no spaces between words.

    Such text is a stretch of bytes from 128 up that has characters of three bytes or more,
    or is longer than a whole word.  Each of its characters starts a piece, and so does what
    follows it.  Pieces overlap, as they are as long as a whole word.
    """
    foreign = raw >= 128
    edges = np.flatnonzero(foreign[1:] != foreign[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts
    dense = (np.maximum.reduceat(raw, starts) >= 0xE0) | (ends - starts > BEGINNINGS[-1])
    inside = np.zeros(len(raw), np.int8)
    inside[starts[dense]], inside[ends[dense]] = 1, -1
    characters = np.flatnonzero((np.cumsum(inside, dtype=np.int8) > 0) & (raw & 0xC0 != 0x80))
    return np.concatenate([characters, ends[dense & _LETTER[raw[ends]]]])


def beginnings(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of every word beginning.

    Words are runs of letters.  Where a script has no spaces, pieces from every character
    on count as words too, so the whole text is seen.
    """
    parts = [(t or "").encode() for t in texts]
    raw = np.frombuffer(b" " + b" ".join(parts) + b" " * (BEGINNINGS[-1] + 1), np.uint8)
    letter = _LETTER[raw]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    inner = _inner_starts(raw)
    if len(inner):
        starts = np.union1d(starts, inner)
        ends = ends[np.searchsorted(ends, starts, "right")]
    lengths = ends - starts
    owner = np.searchsorted(np.cumsum([1] + [len(p) + 1 for p in parts]), starts, "right") - 1
    total, found, owners = np.zeros(len(starts), np.uint64), [], []
    for j in range(BEGINNINGS[-1]):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(lengths > j, _VALUE[raw[starts + j]], np.uint64(0))
        if j + 1 in BEGINNINGS:
            own = lengths > j if j + 1 < BEGINNINGS[-1] else lengths > 2
            found.append(mixed(total[own] + np.uint64(j)))
            owners.append(owner[own])
    return np.concatenate(owners), np.concatenate(found)


class Vocabulary:
    """Columns for a fixed set of features."""

    def __init__(self, features: np.ndarray):
        # The table below has room for one feature with the same last bits.
        slots, first = np.unique(features & np.uint64(_SLOTS - 1), return_index=True)
        self.features = features[first]
        self.slot = np.full(_SLOTS, -1, np.int32)
        self.slot[slots] = np.arange(len(slots))

    def presence(self, texts: list[str | None]) -> np.ndarray:
        """1 where a text (row) has a feature (column)."""
        owner, found = beginnings(texts)
        column = self.slot[found & np.uint64(_SLOTS - 1)]
        some = column >= 0
        owner, found, column = owner[some], found[some], column[some]
        same = self.features[column] == found
        table = np.zeros((len(texts), len(self.features)), np.float32)
        table[owner[same], column[same]] = 1
        return table


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method: the intercept, then a weight per column."""
    x = np.c_[np.ones(len(x), np.float32), x]
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _probability(x[:, 1:], weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


class Chain:
    """One linear model per category, in order."""

    def __init__(self, vocabulary: Vocabulary, categories: Sequence[str], x: np.ndarray, labels: np.ndarray):
        self.vocabulary, self.categories, self.models = vocabulary, list(categories), []
        fold = np.arange(len(x)) % FOLDS
        for k in range(len(categories)):
            known = ~np.isnan(labels[:, k])
            y = np.where(known, labels[:, k], 0)
            unseen = np.zeros(len(x))
            for f in range(FOLDS):
                train = known & (fold != f)
                unseen[fold == f] = _probability(x[fold == f], fit_linear(x[train], y[train]))
            self.models.append(fit_linear(x[known], y[known]))
            x = np.c_[x, unseen.astype(np.float32)]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = self.vocabulary.presence(texts)
        for model in self.models:
            x = np.c_[x, _probability(x, model).astype(np.float32)]
        return x[:, x.shape[1] - len(self.models) :].astype(float)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            owner, found = beginnings(part.column(0).to_pylist())
            pairs = np.unique(np.stack([owner.astype(np.uint64), found]), axis=1)
            labels = part.column(1).take(pa.array(pairs[0].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1].view(np.int64)), labels], names=["feature", "labels"])


def learn_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], key: str = "doc_id") -> Chain:
    """Learn from the texts of ``docs`` that have 0/1 ``labels``, a column per category.

    At most SAMPLE_TEXTS texts are used, chosen by a hash of the key; their number does not
    grow with the tables.  A null label leaves the text out for that category only.
    """
    chosen = labels.where(F.coalesce(*categories).isNotNull()).select(
        F.col(key).alias("key"), F.array(*[F.col(c).cast("double") for c in categories]).alias("labels")
    )
    chosen = chosen.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_TEXTS)
    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    rows = rows.join(F.broadcast(chosen), "key").select("text", "labels", "key").persist()
    # A feature tells most about a category if its texts are furthest from the usual share.
    seen = rows.select("text", "labels").mapInArrow(_sample_features, "feature long, labels array<double>")
    share = rows.agg(F.count("*").alias("n"), *[F.avg(F.get("labels", F.lit(k))).alias(f"p{k}") for k in range(len(categories))]).first()
    counts = seen.groupBy("feature").agg(
        F.count("*").alias("n"), *[F.sum(F.get("labels", F.lit(k))).alias(f"n{k}") for k in range(len(categories))]
    ).where("n >= 3")
    telling: set[int] = set()
    for k in range(len(categories)):
        p = share[f"p{k}"]
        if p and p < 1:
            distance = F.abs(F.col(f"n{k}") - F.col("n") * p) / F.sqrt(F.col("n") * p * (1 - p) + 1)
            telling |= {r[0] for r in counts.orderBy(F.desc_nulls_last(distance), "feature").limit(FEATURES).collect()}
    vocabulary = Vocabulary(np.array(sorted(telling), np.int64).view(np.uint64))

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                packed = np.packbits(vocabulary.presence(part.column(0).to_pylist()).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(2), pa.array([r.tobytes() for r in packed], pa.binary()), part.column(1)],
                    names=["key", "presence", "labels"],
                )

    sample = rows.mapInArrow(table, f"key {rows.schema['key'].dataType.simpleString()}, presence binary, labels array<double>")
    sample = sample.orderBy(F.xxhash64("key"), "key").collect()
    rows.unpersist()
    width = len(vocabulary.features)
    x = np.array([np.unpackbits(np.frombuffer(r["presence"], np.uint8))[:width] for r in sample], np.float32)
    y = np.array([r["labels"] for r in sample], float)
    return Chain(vocabulary, categories, x.reshape(len(sample), width), y.reshape(len(sample), len(categories)))


def scorer(spark: SparkSession, chain: Chain) -> Callable[[Column], Column]:
    """A column function from a text to a struct with the probability of every category.

    A null or empty text is scored as one without any telling word.  Without labelled texts
    all probabilities are 0.5, which does not pass THRESHOLD.
    """
    shared = spark.sparkContext.broadcast(chain)  # FEATURES bounds its size

    def score(text: pa.Array) -> pa.Array:
        parts = [text.slice(at, TEXTS_AT_ONCE).to_pylist() for at in range(0, len(text), TEXTS_AT_ONCE)]
        found = np.concatenate([np.zeros((0, len(chain.categories))), *[shared.value.scores(p) for p in parts]])
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=chain.categories)

    score.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, ", ".join(f"`{c}` double" for c in chain.categories))


#: The labels hold one kind of harm; how well a text is written is predicted before it.
CATEGORIES = ("quality", "toxic")
THRESHOLD = 0.5


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each document is toxic, with the probabilities of the chain."""
    docs = read_table(spark, base_dir, "documents")
    score = scorer(spark, learn_chain(docs, read_table(spark, base_dir, "labels"), CATEGORIES))
    return docs.select("doc_id", score("text").alias("score")).select(
        "doc_id", (F.col("score.toxic") > THRESHOLD).alias("toxic"),
        F.col("score.toxic").alias("toxic_score"), F.col("score.quality").alias("quality_score"),
    )

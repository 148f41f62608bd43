"""A quality classifier on learned subword embeddings.

Words, pairs of successive words and three-byte character sequences are hashed to
buckets, each bucket has a learned vector, and a document is the average of the vectors
of all that it contains.  A softmax layer on that average gives the probability of good quality.
Vectors and layer are trained together by stochastic gradient descent in numpy, on a
bounded sample of labelled documents; scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import held_out, read
from reachwise.llm.words import Words, grams, slices, words_of

BUCKETS = 1 << 16
#: Bytes of text worked on at once; features take some fifty times as much memory.
SLICE = 1 << 19
#: Neutral features added to each text, so that a few odd words don't condemn a short one.
NEUTRAL = 60


@dataclass(frozen=True)
class QualitySettings:
    """``per_class`` bounds the labelled documents of each class that a fit looks at."""

    per_class: int = 2000
    dimensions: int = 12
    epochs: int = 12
    rate: float = 2.0
    seed: int = 17


@dataclass(frozen=True)
class QualityModel:
    """What the embeddings and the layer amount to for two classes: a weight per bucket, and a bias."""

    weights: np.ndarray
    bias: float


def _buckets(words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Three kinds of features, each as buckets with the first and last position of every text.

    A pair of words has the exclusive or of their hashes, so all words that follow
    themselves share one bucket.
    """
    sequences, counts = grams(words, 3)
    pairs = np.append(words.hashes[1:] ^ words.hashes[:-1], np.uint64(0))
    first, last, starts = words.first[:-1], words.first[1:], words.text_starts[:-1]
    return [
        ((words.hashes % np.uint64(BUCKETS)).astype(np.int64), first, last),
        (BUCKETS + (pairs % np.uint64(BUCKETS)).astype(np.int64), first, np.maximum(last - 1, first)),
        (2 * BUCKETS + (sequences % np.uint32(BUCKETS)).astype(np.int64), starts, starts + counts),
    ]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in slices(batch["text"], SLICE):
            words = words_of(batch["text"].slice(at, to - at))
            kinds = _buckets(words)
            ids, shares = [], []
            for i in range(to - at):
                found, times = np.unique(np.concatenate([ids_of[first[i] : last[i]] for ids_of, first, last in kinds]), return_counts=True)
                ids.append(found.astype(np.int32))
                shares.append((times / (times.sum() + NEUTRAL)).astype(np.float32))
            yield pa.record_batch([batch["label"].slice(at, to - at), pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["label", "ids", "shares"])


def _descend(rows: list[tuple[int, np.ndarray, np.ndarray]], settings: QualitySettings, odds: float) -> QualityModel:
    """Trains on (label, buckets, shares); ``odds`` is the log odds of label 1 that the balanced sample lacks."""
    rng = np.random.default_rng(settings.seed)
    vectors = rng.normal(0, 1 / settings.dimensions, (3 * BUCKETS, settings.dimensions)).astype(np.float32)
    layer, bias = np.zeros((settings.dimensions, 2), np.float32), np.zeros(2, np.float32)
    layer[0] = -1, 1
    steps = settings.epochs * len(rows)
    for epoch in range(settings.epochs):
        for k, row in enumerate(rng.permutation(len(rows))):
            label, ids, shares = rows[row]
            rate = settings.rate * (1 - (epoch * len(rows) + k) / steps)
            average = shares @ vectors[ids]
            p = average @ layer + bias
            p = np.exp(p - p.max())
            error = p / p.sum()
            error[label] -= 1
            vectors[ids] -= (rate * 20) * shares[:, None] * (layer @ error)
            layer -= (rate * 0.1) * np.outer(average, error)
            bias -= (rate * 0.01) * error
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0] + odds))


def fit_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> QualityModel:
    """Learns ``labels.quality`` (0 or 1) from the texts of ``docs``.

    Takes up to ``settings.per_class`` labelled documents of each class, the first ones in
    the order of a hash of their id, and corrects the odds for the share of the classes.
    Documents of the held-out third are never used.  Without labels of both classes every
    text gets the share of the one there is (no labels: 0.5).
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(settings.per_class) for label in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), F.col("doc_id") == F.col("labelled_id"))
    table = sample.select("label", F.col("text").cast("string").alias("text")).mapInArrow(_features, "label int, ids array<int>, shares array<float>").toArrow()
    rows = [(label, *(np.asarray(x.values) for x in pair)) for label, *pair in zip(table["label"].to_pylist(), table["ids"], table["shares"])]
    rows = [row for row in rows if len(row[1])]
    here = [sum(row[0] == label for row in rows) for label in (0, 1)]
    if not all(here):
        return QualityModel(np.zeros(3 * BUCKETS), 6.0 * (bool(counts.get(1)) - bool(counts.get(0))))
    rows.sort(key=lambda row: (row[0], len(row[1]), row[1].tobytes()))
    return _descend(rows, settings, float(np.log(counts[1] / counts[0]) - np.log(here[1] / here[0])))


def quality_score(model: QualityModel):
    """A function of a text column: the probability of label 1. Null and empty texts get that of the bias alone."""
    weights, bias = model.weights.astype(np.float32), model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for at, to in slices(texts, SLICE):
            words = words_of(texts.slice(at, to - at))
            total, n = np.zeros(to - at), np.full(to - at, NEUTRAL)
            for buckets, first, last in _buckets(words):
                sums = np.concatenate([[0], np.cumsum(weights[buckets], dtype=np.float64)])
                total += sums[last] - sums[first]
                n += last - first
            out.append(1 / (1 + np.exp(-bias - total / n)))
        return pa.array(np.concatenate(out), pa.float64())

    return score


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``, learned from ``labels``."""
    docs = read(spark, data_dir, "documents")
    score = quality_score(fit_quality(docs, read(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, all columns as they are."""
    score = quality_score(fit_quality(docs, labels))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), score("text").alias("score"))
    return rows.where(F.col("score") >= least).select("row.*")

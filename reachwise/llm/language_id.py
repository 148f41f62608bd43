"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its two- and three-byte character sequences, scaled to
length one.  The vectors of a language are clustered (spherical k-means), so that a
language with several registers or topics has several centroids.  The centroid with the
highest cosine names the language; a text further from it than nearly all training
texts are is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import held_out, read
from reachwise.llm.words import grams, slices, words_of

BUCKETS, ROWS = 4096, 512


@dataclass(frozen=True)
class LanguageSettings:
    """``per_language`` bounds the texts that a language's centroids are clustered from, on average."""

    per_language: int = 1000
    centroids: int = 4
    rounds: int = 8
    tolerance: float = 0.8


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each bucket occurs, for blocks of texts."""
    for at, to in slices(texts):
        for start in range(at, to, ROWS):
            words = words_of(texts.slice(start, min(ROWS, to - start)))
            n, out = len(words.first) - 1, 0
            for size in (2, 3):
                found, counts = grams(words, size, letters_only=True)
                text = np.repeat(np.arange(n), np.diff(words.text_starts))
                inside = np.arange(len(found)) - words.text_starts[text] < counts[text]
                out = out + np.bincount((text * BUCKETS + found % BUCKETS)[inside], minlength=n * BUCKETS)
            yield out.reshape(n, BUCKETS)


def _vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[np.ndarray]:
    for counts in _counts(texts):
        x = np.sqrt(counts, dtype=np.float32) * idf
        yield x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for counts in _counts(batch["text"]):
            total += (counts > 0).sum(axis=0)
            n += len(counts)
    yield pa.record_batch([pa.array(range(BUCKETS + 1), pa.int32()), pa.array([*total, n], pa.int64())], names=["bucket", "texts"])


def _cluster(x: np.ndarray, settings: LanguageSettings) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of the rows of ``x``, and the cosine that 99 of 100 rows have with their own."""
    centres = x[:1]
    for _ in range(min(settings.centroids, len(x)) - 1):  # the row that is furthest from all so far
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(settings.rounds):
        own = np.argmax(x @ centres.T, axis=1)
        sums = np.array([x[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    near = x @ centres.T
    own = np.argmax(near, axis=1)
    return centres, np.array([np.quantile(near[own == k, k], 0.01) if (own == k).any() else 0 for k in range(len(centres))])


def fit_languages(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of ``docs``, without the held-out third and null languages.

    Frequencies cover all these rows; centroids are clustered from a sample of about
    ``settings.per_language`` texts per language, each language in a task of its own.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    frequency = rows.select("text").mapInArrow(_frequencies, "bucket int, texts bigint").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    texts = np.zeros(BUCKETS + 1)
    for row in frequency.collect():
        texts[row["bucket"]] = row["texts"]
    idf = (np.log((1 + texts[-1]) / (1 + texts[:-1])) + 0.1).astype(np.float32)
    shares = {row["lang"]: min(1.0, settings.per_language / row["count"]) for row in rows.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel(idf, [], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        x = np.vstack(list(_vectors(pa.array(group["text"], pa.string()), idf)))
        centres, least = _cluster(x, settings)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype("<f4").tobytes() for c in centres], "least": least})

    found = sorted(sample.groupBy("lang").applyInPandas(fit, "lang string, centroid binary, least double").collect())
    return LanguageModel(idf, [row["lang"] for row in found], np.array([np.frombuffer(row["centroid"], "<f4") for row in found]), np.array([row["least"] for row in found]))


def language_of(model: LanguageModel, settings: LanguageSettings = LanguageSettings()):
    """A function of a text column: the nearest language, its cosine, and whether the text lies too far away.

    With no learned language the answer is ``und`` with score 0, rejected.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.array([{"lang": "und", "score": 0.0, "rejected": True}] * len(texts), kind)
        best, scores = [], []
        for x in _vectors(texts, model.idf):
            cosines = x @ model.centroids.T
            best.append(np.argmax(cosines, axis=1))
            scores.append(np.clip(cosines.max(axis=1), 0, 1).astype(np.float64))
        best, scores = np.concatenate(best or [np.zeros(0, int)]), np.concatenate(scores or [np.zeros(0)])
        names = pa.array(model.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(scores), pa.array(scores < settings.tolerance * model.least[best])], fields=list(kind))

    return nearest


def documents_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` for every row of ``documents``.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter; else it is the
    nearest language, also where ``rejected`` says that the text is unlike all of them.
    """
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), language_of(fit_languages(docs))("text").alias("near"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.when(F.col("has_letter"), F.col("near.lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("near.score")).otherwise(0.0).alias("score"),
        (~F.col("has_letter") | F.col("near.rejected")).alias("rejected"),
    )

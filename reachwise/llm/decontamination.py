"""Finds benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Words are weighted by their rarity in the whole corpus.  A randomised singular value
decomposition of the benchmark's TF-IDF vectors, worked out where its rows lie, gives a
small space.  Passages are cut into parts no longer than the stretches that documents are
read in, and each part is a point in it.  Every stretch of every document is projected into
the space and asked how much of the weight of each part it holds, whatever else it holds.
What the space blurs can't hide a whole copy, which is also known by a run of successive
words that few other passages have.  The candidates are then read word by word: a passage is found if the longest common subsequence covers most of it, or
a good part of it together with its answer, which is what its rarest words stand for
where the benchmark has no answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import read
from reachwise.llm.words import PUNCTUATION, Words, mix, runs, slices, words_of
from reachwise.workspace import checkpointed

BUCKETS = 1 << 18
#: A word as ``PUNCTUATION`` bounds it: no ASCII characters but letters and digits.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class RetrievalSettings:
    """``block`` is the number of parts of passages compared at once; more of them take further passes.

    ``held`` is the share of a part's weight that a window must hold, relative to what the
    space keeps of it; of a whole copy, some window holds at least half.  ``found`` is the share of a
    passage's words, in order, that proves it; ``reworded`` that which needs ``answer``, the
    share of its rarest words that must occur too.
    """

    rank: int = 256
    block: int = 20_000
    window: int = 24
    held: float = 0.25
    found: float = 0.75
    reworded: float = 0.6
    answer: float = 0.7
    least_words: int = 8


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(BUCKETS + 1, np.int64), 0
    for batch in batches:
        for at, to in slices(batch["text"]):
            words = words_of(batch["text"].slice(at, to - at), PUNCTUATION)
            text = np.repeat(np.arange(to - at), np.diff(words.first))
            total += np.bincount(np.unique(text * BUCKETS + _bucket(words.hashes)) % BUCKETS, minlength=BUCKETS + 1)
            n += to - at
    total[BUCKETS] = n
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], names=["bucket", "texts"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every word bucket over all of ``docs``."""
    frequency = docs.select(F.lower(F.col("text").cast("string")).alias("text")).mapInArrow(_frequencies, "bucket int, texts bigint")
    table = frequency.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()  # one row per bucket at most
    texts = np.zeros(BUCKETS + 1)
    texts[table["bucket"].to_numpy()] = table["texts"].to_numpy()
    return np.log((1 + texts[-1]) / (1 + texts[:-1])).astype(np.float32) + np.float32(0.01)


def _signs(buckets: np.ndarray, rank: int) -> np.ndarray:
    """A random matrix of plus and minus ones, the same for a bucket in every task."""
    bits = mix(buckets.astype(np.uint64)[:, None] * np.uint64(1 << 20) + np.arange(-(-rank // 64), dtype=np.uint64))
    return np.unpackbits(bits.view(np.uint8).reshape(len(buckets), -1), axis=1)[:, :rank].astype(np.float32) * 2 - 1


def _parts(text: pa.Array, weights: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
    """The parts of each passage: its number, distinct buckets, their TF-IDF values scaled to length one, and that length."""
    words = words_of(text, PUNCTUATION)
    for i in range(len(text)):
        own = _bucket(words.hashes[words.first[i] : words.first[i + 1]])
        for part in _cut(own, window):
            buckets, times = np.unique(part, return_counts=True)
            values = times * weights[buckets]
            length = max(np.linalg.norm(values), 1e-9)
            yield i, buckets, values / length, length


def _part_of(n: int, window: int) -> np.ndarray:
    """The part that each of ``n`` words belongs to: as few as a window can hold, of even length."""
    return np.arange(n) * -(-n // window) // n


def _cut(words: np.ndarray, window: int) -> list[np.ndarray]:
    return np.split(words, np.flatnonzero(np.diff(_part_of(len(words), window))) + 1)


@dataclass(frozen=True)
class LatentSpace:
    """``rows[place[b]]`` is the direction of word bucket ``b``; row 0 is for words no passage has."""

    place: np.ndarray
    rows: np.ndarray


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int, window: int) -> LatentSpace:
    """The leading right singular vectors of the TF-IDF matrix of the passages' parts.

    Two passes over the rows: the first multiplies the matrix and its transpose with random
    signs, the second sums the projected rows' products, whose eigenvectors order the space.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            for _, buckets, values, _ in _parts(batch["text"], weights, window):
                projected = values @ _signs(buckets, rank)
                for bucket, value in zip(buckets.tolist(), values):
                    seen[bucket] = seen.get(bucket, 0) + value * projected
            yield pa.record_batch([pa.array(seen, pa.int32()), pa.array([v.astype(np.float32) for v in seen.values()], pa.list_(pa.float32()))], names=["bucket", "row"])

    table = passages.select("text").mapInArrow(sketch, "bucket int, row array<float>").toArrow()
    buckets, of = np.unique(table["bucket"].to_numpy(), return_inverse=True)
    sums = np.zeros((len(buckets), rank), np.float64)
    np.add.at(sums, of, np.array(table["row"].to_pylist(), np.float64).reshape(-1, rank))
    basis = np.linalg.qr(sums)[0].astype(np.float32)
    place = np.zeros(BUCKETS, np.int32)
    place[buckets] = np.arange(1, len(buckets) + 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            for _, own, values, _ in _parts(batch["text"], weights, window):
                x = values @ basis[place[own] - 1]
                total += np.outer(x, x)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["products"])

    parts = passages.select("text").mapInArrow(products, "products binary").collect()
    total = sum(np.frombuffer(part["products"]).reshape(basis.shape[1], -1) for part in parts)
    basis = basis @ np.linalg.eigh(total)[1][:, ::-1].astype(np.float32)
    return LatentSpace(place, np.vstack([np.zeros((1, basis.shape[1]), np.float32), basis]))


@dataclass(frozen=True)
class Anchors:
    """Sorted hashes of runs of ``size`` words and the part each starts in; ``seen`` rules most others out."""

    size: int
    hashes: np.ndarray
    parts: np.ndarray
    seen: np.ndarray

    def places(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``words`` a run stands, and its part."""
        if len(words.hashes) < self.size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        here = runs(words.hashes, self.size)
        at = np.flatnonzero(self.seen[here % np.uint64(len(self.seen))])
        at = at[at + self.size <= words.first[np.searchsorted(words.first, at, "right")]]
        low, high = (np.searchsorted(self.hashes, here[at], side) for side in ("left", "right"))
        times = high - low
        return np.repeat(at, times), self.parts[np.repeat(high - np.cumsum(times), times) + np.arange(times.sum())]


def anchors(passages: list[np.ndarray], window: int, size: int) -> list[Anchors]:
    """Of each passage the runs of words that fewest others share, so that common phrases call up few of them."""
    first = np.cumsum([0, *(-(-len(p) // window) for p in passages)])
    out = []
    for length in sorted({min(size, len(p)) for p in passages}):
        own = [i for i, p in enumerate(passages) if min(size, len(p)) == length]
        found = [np.unique(runs(passages[i], length), return_index=True) for i in own]
        hashes = np.concatenate([h for h, _ in found])
        parts = np.concatenate([first[i] + _part_of(len(passages[i]), window)[at] for i, (_, at) in zip(own, found)])
        _, same, times = np.unique(hashes, return_inverse=True, return_counts=True)
        sizes = np.array([len(h) for h, _ in found])
        rarest = np.minimum.reduceat(times[same], np.cumsum(sizes) - sizes)
        keep = np.flatnonzero(times[same] == np.repeat(rarest, sizes))
        keep = keep[np.argsort(hashes[keep], kind="stable")]
        seen = np.zeros(1 << 22, bool)
        seen[hashes[keep] % np.uint64(len(seen))] = True
        out.append(Anchors(length, hashes[keep], parts[keep], seen))
    return out


def common_subsequence(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence, with one machine operation per word of ``b`` and 64 words of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b:
        both = row & places.get(word, 0)
        row = (row + both | row - both) & full
    return len(a) - row.bit_count()


_FOUND = "doc_id bigint, item_id bigint, cosine double, common double, first_word bigint, last_word bigint"


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, settings: RetrievalSettings = RetrievalSettings()) -> DataFrame:
    """``doc_id, item_id, cosine, common, first_word, last_word``: each benchmark passage found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text`` and, if
    known, ``answer``.  ``common`` is the share of the passage's words found in order, in the
    best place.  Texts without a word contain and are nothing, passages of fewer than
    ``settings.least_words`` words count only if all of them are there.  Repeated rows are
    found repeatedly.  Empty tables give an empty result.
    """
    weights = word_weights(docs)
    answer = F.lower(F.col("answer").cast("string")) if "answer" in benchmark.columns else F.lit(None).cast("string")
    answer = F.when(answer.rlike(_WORD), answer)
    items = benchmark.where(F.col("text").cast("string").rlike(_WORD)).select(F.col("item_id").cast("bigint").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text"), answer.alias("answer"))
    parts = items.agg(F.sum(F.ceil(F.regexp_count("text", F.lit(_WORD)) / settings.window))).first()[0] or 0
    blocks = max(1, -(-parts // settings.block))
    found = [_search(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block), weights, settings) for block in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


@dataclass(frozen=True)
class PartIndex:
    """The parts of passages as ``points`` of ``space``, the ``least`` a window must score, and whose ``passage`` they are."""

    weights: np.ndarray
    space: LatentSpace
    points: np.ndarray
    least: np.ndarray
    passage: np.ndarray
    anchors: list[Anchors]


def _search(docs: DataFrame, items: DataFrame, weights: np.ndarray, settings: RetrievalSettings) -> DataFrame:
    table = items.toArrow().combine_chunks()  # one block of passages
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    if not table.num_rows:
        return texts.limit(0).mapInArrow(lambda batches: iter(()), _FOUND)
    space = latent_space(items, weights, settings.rank, settings.window)
    column = table["text"].combine_chunks()
    words = words_of(column, PUNCTUATION)
    passages = np.split(words.hashes, words.first[1:-1])
    parts = list(_parts(column, weights, settings.window))
    points = np.array([values @ space.rows[space.place[buckets]] for _, buckets, values, _ in parts])
    least = settings.held * (points**2).sum(axis=1) * [length for *_, length in parts]
    index = PartIndex(weights, space, points.astype(np.float32), least.astype(np.float32), np.array([part[0] for part in parts]), anchors(passages, settings.window, settings.least_words))
    answers = [_bucket(words_of(pa.array([a]), PUNCTUATION).hashes) if a else None for a in table["answer"].to_pylist()]
    rare = [own[np.argsort(-weights[own], kind="stable")[: max(1, len(own) // 4)]] if a is None else a for a, own in zip(answers, map(_bucket, passages))]
    sent = docs.sparkSession.sparkContext.broadcast((index, [p.tolist() for p in passages], [p.tolist() for own in passages for p in _cut(own, settings.window)], rare, table["item_id"].to_pylist()))

    return texts.mapInArrow(lambda batches: _find(batches, sent.value, settings), _FOUND)


def _find(batches: Iterator[pa.RecordBatch], known: tuple, settings: RetrievalSettings) -> Iterator[pa.RecordBatch]:
    index, passages, parts, rare, item_ids = known
    for batch in batches:
        best: dict = {}  # windows overlap: the best place of a passage counts
        for at, to in slices(batch["text"], 1 << 19):
            words = words_of(batch["text"].slice(at, to - at), PUNCTUATION)
            doc_ids = batch["doc_id"].slice(at, to - at).to_pylist()
            for start, part, cosine in _candidates(words, index, settings.window):
                text = int(np.searchsorted(words.first, start, "right")) - 1
                item = int(index.passage[part])
                key = at + text, item
                share = best[key][3] if key in best else 0
                # If enough of a long passage is there, then enough of one of its parts is.
                if share == 1 or len(parts[part]) < len(passages[item]) and not _in_order(parts[part], words.hashes[slice(*_around(words, text, start, settings.window, settings.window))], settings.reworded):
                    continue
                if (match := _match(words, text, start, passages[item], rare[item], settings)) and match[0] > share:
                    best[key] = (doc_ids[text], item_ids[item], float(cosine), *match)
        if best:
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*best.values()), kinds)], names=[f.split()[0] for f in _FOUND.split(", ")])


def _candidates(words: Words, index: PartIndex, window: int) -> Iterator[tuple[int, int, float]]:
    """Windows of successive words, half of each in the next one, that hold enough of a part of a passage."""
    if not len(words.hashes):
        return
    place = index.space.place[_bucket(words.hashes)]
    value = index.weights[_bucket(words.hashes)]
    half = window // 2
    starts = np.concatenate([np.arange(a, b, half) for a, b in zip(words.first, words.first[1:]) if b > a])
    last = words.first[np.searchsorted(words.first, starts, "right")]
    ends = np.minimum(starts + 2 * half, last)
    weight = np.concatenate([[0], np.cumsum(value.astype(np.float64) ** 2)])
    norms = np.sqrt(np.maximum(weight[ends] - weight[starts], 1e-9)).astype(np.float32)
    places = [anchor.places(words) for anchor in index.anchors]
    copied, part = (np.concatenate(column) for column in zip(*places))
    copied = np.searchsorted(starts, copied, "right") - 1
    order = np.argsort(copied, kind="stable")
    copied, part = copied[order], part[order]
    for k in range(0, len(starts), 256):
        a, to = starts[k : k + 257], last[k : k + 257]  # one more half than windows
        at = a[:, None] + np.arange(half)
        inside = at < to[:, None]
        at = np.minimum(at, len(value) - 1)
        x = (np.where(inside, value[at], 0)[:, None, :] @ index.space.rows[place[at]])[:, 0]
        x[:-1] += np.where((a[1:] < to[:-1])[:, None], x[1:], 0)
        x = x[:256]
        scores = x @ index.points.T
        near = scores >= index.least
        these = slice(*np.searchsorted(copied, [k, k + 256]))
        near[copied[these] - k, part[these]] = True
        for row, number in np.argwhere(near):
            yield int(a[row]), int(number), scores[row, number] / norms[k + row]


def _around(words: Words, text: int, start: int, window: int, reach: int) -> tuple[int, int]:
    return max(words.first[text], start - reach), min(words.first[text + 1], start + window + reach)


def _in_order(passage: list[int], here: np.ndarray, least: float) -> float:
    """The share of the passage's words that stand in order in ``here``, or 0 below ``least``."""
    there = set(here.tolist())
    if sum(word in there for word in passage) < least * len(passage):
        return 0.0
    share = common_subsequence(passage, here.tolist()) / len(passage)
    return share if share >= least else 0.0


def _match(words, text, start, passage, rare, settings) -> tuple[float, int, int] | None:
    """The share of the passage's words in order around a window, with the first and last word looked at."""
    first = words.first[text]
    a, b = _around(words, text, start, settings.window, len(passage))
    here = words.hashes[a:b]
    share = _in_order(passage, here, 1 if len(passage) < settings.least_words else settings.reworded)
    if not share:
        return None
    if share < settings.found and np.isin(rare, _bucket(here)).mean() < settings.answer:
        return None
    return share, int(a - first), int(b - first)


def documents_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of ``benchmark`` found in the whole ``documents`` table."""
    return benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, settings: RetrievalSettings = RetrievalSettings()) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, all columns as they are.

    Rows are known by their text, so those with a null or repeated id are judged like others.
    """
    texts = docs.select(F.xxhash64(docs["text"].cast("string")).alias("doc_id"), docs["text"])
    found = checkpointed(benchmark_passages(texts, benchmark, settings).select("doc_id").distinct(), "contaminated")
    return docs.join(found, F.xxhash64(docs["text"].cast("string")) == found["doc_id"], "left_anti")

"""Ranked lexical search for many queries at once, by descending two trees together.

The queries stand in a tree: each node holds, term by term, the largest weight that any
query below it gives.  The documents of a slice stand in another one, whose nodes hold the
largest impact that a term has in any document below.  The product of two nodes is a bound
that no pair below them exceeds.  If it is less than the weakest last place among the node's
queries, all their pairs with that batch of documents are done with; else both trees are
descended one level.  At the bottom the bound is the score itself, so the ranking is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.llm.tables import read
from reachwise.llm.words import PUNCTUATION, slices, words_of
from reachwise.workspace import checkpointed

#: Documents and queries below a node, level by level; the last level holds single ones.
DOCUMENTS, QUERIES = (64, 8, 1), (64, 8, 1)
#: Stands for a null id, which sorts first.
_NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class SearchSettings:
    """``best`` results for each query; ``block`` is about how many query words one pass looks for."""

    best: int = 50
    block: int = 20_000


@dataclass(frozen=True)
class Queries:
    """Sorted hashes of all terms, and a row of them for each query."""

    terms: np.ndarray
    rows: list[np.ndarray]


def _queries(texts: pa.Array) -> Queries:
    words = words_of(texts, PUNCTUATION)
    own = [np.unique(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
    terms = np.unique(words.hashes)
    return Queries(terms, [np.searchsorted(terms, row) for row in own])


def _found(batch: pa.RecordBatch, terms: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch: their rows, each text's words, and how often (``times``) ``text`` has ``term``."""
    for at, to in slices(batch["text"], 1 << 19):
        words = words_of(batch["text"].slice(at, to - at), PUNCTUATION)
        term = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        here = np.flatnonzero(terms[term] == words.hashes)
        text = np.searchsorted(words.first, here, "right") - 1
        pairs, times = np.unique(text * len(terms) + term[here], return_counts=True)
        yield at, to, np.diff(words.first), pairs // len(terms), pairs % len(terms), times


def _statistics(texts: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents with a word, all their words, and in how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words, having = 0, 0, np.zeros(len(terms.value), np.int64)
        for batch in batches:
            for _, _, sizes, _, term, _ in _found(batch, terms.value):
                documents, words = documents + np.count_nonzero(sizes), words + sizes.sum()
                having += np.bincount(term, minlength=len(having))
        seen = np.flatnonzero(having)
        yield pa.record_batch([pa.array([-2, -1, *seen]), pa.array([documents, words, *having[seen]])], names=["term", "n"])

    # A row for each term of the block at most.
    table = texts.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(table["term"].to_pylist(), table["n"].to_pylist()))
    return n.get(-2, 0), n.get(-1, 0), np.array([n.get(i, 0) for i in range(len(terms.value))])


@dataclass(frozen=True)
class QueryTree:
    """``order`` puts similar queries side by side; ``nodes[level]`` lists each node's terms.

    A term weighs the same in every query, so the largest weights below a node are those of its terms.
    """

    order: np.ndarray
    nodes: list[list[np.ndarray]]
    weights: np.ndarray


def _tree(queries: Queries, weights: np.ndarray) -> QueryTree:
    """Queries in the order of their heaviest terms, so that those that share them stand together."""
    heavy = [row[np.argsort(-weights[row], kind="stable")][:3].tolist() for row in queries.rows]
    order = sorted(range(len(heavy)), key=heavy.__getitem__)
    nodes = [[np.unique(np.concatenate([queries.rows[query] for query in order[at : at + size]])) for at in range(0, len(order), size)] for size in QUERIES]
    return QueryTree(np.array(order), nodes, weights)


class Ranking:
    """The best documents of each query so far, in one task."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries
        self.last = np.ones(queries)  # what a document has to reach

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores.astype(np.int64)), np.append(self.ids[query], ids)
        first = np.lexsort((ids, -scores))[: self.best]
        self.scores[query], self.ids[query] = scores[first], ids[first]
        if len(first) == self.best:
            self.last[query] = scores[first[-1]]


def _descend(documents: list[np.ndarray], row_of: np.ndarray, tree: QueryTree, ids: np.ndarray, ranking: Ranking) -> None:
    """Ranks a slice: ``documents[level]`` has a column for each node and a row for each term, at ``row_of`` (-1: none)."""
    pairs = [(0, query, np.arange(documents[0].shape[1])) for query in range(len(tree.nodes[0]))]
    while pairs:
        level, query, near = pairs.pop()
        terms = tree.nodes[level][query]
        terms = terms[row_of[terms] >= 0]
        bounds = tree.weights[terms] @ documents[level][np.ix_(row_of[terms], near)]
        kept = bounds >= ranking.last[query * QUERIES[level] : (query + 1) * QUERIES[level]].min()
        near, bounds = near[kept], bounds[kept]
        if not len(near):
            continue
        if level == len(tree.nodes) - 1:
            ranking.add(query, bounds, ids[near])
            continue
        step, width = DOCUMENTS[level] // DOCUMENTS[level + 1], QUERIES[level] // QUERIES[level + 1]
        near = (near[:, None] * step + np.arange(step)).ravel()
        near = near[near < documents[level + 1].shape[1]]
        pairs += [(level + 1, child, near) for child in range(query * width, min((query + 1) * width, len(tree.nodes[level + 1])))]


def _search(texts: DataFrame, queries: Queries, best: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents of every task."""
    context = texts.sparkSession.sparkContext
    n_documents, n_words, having = _statistics(texts, context.broadcast(queries.terms))
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * having + 1)))
    sent = context.broadcast((queries.terms, _tree(queries, weights)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, tree = sent.value
        ranking = Ranking(len(tree.order), best)
        for batch in batches:
            for at, to, sizes, text, term, times in _found(batch, terms):
                if not len(text):
                    continue
                ids = batch["doc_id"].slice(at, to - at).fill_null(_NO_ID).to_numpy()
                length = 50 + 50 * sizes[text].astype(np.int64) * n_documents // n_words
                impact = 1_000_000_000 * times // (1000 * times + 20 * length)
                # Weak documents stand together, so that whole batches of them fall below the bound.
                most = np.bincount(text, impact * tree.weights[term], minlength=to - at)
                order = np.argsort(-most, kind="stable")
                terms_here, row = np.unique(term, return_inverse=True)
                row_of = np.full(len(terms), -1)
                row_of[terms_here] = np.arange(len(terms_here))
                most_at_once = max(DOCUMENTS[0], (1 << 22) // len(terms_here) // DOCUMENTS[0] * DOCUMENTS[0])
                place = np.argsort(order)[text]
                for start in range(0, int(np.count_nonzero(most)), most_at_once):
                    here = (place >= start) & (place < start + most_at_once)
                    levels = [np.zeros((len(terms_here), min(most_at_once, to - at - start)))]
                    levels[0][row[here], place[here] - start] = impact[here]
                    for wide, narrow in zip(DOCUMENTS[-2::-1], DOCUMENTS[:0:-1]):
                        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, levels[0].shape[1], wide // narrow), axis=1))
                    _descend(levels, row_of, tree, ids[order[start : start + most_at_once]], ranking)
        for column, query in enumerate(tree.order):
            found = ranking.ids[column]
            ids = pa.array(found, pa.int64(), mask=found == _NO_ID)
            yield pa.record_batch([pa.repeat(int(query), len(found)), ids, pa.array(ranking.scores[column])], names=["query", "doc_id", "score"])

    return texts.mapInArrow(rank, "query bigint, doc_id bigint, score bigint")


def ranked_documents(docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``settings.best`` documents for each row of ``items`` (``item_id``, ``text``).

    ``docs`` has ``doc_id`` and ``text``.  Scores are those of BM25 in whole numbers; equal ones
    stand in the order of ``doc_id`` (null first), and documents without a term of the item are
    left out.  Texts that are null or have no word find nothing and are never found.  Repeated
    documents each take a rank, repeated items each get their results.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = items.select(F.col("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    wanted = checkpointed(wanted.withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = max(1, -(-(wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * settings.block)))
    found = None
    for block in range(blocks):
        table = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").toArrow().combine_chunks()  # one block of queries
        queries = _queries(table["text"].combine_chunks()) if table.num_rows else None
        if queries is None or not len(queries.terms):
            continue
        number = F.element_at(F.lit(table["query"].to_pylist()), (F.col("query") + 1).cast("int"))
        part = _search(texts, queries, settings.best).withColumn("query", number)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = texts.limit(0).select(F.lit(0).cast("bigint").alias("query"), "doc_id", F.lit(0).cast("bigint").alias("score"))
    # Every task sends its best documents; a share of the tasks is ranked first, then their winners.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    share = F.row_number().over(Window.partitionBy("query", "share").orderBy(*order))
    found = found.withColumn("share", F.spark_partition_id() % 64).withColumn("rank", share).where(F.col("rank") <= settings.best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= settings.best)
    return found.join(wanted.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that match each item of ``benchmark`` best."""
    return ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))

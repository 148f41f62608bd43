"""Ranked search against scores worked out pair by pair, on texts made here."""

from __future__ import annotations

import collections
import math
import random
import re

from reachwise.llm.lexical_search import SearchSettings, ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, best):
    counts = [(doc_id, collections.Counter(words(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    having = collections.Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            score = 0
            for term in set(words(text)) & set(c):
                length = 50 + 50 * c.total() * n_docs // n_words
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1))) * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * length))
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def test_ranking_equals_brute_force(spark):
    rng = random.Random(5)

    def text(n, stock):
        return " ".join(f"w{int(stock * rng.random() ** 3)}" for _ in range(n))

    docs = [(i, text(rng.randrange(1, 60), 900)) for i in range(700)]
    docs += [(1000 + i, "Same, same; SAME é!") for i in range(30)] + [(5000, None), (5001, ""), (5002, "?! -"), (5003, text(60_000, 90_000)), (3, docs[3][1]), (None, "same é")]
    items = [(i, text(rng.randrange(1, 30), 900)) for i in range(150)] + [(900, "same É é"), (901, None), (902, "..."), (903, "nowhere"), (7, "w1 w2"), (None, "w5 w800"), (904, "w9"), (904, "w9")]
    table = spark.createDataFrame([(*row, "q", "s") for row in docs], "doc_id bigint, text string, query string, score string").repartition(3)
    asked = spark.createDataFrame([(*row, 1, "r") for row in items], "item_id bigint, text string, doc_id int, rank string")
    want = brute(docs, items, 10)
    assert len(want) > 1000
    for block in (20_000, 300):  # one pass, then several
        found = ranked_documents(table, asked, SearchSettings(best=10, block=block))
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == want


def test_search_in_and_for_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
    # In the only document the term is in all of them, and its weight is 1000 ln(4/3).
    assert [row["doc_id"] for row in ranked_documents(docs, items).collect()] == [1]

"""The manifest against trees built in one piece, on rows made here."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reachwise.llm import merkle
from reachwise.workspace import new_folder

ROWS = "doc_id bigint, text string, lang string, tree string, at string, digest string, path string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def valued(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def manifest(spark, rows, levels=10):
    """Proofs of rows whose extra columns have the names that the operator uses itself."""
    docs = spark.createDataFrame([(*row, "t", "a", "d", "p") for row in rows], ROWS).repartition(5)
    leaves = docs.withColumn("leaf", merkle.leaf_of(F.col("doc_id"), F.col("text"))).withColumn("part", F.col("lang"))
    return merkle.with_proofs(merkle.write_manifest(leaves, new_folder(spark, "manifest"), levels))


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_lead_to_the_root(spark, levels):
    rng = random.Random(levels)
    rows = [(i, rng.choice([None, "", "é", "text " * 9]), rng.choice(["en", "en", "de", "", None])) for i in range(70)]
    rows += [(7, "twice", "fr"), (7, "twice", "fr"), (None, None, "fr"), (900, "x" * 100_000, "alone")]
    parts = {}
    for doc_id, text, lang in rows:
        parts.setdefault(lang, []).append((doc_id is not None, doc_id or 0, valued(doc_id, text)))
    subroots = {lang: climbed([leaf for *_, leaf in sorted(leaves)]) for lang, leaves in parts.items()}
    root = climbed([subroots[lang] for lang in sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))])
    found = manifest(spark, rows, levels)
    got = found.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("forged", merkle.folded(F.sha2("leaf", 256), F.col("path"))).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["folded"] == row["root"] == root != row["forged"]
        assert row["subroot"] == subroots[row["row"]["lang"]] and row["row"]["at"] == "a"
    assert sorted(row["leaf"] for row in got) == sorted(valued(doc_id, text) for doc_id, text, _ in rows)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    (row,) = manifest(spark, [(1, "a", "en")]).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == valued(1, "a") and row["path"] == []
    assert manifest(spark, []).count() == 0

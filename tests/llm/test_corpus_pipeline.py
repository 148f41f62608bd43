"""The whole pipeline on a small corpus made here: what each stage drops, and what stays."""

from __future__ import annotations

import random

import corpus_pipeline

GOOD, POOR = [f"good{i}" for i in range(400)], [f"poor{i}" for i in range(40)]


def text(seed: int, stock: list[str], n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(stock, k=n))


def test_stages_drop_what_they_should(spark, tmp_path):
    passage = text(-1, [f"question{i}" for i in range(90)], 30)
    docs = [(i, text(i, GOOD)) for i in range(200)] + [(1000 + i, text(i, POOR)) for i in range(60)]
    copy = " ".join([*docs[3][1].split()[:-1], "changed"])
    docs += [(2000, copy), (2001, docs[4][1]), (5, docs[5][1]), (2002, f"{text(900, GOOD)} {passage} {text(901, GOOD)}"), (None, text(902, GOOD)), (2003, "good1 good2"), (2004, None), (2005, "")]
    columns = "doc_id bigint, text string, lang string, source string, n_chars int, of string, with string, row string, kept string"
    rows = [(doc_id, value, "en", None if i % 50 == 0 else "host", len(value or ""), *"abcd") for i, (doc_id, value) in enumerate(docs)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, _ in docs if i is not None and i < 2000]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage), (None, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    whole = {row["doc_id"]: (row["held"], row["doc_tokens"]) for row in packed.groupBy("doc_id", "doc_tokens").agg({"length": "sum"}).withColumnRenamed("sum(length)", "held").collect()}
    assert set(whole) == {None, *range(200)}
    assert all(held == tokens for held, tokens in whole.values())

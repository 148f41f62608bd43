"""Split, SMOTE, metrics and the cascade: exact counts, brute-force checks, invariants."""

import math
import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachwise.operators import cascade as cas
from reachwise.operators.metrics import classification_report, summary_metrics
from reachwise.operators.sampling import _smallest, smote, stratified_split, holdout_size
from reachwise.plans.features import promotional_table
from reachwise.plans.models import fit_cascade
from reachwise.sources import Sources

TINY = cas.ModelSettings(max_iter=3, max_depth=3)


def labelled(spark, sizes):
    rows = []
    i = 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i, label))
            i += 1
    return spark.createDataFrame(rows, "customer_id bigint, target int")


def test_test_count_is_exact():
    assert [holdout_size(n, 0.3) for n in (10, 20, 1, 0, 7)] == [3, 6, 1, 0, 3]


@pytest.mark.parametrize("buckets", [1, 4, 1024])
def test_split_holds_out_exactly_ceil_share(spark, buckets):
    df = labelled(spark, {0: 10, 1: 20, 2: 1, 3: 333})
    out = stratified_split(df, "customer_id", "target", 0.3, 42, buckets=buckets)
    got = {r["target"]: r["n"] for r in out.where("split = 'test'").groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {0: 3, 1: 6, 2: 1, 3: 100}
    assert out.count() == 364


def test_split_ignores_row_order_and_partitioning(spark):
    df = labelled(spark, {0: 50, 1: 70})
    a = {r[0]: r[1] for r in stratified_split(df, "customer_id", "target").select("customer_id", "split").collect()}
    shuffled = df.repartition(7).orderBy(F.rand(3))
    b = {r[0]: r[1] for r in stratified_split(shuffled, "customer_id", "target", buckets=1024).select("customer_id", "split").collect()}
    assert a == b
    c = {r[0]: r[1] for r in stratified_split(df, "customer_id", "target", seed=7).select("customer_id", "split").collect()}
    assert c != a


def test_unstratified_split(spark):
    df = labelled(spark, {0: 9, 1: 1})
    out = stratified_split(df, "customer_id", "target", 0.3, 42, stratify=False)
    assert out.where("split = 'test'").count() == 3


def smote_input(spark, sizes, width=3, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    i = 0
    for label, n in sizes.items():
        centre = rng.normal(scale=10.0, size=width)
        for _ in range(n):
            rows.append((i, label, [float(v) for v in centre + rng.normal(size=width)]))
            i += 1
    return spark.createDataFrame(rows, "customer_id bigint, target int, features array<double>"), rows


@pytest.mark.parametrize("block_size", [4096, 7])
def test_smote_counts_and_brute_force_neighbours(spark, block_size):
    df, rows = smote_input(spark, {0: 20, 1: 8, 2: 6, 3: 1})
    out = smote(df, k=5, seed=42, block_size=block_size).collect()
    counts = {}
    for r in out:
        counts[r["target"]] = counts.get(r["target"], 0) + 1
    assert counts == {0: 20, 1: 20, 2: 20, 3: 20}
    originals = {r[0]: (r[1], r[2]) for r in rows}
    kept = [r for r in out if not r["synthetic"]]
    assert len(kept) == len(rows)
    assert all(originals[r["customer_id"]] == (r["target"], list(r["features"])) for r in kept)
    by_class = {}
    for cid, (label, feats) in originals.items():
        by_class.setdefault(label, []).append(np.array(feats))
    missed = 0
    synthetic = [r for r in out if r["synthetic"]]
    assert len(synthetic) == 0 + 12 + 14 + 19
    for r in synthetic:
        assert r["customer_id"] is None
        pts = np.vstack(by_class[r["target"]])
        s = np.array(r["features"])
        k = min(5, len(pts) - 1)
        found = False
        for i, x in enumerate(pts):
            d = np.linalg.norm(pts - x, axis=1)
            d[i] = np.inf
            near = np.argsort(d, kind="stable")[:k] if k > 0 else [i]
            for j in near:
                n = pts[j]
                seg = n - x
                denom = float(seg @ seg)
                u = 0.0 if denom == 0 else float((s - x) @ seg) / denom
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * seg, s, atol=1e-6):
                    found = True
                    break
            if found:
                break
        if not found:
            missed += 1
    assert missed <= 0.05 * len(synthetic)


def test_metrics_hand_case(spark):
    pairs = spark.createDataFrame(list(zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 1, 1])), "label int, prediction int")
    s = summary_metrics(pairs).first()
    assert abs(s["accuracy"] - 2 / 3) < 1e-12 and abs(s["f1_weighted"] - 28 / 45) < 1e-12
    rep = {r["label"]: r for r in classification_report(pairs).collect()}
    assert abs(rep["0"]["f1"] - 0.8) < 1e-12 and abs(rep["1"]["f1"] - 2 / 3) < 1e-12 and rep["2"]["f1"] == 0.0
    assert abs(rep["macro avg"]["f1"] - 22 / 45) < 1e-12 and abs(rep["weighted avg"]["f1"] - 28 / 45) < 1e-12
    assert rep["macro avg"]["support"] == 6


def test_decode_channel(spark):
    df = spark.createDataFrame([(0, 2), (1, 0), (1, 1), (1, 2), (1, 9)], "g int, c int")
    got = [r[0] for r in df.select(cas.decode_channel(F.col("g"), F.col("c"))).collect()]
    assert got == ["neither", "both", "email", "sms", "error"]


@pytest.fixture(scope="module")
def small_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return promotional_table(Sources(spark, folder)).checkpoint()


def test_cascade_invariants_and_roundtrip(spark, small_table, tmp_path):
    inputs = cas.model_inputs(small_table)
    gate_rows = stratified_split(cas.gate_rows(inputs), "customer_id", "target").checkpoint()
    gate = cas.fit_gate(gate_rows.where("split = 'train'"), TINY)
    chan_rows = stratified_split(cas.channel_rows(inputs), "customer_id", "target").checkpoint()
    train = smote(chan_rows.where("split = 'train'")).checkpoint()
    assert train.where("synthetic").join(chan_rows.where("split = 'test'"), "customer_id").count() == 0
    channel = cas.fit_channel(train, TINY)
    scored = cas.score(small_table, gate, channel)
    assert scored.count() == small_table.count() == scored.select("customer_id").distinct().count()
    labels = {r[0] for r in scored.select("predicted_preferred_channel").distinct().collect()}
    assert labels <= {"neither", "email", "sms", "both", "error"}
    assert scored.where("(gate_prediction = 0) != (predicted_preferred_channel = 'neither')").count() == 0
    root = str(tmp_path / "models")
    cas.save_model(gate, root, "KW", "promotional", "gate")
    cas.save_model(channel, root, "KW", "promotional", "channel")
    again = cas.score(small_table, cas.load_gate(root, "KW", "promotional"), cas.load_channel(root, "KW", "promotional"))
    diff = scored.alias("a").join(again.alias("b"), "customer_id").where(
        "a.gate_prediction != b.gate_prediction OR a.channel_prediction != b.channel_prediction")
    assert diff.count() == 0
    majority = max(r[1] for r in gate_rows.where("split = 'test'").groupBy("target").count().collect())
    held = cas.predict_gate(gate, gate_rows.where("split = 'test'"))
    acc = summary_metrics(held, "target", "prediction").first()["accuracy"]
    assert acc >= majority / gate_rows.where("split = 'test'").count() - 0.15
    assert math.isfinite(acc)


def test_smote_splits_a_large_deficit_across_tasks(spark):
    df, _ = smote_input(spark, {0: 500, 1: 3})
    out = smote(df, k=5, seed=42, shard_rows=100)
    counts = {r[0]: r[1] for r in out.groupBy("target").count().collect()}
    assert counts == {0: 500, 1: 500}
    assert out.where("synthetic").select("features").distinct().count() > 400


def test_smote_with_many_blocks_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(8)
    rows = [(i, int(i % 4 == 0), [float(v) for v in rng.normal(size=3)]) for i in range(1200)]
    df = spark.createDataFrame(rows, "customer_id bigint, target int, features array<double>")
    runs = [smote(df.repartition(n, "customer_id"), block_size=60).where("synthetic").select("features").collect() for n in (1, 7)]
    one, seven = ({tuple(np.round(row["features"], 9)) for row in run} for run in runs)
    assert len(one) == 600 and one == seven


def test_smote_spreads_equal_rows_over_blocks(spark):
    rows = [(i, 0, [1.0, 2.0]) for i in range(400)] + [(400 + i, 1, [5.0, 5.0]) for i in range(150)]
    df = spark.createDataFrame(rows, "customer_id bigint, target int, features array<double>")
    out = smote(df, block_size=50)
    assert {r[0]: r[1] for r in out.groupBy("target").count().collect()} == {0: 400, 1: 400}
    assert {tuple(r[0]) for r in out.where("synthetic").select("features").distinct().collect()} == {(5.0, 5.0)}


def test_neighbours_in_many_blocks_are_nearly_always_the_nearest(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 2)) * [30.0, 1.0]
    rows = [(i, 0, [0.0, 0.0]) for i in range(6000)] + [(6000 + i, 1, [float(v) for v in p]) for i, p in enumerate(points)]
    out = smote(spark.createDataFrame(rows, "customer_id bigint, target int, features array<double>"), k=5, block_size=250)
    made = np.array([r["features"] for r in out.where("synthetic").collect()])
    assert len(made) == 3000
    # A synthetic row between two near neighbours has a real row close by; one across a lost edge has not.
    nearest = np.sqrt(((made[:, None] - points[None]) ** 2).sum(axis=2)).min(axis=1)
    typical = np.sort(np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2)), axis=1)[:, 5]
    assert (nearest > np.quantile(typical, 0.999)).mean() < 0.01


def test_nearest_places_equal_those_of_a_stable_sort():
    rng = np.random.default_rng(5)
    for distances in (rng.random((40, 300)), rng.integers(0, 4, (40, 300)).astype(float), np.ones((3, 9))):
        for k in (1, 5):
            assert (_smallest(distances, k) == np.argsort(distances, axis=1, kind="stable")[:, :k]).all()


def test_training_rows_are_dealt_over_all_cores(spark, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    sizes = cas.spread(stored, least=100).groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in sizes] == [250] * 4
    assert cas.spread(stored).rdd.getNumPartitions() == 1
    assert cas.spread(stored, least=100, most=50).rdd.getNumPartitions() == 20


def test_both_stages_are_fitted_at_the_same_time(spark, small_table, monkeypatch):
    together = threading.Barrier(2, timeout=120)
    for name in ("fit_gate", "fit_channel"):
        def fit(*args, plain=getattr(cas, name)):
            together.wait()
            return plain(*args)
        monkeypatch.setattr(cas, name, fit)
    assert fit_cascade(small_table, TINY).summary.count() == 2

"""Places, quantiles, correlations, feature selection and model comparison against plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachwise.operators import cascade as cas
from reachwise.operators.exploration import constant_columns, correlations, feature_drift, feature_profile, select_features
from reachwise.operators.ranking import exact_quantiles, value_counts, with_places
from reachwise.plans.models import compare_models


@pytest.fixture(scope="module")
def grouped(spark):
    rng = random.Random(2)
    rows = [("large", rng.choice([None, float(rng.randrange(5000))])) for _ in range(20_000)]
    rows += [(None, float(i)) for i in range(10)] + [("one", 3.0), ("none", None), ("same", 1.0), ("same", 1.0)]
    return rows, spark.createDataFrame(rows, "g string, v double").repartition(6)


def test_places_count_all_rows_before(grouped):
    rows, df = grouped
    placed = with_places(df.where("v IS NOT NULL"), ["g"], ["v"]).collect()
    large = sorted((r["before"], r["v"]) for r in placed if r["g"] == "large")
    assert [before for before, _ in large] == list(range(len(large)))
    assert [v for _, v in large] == sorted(v for g, v in rows if g == "large" and v is not None)
    assert {(r["g"], r["total"]) for r in placed if r["g"] != "large"} == {(None, 10), ("one", 1), ("same", 2)}


def test_no_task_adds_up_a_whole_group(spark, grouped):
    from reachwise.operators import ranking

    seen = []
    kept = ranking.checkpointed
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions are joined otherwise
    try:
        ranking.checkpointed = lambda df, name: seen.append(kept(df, name)) or seen[-1]
        with_places(grouped[1].where("v IS NOT NULL"), ["g"], ["v"]).count()
    finally:
        ranking.checkpointed = kept
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in seen[0].groupBy("part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 0.3 * sum(sizes)


def test_quantiles_are_values_of_the_data(grouped):
    rows, df = grouped
    got = {r["g"]: (r["low"], r["mid"], r["high"]) for r in exact_quantiles(value_counts(df, ["g"], "v"), ["g"], "v", low=1, mid=50, high=75).collect()}
    want = {}
    for group in {g for g, v in rows if v is not None}:
        values = sorted(v for g, v in rows if g == group and v is not None)
        want[group] = tuple(values[math.ceil(p * len(values) / 100) - 1] for p in (1, 50, 75))
    assert got == want


def test_profile_of_missing_values_and_outliers(spark):
    rows = [(0, float(v), None) for v in (1, 2, 3, 4, 100)] + [(0, None, None), (1, 7.0, 2.0)]
    got = {(r["feature"], r["target"]): tuple(r)[2:] for r in feature_profile(spark.createDataFrame(rows, "target int, a double, b double"), ["a", "b"]).collect()}
    assert got == {
        ("a", 0): (6, 1, 22.0, 1.0, 2.0, 3.0, 4.0, 100.0, 1), ("a", 1): (1, 0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
        ("b", 0): (6, 6, None, None, None, None, None, None, 0), ("b", 1): (1, 0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 0),
    }


def test_correlations_use_complete_pairs(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=500)
    table = {"a": a, "b": a + rng.normal(size=500), "c": np.full(500, 2.5), "d": -a, "e": rng.normal(size=500)}
    for name, share in (("b", 0.3), ("e", 0.99)):
        table[name] = np.where(rng.random(500) < share, np.nan, table[name])
    rows = [tuple(None if math.isnan(v) else float(v) for v in row) for row in zip(*table.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in table))
    for row in correlations(df, list(table)).collect():
        x, y = table[row["feature"]], table[row["other"]]
        both = ~np.isnan(x) & ~np.isnan(y)
        if both.sum() < 2 or np.ptp(x[both]) == 0 or np.ptp(y[both]) == 0:
            assert row["correlation"] is None
        else:
            assert row["correlation"] == pytest.approx(np.corrcoef(x[both], y[both])[0, 1], abs=1e-9)
    assert constant_columns(df.withColumn("f", F.lit(None).cast("double")), [*table, "f"]) == {"c", "f"}


def test_near_copies_of_kept_features_go():
    values = {"ab": -0.95, "ac": 0.2, "bc": 0.99, "ad": 0.91, "bd": 1.0, "cd": -0.97, "ak": None, "bk": None, "ck": None, "dk": None}
    known = {frozenset(pair): value for pair, value in values.items()}
    assert select_features(list("akbcd"), {"k"}, known, 0.9) == [
        ("a", "kept", None), ("k", "constant", None), ("b", "redundant", "a"), ("c", "kept", None), ("d", "redundant", "c")]


def test_candidates_share_their_held_out_rows(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        target = int(rng.choice(4, p=[0.4, 0.3, 0.2, 0.1]))
        rows.append((i, *(float(target * 3 + rng.normal()) for _ in cas.FEATURES), target))
    columns = ", ".join(["customer_id bigint", *(f"{name} double" for name in cas.FEATURES), "target int"])
    got = {r["candidate"]: r for r in compare_models(spark.createDataFrame(rows, columns), cas.ModelSettings(max_iter=3, max_depth=3)).collect()}
    held = [math.ceil(3 * sum(r[-1] == t for r in rows) / 10) for t in range(4)]
    share = held[0] / sum(held)
    assert {r["test_rows"] for r in got.values()} == {sum(held)} and len(got) == 4
    assert got["majority"]["accuracy"] == pytest.approx(share)
    assert got["majority"]["f1_weighted"] == pytest.approx(share * 2 * share / (1 + share))
    assert all(got[name]["accuracy"] > 0.8 for name in ("decision_tree", "random_forest", "cascade"))


def test_drift_is_zero_for_equal_inputs_and_null_without_any(spark):
    rows = spark.createDataFrame([(1.0, None), (2.0, None), (2.0, 5), (None, 5)], "a double, b int")
    moved = lambda one, other: {row["feature"]: tuple(row)[1:] for row in feature_drift(one, other, ["a", "b"]).collect()}
    assert moved(rows, rows) == {"a": (0.25, 0.25, 0.0, False), "b": (0.5, 0.5, 0.0, False)}
    assert moved(rows, rows.limit(0)) == moved(rows.limit(0), rows) == {"a": (None,) * 4, "b": (None,) * 4}
    index, drifted = moved(rows, rows.where("a = 2"))["a"][2:]
    halves = (1 - 0.5) * math.log(1 / 0.5) + 2 * (1e-4 - 0.25) * math.log(1e-4 / 0.25)
    assert math.isclose(index, halves) and drifted

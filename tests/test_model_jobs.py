"""The model jobs from raw tables to stored files, with small models."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reachwise.operators.cascade import ModelSettings, newest_model_path
from reachwise.plans import features, models

SMALL = ModelSettings(max_iter=2, max_depth=2)
LABELS = {"neither", "email", "sms", "both"}


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, data):
    """The customers and labels of both feature tables."""
    return {
        "promotional": {r[0]: r[1] for r in features.promotional_features(spark, data, store=False).select("customer_id", "preferred_channel").collect()},
        "trigger": {r[0]: r[1] for r in features.trigger_features(spark, data, store=False).select("customer_id", "preferred_channel").collect()},
    }


def held_out(labels, groups) -> dict[str, int]:
    """Rows that each class keeps for the test: three tenths, rounded up."""
    sizes = {name: sum(label in members for label in labels) for name, members in groups.items()}
    return {name: -(-3 * n // 10) for name, n in sizes.items() if n}


GATE = {"0": {"neither"}, "1": {"email", "sms", "both"}}
CHANNEL = {"0": {"both"}, "1": {"email"}, "2": {"sms"}}


def test_training_and_scoring_a_brand(spark, data, tables, tmp_path):
    root = str(tmp_path / "models")
    reports = models.train_brand(spark, data, settings=SMALL, models=root, stages=str(tmp_path / "stages")).collect()
    for name, labels in tables.items():
        for stage, groups in (("gate", GATE), ("channel", CHANNEL)):
            support = {r["label"]: r["support"] for r in reports if r["message_type"] == name and r["stage"] == stage}
            want = held_out(labels.values(), groups)
            assert {label: n for label, n in support.items() if label in want} == want
            assert support["weighted avg"] == support["macro avg"] == sum(want.values())
            assert os.path.isdir(newest_model_path(root, "KW", name, stage))

    scored = models.score_brand(spark, data, run_ts="2025-07-01 08:30:00", models=root, stages=str(tmp_path / "stages")).collect()
    for name, labels in tables.items():
        assert sorted(r["customer_id"] for r in scored if r["message_type"] == name) == sorted(labels)
        published = spark.table(models.predictions_name("KW", name))
        assert published.count() == len(labels) and {kind for _, kind in published.dtypes} == {"string"}
    assert {(r["brand"], r["run_date"]) for r in scored} == {("KW", "2025-07-01 08:30:00")}
    assert {r["predicted_preferred_channel"] for r in scored} <= LABELS


def test_scoring_needs_trained_models(spark, data, tmp_path):
    with pytest.raises(FileNotFoundError):
        models.score_customers(spark, data, models=str(tmp_path / "nothing"))


def test_cascade_metrics_and_scores(spark, data, tables, tmp_path):
    root, metrics = str(tmp_path / "models"), str(tmp_path / "metrics")
    summary = {r["stage"]: r for r in models.train_cascade(spark, data, settings=SMALL, models=root, metrics=metrics).collect()}
    labels = tables["promotional"]
    want = {"gate": held_out(labels.values(), GATE), "channel": held_out(labels.values(), CHANNEL)}
    assert {stage: r["test_rows"] for stage, r in summary.items()} == {stage: sum(n.values()) for stage, n in want.items()}
    assert summary["gate"]["train_rows"] == len(labels) - summary["gate"]["test_rows"]
    channel = {code: sum(label in members for label in labels.values()) - want["channel"][code] for code, members in CHANNEL.items()}
    assert summary["channel"]["train_rows"] == 3 * max(channel.values())  # oversampled to the largest class

    path = models.metrics_path(spark, "KW", "promotional", metrics)
    (document,) = [json.loads(line[0]) for line in spark.read.text(f"{path}/*").collect()]
    assert (document["brand"], document["message_type"]) == ("KW", "promotional")
    assert {s["stage"]: s["accuracy"] for s in document["stages"]} == pytest.approx({stage: r["accuracy"] for stage, r in summary.items()})

    scored = models.score_customers(spark, data, models=root)
    assert sorted(r[0] for r in scored.select("customer_id").collect()) == sorted(labels)
    assert scored.select("run_date").distinct().count() == 1


def test_stored_metrics_and_models_come_back_as_they_were(spark, data, tables, tmp_path):
    report = models.sink_metrics(spark, data, settings=SMALL, out_dir=str(tmp_path / "metrics")).collect()
    gate = {r["label"]: r["support"] for r in report if r["stage"] == "gate"}
    want = held_out(tables["promotional"].values(), GATE)
    assert gate == {**want, "macro avg": sum(want.values()), "weighted avg": sum(want.values())}
    both = models.model_roundtrip(spark, data, settings=SMALL, models=str(tmp_path / "models"))
    assert both.count() == len(tables["promotional"])
    assert both.where((F.col("gate_before") != F.col("gate_after")) | (F.col("channel_before") != F.col("channel_after"))).count() == 0


def test_later_labels_judge_an_earlier_model(spark, data, tables):
    early = {r[0] for r in features.promotional_features(spark, data, as_of="2024-12-31", store=False).select("customer_id").collect()}
    report = {r["label"]: r["support"] for r in models.out_of_time_evaluation(spark, data, settings=SMALL).collect()}
    judged = [label for customer, label in tables["promotional"].items() if customer in early]
    assert {label: n for label, n in report.items() if label in LABELS and n} == {label: judged.count(label) for label in set(judged)}


def test_training_and_scoring_share_a_stored_table(spark, data, tables, tmp_path):
    table, root = models.stored_table(spark, data, "KW", "2025-06-30"), str(tmp_path / "models")
    no_raw_tables = str(tmp_path / "nothing")
    models.train_cascade(spark, no_raw_tables, settings=SMALL, models=root, metrics=str(tmp_path / "metrics"), table=table)
    scored = models.score_customers(spark, no_raw_tables, models=root, table=table)
    assert sorted(r[0] for r in scored.select("customer_id").collect()) == sorted(tables["promotional"])

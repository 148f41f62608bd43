"""Model jobs: splitting, oversampling, fitting, storing, scoring and reports.

Models train on the stored feature stage table (so the feature lineage is
cut before the iterative fits), split rows are checkpointed into the shared
folder, and only class counts, metrics and fitted trees reach the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import DEFAULT_BRAND
from reachwise.functions.periods import DEFAULT_AS_OF, Period, as_date, date_lit
from reachwise.functions.rules import PROMOTIONAL, TRIGGER
from reachwise.operators import cascade as cas
from reachwise.operators import engagement as eng
from reachwise.operators import exploration, sales
from reachwise.operators import features as feat
from reachwise.operators.metrics import classification_report, summary_metrics
from reachwise.operators.sampling import smote as smote_rows
from reachwise.operators.sampling import stratified_split as split_rows
from reachwise.plans.features import promotional_table, trigger_table, write_stage_tables
from reachwise.sinks import files
from reachwise.sinks.stage import read_newest, stage_root, write_version
from reachwise.sinks.tables import publish_as_strings
from reachwise.sources import Sources
from reachwise.workspace import checkpointed, fixed_folder, new_folder, side_by_side

SEED = 42
TEST_SHARE = 0.3
MESSAGE_TYPE_NAMES = {PROMOTIONAL: "promotional", TRIGGER: "trigger"}


def model_root(spark: SparkSession, root: str | None = None) -> str:
    return root or fixed_folder(spark, "models")


def stored_table(spark, data_dir, brand, as_of, message_type=PROMOTIONAL) -> DataFrame:
    """A feature table computed once and checkpointed into the shared folder."""
    src = Sources(spark, data_dir)
    table = promotional_table(src, brand, as_of) if message_type == PROMOTIONAL else trigger_table(src, brand, as_of)
    return checkpointed(table)


@dataclass
class CascadeFit:
    gate: object
    channel: object
    summary: DataFrame
    reports: DataFrame
    gate_holdout: DataFrame
    channel_holdout: DataFrame


def fit_cascade(table: DataFrame, settings: cas.ModelSettings = cas.ModelSettings(),
                test_share: float = TEST_SHARE, seed: int = SEED) -> CascadeFit:
    """Split, oversample, fit and evaluate both stages on one feature table."""
    inputs = cas.model_inputs(table)

    def gate_stage():
        split = checkpointed(split_rows(cas.gate_rows(inputs), "customer_id", "target", test_share, seed))
        train = split.where(F.col("split") == "train")
        model = cas.fit_gate(train, settings)
        return model, train, checkpointed(cas.predict_gate(model, split.where(F.col("split") == "test")))

    def channel_stage():
        split = checkpointed(split_rows(cas.channel_rows(inputs), "customer_id", "target", test_share, seed))
        train = checkpointed(smote_rows(split.where(F.col("split") == "train"), seed=seed))
        model = cas.fit_channel(train, settings)
        return model, train, checkpointed(cas.predict_channel(model, split.where(F.col("split") == "test")))

    (gate, gate_train, gate_pred), (channel, chan_train, chan_pred) = side_by_side(gate_stage, channel_stage)

    summary = summary_metrics(gate_pred, "target", "prediction").select(
        F.lit("gate").alias("stage"), F.lit(gate_train.count()).cast("bigint").alias("train_rows"),
        "test_rows", "accuracy", "f1_weighted",
    ).unionByName(summary_metrics(chan_pred, "target", "prediction").select(
        F.lit("channel").alias("stage"), F.lit(chan_train.count()).cast("bigint").alias("train_rows"),
        "test_rows", "accuracy", "f1_weighted",
    ))
    reports = classification_report(gate_pred, "target", "prediction").select(
        F.lit("gate").alias("stage"), "*"
    ).unionByName(classification_report(chan_pred, "target", "prediction").select(
        F.lit("channel").alias("stage"), "*"
    ))
    return CascadeFit(gate, channel, summary, reports, gate_pred, chan_pred)


def write_metrics_document(fit: CascadeFit, brand: str, message_type: str, path: str) -> str:
    """Both stages' summary and class reports as one JSON document."""
    report = fit.reports.groupBy("stage").agg(
        F.collect_list(F.struct("label", "precision", "recall", "f1", "support")).alias("report")
    )
    doc = fit.summary.join(report, "stage").agg(
        F.collect_list(F.struct("stage", "train_rows", "test_rows", "accuracy", "f1_weighted", "report")).alias("stages")
    ).select(F.lit(brand).alias("brand"), F.lit(message_type).alias("message_type"), "stages")
    return write_version(doc.coalesce(1), path, fmt="json")


def read_metrics_document(spark: SparkSession, path: str) -> DataFrame:
    doc = read_newest(spark, path, fmt="json")
    stages = doc.select(F.explode("stages").alias("s"))
    return stages.select(F.col("s.stage").alias("stage"), F.explode("s.report").alias("r")).select(
        "stage", F.col("r.label").alias("label"), F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"), F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").cast("bigint").alias("support"),
    )


def store_cascade(fit: CascadeFit, root: str, brand: str, message_type: str) -> None:
    cas.save_model(fit.gate, root, brand, message_type, "gate")
    cas.save_model(fit.channel, root, brand, message_type, "channel")


def metrics_path(spark: SparkSession, brand: str, message_type: str, root: str | None = None) -> str:
    base = root or fixed_folder(spark, "metrics")
    return f"{base}/brand={brand}/message_type={message_type}"


# Jobs over the promotional feature table -------------------------------------------------

def model_inputs(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 14-feature model input with its target, label-revealing columns dropped."""
    return cas.model_inputs(promotional_table(Sources(spark, data_dir), brand, as_of))


def stratified_split(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                     test_share: float = TEST_SHARE, seed: int = SEED, stratify: bool = True) -> DataFrame:
    """Exact seeded 70/30 split of the promotional feature table by label."""
    table = stored_table(spark, data_dir, brand, as_of)
    rows = table.select("customer_id", F.col("preferred_channel_encoded").alias("target"))
    return split_rows(rows, "customer_id", "target", test_share, seed, stratify).select("customer_id", "target", "split")


def smote(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
          k: int = 5, seed: int = SEED) -> DataFrame:
    """Engaged customers oversampled with SMOTE until all three classes match."""
    table = stored_table(spark, data_dir, brand, as_of)
    return smote_rows(cas.channel_rows(cas.model_inputs(table)), k=k, seed=seed)


def fit_gate_model(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                   settings: cas.ModelSettings = cas.ModelSettings()) -> DataFrame:
    """Held-out predictions of the gate model (neither versus engaged)."""
    inputs = cas.model_inputs(stored_table(spark, data_dir, brand, as_of))
    split = checkpointed(split_rows(cas.gate_rows(inputs), "customer_id", "target", TEST_SHARE, SEED))
    gate = cas.fit_gate(split.where(F.col("split") == "train"), settings)
    return cas.predict_gate(gate, split.where(F.col("split") == "test"))


def fit_channel_model(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                      settings: cas.ModelSettings = cas.ModelSettings()) -> DataFrame:
    """Held-out predictions of the channel model trained on oversampled rows."""
    inputs = cas.model_inputs(stored_table(spark, data_dir, brand, as_of))
    split = checkpointed(split_rows(cas.channel_rows(inputs), "customer_id", "target", TEST_SHARE, SEED))
    train = checkpointed(smote_rows(split.where(F.col("split") == "train"), seed=SEED))
    channel = cas.fit_channel(train, settings)
    return cas.predict_channel(channel, split.where(F.col("split") == "test"))


def train_cascade(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                  settings: cas.ModelSettings = cas.ModelSettings(), models: str | None = None,
                  metrics: str | None = None, table: DataFrame | None = None) -> DataFrame:
    """Fit, store and evaluate both stages on the promotional table; one row per stage.

    ``table`` is that feature table where it is stored already; otherwise it is built.
    """
    table = stored_table(spark, data_dir, brand, as_of) if table is None else table
    fit = fit_cascade(table, settings)
    store_cascade(fit, model_root(spark, models), brand, "promotional")
    write_metrics_document(fit, brand, "promotional", metrics_path(spark, brand, "promotional", metrics))
    return fit.summary


def sink_metrics(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                 settings: cas.ModelSettings = cas.ModelSettings(), out_dir: str | None = None) -> DataFrame:
    """Both stages' metrics written as one JSON document and read back per label."""
    table = stored_table(spark, data_dir, brand, as_of)
    fit = fit_cascade(table, settings)
    path = out_dir or new_folder(spark, "sink_metrics")
    write_metrics_document(fit, brand, "promotional", path)
    return read_metrics_document(spark, path)


def model_roundtrip(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                    settings: cas.ModelSettings = cas.ModelSettings(), models: str | None = None) -> DataFrame:
    """Predictions of the fitted and of the stored-then-reloaded models, side by side.

    The models of both message types are stored; the promotional ones are compared.
    """
    root = model_root(spark, models)

    def fitted(message_type: str):
        table = stored_table(spark, data_dir, brand, as_of, message_type)
        fit = fit_cascade(table, settings)
        store_cascade(fit, root, brand, MESSAGE_TYPE_NAMES[message_type])
        return table, fit

    (table, fit), _ = side_by_side(lambda: fitted(PROMOTIONAL), lambda: fitted(TRIGGER))
    before = cas.score(table, fit.gate, fit.channel).select(
        "customer_id", F.col("gate_prediction").alias("gate_before"), F.col("channel_prediction").alias("channel_before"))
    after = cas.score(table, cas.load_gate(root, brand, "promotional"), cas.load_channel(root, brand, "promotional")).select(
        "customer_id", F.col("gate_prediction").alias("gate_after"), F.col("channel_prediction").alias("channel_after"))
    return before.join(after, "customer_id").select(
        "customer_id", "gate_before", "gate_after", "channel_before", "channel_after")


def prediction_table(scored: DataFrame, brand: str, run_ts) -> DataFrame:
    """brand, customer_id, predicted label and one run time on every row."""
    stamp = run_ts if isinstance(run_ts, str) else run_ts.strftime("%Y-%m-%d %H:%M:%S")
    return scored.select(
        F.lit(brand).alias("brand"), "customer_id", "predicted_preferred_channel",
        F.date_format(F.lit(stamp).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss").alias("run_date"),
    )


def predictions_name(brand: str, message_type: str) -> str:
    """The table that holds a brand's predictions; catalogs ignore case, so other spellings get a code."""
    plain = re.sub("[^a-z0-9]", "_", brand.lower())
    code = "" if re.fullmatch("[A-Z0-9]+", brand) else "_" + hashlib.md5(brand.encode()).hexdigest()[:8]
    return f"channel_predictions_{plain}{code}_{message_type}"


def publish_predictions(spark: SparkSession, preds: DataFrame, brand: str, message_type: str,
                        out_dir: str | None = None) -> DataFrame:
    """CSV with header, pipe-delimited gzip copy and an all-text table of predictions."""
    base = out_dir or new_folder(spark, f"predictions-{brand}-{message_type}")
    stored = checkpointed(preds)
    files.write_csv(stored, f"{base}/csv", header=True)
    files.write_gzip_delimited(stored, f"{base}/gzip", header=False)
    publish_as_strings(spark, stored, predictions_name(brand, message_type))
    return stored


def score_customers(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                    run_ts=None, models: str | None = None, table: DataFrame | None = None) -> DataFrame:
    """Score the promotional table with the stored models and publish the predictions.

    The models are those that training stored for the brand; without them, an error.
    ``table`` is the feature table where it is stored already; otherwise it is built.
    """
    root = model_root(spark, models)
    table = stored_table(spark, data_dir, brand, as_of) if table is None else table
    gate, channel = cas.load_gate(root, brand, "promotional"), cas.load_channel(root, brand, "promotional")
    preds = prediction_table(cas.score(table, gate, channel), brand, run_ts or dt.datetime.now())
    return publish_predictions(spark, preds, brand, "promotional")


def train_brand(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                settings: cas.ModelSettings = cas.ModelSettings(), models: str | None = None,
                stages: str | None = None) -> DataFrame:
    """Raw feeds to seven stage tables, four stored models and their class reports."""
    stored = write_stage_tables(spark, Sources(spark, data_dir), brand, as_of, stage_root(spark, stages))
    root = model_root(spark, models)

    def report(name: str) -> DataFrame:
        fit = fit_cascade(stored[f"{name}_features"], settings)
        store_cascade(fit, root, brand, name)
        write_metrics_document(fit, brand, name, metrics_path(spark, brand, name))
        return fit.reports.select(F.lit(name).alias("message_type"), "*")

    promotional, trigger = side_by_side(lambda: report("promotional"), lambda: report("trigger"))
    return promotional.unionByName(trigger)


def score_brand(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                run_ts=None, models: str | None = None,
                stages: str | None = None) -> DataFrame:
    """Rebuild the stage tables, score both feature tables and publish the predictions."""
    stored = write_stage_tables(spark, Sources(spark, data_dir), brand, as_of, stage_root(spark, stages))
    root = model_root(spark, models)
    stamp = run_ts or dt.datetime.now()
    out = []
    for name in ("promotional", "trigger"):
        table = stored[f"{name}_features"]
        gate, channel = cas.load_gate(root, brand, name), cas.load_channel(root, brand, name)
        preds = publish_predictions(spark, prediction_table(cas.score(table, gate, channel), brand, stamp), brand, name)
        out.append(preds.select(F.lit(name).alias("message_type"), "*"))
    return out[0].unionByName(out[1])


def out_of_time_evaluation(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                           train_as_of="2024-12-31", test_as_of=DEFAULT_AS_OF,
                           settings: cas.ModelSettings = cas.ModelSettings()) -> DataFrame:
    """Cascade fitted on all rows at one run date, scored against a later date's labels."""
    early = stored_table(spark, data_dir, brand, train_as_of)
    late = stored_table(spark, data_dir, brand, test_as_of)
    inputs = cas.model_inputs(early)
    gate, channel = side_by_side(
        lambda: cas.fit_gate(cas.gate_rows(inputs), settings),
        lambda: cas.fit_channel(checkpointed(smote_rows(cas.channel_rows(inputs), seed=SEED)), settings))
    scored_rows = late.join(early.select("customer_id"), "customer_id", "left_semi")
    scored = cas.score(scored_rows, gate, channel)
    pairs = scored.join(late.select("customer_id", F.col("preferred_channel").alias("truth")), "customer_id")
    return classification_report(pairs, "truth", "predicted_preferred_channel")


# Exploring the inputs and comparing models ------------------------------------------------

def feature_profile(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Missing values, spread and outliers of every model feature per channel label."""
    return exploration.feature_profile(model_inputs(spark, data_dir, brand, as_of), cas.FEATURES)


def feature_selection(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                      max_correlation: float = 0.9, out_dir: str | None = None) -> DataFrame:
    """Which model features to keep: constant ones and near-copies of earlier ones can go.

    The correlation of every pair of features, and of each with engagement, is
    written to ``out_dir``; ``engaged_correlation`` repeats the latter.
    """
    rows = checkpointed(model_inputs(spark, data_dir, brand, as_of), "model-inputs")
    rows = rows.withColumn("engaged", cas.gate_target(F.col("target")))
    path = out_dir or new_folder(spark, "correlations")
    exploration.correlations(rows, [*cas.FEATURES, "engaged"]).write.parquet(path)
    known = {frozenset((r["feature"], r["other"])): r["correlation"] for r in spark.read.parquet(path).collect()}  # one row per pair
    chosen = exploration.select_features(cas.FEATURES, exploration.constant_columns(rows, cas.FEATURES), known, max_correlation)
    return spark.createDataFrame(
        [(*row, known[frozenset((row[0], "engaged"))]) for row in chosen],
        "feature string, status string, redundant_with string, engaged_correlation double")


def feature_drift(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, train_as_of="2024-12-31",
                  score_as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the model features are still distributed as on the day whose data the models learned from."""
    training, scoring = (model_inputs(spark, data_dir, brand, day) for day in (train_as_of, score_as_of))
    return exploration.feature_drift(training, scoring, cas.FEATURES)


def model_comparison(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                     settings: cas.ModelSettings = cas.ModelSettings()) -> DataFrame:
    """A majority baseline, a tree, a forest and the cascade on the same held-out customers."""
    inputs = cas.model_inputs(stored_table(spark, data_dir, brand, as_of)).where(F.col("target").isNotNull())
    return compare_models(inputs, settings)


def compare_models(inputs: DataFrame, settings: cas.ModelSettings) -> DataFrame:
    """``candidate, test_rows, accuracy, f1_weighted`` of four ways to predict the four-way label.

    One stratified split serves all of them, the cascade's oversampling included.
    """
    rows = checkpointed(split_rows(inputs, "customer_id", "target", TEST_SHARE, SEED), "comparison-split")
    train, test = rows.where("split = 'train'").drop("split"), rows.where("split = 'test'").drop("split")
    counts = train.groupBy("target").count().orderBy(F.col("count").desc(), "target").first()
    found = {"majority": test.select("target", F.lit(counts["target"] if counts else None).cast("int").alias("prediction"))}

    vectors = cas.as_vectors(cas.spread(train.select("target", cas.feature_array(train).alias("features"))))
    held_out = cas.as_vectors(test.select("target", cas.feature_array(test).alias("features")))
    shape = {"maxDepth": settings.max_depth, "seed": settings.seed}
    tree, forest, gate, channel = side_by_side(
        lambda: DecisionTreeClassifier(**shape).fit(vectors),
        lambda: RandomForestClassifier(numTrees=settings.max_iter, **shape).fit(vectors),
        lambda: cas.fit_gate(cas.gate_rows(train), settings),
        lambda: cas.fit_channel(checkpointed(smote_rows(cas.channel_rows(train), seed=SEED)), settings))
    for name, model in (("decision_tree", tree), ("random_forest", forest)):
        found[name] = model.transform(held_out).select("target", F.col("prediction").cast("int").alias("prediction"))

    scored = cas.score(test, gate, channel).select("customer_id", feat.encode_label(F.col("predicted_preferred_channel")).alias("prediction"))
    found["cascade"] = test.select("customer_id", "target").join(scored, "customer_id").select("target", "prediction")

    out = None
    for name, pairs in found.items():
        one = summary_metrics(checkpointed(pairs, name), "target", "prediction").select(F.lit(name).alias("candidate"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def forecast_training_set(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, cutoff="2024-12-31",
                          label_end=DEFAULT_AS_OF) -> DataFrame:
    """What was known about a customer at ``cutoff``, with the channel they responded to up to ``label_end``.

    Features count each email once, so that clicks after the cut-off can't
    change them, and later sales are left out throughout.  The target comes
    from messages sent in the label period alone.  Customers not reached on both
    channels in either period are absent.
    """
    return forecast_rows(Sources(spark, data_dir), brand, as_date(cutoff), as_date(label_end))


def forecast_rows(src: Sources, brand: str, cutoff: dt.date, label_end: dt.date) -> DataFrame:
    """:func:`forecast_training_set` over any tables."""
    lines = src.sales_lines.where(F.col("txn_date") <= date_lit(cutoff))
    summary = checkpointed(sales.sales_summary(lines, brand, cutoff), "sales-at-cutoff")
    active = summary.where(F.col("l12m_net_sales") > 0).select("customer_id")
    known = eng.engagement(src, brand, cutoff, active, count_once=True)
    features = cas.model_inputs(feat.feature_table(known, sales.profile_from_summary(summary, cutoff), PROMOTIONAL)).drop("target")
    later = eng.engagement(src, brand, Period(cutoff, label_end), active)
    labels = feat.label_rows(feat.channel_counts(later, PROMOTIONAL)).select("customer_id", F.col("preferred_channel_encoded").alias("target"))
    return features.join(labels, "customer_id")

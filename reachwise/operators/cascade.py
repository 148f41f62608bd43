"""The two-stage channel model: a gate and a channel classifier.

Gate: neither (0) versus any engagement (1), boosted trees on all rows.
Channel: both (0), email (1) or sms (2), one-vs-rest boosted trees on the
engaged rows, trained on SMOTE-oversampled rows.  Scoring runs both models
over the same frame (two ``transform`` calls) and decodes the label with a
column expression, matching customers to predictions by row, never by
position.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, OneVsRest, OneVsRestModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.sinks.stage import VERSION, new_version, stored_versions
from reachwise.workspace import is_finished, mark_finished

# The 14 model features, in this order.
FEATURES = [
    "email_received_count", "sms_received", "total_items", "returned_items", "return_percentage",
    "online_items", "online_percentage", "discounted_items", "discounted_percentage",
    "avg_item_price", "l12m_net_sales", "recency", "frequency", "vintage_days",
]

# Channel-model class codes and the labels they decode to.
CHANNEL_CLASSES = {0: "both", 1: "email", 2: "sms"}


@dataclass(frozen=True)
class ModelSettings:
    """Boosted-tree settings shared by both stages."""

    max_iter: int = 100
    max_depth: int = 6
    step_size: float = 0.3
    seed: int = 42


def model_inputs(table: DataFrame) -> DataFrame:
    """customer_id, the 14 features (net sales as double) and the target code."""
    cols = [F.col(c).cast("double").alias(c) if c == "l12m_net_sales" else F.col(c) for c in FEATURES]
    return table.select("customer_id", *cols, F.col("preferred_channel_encoded").alias("target"))


def feature_array(df: DataFrame) -> Column:
    """The 14 features as array<double>, NULL as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES])


def gate_target(code: Column) -> Column:
    return F.when(code == 0, F.lit(0)).otherwise(F.lit(1))


def channel_target(code: Column) -> Column:
    return F.when(code == 3, F.lit(0)).when(code == 1, F.lit(1)).when(code == 2, F.lit(2))


def gate_rows(inputs: DataFrame) -> DataFrame:
    return inputs.select("customer_id", gate_target(F.col("target")).alias("target"),
                         feature_array(inputs).alias("features"))


def channel_rows(inputs: DataFrame) -> DataFrame:
    engaged = inputs.where(F.col("target").isin(1, 2, 3))
    return engaged.select("customer_id", channel_target(F.col("target")).alias("target"),
                          feature_array(engaged).alias("features"))


def as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features")).withColumn("label", F.col("target").cast("double"))


def spread(rows: DataFrame, least: int = 10_000, most: int = 1_000_000) -> DataFrame:
    """The rows dealt evenly over the cores, with ``least`` to ``most`` rows in a partition; fewer stay as they are.

    Boosting passes over its rows some hundred times.  Stored rows come back in
    one partition for each row group, which may leave most cores without any.
    """
    count = rows.count()
    if count <= least:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(min(cores, math.ceil(count / least)), math.ceil(count / most)))


def fit_gate(train: DataFrame, settings: ModelSettings = ModelSettings()) -> GBTClassificationModel:
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", predictionCol="gate_prediction",
        maxIter=settings.max_iter, maxDepth=settings.max_depth, stepSize=settings.step_size, seed=settings.seed,
    )
    gbt.setRawPredictionCol("gate_raw").setProbabilityCol("gate_probability")
    return gbt.fit(as_vectors(spread(train)))


def fit_channel(train: DataFrame, settings: ModelSettings = ModelSettings()) -> OneVsRestModel:
    gbt = GBTClassifier(maxIter=settings.max_iter, maxDepth=settings.max_depth,
                        stepSize=settings.step_size, seed=settings.seed)
    ovr = OneVsRest(classifier=gbt, featuresCol="features", labelCol="label",
                    predictionCol="channel_prediction", parallelism=3)
    return ovr.fit(as_vectors(spread(train)))


def predict_gate(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    out = model.transform(as_vectors(rows))
    return out.select("customer_id", "target", F.col("gate_prediction").cast("int").alias("prediction"))


def predict_channel(model: OneVsRestModel, rows: DataFrame) -> DataFrame:
    out = model.transform(as_vectors(rows))
    return out.select("customer_id", "target", F.col("channel_prediction").cast("int").alias("prediction"))


def decode_channel(gate: Column, channel: Column) -> Column:
    """'neither' when the gate says 0, else the channel class; unknown codes 'error'."""
    decoded = F.lit("error")
    for code, name in reversed(list(CHANNEL_CLASSES.items())):
        decoded = F.when(channel == code, F.lit(name)).otherwise(decoded)
    return F.when(gate == 0, F.lit("neither")).otherwise(decoded)


def score(table: DataFrame, gate: GBTClassificationModel, channel: OneVsRestModel) -> DataFrame:
    """customer_id, gate and channel predictions and the decoded label for every row."""
    rows = table.select("customer_id", feature_array(table).alias("features"))
    vec = rows.withColumn("features", array_to_vector("features"))
    scored = channel.transform(gate.transform(vec))
    g = F.col("gate_prediction").cast("int")
    c = F.col("channel_prediction").cast("int")
    return scored.select("customer_id", g.alias("gate_prediction"), c.alias("channel_prediction"),
                         decode_channel(g, c).alias("predicted_preferred_channel"))


def model_path(root: str, brand: str, message_type: str, stage: str) -> str:
    return f"{root.rstrip('/')}/brand={brand}/message_type={message_type}/stage={stage}"


def save_model(model, root: str, brand: str, message_type: str, stage: str) -> str:
    """Store a model as a new version of its (brand, message type, stage) folder."""
    path = f"{model_path(root, brand, message_type, stage)}/{VERSION}={new_version()}"
    model.write().save(path)
    mark_finished(SparkSession.active(), path)
    return path


def newest_model_path(root: str, brand: str, message_type: str, stage: str) -> str:
    """The newest version of a model whose save finished; without one, an error."""
    base = model_path(root, brand, message_type, stage)
    spark = SparkSession.active()
    try:
        listing = spark.read.text(f"{base}/{VERSION}=*/metadata").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        listing = []
    for version in stored_versions(listing):
        if is_finished(spark, f"{base}/{VERSION}={version}"):
            return f"{base}/{VERSION}={version}"
    raise FileNotFoundError(f"no stored model under {base}: train the brand first")


def load_gate(root: str, brand: str, message_type: str) -> GBTClassificationModel:
    return GBTClassificationModel.load(newest_model_path(root, brand, message_type, "gate"))


def load_channel(root: str, brand: str, message_type: str) -> OneVsRestModel:
    return OneVsRestModel.load(newest_model_path(root, brand, message_type, "channel"))

"""Classification metrics from confusion counts.

The labelled rows are reduced to a confusion table (one row per truth and
prediction pair, so at most k x k rows for k labels) with one aggregate;
every metric is computed from that small table with DataFrame expressions.
A metric whose denominator is zero is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def per_label_metrics(pairs: DataFrame, truth: str, prediction: str) -> DataFrame:
    """label, tp, predicted, support, precision, recall, f1 for every label seen."""
    conf = (
        pairs.select(F.col(truth).cast("string").alias("t"), F.col(prediction).cast("string").alias("p"))
        .groupBy("t", "p")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    as_truth = conf.select(F.col("t").alias("label"), F.col("n").alias("support"), F.lit(0).alias("predicted"),
                           F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0).alias("tp"))
    as_pred = conf.select(F.col("p").alias("label"), F.lit(0).alias("support"), F.col("n").alias("predicted"),
                          F.lit(0).alias("tp"))
    per = as_truth.unionByName(as_pred).groupBy("label").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("support").cast("bigint").alias("support"),
    )
    precision = _safe_div(F.col("tp"), F.col("predicted"))
    recall = _safe_div(F.col("tp"), F.col("support"))
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return per.withColumn("f1", f1)


def classification_report(pairs: DataFrame, truth: str = "label", prediction: str = "prediction",
                          with_accuracy: bool = False) -> DataFrame:
    """Per-label precision, recall, F1 and support plus macro and weighted averages.

    With ``with_accuracy`` an ``accuracy`` row is added whose precision,
    recall and f1 all hold the accuracy and whose support is all rows.
    """
    per = per_label_metrics(pairs, truth, prediction)
    rows = per.select("label", "precision", "recall", "f1", "support")
    total = F.sum("support")
    macro = per.agg(
        F.lit("macro avg").alias("label"),
        F.coalesce(F.avg("precision"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.avg("recall"), F.lit(0.0)).alias("recall"),
        F.coalesce(F.avg("f1"), F.lit(0.0)).alias("f1"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("support"),
    )
    out = rows.unionByName(macro).unionByName(weighted)
    if with_accuracy:
        acc = _safe_div(F.sum("tp"), total)
        accuracy = per.agg(
            F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
            F.coalesce(total, F.lit(0)).cast("bigint").alias("support"),
        )
        out = out.unionByName(accuracy)
    return out


def summary_metrics(pairs: DataFrame, truth: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: held-out rows, accuracy and support-weighted F1."""
    per = per_label_metrics(pairs, truth, prediction)
    total = F.sum("support")
    return per.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("test_rows"),
        _safe_div(F.sum("tp"), total).alias("accuracy"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), total).alias("f1_weighted"),
    )

"""Descriptions of a feature table: spread and outliers per group, correlations, and a selection of features."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.operators.ranking import exact_quantiles, value_counts
from reachwise.workspace import checkpointed

#: Differences that rounding of doubles can cause.
ROUNDING = 1e-9


def feature_profile(rows: DataFrame, features: list[str], target: str = "target") -> DataFrame:
    """One row per feature and target value: missing values, mean, quartiles, extremes and outliers.

    Everything comes from one table of value counts.  Quartiles are exact
    values of the data; an outlier lies more than one and a half times the
    distance of the outer quartiles beyond them.  Without any value the
    statistics are NULL.
    """
    keys = ["feature", target]
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
    counts = checkpointed(value_counts(rows.select(target, F.inline(values)), keys, "value"), "value-counts")
    marks = exact_quantiles(counts, keys, "value", q1=25, median=50, q3=75).withColumnsRenamed({"feature": "of", target: "at"})
    joined = counts.join(marks, (F.col("feature") == F.col("of")) & F.col(target).eqNullSafe(F.col("at")), "left")
    known, reach = F.col("value").isNotNull(), 1.5 * (F.col("q3") - F.col("q1")) + ROUNDING
    beyond = (F.col("value") < F.col("q1") - reach) | (F.col("value") > F.col("q3") + reach)
    return joined.groupBy(*keys).agg(
        F.sum("n").alias("customers"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(F.when(known, F.col("n")))).alias("mean"),
        F.min("value").alias("minimum"), F.max("q1").alias("q1"), F.max("median").alias("median"), F.max("q3").alias("q3"), F.max("value").alias("maximum"),
        F.coalesce(F.sum(F.when(beyond, F.col("n"))), F.lit(0)).cast("bigint").alias("outliers"),
    )


def feature_drift(training: DataFrame, scoring: DataFrame, features: list[str], most: float = 0.2, least: float = 1e-4) -> DataFrame:
    """One row per feature: missing shares and how far its distribution moved from ``training`` to ``scoring``.

    ``psi`` is the population stability index over bins that end at the exact
    tenths of the known training values, with missing values as a bin of their
    own; shares below ``least`` are taken as that.  ``drifted`` marks an index above
    ``most``.  If either table is empty, all of these are NULL.
    """
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
    both = training.select(F.lit("training").alias("run"), F.inline(values)).unionByName(scoring.select(F.lit("scoring").alias("run"), F.inline(values)))
    counts = checkpointed(value_counts(both, ["run", "feature"], "value"), "value-counts")
    tenths = {f"p{percent}": percent for percent in range(10, 100, 10)}
    marks = exact_quantiles(counts.where("run = 'training'"), ["feature"], "value", **tenths)
    marks = marks.select(F.col("feature").alias("of"), F.array_distinct(F.array(*tenths)).alias("cuts"))
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    binned = counts.join(marks, F.col("feature") == F.col("of"), "left").withColumn("bin", F.when(F.col("value").isNotNull(), below))
    of_run = lambda run, column="n": F.coalesce(F.sum(F.when(F.col("run") == run, F.col(column))), F.lit(0))
    bins = binned.groupBy("feature", "bin").agg(of_run("training").alias("t"), of_run("scoring").alias("s"))
    totals = counts.groupBy(F.col("feature").alias("of")).agg(of_run("training").alias("all_t"), of_run("scoring").alias("all_s")).where("all_t > 0 AND all_s > 0")
    shares = bins.join(totals, F.col("feature") == F.col("of")).select("feature", "bin", (F.col("t") / F.col("all_t")).alias("t"), (F.col("s") / F.col("all_s")).alias("s"))
    t, s = F.greatest("t", F.lit(least)), F.greatest("s", F.lit(least))
    missing = lambda share: F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col(share))), F.lit(0.0))
    moved = shares.groupBy("feature").agg(missing("t").alias("train_missing"), missing("s").alias("score_missing"), F.sum((s - t) * F.ln(s / t)).alias("psi"))
    named = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(moved, "feature", "left").withColumn("drifted", F.col("psi") > most)


def correlations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``feature, other, correlation`` for every pair of ``columns``, from a single pass over the rows.

    Pearson's correlation over the rows where both values are known; NULL if
    either is constant there.
    """
    pairs = list(combinations(columns, 2))
    numbers = rows.select(*(F.col(c).cast("double").alias(c) for c in columns))

    def correlation(a: str, b: str) -> Column:
        spread = F.stddev_pop(F.when(F.col(b).isNotNull(), F.col(a))) * F.stddev_pop(F.when(F.col(a).isNotNull(), F.col(b)))
        return F.try_divide(F.covar_pop(a, b), spread)

    one = numbers.agg(*(correlation(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)))
    table = F.array(*(F.struct(F.lit(a).alias("feature"), F.lit(b).alias("other"), F.col(f"c{i}").alias("correlation")) for i, (a, b) in enumerate(pairs)))
    return one.select(F.inline(table))


def constant_columns(rows: DataFrame, columns: list[str]) -> set[str]:
    """The columns whose known values are all equal, or that have none."""
    found = rows.agg(*((F.min(c) == F.max(c)).alias(c) for c in columns)).first()
    return {c for c in columns if found[c] is not False}


def select_features(features: list[str], constant: set[str], known: dict[frozenset[str], float | None], most: float) -> list[tuple[str, str, str | None]]:
    """``(feature, status, redundant_with)`` in the order of ``features``.

    A feature is ``redundant`` if its absolute correlation with an earlier
    kept one is above ``most``; it names the one with the largest.
    """
    out: list[tuple[str, str, str | None]] = []
    kept: list[str] = []
    for feature in features:
        near = max(kept, key=lambda other: abs(known[frozenset((feature, other))] or 0.0), default=None)
        if feature in constant:
            out.append((feature, "constant", None))
        elif near is not None and abs(known[frozenset((feature, near))] or 0.0) > most:
            out.append((feature, "redundant", near))
        else:
            out.append((feature, "kept", None))
            kept.append(feature)
    return out

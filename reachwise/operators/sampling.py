"""Exact stratified splitting and SMOTE oversampling as distributed jobs.

Stratified split
    Each row gets two seeded hashes of its key: a bucket (one of ``buckets``)
    and an order within the bucket.  Counts per (class, bucket) - at most
    classes x buckets numbers - fix how many of each class's first rows (in
    bucket-then-hash order) form the test set: exactly ``ceil(share * n)``.
    Whole buckets fall on one side; only the one bucket per class that
    straddles the cut is ranked, in groups of about n / buckets rows.  The
    result depends only on the keys and the seed, never on row order or
    partitioning.

SMOTE (Chawla et al., JAIR 16, 2002)
    Each class is cut into blocks of at most ``block_size`` rows by their
    places in the order of a seeded random projection (a class that fits in
    one block is searched exactly).  Places come from cumulated counts, so no
    task sees a whole class.  Within a block, grouped by (class, block) and
    handled with NumPy in ``applyInPandas``, every row's k nearest same-class
    neighbours are found by unscaled Euclidean distance among the rows of its
    own and the two adjacent blocks (so rows near a block edge still see their
    neighbours across it), and synthetic rows ``x + u (n - x)`` are emitted
    round-robin over the block's rows until the block's share of the class
    deficit is met.  Shares follow from the class sizes alone, so row counts
    are exact, and a large share is split into ranges of at most
    ``shard_rows`` synthetic rows, each emitted by its own task.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from reachwise.operators.ranking import with_places


def holdout_size(n: int, share: float) -> int:
    """ceil(share * n), computed exactly for a decimal share."""
    return math.ceil(Fraction(str(share)) * n)


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.3, seed: int = 42,
                     stratify: bool = True, buckets: int = 1024) -> DataFrame:
    """``df`` with a ``split`` column, 'test' for exactly ceil(share x n) rows per class."""
    stratum = F.col(label) if stratify else F.lit(0)
    keyed = df.withColumn("_stratum", stratum).withColumn(
        "_bucket", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    ).withColumn("_order", F.xxhash64(F.col(key), F.lit(seed), F.lit("order")))
    counts = keyed.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    totals: dict = {}
    for r in counts:
        totals[r["_stratum"]] = totals.get(r["_stratum"], 0) + r["n"]
    plan_rows = []
    running: dict = {}
    for r in sorted(counts, key=lambda r: (str(r["_stratum"]), r["_bucket"])):
        s = r["_stratum"]
        need = holdout_size(totals[s], test_share)
        offset = running.get(s, 0)
        running[s] = offset + r["n"]
        if offset + r["n"] <= need:
            state = "test"
        elif offset >= need:
            state = "train"
        else:
            state = "cut"
        plan_rows.append((s, int(r["_bucket"]), state, need - offset))
    stratum_type = keyed.schema["_stratum"].dataType.simpleString()
    plan = df.sparkSession.createDataFrame(
        plan_rows, f"_stratum {stratum_type}, _bucket bigint, _state string, _take bigint"
    )
    joined = keyed.join(F.broadcast(plan), ["_stratum", "_bucket"])
    whole = joined.where(F.col("_state") != "cut").withColumn("split", F.col("_state"))
    cut = joined.where(F.col("_state") == "cut")
    rank = F.row_number().over(Window.partitionBy("_stratum", "_bucket").orderBy("_order", key))
    cut = cut.withColumn("split", F.when(rank <= F.col("_take"), F.lit("test")).otherwise(F.lit("train")))
    out = whole.unionByName(cut)
    return out.drop("_stratum", "_bucket", "_order", "_state", "_take")


SMOTE_SCHEMA = StructType([
    StructField("customer_id", LongType(), True),
    StructField("target", IntegerType(), True),
    StructField("synthetic", BooleanType(), False),
    StructField("features", ArrayType(DoubleType(), False), True),
])


def _in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows in an order that doesn't depend on how they arrived."""
    ties = [tuple(f) for f in rows["features"]]
    return rows.assign(_ties=ties).sort_values(["_order", "_ties"]).drop(columns="_ties")


def _smallest(d: np.ndarray, k: int) -> np.ndarray:
    """The places of each row's ``k`` smallest values, in their order, equal ones by place; no row is sorted whole."""
    d = np.nan_to_num(d, nan=np.inf, posinf=np.inf)
    limit = np.partition(d, k - 1, axis=1)[:, k - 1:k]
    near = d <= limit
    if near.sum() > k * len(d):
        below, tied = d < limit, d == limit
        near = below | tied & (np.cumsum(tied, axis=1) <= k - below.sum(axis=1, keepdims=True))
    places = np.nonzero(near)[1].reshape(len(d), k)
    return np.take_along_axis(places, np.argsort(np.take_along_axis(d, places, axis=1), axis=1, kind="stable"), axis=1)


def _block_sampler(k: int, seed: int):
    def sample(pdf: pd.DataFrame) -> pd.DataFrame:
        first, last = int(pdf["_from"].iloc[0]), int(pdf["_to"].iloc[0])
        need = last - first
        core = pdf[pdf["_core"]]
        if need <= 0 or core.empty:
            return pd.DataFrame({c: [] for c in ("customer_id", "target", "synthetic", "features")})
        core, halo = _in_order(core), _in_order(pdf[~pdf["_core"]])
        x = np.vstack(core["features"].to_numpy())
        candidates = np.vstack([x] + ([np.vstack(halo["features"].to_numpy())] if len(halo) else []))
        b, n = x.shape[0], candidates.shape[0]
        kk = min(k, n - 1)
        target = int(pdf["target"].iloc[0])
        block = int(pdf["_group"].iloc[0])
        shard = int(pdf["_shard"].iloc[0])
        rng = np.random.default_rng([seed, target + 1, block + 1, shard + 1])
        origins = np.arange(first, last) % b
        if kk <= 0:
            synth = x[origins].copy()
        else:
            used = np.unique(origins)
            neighbours = np.empty((b, kk), dtype=np.int64)
            sq = (candidates * candidates).sum(axis=1)
            for lo in range(0, len(used), 512):
                rows = used[lo:lo + 512]
                d = sq[rows, None] + sq[None, :] - 2.0 * x[rows] @ candidates.T
                d[np.arange(len(rows)), rows] = np.inf
                neighbours[rows] = _smallest(d, kk)
            pick = neighbours[origins, rng.integers(0, kk, size=need)]
            u = rng.random(need)[:, None]
            synth = x[origins] + u * (candidates[pick] - x[origins])
        return pd.DataFrame({
            "customer_id": pd.array([None] * need, dtype="Int64"),
            "target": np.full(need, target, dtype=np.int32),
            "synthetic": np.ones(need, dtype=bool),
            "features": list(synth),
        })

    return sample


def smote(df: DataFrame, key: str = "customer_id", label: str = "target", features: str = "features",
          k: int = 5, seed: int = 42, block_size: int = 4096, shard_rows: int = 100_000) -> DataFrame:
    """Originals plus synthetic rows until every class has the largest class's size.

    A block whose share of the deficit exceeds ``shard_rows`` is handed to
    several tasks, each emitting its own range of synthetic rows, so no task
    writes more than ``shard_rows`` rows however small its class is.

    ``features`` is an ``array<double>`` column without NULLs.  Output columns:
    customer_id (NULL on synthetic rows), target, synthetic, features.
    """
    spark = df.sparkSession
    base = df.select(F.col(key).cast("bigint").alias("customer_id"), F.col(label).cast("int").alias("target"),
                     F.col(features).alias("features"))
    sizes = {r["target"]: r["n"] for r in base.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return base.withColumn("synthetic", F.lit(False)).select("customer_id", "target", "synthetic", "features")
    largest = max(sizes.values())
    width = len(base.select("features").first()["features"])
    rng = np.random.default_rng(seed)
    direction = rng.normal(size=width).tolist()
    proj = F.aggregate(
        F.zip_with(F.col("features"), F.array(*[F.lit(v) for v in direction]), lambda a, w: a * w),
        F.lit(0.0), lambda acc, v: acc + v,
    )
    classes = spark.createDataFrame(
        [(t, n, largest - n, max(1, math.ceil(n / block_size))) for t, n in sizes.items()],
        "target int, _size bigint, _need bigint, _blocks bigint",
    )
    # Rows with equal features stand in the order of a hash, so that they spread over blocks.
    staged = base.withColumn("_proj", proj).withColumn("_order", F.xxhash64("customer_id", F.lit(seed)))
    if largest > block_size:
        staged = with_places(staged, ["target"], ["_proj", "_order"]).withColumnRenamed("before", "_place").drop("total")
    else:
        staged = staged.withColumn("_place", F.lit(0))

    def start(block: Column) -> Column:
        """Where a block's even share of the class deficit starts."""
        return F.floor(block * F.col("_need") / F.col("_blocks"))

    blocks = staged.join(F.broadcast(classes), "target").withColumn("_block", F.floor(F.col("_place") * F.col("_blocks") / F.col("_size")))
    last = F.least(F.col("_block") + 1, F.col("_blocks") - 1)
    blocks = blocks.withColumn("_group", F.explode(F.sequence(F.greatest(F.col("_block") - 1, F.lit(0)), last)))
    blocks = blocks.withColumn("_share", start(F.col("_group") + 1) - start(F.col("_group"))).where("_share > 0")
    blocks = blocks.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_share") - 1, F.lit(shard_rows).cast("bigint"))))
    blocks = blocks.select(
        "customer_id", "target", "features", "_group", (F.col("_group") == F.col("_block")).alias("_core"),
        F.floor(F.col("_from") / shard_rows).alias("_shard"), "_from", F.least(F.col("_share"), F.col("_from") + shard_rows).alias("_to"), "_order",
    )
    synthetic = blocks.groupBy("target", "_group", "_shard").applyInPandas(
        _block_sampler(k, seed), SMOTE_SCHEMA
    )
    originals = base.withColumn("synthetic", F.lit(False)).select("customer_id", "target", "synthetic", "features")
    return originals.unionByName(synthetic)

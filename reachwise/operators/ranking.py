"""Places and exact quantiles within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachwise.workspace import checkpointed


def with_places(rows: DataFrame, keys: list[str], order: list[str], weight: Column | None = None) -> DataFrame:
    """``rows`` with ``before``, the weight of the rows before each one in its group, and ``total``, its group's.

    A row weighs 1, or ``weight``.  Rows are partitioned by ranges of (keys,
    order), so a large group lies in many partitions.  Each partition adds up
    its own rows, and what the partitions before it hold of the group comes from a
    table with one row for each partition and group in it.  Rows that are equal
    in keys and order stand together in any order.  NULL keys are a group.
    """
    sorted_rows = rows.withColumn("weight", F.lit(1).cast("bigint") if weight is None else weight)
    sorted_rows = checkpointed(sorted_rows.repartitionByRange(*keys, *order).withColumn("part", F.spark_partition_id()), "ranges")
    group = F.xxhash64(*(F.struct(F.col(k).isNull(), F.col(k)) for k in keys))
    sorted_rows = sorted_rows.withColumn("in_group", group)
    sums = sorted_rows.groupBy("in_group", "part").agg(F.sum("weight").alias("held"))
    whole = Window.partitionBy("in_group")
    sums = sums.select("in_group", "part", (F.sum("held").over(whole.orderBy("part")) - F.col("held")).alias("earlier"), F.sum("held").over(whole).alias("total"))
    here = Window.partitionBy("in_group", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sorted_rows.withColumn("here", F.sum("weight").over(here) - F.col("weight")).join(sums, ["in_group", "part"])
    return placed.withColumn("before", F.col("earlier") + F.col("here")).drop("in_group", "part", "earlier", "here", "weight")


def value_counts(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often (``n``) each value, NULL included, occurs in each group."""
    return rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, keys: list[str], value: str, **percents: int) -> DataFrame:
    """One row for each group of ``counts`` (see :func:`value_counts`) with the wanted quantiles.

    A quantile is the smallest value that at least ``percent`` of the group's
    values are at or below.  NULL values don't count; a group without others
    has no row.
    """
    placed = with_places(counts.where(F.col(value).isNotNull()), keys, [value], weight=F.col("n"))
    reached = 100 * (F.col("before") + F.col("n"))
    return placed.groupBy(*keys).agg(*(F.min(F.when(reached >= percent * F.col("total"), F.col(value))).alias(name) for name, percent in percents.items()))

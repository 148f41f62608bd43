"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.workspace import checkpointed


def _stars(links: DataFrame, keep) -> DataFrame:
    """Links every neighbour ``v`` of a node ``u`` that ``keep`` admits to u's smallest neighbour."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in the columns ``a`` and ``b`` of ``links``.

    The component is the smallest node that can be reached.  A step costs two
    grouped sums and two joins, and the number of steps grows with the logarithm of
    the longest path.  No links give no rows; repeated links and loops do no harm.
    """
    now = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both, F.col("v") > F.col("u")).distinct()
        # A node's own link to its smallest neighbour belongs to the small star.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("x"))
        now = checkpointed(small.select("x.*").where("u != v").distinct(), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    members = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

"""Purchase timing: spans, recency, inter-arrival gaps and calendar parts.

Day counts are elapsed time divided by 24 hours and rounded down, computed
in whole microseconds so no precision is lost.  Per-customer measures are
grouped aggregates (partially combined on the map side, so a very active
customer does not land whole in one task).  The gap to the previous purchase
is found within (customer, day) groups and, for the first purchase of a day,
from the customer's previous purchase day, so no window ever holds all of a
customer's purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def floor_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative if before)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def now_lit(now) -> Column:
    text = now if isinstance(now, str) else now.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def purchase_times(purchases: DataFrame) -> DataFrame:
    """Distinct (customer, purchase time) pairs; NULL times dropped."""
    return purchases.where(F.col("purchased_at").isNotNull()).select("customer_id", "purchased_at").distinct()


def purchase_span(purchases: DataFrame, now) -> DataFrame:
    spans = purchase_times(purchases).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
    )
    return spans.select(
        "customer_id", "trips", "first_purchase", "last_purchase",
        floor_days(F.col("first_purchase"), F.col("last_purchase")).alias("active_days"),
        floor_days(F.col("last_purchase"), now_lit(now)).alias("recency_days"),
    )


def days_since_purchase(purchases: DataFrame, now) -> DataFrame:
    """Each customer's latest purchase (greatest order id on a tie) and its age."""
    latest = purchases.where(F.col("purchased_at").isNotNull()).groupBy("customer_id").agg(
        F.max(F.struct("purchased_at", "order_id")).alias("m")
    )
    return latest.select(
        "customer_id",
        F.col("m.order_id").alias("order_id"),
        F.col("m.purchased_at").alias("purchased_at"),
        floor_days(F.col("m.purchased_at"), now_lit(now)).alias("days_since_purchase"),
    )


def previous_purchase(times: DataFrame) -> DataFrame:
    """Add ``previous`` (the customer's previous distinct purchase time, or NULL)."""
    day = F.to_date(F.col("purchased_at"))
    t = times.withColumn("day", day)
    within = Window.partitionBy("customer_id", "day").orderBy("purchased_at")
    t = t.withColumn("prev_same_day", F.lag("purchased_at").over(within))
    days = t.groupBy("customer_id", "day").agg(F.max("purchased_at").alias("day_last"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.select("customer_id", "day", F.lag("day_last").over(by_day).alias("prev_day_last"))
    return t.join(days, ["customer_id", "day"]).select(
        "customer_id", "purchased_at",
        F.coalesce(F.col("prev_same_day"), F.col("prev_day_last")).alias("previous"),
    )


def purchase_timeline(purchases: DataFrame, now) -> DataFrame:
    times = purchase_times(purchases)
    spans = purchase_span(purchases, now).withColumnRenamed("trips", "frequency")
    prev = previous_purchase(times)
    j = prev.join(spans, "customer_id")
    return j.select(
        "customer_id",
        "purchased_at",
        F.year("purchased_at").alias("year"),
        F.month("purchased_at").alias("month"),
        F.weekofyear("purchased_at").alias("week"),
        F.weekday("purchased_at").alias("weekday"),
        "frequency",
        F.coalesce(floor_days(F.col("previous"), F.col("purchased_at")), F.lit(0)).cast("bigint").alias("interarrival_days"),
        "recency_days",
        "active_days",
        "last_purchase",
        "first_purchase",
    )


def order_clusters(segments: DataFrame, ascending: bool = True) -> DataFrame:
    """Renumber cluster ids 0..k-1 by cluster mean; ties to the smaller old id.

    Only the k cluster means are ranked (one row per cluster), and the new
    ids are joined back on the old id.
    """
    rows = segments.where(F.col("cluster_id").isNotNull())
    means = rows.groupBy("cluster_id").agg(F.avg("measure").alias("mean"))
    order = F.col("mean").asc_nulls_last() if ascending else F.col("mean").desc_nulls_last()
    ranked = means.select(
        F.col("cluster_id").alias("old_id"),
        (F.row_number().over(Window.orderBy(order, F.col("cluster_id").asc())) - 1).cast("int").alias("new_id"),
    )
    return rows.join(F.broadcast(ranked), rows["cluster_id"] == ranked["old_id"]).select(
        "customer_id", "measure", F.col("new_id").alias("cluster_id")
    )


def reporting_period(dates: DataFrame, column: str = "txn_date") -> DataFrame:
    """Previous month's short name and year, and the same month a year earlier."""
    d = F.col(column)
    last = F.add_months(d, -1)
    year_ago = F.add_months(d, -13)
    return dates.where(d.isNotNull()).select(column).distinct().select(
        column,
        F.date_format(last, "MMM").alias("last_month"),
        F.date_format(last, "yyyy").alias("last_month_year"),
        F.date_format(year_ago, "MMM").alias("year_ago_month"),
        F.date_format(year_ago, "yyyy").alias("year_ago_year"),
    )

"""Purchase-timing jobs and report headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachwise.operators import timeline as tl
from reachwise.sources import Sources

DEFAULT_NOW = "2025-06-30 00:00:00"


def purchase_timeline(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """One row per customer purchase time with calendar parts, gaps and span."""
    return tl.purchase_timeline(Sources(spark, data_dir).purchases, now)


def purchase_span(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Trips, first and last purchase, active days and recency per customer."""
    return tl.purchase_span(Sources(spark, data_dir).purchases, now)


def days_since_purchase(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Each customer's latest purchase and the whole days since it."""
    return tl.days_since_purchase(Sources(spark, data_dir).purchases, now)


def order_clusters(spark: SparkSession, data_dir: str, ascending: bool = True) -> DataFrame:
    """Segment rows with cluster ids renumbered by cluster mean."""
    return tl.order_clusters(Sources(spark, data_dir).customer_segments, ascending)


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-header months for every transaction date."""
    return tl.reporting_period(Sources(spark, data_dir).sales_lines, "txn_date")

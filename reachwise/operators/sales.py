"""Purchase measures from sales lines: active customers, profile, tenure.

All of a customer's measures come out of one grouped aggregate over the
brand's sold and returned lines, with window-conditional expressions, so the
sales table is scanned once per run (the tenure needs the full history of
sold lines, the other measures only the trailing year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.functions.periods import as_date, date_lit, in_trailing_year

PROFILE_COLUMNS = [
    "total_items", "returned_items", "return_percentage", "online_items",
    "online_percentage", "discounted_items", "discounted_percentage",
    "avg_item_price", "l12m_net_sales", "recency", "frequency", "vintage_days",
]


def brand_lines(sales_lines: DataFrame, brand: str) -> DataFrame:
    """Sold and returned lines of one brand with a known customer."""
    return sales_lines.where(
        (F.col("brand") == brand)
        & F.col("item_status").isin("S", "R")
        & F.col("customer_id").isNotNull()
    )


def _summary_aggs(as_of) -> list:
    in_w = in_trailing_year("txn_date", as_of, kind="date")
    sold = F.col("item_status") == "S"
    returned = F.col("item_status") == "R"
    return [
        F.count_if(in_w).alias("total_items"),
        F.count_if(in_w & returned).alias("returned_items"),
        F.count_if(in_w & (F.col("channel") == "Online")).alias("online_items"),
        F.count_if(in_w & sold & (F.col("discount_amount") > 0)).alias("discounted_items"),
        F.avg(F.when(in_w & sold, F.col("amount"))).alias("avg_amount"),
        F.sum(F.when(in_w, F.col("amount"))).alias("l12m_net_sales"),
        F.max(F.when(in_w, F.col("txn_date"))).alias("last_date"),
        F.count_distinct(F.when(in_w, F.col("txn_date"))).alias("frequency"),
        F.min(F.when(sold, F.col("txn_date"))).alias("first_sale"),
    ]


def sales_summary(sales_lines: DataFrame, brand: str, as_of, group: list[str] | None = None) -> DataFrame:
    """Raw per-customer purchase aggregates of a brand (optionally more keys).

    ``group`` adds grouping keys (for example ``brand`` for an all-brand
    run, where ``brand_lines`` is replaced by a status filter only).
    """
    keys = ["customer_id"] + (group or [])
    lines = brand_lines(sales_lines, brand) if brand is not None else sales_lines.where(
        F.col("item_status").isin("S", "R") & F.col("customer_id").isNotNull()
        & F.col("brand").isNotNull()
    )
    return lines.groupBy(*keys).agg(*_summary_aggs(as_of))


def profile_from_summary(summary: DataFrame, as_of, keys: list[str] | None = None) -> DataFrame:
    """The twelve profile features of customers seen in the window with a sale."""
    end = date_lit(as_date(as_of))
    total = F.col("total_items")
    dec = "decimal(20,0)"
    out = summary.where((total > 0) & F.col("first_sale").isNotNull())
    return out.select(
        *(keys or ["customer_id"]),
        F.col("total_items"),
        F.col("returned_items"),
        (F.col("returned_items") / total).alias("return_percentage"),
        F.col("online_items"),
        (F.col("online_items") / total).alias("online_percentage"),
        F.col("discounted_items"),
        (F.col("discounted_items") / total).alias("discounted_percentage"),
        F.round(F.col("avg_amount"), 0).cast("double").alias("avg_item_price"),
        F.col("l12m_net_sales"),
        F.round(
            F.datediff(end, F.col("last_date")).cast(dec) / F.lit(30).cast(dec), 2
        ).cast("double").alias("recency"),
        F.col("frequency"),
        F.datediff(end, F.col("first_sale")).cast("bigint").alias("vintage_days"),
    )


def customer_profile(sales_lines: DataFrame, brand: str, as_of) -> DataFrame:
    """Twelve trailing-year purchase features per customer of a brand."""
    return profile_from_summary(sales_summary(sales_lines, brand, as_of), as_of)


def active_customers(sales_lines: DataFrame, brand: str, as_of) -> DataFrame:
    """Customers whose trailing-year net sales of the brand are above zero.

    Reads only the window (the date filter reaches the Parquet scan).
    """
    return (
        brand_lines(sales_lines, brand)
        .where(in_trailing_year("txn_date", as_of, kind="date"))
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("net_sales"))
        .where(F.col("net_sales") > 0)
    )


def customer_tenure(sales_lines: DataFrame, brand: str, as_of) -> DataFrame:
    """Days since the first ever sale of the brand, for customers seen this year."""
    end = date_lit(as_date(as_of))
    return (
        sales_summary(sales_lines, brand, as_of)
        .where((F.col("total_items") > 0) & F.col("first_sale").isNotNull())
        .select("customer_id", F.datediff(end, F.col("first_sale")).cast("bigint").alias("vintage_days"))
    )

"""Incremental tables: the profile merged batch by batch, label history by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import DEFAULT_BRAND
from reachwise.functions.periods import as_date, date_lit, in_trailing_year
from reachwise.operators.sales import brand_lines
from reachwise.plans.features import promotional_table
from reachwise.sources import Sources

PROFILE_STATE = "customer_id bigint, txn_date date, n bigint, net decimal(38,2), n_sold bigint"
MERGED_PROFILE = "customer_id bigint, total_items bigint, l12m_net_sales decimal(28,2), frequency bigint, vintage_days bigint"


def _day_partials(lines: DataFrame, brand: str) -> DataFrame:
    """Additive per (customer, day) aggregates of one batch of sales lines."""
    return brand_lines(lines, brand).groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast("decimal(38,2)").alias("net"),
        F.count_if(F.col("item_status") == "S").alias("n_sold"),
    )


def _profile_of(days: DataFrame, as_of) -> DataFrame:
    in_w = in_trailing_year("txn_date", as_of, kind="date")
    days = days.groupBy("customer_id", "txn_date").agg(
        F.sum("n").alias("n"), F.sum("net").alias("net"), F.sum("n_sold").alias("n_sold")
    )
    per = days.groupBy("customer_id").agg(
        F.sum(F.when(in_w, F.col("n"))).alias("total_items"),
        F.sum(F.when(in_w, F.col("net"))).alias("l12m_net_sales"),
        F.count_if(in_w & (F.col("n") > 0)).alias("frequency"),
        F.min(F.when(F.col("n_sold") > 0, F.col("txn_date"))).alias("first_sale"),
    )
    return per.where((F.col("total_items") > 0) & F.col("first_sale").isNotNull()).select(
        "customer_id",
        F.col("total_items").cast("bigint"),
        F.col("l12m_net_sales").cast("decimal(28,2)"),
        F.col("frequency").cast("bigint"),
        F.datediff(date_lit(as_date(as_of)), F.col("first_sale")).cast("bigint").alias("vintage_days"),
    )


def merge_sales_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                      brand: str = DEFAULT_BRAND, as_of=None) -> DataFrame:
    """Merge one batch of sales lines into the brand's profile table.

    The batch's per-day aggregates are stored under its id (overwriting on a
    reapply, so it never counts twice); only customers the batch touches are
    recomputed from all stored aggregates, and the new table version is the
    previous version without those customers plus their recomputed rows
    (updated, inserted, or gone when they no longer qualify).
    """
    partials = f"{state_dir}/partials"
    _day_partials(batch, brand).write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")
    days = spark.read.schema(PROFILE_STATE).parquet(partials)
    touched = spark.read.schema(PROFILE_STATE).parquet(f"{partials}/batch_id={batch_id}").select("customer_id").distinct()
    recomputed = _profile_of(days.join(touched, "customer_id", "left_semi"), as_of)
    if batch_id > 0:
        previous = spark.read.schema(MERGED_PROFILE).parquet(f"{state_dir}/profile/version={batch_id - 1}")
    else:
        previous = spark.createDataFrame([], MERGED_PROFILE)
    merged = previous.join(touched, "customer_id", "left_anti").unionByName(recomputed)
    path = f"{state_dir}/profile/version={batch_id}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(MERGED_PROFILE).parquet(path)


def upsert_customer_profile(spark: SparkSession, batches: list[DataFrame], state_dir: str,
                            brand: str = DEFAULT_BRAND, as_of=None, start: int = 0) -> DataFrame:
    """Apply batches ``start``.. in order and return the final profile table."""
    out = None
    for i, batch in enumerate(batches[start:], start=start):
        out = merge_sales_batch(spark, batch, i, state_dir, brand, as_of)
    return out


def feature_snapshot_history(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                             runs=("2025-03-31", "2025-06-30", "2025-06-30"), history_dir: str | None = None) -> DataFrame:
    """Promotional labels by run date in one history table, a rerun replacing its date.

    Each run adds a new version under its own ``as_of`` folder and the
    history reads each date's newest version, so other dates stay, a rerun
    replaces its date without deleting files, and no (as_of, customer_id)
    appears twice.  All runs see the same raw tables, so a date that comes
    again stores the rows already found for it, without reading the feeds.
    """
    from reachwise.sinks.stage import read_newest, write_version
    from reachwise.workspace import new_folder

    root = history_dir or new_folder(spark, "feature_snapshot_history")
    src = Sources(spark, data_dir)
    written = {}
    for day in map(as_date, runs):
        if day in written:
            table = spark.read.parquet(written[day])
        else:
            table = promotional_table(src, brand, day).select(
                "customer_id", "email_received_count", "sms_received", "preferred_channel_encoded"
            )
        written[day] = write_version(table, f"{root}/as_of={day.isoformat()}")
    back = read_newest(spark, root, ["as_of"])
    return back.select(F.col("as_of").cast("date"), "customer_id", "email_received_count", "sms_received",
                       "preferred_channel_encoded")

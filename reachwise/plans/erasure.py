"""Erasure of customers from every raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.functions.address import address_key
from reachwise.operators import engagement as eng
from reachwise.sources import Sources
from reachwise.sources.tables import table_path
from reachwise.workspace import checkpointed, new_folder

BY_CUSTOMER = ("customer_emails", "customer_flags", "customer_segments", "sales_lines", "purchases")
BY_ADDRESS = ("sms_messages", "sms_conversions", "email_deliveries", "conversation_log", "campaign_sends")


def erased_addresses(customer_emails: DataFrame, requests: DataFrame) -> DataFrame:
    """Address keys that only customers of ``requests`` have; blank ones belong to nobody."""
    book = eng.address_book(customer_emails).where("address != '' AND customer_id IS NOT NULL").distinct()
    asked = requests.select(F.col("customer_id").alias("asked")).distinct()
    owned = book.join(asked, F.col("customer_id") == F.col("asked"), "left")
    return owned.groupBy("address").agg(F.every(F.col("asked").isNotNull()).alias("all_asked")).where("all_asked").select("address")


def erase_customers(src: Sources, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Writes all tables without what is held on the customers of ``requests`` (``customer_id``).

    Feeds lose the rows of addresses that no other customer shares, and clicks go
    with their deliveries.  Everything else stays as it is, repeated rows
    included.  The tables are written to ``out_dir``, a new folder unless given, from
    where they can be read as sources again.  Returns for each table the rows
    before, removed and kept.
    """
    spark = src.spark
    folder = out_dir or new_folder(spark, "erased")
    customers = checkpointed(requests.select("customer_id").where("customer_id IS NOT NULL").distinct(), "requests")
    addresses = checkpointed(erased_addresses(src.customer_emails, customers), "erased-addresses")
    of_address = lambda rows: address_key(rows["email"]) == addresses["address"]
    deliveries = src.email_deliveries
    gone = deliveries.join(addresses, of_address(deliveries), "left_semi").select("delivery_id").distinct()

    kept = {name: src.table(name).join(customers, "customer_id", "left_anti") for name in BY_CUSTOMER}
    for name in BY_ADDRESS:
        rows = src.table(name)
        kept[name] = rows.join(addresses, of_address(rows), "left_anti")
    kept["email_clicks"] = src.email_clicks.join(gone, "delivery_id", "left_anti")

    report = []
    for name, rows in kept.items():
        path = table_path(folder, name)
        rows.select(src.table(name).columns).write.parquet(path)
        before, left = src.table(name).count(), spark.read.parquet(path).count()
        report.append((name, before, before - left, left))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, removed bigint, kept bigint")

"""Erasure of customers: what goes, what stays, and that it is complete."""

from reachwise.plans import erasure
from reachwise.sources import Sources
from reachwise.workspace import new_folder


def test_erasure_spares_shared_addresses_and_removes_nothing_twice(spark, sf001):
    src = Sources(spark, sf001)
    asked = src.customer_emails.where("customer_id % 20 = 0").select("customer_id")
    folder = new_folder(spark, "erased")
    first = {row["table_name"]: row for row in erasure.erase_customers(src, asked, folder).collect()}
    assert len(first) == 11 and all(row["removed"] > 0 and row["rows_before"] == row["removed"] + row["kept"] for row in first.values())
    left = Sources(spark, folder)
    assert left.sales_lines.exceptAll(src.sales_lines.join(asked, "customer_id", "left_anti").select(left.sales_lines.columns)).isEmpty()
    assert {row["removed"] for row in erasure.erase_customers(left, asked).collect()} == {0}

    book = spark.createDataFrame([(1, "a@x"), (1, " S@x"), (2, "s@x "), (1, " "), (3, "c@x"), (4, "C@x"), (None, "a@x")], "customer_id bigint, email string")
    requests = spark.createDataFrame([(1,), (3,), (4,)], "customer_id bigint")
    assert sorted(row["address"] for row in erasure.erased_addresses(book, requests).collect()) == ["a@x", "c@x"]

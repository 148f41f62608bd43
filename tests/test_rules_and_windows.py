"""Keyword typing and the trailing-year window on hand-written values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reachwise.functions.periods import in_trailing_year, window_bounds
from reachwise.functions.rules import message_type

CASES = [
    ("Renewal notice", "sms", "Promotional"),
    ("Sale reminder", "sms", "Promotional"),
    ("WELCOME", "email", "Trigger"),
    ("Store hours", "sms", None),
    (None, "sms", None),
    ("post purchase 1x buyer", "sms", "Promotional"),
    ("post purchase 1x buyer", "email", None),
    ("post purchase 1x buyer t1Xa - 72h", "email", "Promotional"),
    ("post purchase 1x buyer t1Xa - 72h", "sms", "Promotional"),
    ("VİP lounge", "sms", None),
    ("ＳＡＬＥ today", "sms", None),
    ("café déal", "email", None),
    ("  thank you  ", "email", "Trigger"),
]


@pytest.mark.parametrize("text,rule_set,expected", CASES)
def test_message_type(spark, text, rule_set, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(message_type("t", rule_set).alias("m")).first()["m"]
    assert got == expected


def test_window_bounds_are_inclusive_and_end_at_midnight(spark):
    rows = [
        (dt.datetime(2023, 6, 29, 23, 59, 59), False),
        (dt.datetime(2023, 6, 30, 0, 0, 0), True),
        (dt.datetime(2024, 6, 30, 0, 0, 0), True),
        (dt.datetime(2024, 6, 30, 0, 0, 1), False),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz, want boolean")
    got = df.select(in_trailing_year("t", "2024-06-30").alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in got)


def test_leap_day_window_moves_to_the_28th():
    assert window_bounds("2024-02-29") == (dt.date(2023, 2, 28), dt.date(2024, 2, 29))


def test_date_window(spark):
    df = spark.createDataFrame([(dt.date(2023, 6, 30),), (dt.date(2023, 6, 29),)], "d date")
    got = [r[0] for r in df.select(in_trailing_year("d", "2024-06-30", kind="date")).collect()]
    assert got == [True, False]
    assert df.where(in_trailing_year(F.col("d"), "2024-06-30", kind="date")).count() == 1

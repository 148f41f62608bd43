"""Small hand-built tables with the declared raw schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from reachwise.sources import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def tables(spark, **rows) -> SimpleNamespace:
    """A namespace of raw tables; tables not given are empty."""
    out = {}
    for name, schema in SCHEMAS.items():
        out[name] = spark.createDataFrame(rows.get(name, []), schema)
    return SimpleNamespace(**out)

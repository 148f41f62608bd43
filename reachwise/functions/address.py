"""Address keys: how feed addresses meet the customer address table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def address_key(col: Column | str) -> Column:
    """Leading and trailing U+0020 spaces removed, then lower-cased.

    Tabs, no-break spaces and inner spaces stay; NULL stays NULL (and so
    matches nothing in an equi-join), the blank string stays blank.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))

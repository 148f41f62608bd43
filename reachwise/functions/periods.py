"""The trailing-year window every feed and profile measure uses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 6, 30)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def months_back(day: dt.date, months: int) -> dt.date:
    """``day`` moved back by whole months, clamped to the target month's end."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    last = day.day
    while True:
        try:
            return dt.date(year, month + 1, last)
        except ValueError:
            last -= 1


def window_bounds(as_of: dt.date | str | None) -> tuple[dt.date, dt.date]:
    """First and last day of the trailing year ending on ``as_of``, inclusive."""
    end = as_date(as_of)
    return months_back(end, 12), end


@dataclass(frozen=True)
class Period:
    """The time after midnight of ``after``, through midnight of ``through``; on days, the days after ``after``."""

    after: dt.date
    through: dt.date


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def midnight_lit(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_trailing_year(col: Column | str, as_of, kind: str = "timestamp") -> Column:
    """True when ``col`` lies in the trailing year ending at ``as_of``.

    For timestamps the window runs from midnight a year earlier through
    midnight of ``as_of``, both inclusive, so a time after midnight on the run
    date is outside it.  Literal bounds let Parquet push the filter down.
    A :class:`Period` in place of ``as_of`` is used as it is.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(as_of, Period):
        bound = date_lit if kind == "date" else midnight_lit
        return (c > bound(as_of.after)) & (c <= bound(as_of.through))
    start, end = window_bounds(as_of)
    if kind == "date":
        return c.between(date_lit(start), date_lit(end))
    return c.between(midnight_lit(start), midnight_lit(end))

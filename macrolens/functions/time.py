"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_add(d, months: int | Column) -> Column:
    """Date plus a whole number of calendar months."""
    return F.add_months(_col(d), months)


def month_index(d) -> Column:
    """Months since year 0: consecutive months differ by exactly one."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1

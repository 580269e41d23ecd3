"""Calendar helpers and the interpretation of request arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(date) -> Column:
    """Calendar year of a date as int (NULL for a NULL date)."""
    return F.year(_col(date)).cast("int")


def month_of(date) -> Column:
    """Calendar month (1 to 12) of a date as int."""
    return F.month(_col(date)).cast("int")


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def date_argument_kind(arg) -> Column:
    """How the ``date`` request argument is read: 'none', 'year', 'day' or 'ignored'."""
    a = _col(arg)
    return (
        F.when(a.isNull() | (a == ""), F.lit("none"))
        .when(F.length(a) == 4, F.lit("year"))
        .when(F.length(a) == 10, F.lit("day"))
        .otherwise(F.lit("ignored"))
    )


def year_key_of_request(arg) -> Column:
    """For a 4-character date argument, the year it selects (NULL if not a number)."""
    return _col(arg).try_cast("int")


def day_key_of_request(arg) -> Column:
    """For a 10-character date argument, the day it selects when written exactly yyyy-MM-dd."""
    a = _col(arg)
    day = F.try_to_date(a, "yyyy-MM-dd")
    return F.when(F.date_format(day, "yyyy-MM-dd") == a, day)

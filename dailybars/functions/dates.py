"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def as_date_literal(value) -> Column:
    """A date literal from a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value), "yyyy-MM-dd")


def calendar_days(spark: SparkSession, start, end, name: str = "source_date") -> DataFrame:
    """One row per calendar day from ``start`` through ``end``, weekends included.

    ``start`` and ``end`` may be literals or Columns of a one-row frame's
    values.  When ``start`` is after ``end`` the result is empty rather than a
    backwards sequence.
    """
    start_c = start if isinstance(start, Column) else as_date_literal(start)
    end_c = end if isinstance(end, Column) else as_date_literal(end)
    days = F.when(start_c <= end_c, F.sequence(start_c, end_c))
    return spark.range(1).select(F.explode(days).alias(name))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_utc_timestamp(text: Column, pattern: str) -> Column:
    """Read wall-clock ``text`` in ``pattern`` as a UTC instant (null if it does not parse)."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z"))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def iso_date_prefix(text: Column) -> Column:
    """The date formed by the first ten characters of ``text``, or null.

    Only an exact ``yyyy-MM-dd`` prefix that names a real calendar day counts.
    """
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))

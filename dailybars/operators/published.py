"""Audits of published report outputs.

Each published run is identified by its output key, which embeds the run's
time as ``yyyyMMdd_HHmmss``.  Runs are ordered by that time, then by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.dates import parse_utc_timestamp
from dailybars.functions.numeric import percent_change, round_half_even

KEY = "report_key"
ISIN, DATE = "ISIN", "Date"
OPEN, CLOSE, LOW, HIGH = "opening_price_eur", "closing_price_eur", "minimum_price_eur", "maximum_price_eur"
VOLUME = "daily_traded_volume"
# The published tables store the change column under a file-safe name.
CHANGE = "change_prev_closing_pct"
VALUE_COLUMNS = [OPEN, CLOSE, LOW, HIGH, VOLUME, CHANGE]

STAMP_PATTERN = r"(\d{8}_\d{6})"


def run_time(key: Column) -> Column:
    """The run's UTC time, read from the ``yyyyMMdd_HHmmss`` stamp in its output key."""
    return parse_utc_timestamp(F.regexp_extract(key, STAMP_PATTERN, 1), "yyyyMMdd_HHmmss")


def _run_order(*extra: Column) -> Column:
    return F.struct(run_time(F.col(KEY)).alias("_ts"), F.col(KEY).alias("_key"), *extra)


def consolidate_published_reports(reports: DataFrame) -> DataFrame:
    """One row per security and day: the values of the latest run that reported it.

    A restatement run re-reports earlier days; the latest run wins.  The
    aggregate keeps the maximum of (run time, key, values), so it runs with
    partial aggregation and never gathers a security's rows in one task.
    """
    latest = F.max(_run_order(*[F.col(c) for c in VALUE_COLUMNS])).alias("_r")
    return reports.groupBy(ISIN, DATE).agg(latest).select(
        ISIN, DATE, F.col("_r._key").alias(KEY), *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLUMNS])


def _differs(c: str) -> Column:
    """Across a group's rows, whether column ``c`` takes more than one value.

    Nulls equal nulls, NaN equals NaN and infinities equal themselves, so
    this is min/max disagreement, or a mix of null and non-null values.
    """
    col = F.col(c)
    some_null_some_not = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    return some_null_some_not | ~F.min(col).eqNullSafe(F.max(col))


def restated_values(reports: DataFrame) -> DataFrame:
    """Security-days reported by two or more runs with differing values.

    Gives the first and last reporting runs, their opening prices, and the
    number of distinct opening prices reported.
    """
    first = F.min(_run_order(F.col(OPEN).alias("_open")))
    last = F.max(_run_order(F.col(OPEN).alias("_open")))
    differs = None
    for c in VALUE_COLUMNS:
        d = _differs(c)
        differs = d if differs is None else differs | d
    return (
        reports.groupBy(ISIN, DATE)
        .agg(F.count(F.lit(1)).alias("_runs"), differs.alias("_differs"),
             first.alias("_first"), last.alias("_last"),
             F.count_distinct(OPEN).alias("n_distinct_open"))
        .where((F.col("_runs") >= 2) & F.col("_differs"))
        .select(ISIN, DATE, F.col("_first._key").alias("first_key"), F.col("_last._key").alias("last_key"),
                F.col("_first._open").alias("first_open"), F.col("_last._open").alias("last_open"),
                "n_distinct_open")
    )


def report_run_summary(reports: DataFrame) -> DataFrame:
    """Per published run: rows, securities, date range, and null or infinite changes."""
    change = F.col(CHANGE)
    return (
        reports.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_distinct(ISIN).alias("n_isins"),
             F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"),
             F.count_if(change.isNull()).alias("n_null_change"),
             F.count_if(F.abs(change) == F.lit(float("inf"))).alias("n_infinite_change"))
        .select(KEY, run_time(F.col(KEY)).alias("run_ts"), "n_rows", "n_isins",
                "first_date", "last_date", "n_null_change", "n_infinite_change")
    )


def report_change_consistency(consolidated: DataFrame, tolerance: float = 0.011,
                              change_col: str = CHANGE) -> DataFrame:
    """Rows whose reported change disagrees with the change implied by the reported opens.

    The expected change is the rounded percent change of the row's opening
    price against the previous reported day's.  A break is a difference over
    ``tolerance`` (rounded opens make small ones normal), exactly one of the
    two being null, or unequal infinities.
    """
    w = Window.partitionBy(ISIN).orderBy(DATE)
    expected = round_half_even(percent_change(F.col(OPEN), F.lag(OPEN, 1).over(w)))
    checked = consolidated.select(ISIN, DATE, F.col(change_col).alias("reported"),
                                  expected.alias("expected"))
    r, e = F.col("reported"), F.col("expected")
    inf = F.lit(float("inf"))
    either_infinite = (F.abs(r) == inf) | (F.abs(e) == inf)
    broken = (
        F.when(r.isNull() & e.isNull(), F.lit(False))
        .when(r.isNull() | e.isNull(), F.lit(True))
        .when(either_infinite, r != e)
        .otherwise(F.abs(r - e) > F.lit(tolerance))
    )
    return checked.where(broken)

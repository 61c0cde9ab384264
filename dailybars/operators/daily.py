"""The daily report: one row per security and trading day.

Plan shape: the complete bars are aggregated once per security and day (a
partial aggregate on the map side, so even the busiest security reaches the
shuffle as one row per day and map task), then a window over each
security's few daily rows supplies the previous day's opening price.  The
cutoff filter is applied after the window, so the look-back day still feeds
the change of the first reported day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.columns import BarColumns, ReportColumns
from dailybars.functions.numeric import percent_change as pct_change
from dailybars.functions.numeric import round_half_even
from dailybars.operators.cleaning import drop_incomplete

BARS = BarColumns()
REPORT = ReportColumns()


def _first_bar(order: Column, value: Column) -> Column:
    """The earliest bar by (order, value) as a struct: min over an ordered struct."""
    return F.min(F.struct(order.alias("k"), value.alias("v")))


def _last_bar(order: Column, value: Column) -> Column:
    return F.max(F.struct(order.alias("k"), value.alias("v")))


def daily_aggregate(complete: DataFrame, cols: BarColumns = BARS,
                    close_col: str | None = None) -> DataFrame:
    """One pass over complete bars giving each security-day's figures, unrounded.

    Bars are ordered by time of day compared as text (so ``9:05`` sorts after
    ``17:00``), then by StartPrice, so ties never depend on input order.  The
    open is the first bar's StartPrice and the close the last bar's
    StartPrice (or ``close_col``).  Low, high and volume are plain min, max and
    sum, where a repeated bar counts again.
    """
    t = F.col(cols.time)
    start = F.col(cols.start_price)
    close_value = F.col(close_col) if close_col else start
    return complete.groupBy(cols.isin, cols.date).agg(
        _first_bar(t, start).alias("_first"),
        _last_bar(t, close_value).alias("_last"),
        F.min(cols.min_price).alias("low"),
        F.max(cols.max_price).alias("high"),
        F.sum(cols.volume).alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    ).select(
        cols.isin, cols.date,
        F.col("_first.k").alias("first_time"), F.col("_first.v").alias("open"),
        F.col("_last.k").alias("last_time"), F.col("_last.v").alias("close"),
        "low", "high", "volume", "n_bars",
    )


def combine_daily(figures: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """The daily aggregate of all bars, from the daily aggregates of disjoint sets of them."""
    return figures.groupBy(cols.isin, cols.date).agg(
        F.min(F.struct("first_time", "open")).alias("_first"),
        F.max(F.struct("last_time", "close")).alias("_last"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("volume").alias("volume"),
        F.sum("n_bars").alias("n_bars"),
    ).select(cols.isin, cols.date, "_first.*", "_last.*", "low", "high", "volume", "n_bars")


def daily_rollup(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security and day: unrounded low, high, summed volume and bar count of complete bars."""
    complete = drop_incomplete(bars, cols)
    return complete.groupBy(cols.isin, cols.date).agg(
        F.min(cols.min_price).alias("low"),
        F.max(cols.max_price).alias("high"),
        F.sum(cols.volume).alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def opening_price(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security and day: the StartPrice of the earliest complete bar and its time."""
    complete = drop_incomplete(bars, cols)
    first = _first_bar(F.col(cols.time), F.col(cols.start_price))
    return (
        complete.groupBy(cols.isin, cols.date).agg(first.alias("_b"))
        .select(cols.isin, cols.date, F.col("_b.k").alias("first_time"),
                F.col("_b.v").alias("opening_price"))
    )


def closing_price(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security and day: the StartPrice (not EndPrice) of the latest complete bar."""
    complete = drop_incomplete(bars, cols)
    last = _last_bar(F.col(cols.time), F.col(cols.start_price))
    return (
        complete.groupBy(cols.isin, cols.date).agg(last.alias("_b"))
        .select(cols.isin, cols.date, F.col("_b.k").alias("last_time"),
                F.col("_b.v").alias("closing_price"))
    )


# Ordering key for a time of day whose minute cannot be read: after all real minutes.
UNKNOWN_MINUTE = 10 ** 6


def clock_hour(time_text: Column) -> Column:
    """The integer before the colon of a time of day, so ``9:05`` gives 9 (null if not a number)."""
    return F.substring_index(time_text, ":", 1).try_cast("int")


def clock_minute(time_text: Column) -> Column:
    """Minutes since midnight of an ``H:mm`` or ``HH:mm`` time of day."""
    return clock_hour(time_text) * 60 + F.substring_index(time_text, ":", -1).try_cast("int")


def hourly_bars_rollup(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security, day and clock hour: open, close, low, high, volume and bar count.

    Within the hour, bars are ordered by clock minute (numerically, so
    ``9:05`` is minute 545), then StartPrice.  Nothing is rounded.
    """
    complete = drop_incomplete(bars, cols)
    # An unreadable minute sorts after every real one (nulls last), as in SQL ordering.
    minute = F.coalesce(clock_minute(F.col(cols.time)), F.lit(UNKNOWN_MINUTE))
    start = F.col(cols.start_price)
    return (
        complete.withColumn("hour", clock_hour(F.col(cols.time)))
        .groupBy(cols.isin, cols.date, "hour")
        .agg(
            _first_bar(minute, start).alias("_o"),
            _last_bar(minute, start).alias("_c"),
            F.min(cols.min_price).alias("low"),
            F.max(cols.max_price).alias("high"),
            F.sum(cols.volume).alias("volume"),
            F.count(F.lit(1)).alias("n_bars"),
        )
        .select(cols.isin, cols.date, "hour", F.col("_o.v").alias("open"),
                F.col("_c.v").alias("close"), "low", "high", "volume", "n_bars")
    )


def with_previous(daily: DataFrame, value: str, cols: BarColumns = BARS,
                  prev_value: str = "prev", prev_date: str | None = None) -> DataFrame:
    """Attach the previous traded day's ``value`` for the same security, however far back.

    The window holds one security's daily rows only, which the calendar
    bounds, so a busy security cannot overload a task here.
    """
    w = Window.partitionBy(cols.isin).orderBy(cols.date)
    out = daily.withColumn(prev_value, F.lag(value, 1).over(w))
    if prev_date:
        out = out.withColumn(prev_date, F.lag(cols.date, 1).over(w))
    return out


def previous_open(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security and day: own opening price and the previous traded day's date and opening price."""
    opens = opening_price(bars, cols).select(
        cols.isin, cols.date, F.col("opening_price").alias("open"))
    return with_previous(opens, "open", cols, prev_value="prev_open", prev_date="prev_date") \
        .select(cols.isin, cols.date, "open", "prev_date", "prev_open")


def percent_change(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security and day: unrounded percent change of the open against the previous open."""
    prev = previous_open(bars, cols)
    return prev.select(cols.isin, cols.date,
                       pct_change(F.col("open"), F.col("prev_open")).alias("change"))


def ordered_report(report: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """The report in ascending security and date order (a range-partitioned global sort)."""
    return report.orderBy(cols.isin, cols.date)


def with_position(report: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Each report row's 1-based position within its security, in date order."""
    w = Window.partitionBy(cols.isin).orderBy(cols.date)
    return report.withColumn("position", F.row_number().over(w))


def report_from_daily(daily: DataFrame, cutoff: str | None, cols: BarColumns = BARS,
                      report: ReportColumns = REPORT, change_basis: str = "open",
                      decimals: int = 2, rename_keys: bool = False) -> DataFrame:
    """Finish the report from ``daily_aggregate`` rows: change, rounding and cutoff.

    ``change_basis`` chooses which daily price the change compares: ``open``
    (the published report's behaviour, despite the column's name) or
    ``close``.  The change uses unrounded prices; rounding comes after.
    """
    if change_basis not in ("open", "close"):
        raise ValueError("change_basis must be 'open' or 'close'")
    lagged = with_previous(daily, change_basis, cols, prev_value="_prev")
    isin_name = report.isin if rename_keys else cols.isin
    date_name = report.date if rename_keys else cols.date
    out = lagged.select(
        F.col(cols.isin).alias(isin_name),
        F.col(cols.date).alias(date_name),
        round_half_even(F.col("open"), decimals).alias(report.opening),
        round_half_even(F.col("close"), decimals).alias(report.closing),
        round_half_even(F.col("low"), decimals).alias(report.minimum),
        round_half_even(F.col("high"), decimals).alias(report.maximum),
        F.col("volume").alias(report.volume),
        round_half_even(pct_change(F.col(change_basis), F.col("_prev")), decimals)
        .alias(report.change),
    )
    if cutoff is not None:
        out = out.where(F.col(date_name) >= F.lit(cutoff))
    return out


def daily_report(bars: DataFrame, cutoff: str | None, cols: BarColumns = BARS,
                 report: ReportColumns = REPORT, change_basis: str = "open",
                 close_col: str | None = None, decimals: int = 2,
                 rename_keys: bool = False) -> DataFrame:
    """The daily report: open, close, low, high, volume and change per security and day.

    Steps: keep the nine source columns, drop incomplete bars, aggregate each
    security-day, take the previous traded day's open, compute the percent
    change, round every price and the change to cents (half to even), and
    keep the days on or after ``cutoff``.  An empty input gives an empty
    report with the same schema.
    """
    complete = drop_incomplete(bars, cols)
    daily = daily_aggregate(complete, cols, close_col=close_col)
    return report_from_daily(daily, cutoff, cols, report, change_basis, decimals, rename_keys)


def daily_vwap(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security and day: volume-weighted average of each complete bar's typical price.

    The typical price is (MaxPrice + MinPrice + EndPrice) / 3.  Days whose
    bars traded no volume get a null VWAP.  A plain sum aggregate, so it
    combines map-side like the rollup.
    """
    complete = drop_incomplete(bars, cols)
    typical = (F.col(cols.max_price) + F.col(cols.min_price) + F.col(cols.end_price)) / F.lit(3.0)
    volume = F.col(cols.volume)
    return (
        complete.groupBy(cols.isin, cols.date)
        .agg(F.sum(typical * volume).alias("_pv"), F.sum(volume).alias("volume"))
        .select(cols.isin, cols.date,
                F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"), "volume")
    )

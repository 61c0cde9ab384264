"""Price series over daily report rows: gapless closes, and a momentum rule tested on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.columns import BarColumns, ReportColumns

BARS = BarColumns()
REPORT = ReportColumns()


def market_days(report: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """The distinct trading days of ``report``, numbered from 1 as ``day_no``.

    One row per day of the calendar, so the window over all of them stays small.
    """
    days = report.select(cols.date).distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy(cols.date)))


def filled_daily_prices(report: DataFrame, cols: BarColumns = BARS, rep: ReportColumns = REPORT) -> DataFrame:
    """One row per security and market day from its first to its last traded day, the last close carried forward.

    Every traded day is repeated for the untraded market days up to the next one, so a security
    never meets days outside its own range, and only the numbered days are joined. On carried rows
    the volume is 0 and ``days_since_trade`` counts the market days since the close. A close of 0 is a
    price like any other.
    """
    days = market_days(report, cols)
    own = Window.partitionBy(cols.isin).orderBy("day_no")
    stretches = report.select(cols.isin, cols.date, rep.closing, rep.volume).join(days, cols.date).withColumn(
        "until", F.coalesce(F.lead("day_no").over(own) - 1, F.col("day_no")))
    filled = stretches.select(cols.isin, rep.closing, rep.volume, F.col("day_no").alias("traded_no"),
                              F.explode(F.sequence("day_no", "until")).alias("day_no"))
    traded = F.col("day_no") == F.col("traded_no")
    return filled.join(days, "day_no").select(
        cols.isin, cols.date, rep.closing, F.when(traded, F.col(rep.volume)).otherwise(F.lit(0)).cast("long").alias(rep.volume),
        traded.alias("traded"), (F.col("day_no") - F.col("traded_no")).cast("int").alias("days_since_trade"))


def momentum_backtest(filled: DataFrame, days: int = 5, one_in: int = 10, cols: BarColumns = BARS,
                      rep: ReportColumns = REPORT) -> DataFrame:
    """What 100 becomes if every day's strongest securities are held until the next market day.

    ``filled`` has the rows of :func:`filled_daily_prices`. Candidates have a price above 0 on the day and
    ``days`` market days before; the first of every ``one_in`` (rounded up) by price ratio are held in equal parts,
    ties going to the smaller ISIN. Without a price on the next day a security returns 0. One row per day
    after a holding day: how many were held, their mean return and the value so far.
    """
    calendar = market_days(filled, cols)
    own = Window.partitionBy(cols.isin).orderBy(cols.date)  # gapless, so rows are market days
    price = F.when(F.col(rep.closing) > 0, F.col(rep.closing))
    moves = filled.select(cols.isin, cols.date, price.alias("now"), F.lag(price, days).over(own).alias("before"), F.lead(price).over(own).alias("next"))
    by_day = Window.partitionBy(cols.date)
    held = (moves.where("now is not null and before is not null")
            .withColumn("place", F.row_number().over(by_day.orderBy(F.desc(F.col("now") / F.col("before")), cols.isin)))
            .withColumn("candidates", F.count("*").over(by_day))
            .where(F.col("place") <= F.ceil(F.col("candidates") / one_in))
            .groupBy(cols.date).agg(F.count("*").alias("n_held"), F.avg(F.coalesce(F.col("next") / F.col("now") - 1, F.lit(0.0))).alias("day_return")))
    in_order = Window.orderBy("day_no")  # one row per day
    steps = (calendar.join(held, cols.date, "left").withColumn("result_day", F.lead(cols.date).over(in_order))
             .where((F.col("day_no") > days) & F.col("result_day").isNotNull())
             .select("day_no", F.col("result_day").alias(cols.date), F.coalesce("n_held", F.lit(0)).alias("n_held"), F.coalesce("day_return", F.lit(0.0)).alias("day_return")))
    return steps.select(cols.date, "n_held", "day_return", (F.exp(F.sum(F.log1p("day_return")).over(in_order)) * 100).alias("value"))

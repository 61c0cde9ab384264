"""Jobs over the intraday bar table: cleaning, the daily report and its analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from dailybars.jobs.ledger import AS_OF, FIRST_DATE, RUN_TS
from dailybars.operators import analytics, cleaning, daily, prices, quality, risk
from dailybars.plans.job import plan_run, report_for_run, rows_of_dates
from dailybars.sinks.writers import guarded_write
from dailybars.sources.files import read_csv
from dailybars.tables import read_table
from dailybars.workspace import new_run_dir

# Report cutoffs for the bar tables' span (trading from 2025-02-03): the
# first day itself, and the first day that has a previous day to compare.
FIRST_DAY_CUTOFF = "2025-02-03"
SECOND_DAY_CUTOFF = "2025-02-04"
# Cutoff of the stand-alone cutoff filter.
FILTER_CUTOFF = "2025-03-03"
# Dates read by the stand-alone dated scan: ten calendar days, weekends included.
SCAN_DATES = [(dt.date(2025, 3, 8) + dt.timedelta(days=i)).isoformat() for i in range(10)]


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bars")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with only the nine report columns, in report order."""
    return cleaning.select_columns(_bars(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars the report uses: those with all nine columns present and no NaN price."""
    return cleaning.drop_incomplete(_bars(spark, tables_dir))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete bars with low, high and volume under their report names."""
    return cleaning.rename_columns(cleaning.drop_incomplete(_bars(spark, tables_dir)))


def date_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar dated on or after the cutoff, all columns kept."""
    return cleaning.date_cutoff(_bars(spark, tables_dir), FILTER_CUTOFF)


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security and day: unrounded low, high, volume and bar count of complete bars."""
    return daily.daily_rollup(_bars(spark, tables_dir))


def opening_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security and day: the first complete bar's time and StartPrice."""
    return daily.opening_price(_bars(spark, tables_dir))


def closing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security and day: the last complete bar's time and StartPrice."""
    return daily.closing_price(_bars(spark, tables_dir))


def previous_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security and day: its opening price and the previous traded day's date and opening price."""
    return daily.previous_open(_bars(spark, tables_dir))


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security and day: unrounded percent change of the open against the previous traded day's open."""
    return daily.percent_change(_bars(spark, tables_dir))


def hourly_bars_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security, day and clock hour: open, close, low, high, volume and bar count."""
    return daily.hourly_bars_rollup(_bars(spark, tables_dir))


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report over every bar, reporting from the second trading day."""
    return daily.daily_report(_bars(spark, tables_dir), SECOND_DAY_CUTOFF)


def weekly_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report rolled up to Monday-based calendar weeks per security."""
    report = daily.daily_report(_bars(spark, tables_dir), FIRST_DAY_CUTOFF)
    return analytics.weekly_ohlcv(report)


def top_movers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the five securities with the largest absolute finite change."""
    report = daily.daily_report(_bars(spark, tables_dir), SECOND_DAY_CUTOFF)
    return analytics.top_movers_by_day(report, k=5)


def rolling_volume_5d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security and day, mean volume over the day and up to four previous traded days."""
    report = daily.daily_report(_bars(spark, tables_dir), FIRST_DAY_CUTOFF)
    return analytics.rolling_volume(report, days=5)


def daily_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: securities traded, total volume, and advancing, declining, flat and unknown counts."""
    report = daily.daily_report(_bars(spark, tables_dir), SECOND_DAY_CUTOFF)
    return analytics.daily_market_summary(report)


def approx_distinct_securities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the number of distinct securities with complete bars, and of rows."""
    return analytics.approx_distinct_securities_per_day(
        cleaning.drop_incomplete(_bars(spark, tables_dir)))


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate median and 90th percentile of finite changes."""
    report = daily.daily_report(_bars(spark, tables_dir), SECOND_DAY_CUTOFF)
    return analytics.approx_change_quantiles(report)


def duplicate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar rows delivered more than once, identical in every column, with their copy count."""
    return cleaning.duplicate_bars(_bars(spark, tables_dir))


def corrected_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars after redelivered corrections replace their originals and exact repeats are dropped."""
    return cleaning.corrected_bars(_bars(spark, tables_dir))


def price_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose prices are non-positive or outside their own low-high range."""
    return cleaning.price_sanity_violations(_bars(spark, tables_dir))


def bar_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading date: total, incomplete, repeated, zero-price, unpadded-time and late rows."""
    return quality.bar_quality_by_day(_bars(spark, tables_dir))


def security_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One descriptive record per security from its most frequent attribute values."""
    return quality.security_reference(_bars(spark, tables_dir))


def security_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security: first and last traded day, days traded and market days missed between."""
    return quality.security_day_coverage(cleaning.drop_incomplete(_bars(spark, tables_dir)))


def quarantine_incomplete_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bars the report drops, with their missing columns, to a quarantine table.

    The table goes to a fresh folder under the shared work root; the job
    returns it as read back.
    """
    path = f"{new_run_dir(spark, 'quarantine')}/incomplete_bars"
    cleaning.quarantine_incomplete(_bars(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def dated_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar row delivered under one of the scan dates' prefixes."""
    return rows_of_dates(_bars(spark, tables_dir), SCAN_DATES)


def incremental_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report one incremental run publishes: pending dates from the ledger, then those dates' bars."""
    plan = plan_run(spark, read_table(spark, tables_dir, "process_ledger"), FIRST_DATE, AS_OF)
    return report_for_run(_bars(spark, tables_dir), plan, RUN_TS)


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report sorted by security and date, with each row's position in its security."""
    report = daily.daily_report(_bars(spark, tables_dir), SECOND_DAY_CUTOFF)
    return daily.ordered_report(daily.with_position(report))


def _sink_round_trip(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    report = daily.daily_report(_bars(spark, tables_dir), SECOND_DAY_CUTOFF)
    path = f"{new_run_dir(spark, f'{fmt}-sink')}/report.{fmt}"
    written = guarded_write(report, path, fmt)
    if written is None:
        return report.limit(0)
    if fmt == "csv":
        return read_csv(spark, path, schema=report.schema)
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report written as CSV (header, no trimming) and read back with its schema."""
    return _sink_round_trip(spark, tables_dir, "csv")


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report written as Parquet and read back."""
    return _sink_round_trip(spark, tables_dir, "parquet")


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a security traded over three times its mean volume of the previous twenty traded days."""
    report = daily.daily_report(_bars(spark, tables_dir), FIRST_DAY_CUTOFF)
    return analytics.volume_spikes(report)


def correction_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report figures that change once redelivered corrections are applied."""
    return quality.correction_report_changes(_bars(spark, tables_dir), SECOND_DAY_CUTOFF)


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security and day: the volume-weighted average typical price of complete bars."""
    return daily.daily_vwap(_bars(spark, tables_dir))


def filled_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gapless daily price series per security, the last close carried over untraded market days."""
    return prices.filled_daily_prices(daily.daily_report(_bars(spark, tables_dir), FIRST_DAY_CUTOFF))


def momentum_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 100 becomes if each day the tenth of securities that rose most over five days is held."""
    return prices.momentum_backtest(filled_daily_prices(spark, tables_dir))


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security, volatility and sensitivity to the whole market."""
    return risk.market_beta(daily.daily_report(_bars(spark, tables_dir), SECOND_DAY_CUTOFF))


def correlated_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security, the five others whose daily changes move most closely with its own."""
    return risk.correlated_securities(daily.daily_report(_bars(spark, tables_dir), SECOND_DAY_CUTOFF))


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security, the mean share of a day's volume traded in each half hour."""
    return analytics.intraday_volume_profile(cleaning.drop_incomplete(_bars(spark, tables_dir)))

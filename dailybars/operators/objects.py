"""Monitoring of the source bucket's object listing and of deliveries.

The listing has one row per object (a few per trading hour), so it is far
smaller than the bar table; where it meets the bars, only the bars' distinct
object keys take part, collapsed by a partial aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.columns import LEDGER_DATE_FORMAT, LedgerColumns
from dailybars.functions.dates import calendar_days, iso_date_prefix, parse_utc_timestamp, utc_date
from dailybars.plans.ledger import first_processed_by_date, last_processed_by_date

LEDGER = LedgerColumns()
KEY, SIZE, MODIFIED = "key", "size_bytes", "last_modified"
CORRECTION_SUFFIX = "_corr.csv"


def list_by_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix`` (exact, case-sensitive), any depth or extension."""
    return objects.where(F.col(KEY).startswith(prefix)).select(KEY, SIZE, MODIFIED)


def orphan_objects(objects: DataFrame, bars: DataFrame, bar_key: str = "source_key") -> DataFrame:
    """Listed objects no bar row came from, with the likely reason.

    ``empty`` for zero bytes, else ``not_csv``, else ``misplaced`` for a key
    not under a ``yyyy-MM-dd/`` folder, else ``unread``.
    """
    read_keys = bars.select(F.col(bar_key).alias(KEY)).distinct()
    key = F.col(KEY)
    kind = (
        F.when(F.col(SIZE) == 0, F.lit("empty"))
        .when(~key.endswith(".csv"), F.lit("not_csv"))
        .when(~key.rlike(r"^\d{4}-\d{2}-\d{2}/"), F.lit("misplaced"))
        .otherwise(F.lit("unread"))
    )
    return objects.join(read_keys, KEY, "left_anti").select(KEY, SIZE, kind.alias("kind"))


def object_inventory_by_date(objects: DataFrame) -> DataFrame:
    """Per source date: objects, bytes, empty, corrected and late objects, and the last arrival."""
    day = iso_date_prefix(F.col(KEY))
    return (
        objects.withColumn("source_date", day)
        .where(F.col("source_date").isNotNull())
        .groupBy("source_date")
        .agg(F.count(F.lit(1)).alias("n_objects"),
             F.sum(SIZE).alias("total_bytes"),
             F.count_if(F.col(SIZE) == 0).alias("n_empty"),
             F.count_if(F.col(KEY).endswith(CORRECTION_SUFFIX)).alias("n_corrections"),
             F.count_if(utc_date(F.col(MODIFIED)) > F.col("source_date")).alias("n_late"),
             F.max(MODIFIED).alias("last_arrival"))
    )


def pending_source_objects(objects: DataFrame, read_dates: DataFrame, run_ts,
                           cols: LedgerColumns = LEDGER) -> DataFrame:
    """Objects a run reads: under one of its read dates and already landed at ``run_ts``.

    ``run_ts`` is a UTC instant (a Column or ``yyyy-MM-dd HH:mm:ss`` text).
    The read dates are at most one calendar's worth of rows, so the join
    broadcasts them.
    """
    cut = run_ts if isinstance(run_ts, Column) else parse_utc_timestamp(F.lit(run_ts), "yyyy-MM-dd HH:mm:ss")
    dates = read_dates.select(
        F.date_format(cols.source_date, LEDGER_DATE_FORMAT).alias("_day"), cols.source_date)
    return (
        objects.where(F.col(MODIFIED) <= cut)
        .join(F.broadcast(dates), F.substring(F.col(KEY), 1, 10) == F.col("_day"))
        .select(KEY, cols.source_date, SIZE, MODIFIED, (F.col(SIZE) == 0).alias("empty"))
    )


def dates_without_files(spark: SparkSession, objects: DataFrame, start, end) -> DataFrame:
    """Calendar days in ``[start, end]`` with no non-empty ``.csv`` object under their prefix."""
    day_text = F.substring(F.col(KEY), 1, 10)
    with_files = (
        objects.where((F.col(SIZE) > 0) & F.col(KEY).endswith(".csv"))
        .select(day_text.alias("_day")).distinct()
    )
    empties = (
        objects.where(F.col(SIZE) == 0)
        .groupBy(day_text.alias("_day")).agg(F.count(F.lit(1)).alias("n_empty_objects"))
    )
    days = calendar_days(spark, start, end, "source_date").withColumn(
        "_day", F.date_format("source_date", "yyyy-MM-dd"))
    return (
        days.join(with_files, "_day", "left_anti")
        .join(empties, "_day", "left")
        .select("source_date",
                F.dayofweek("source_date").isin(1, 7).alias("is_weekend"),
                F.coalesce(F.col("n_empty_objects"), F.lit(0)).cast("bigint").alias("n_empty_objects"))
    )


def late_objects_missed(objects: DataFrame, ledger: DataFrame,
                        cols: LedgerColumns = LEDGER) -> DataFrame:
    """Non-empty objects that landed after their date was first recorded as processed.

    Their bars never reached a report, because the ledger already counted
    the date as done.  Dates the ledger never recorded give no rows.
    """
    first_processed = first_processed_by_date(ledger, cols).drop("n_records")
    return (
        objects.where(F.col(SIZE) > 0)
        .withColumn("source_date", iso_date_prefix(F.col(KEY)))
        .join(first_processed, "source_date")
        .where(F.col("first_processed") < F.col(MODIFIED))
        .select(KEY, "source_date", MODIFIED, "first_processed")
    )


def missed_bars_by_date(bars: DataFrame, ledger: DataFrame, cols: LedgerColumns = LEDGER,
                        key_col: str = "source_key", landed_col: str = "ingested_at",
                        volume_col: str = "TradedVolume", isin_col: str = "ISIN") -> DataFrame:
    """Per source date the ledger recorded: bar rows (and volume) that landed after it was last processed.

    Those rows never reached a report: a gap in the ledger makes later runs read
    recorded dates again, but no run came after these rows.  The per-date processing times are one row per calendar day, so
    adaptive execution broadcasts them against the bars.
    """
    last_processed = last_processed_by_date(ledger, cols)
    missed = F.col(landed_col) > F.col("last_processed")
    return (
        bars.select(iso_date_prefix(F.col(key_col)).alias("source_date"), landed_col, volume_col, isin_col)
        .join(last_processed, "source_date")
        .groupBy("source_date", "last_processed")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_if(missed).alias("n_missed_rows"),
             F.sum(F.when(missed, F.col(volume_col))).alias("missed_volume"),
             F.count_distinct(F.when(missed, F.col(isin_col))).alias("n_isins_missed"))
        .where(F.col("n_missed_rows") > 0)
    )


HOUR_IN_KEY = r"_H(\d{2})_"


def delivery_delay_by_date(objects: DataFrame) -> DataFrame:
    """Per delivery date: how long after the end of their bar hour the hourly objects landed.

    Only non-empty ``.csv`` objects under a ``yyyy-MM-dd/`` folder whose key
    names the hour (``_Hhh_``) count; the hour is read as UTC.  Delays are in
    minutes; ``n_over_hour`` counts objects landing more than an hour late.
    """
    day = iso_date_prefix(F.col(KEY))
    hour = F.regexp_extract(F.col(KEY), HOUR_IN_KEY, 1)
    hour_end = F.unix_date(day) * F.lit(86400) + (hour.cast("int") + 1) * F.lit(3600)
    # Whole seconds, so the average sums integers exactly in any order.
    delay = F.unix_seconds(F.col(MODIFIED)) - hour_end
    return (
        objects.where((F.col(SIZE) > 0) & F.col(KEY).endswith(".csv") & day.isNotNull() & (hour != ""))
        .groupBy(day.alias("source_date"))
        .agg(F.count(F.lit(1)).alias("n_objects"),
             (F.avg(delay) / F.lit(60.0)).alias("avg_delay_minutes"),
             (F.max(delay) / F.lit(60.0)).alias("max_delay_minutes"),
             F.count_if(delay > 3600).alias("n_over_hour"))
    )


def ledger_processing_delay(ledger: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """Per recorded date: hours from the end of that day until the ledger first recorded it, and how often."""
    return first_processed_by_date(ledger, cols).withColumn(
        "delay_hours", (F.unix_seconds("first_processed")
                        - F.unix_date(F.date_add("source_date", 1)) * F.lit(86400)) / F.lit(3600.0))

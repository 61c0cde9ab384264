"""The ledger of processed dates, and what a run must read and record.

The ledger is an append-only table of ``(source_date, datetime_of_processing)``
text rows.  A run compares the calendar from the first date through its
``as_of`` day with the ledger, finds the earliest missing date (the cutoff),
reads from the day before it (the look-back day that feeds the first
day's change) through ``as_of``, and records every date from the cutoff on.
Everything here is a DataFrame computation; only the caller decides to
collect the pending dates, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.columns import LEDGER_DATE_FORMAT, LedgerColumns
from dailybars.errors import LedgerFormatError
from dailybars.functions.dates import as_date_literal, calendar_days, parse_utc_timestamp
from dailybars.sources.files import is_file

LEDGER = LedgerColumns()


def validate_ledger(ledger: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """Require exactly the two ledger columns, in either order; return them in canonical order.

    Names are case-sensitive.  Any other layout raises ``LedgerFormatError``.
    """
    if sorted(ledger.columns) != sorted(cols.names) or len(ledger.columns) != 2:
        raise LedgerFormatError(
            f"ledger columns {ledger.columns} are not exactly {cols.names}")
    return ledger.select(*cols.names)


def _strict_date(text, what: str):
    parsed = F.try_to_date(text, LEDGER_DATE_FORMAT)
    return F.when(parsed.isNull(), F.raise_error(
        F.concat(F.lit(f"invalid {what}: "), F.coalesce(text, F.lit("NULL")))
    )).otherwise(parsed)


def processed_dates(ledger: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """The distinct calendar dates the ledger records; an unreadable date fails the job."""
    if cols.source_date not in ledger.columns:
        raise LedgerFormatError(f"ledger has no {cols.source_date} column")
    day = _strict_date(F.trim(F.col(cols.source_date)), "ledger date")
    return ledger.select(day.alias(cols.source_date)).distinct()


def missing_dates(spark: SparkSession, processed: DataFrame, first_date, as_of,
                  cols: LedgerColumns = LEDGER) -> DataFrame:
    """Days from ``first_date`` through ``as_of`` the ledger has not recorded.

    Ledger dates outside the range are ignored; the look-back day before
    ``first_date`` is never a candidate.
    """
    calendar = calendar_days(spark, first_date, as_of, cols.source_date)
    return calendar.join(processed, cols.source_date, "left_anti")


def earliest_gap(missing: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """Exactly one row: the earliest missing date (null when complete) and how many are missing."""
    return missing.agg(F.min(cols.source_date).alias("cutoff"),
                       F.count(F.lit(1)).alias("n_missing"))


def pending_range(spark: SparkSession, ledger: DataFrame | None, first_date, as_of,
                  cols: LedgerColumns = LEDGER, lookback_days: int = 1) -> DataFrame:
    """The dates a run reads, each with the run's cutoff.

    With a ledger the cutoff is its earliest gap and the dates run from
    ``lookback_days`` before it through ``as_of``, processed or not; a
    complete ledger gives no rows.  Without a ledger the cutoff is
    ``first_date``.
    """
    end = as_date_literal(as_of)
    if ledger is None:
        gap = spark.range(1).select(as_date_literal(first_date).alias("cutoff"))
    else:
        validate_ledger(ledger, cols)
        gap = earliest_gap(missing_dates(spark, processed_dates(ledger, cols), first_date, as_of, cols))
    start = F.date_sub(F.col("cutoff"), lookback_days)
    days = F.when(F.col("cutoff").isNotNull() & (start <= end), F.sequence(start, end))
    return gap.select(F.explode(days).alias(cols.source_date), "cutoff")


def dates_to_record(pending: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """The dates a run marks as done: those read, less the look-back day, data or not."""
    return pending.where(F.col(cols.source_date) >= F.col("cutoff")).select(cols.source_date)


def ledger_rows(dates: DataFrame, run_ts: str, cols: LedgerColumns = LEDGER) -> DataFrame:
    """New ledger rows: each date as ``yyyy-MM-dd`` text, all stamped with ``run_ts``."""
    return dates.select(
        F.date_format(F.col(cols.source_date), LEDGER_DATE_FORMAT).alias(cols.source_date),
        F.lit(run_ts).alias(cols.processed_at),
    )


def ledger_union(old: DataFrame, new: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """Old rows followed by new ones, aligned by name; duplicates are kept."""
    return validate_ledger(old, cols).unionByName(validate_ledger(new, cols))


def ledger_duplicate_dates(ledger: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """Dates recorded more than once, with their first and last processing texts."""
    date = F.trim(F.col(cols.source_date)).alias(cols.source_date)
    processed = F.trim(F.col(cols.processed_at))
    return (
        ledger.groupBy(date)
        .agg(F.count(F.lit(1)).alias("n_records"),
             F.min(processed).alias("first_processed"),
             F.max(processed).alias("last_processed"))
        .where(F.col("n_records") > 1)
    )


def processing_instant(text: Column) -> Column:
    """A trimmed processing time as a UTC instant; a date alone means midnight."""
    t = F.trim(text)
    full = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(t)
    return parse_utc_timestamp(full, "yyyy-MM-dd HH:mm:ss")


def first_processed_by_date(ledger: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """Per recorded date: when a run first recorded it (UTC), and how many rows record it.

    Both texts are trimmed; unreadable dates are skipped.  One row per
    calendar day, so joins against it can broadcast.
    """
    day = F.try_to_date(F.trim(F.col(cols.source_date)), LEDGER_DATE_FORMAT)
    return (
        ledger.select(day.alias("source_date"), processing_instant(F.col(cols.processed_at)).alias("_at"))
        .where(F.col("source_date").isNotNull())
        .groupBy("source_date")
        .agg(F.min("_at").alias("first_processed"), F.count(F.lit(1)).alias("n_records"))
    )


def last_processed_by_date(ledger: DataFrame, cols: LedgerColumns = LEDGER) -> DataFrame:
    """Per recorded date: when a run last recorded it (UTC). Unreadable dates are skipped."""
    day = F.try_to_date(F.trim(F.col(cols.source_date)), LEDGER_DATE_FORMAT)
    return (ledger.select(day.alias("source_date"), processing_instant(F.col(cols.processed_at)).alias("_at"))
            .where(F.col("source_date").isNotNull()).groupBy("source_date").agg(F.max("_at").alias("last_processed")))


def date_scalars(ledger: DataFrame, first_date, cols: LedgerColumns = LEDGER) -> DataFrame:
    """Per ledger row: the date, the day before, its offset from ``first_date`` and formatted texts."""
    day = _strict_date(F.trim(F.col(cols.source_date)), "ledger date")
    processed_on = F.try_to_date(F.substring(F.trim(F.col(cols.processed_at)), 1, 10),
                                 LEDGER_DATE_FORMAT)
    return (
        ledger.select(day.alias(cols.source_date), processed_on.alias("processed_on"))
        .select(
            cols.source_date,
            F.date_sub(cols.source_date, 1).alias("prev_day"),
            F.datediff(F.col(cols.source_date), as_date_literal(first_date)).cast("int").alias("day_offset"),
            F.date_format(cols.source_date, LEDGER_DATE_FORMAT).alias("iso"),
            "processed_on",
        )
    )


def _condition(e: AnalysisException) -> str:
    getter = getattr(e, "getCondition", None) or getattr(e, "getErrorClass")
    return getter() or ""


def read_ledger(spark: SparkSession, path: str, cols: LedgerColumns = LEDGER) -> DataFrame | None:
    """Read a stored ledger (CSV with a header, all text), or None when there is none yet.

    Values keep their surrounding blanks.  Only a missing path, or a folder
    without any ledger file, counts as "no ledger"; a file with other
    columns raises ``LedgerFormatError``.
    """
    try:
        df = (spark.read.option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
        df.columns  # resolves the header now
    except AnalysisException as e:
        if _condition(e) in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return df


def append_ledger(spark: SparkSession, path: str, dates: DataFrame, run_ts: str,
                  cols: LedgerColumns = LEDGER) -> bool:
    """Append one ``run_ts``-stamped row per date to the stored ledger.

    The existing ledger is validated before anything is written, old rows are
    never rewritten (the new rows go to new part files, in the existing
    header order), a missing ledger is created, and no dates means no write.
    Returns whether anything was written.
    """
    if is_file(spark, path):
        raise LedgerFormatError(
            f"ledger {path} is a single file; move it into a folder of that name to append to it")
    existing = read_ledger(spark, path, cols)
    order = cols.names
    if existing is not None:
        validate_ledger(existing, cols)
        order = existing.columns
    new = ledger_rows(dates, run_ts, cols).select(*order)
    if new.isEmpty():
        return False
    (new.coalesce(1).write.mode("append")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return True

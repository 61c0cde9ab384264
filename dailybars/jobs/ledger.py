"""Jobs over the processed-dates ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailybars.functions.dates import as_date_literal
from dailybars.plans import ledger as ops
from dailybars.tables import read_table

# The report's first date and the run's as-of day and time for the tables' span.
FIRST_DATE = "2025-02-03"
AS_OF = "2025-03-28"
RUN_TS = "2025-03-28 18:00:00"


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "process_ledger")


def processed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct dates the ledger records."""
    return ops.processed_dates(_ledger(spark, tables_dir))


def missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from the first date through the as-of day that the ledger has not recorded."""
    done = ops.processed_dates(_ledger(spark, tables_dir))
    return ops.missing_dates(spark, done, FIRST_DATE, AS_OF)


def earliest_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest unrecorded day (the next run's cutoff) and how many are missing."""
    return ops.earliest_gap(missing_dates(spark, tables_dir))


def pending_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days the next run reads, from the day before its cutoff through the as-of day."""
    return ops.pending_range(spark, _ledger(spark, tables_dir), FIRST_DATE, AS_OF)


def dates_to_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days the next run records as done."""
    return ops.dates_to_record(pending_range(spark, tables_dir))


def ledger_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger in canonical column order, after checking it has exactly its two columns."""
    return ops.validate_ledger(_ledger(spark, tables_dir))


def ledger_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with the next run's stamped rows added, duplicates kept."""
    ledger = _ledger(spark, tables_dir)
    new = ops.ledger_rows(ops.dates_to_record(ops.pending_range(spark, ledger, FIRST_DATE, AS_OF)), RUN_TS)
    return ops.ledger_union(ledger, new)


def date_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger row: the date, the day before, its offset from the first date and formatted texts."""
    return ops.date_scalars(_ledger(spark, tables_dir), FIRST_DATE)


def ledger_duplicate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates the ledger records more than once, with first and last processing times."""
    return ops.ledger_duplicate_dates(_ledger(spark, tables_dir))

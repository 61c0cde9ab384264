"""Jobs over the source bucket's object listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailybars.jobs.ledger import AS_OF, FIRST_DATE, RUN_TS
from dailybars.operators import objects as ops
from dailybars.plans.ledger import pending_range
from dailybars.tables import read_table

# The prefix listed by the stand-alone listing job.
LIST_PREFIX = "2025-03-10"


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_objects")


def list_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects whose key starts with a prefix."""
    return ops.list_by_prefix(_objects(spark, tables_dir), LIST_PREFIX)


def orphan_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects no bar came from, with the likely reason."""
    return ops.orphan_objects(_objects(spark, tables_dir), read_table(spark, tables_dir, "price_bars"))


def object_inventory_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: objects, bytes, empty, corrected and late objects, last arrival."""
    return ops.object_inventory_by_date(_objects(spark, tables_dir))


def pending_source_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The objects the next run reads: under its dates and landed by its run time."""
    pending = pending_range(spark, read_table(spark, tables_dir, "process_ledger"), FIRST_DATE, AS_OF)
    return ops.pending_source_objects(_objects(spark, tables_dir), pending, RUN_TS)


def dates_without_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days with no non-empty CSV object, with their empty-object counts."""
    return ops.dates_without_files(spark, _objects(spark, tables_dir), FIRST_DATE, AS_OF)


def late_objects_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that landed after their date was first recorded, so never reported."""
    return ops.late_objects_missed(_objects(spark, tables_dir),
                                   read_table(spark, tables_dir, "process_ledger"))


def missed_bars_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar rows and volume that landed after their date was recorded, per date."""
    return ops.missed_bars_by_date(read_table(spark, tables_dir, "price_bars"),
                                   read_table(spark, tables_dir, "process_ledger"))


def delivery_delay_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: minutes from the end of each bar hour until its object landed."""
    return ops.delivery_delay_by_date(_objects(spark, tables_dir))


def ledger_processing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded date: hours from the end of the day until it was first recorded as processed."""
    return ops.ledger_processing_delay(read_table(spark, tables_dir, "process_ledger"))

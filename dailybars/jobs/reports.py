"""Jobs over the published report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailybars.operators import published
from dailybars.tables import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "published_reports")


def consolidate_published_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per security and day from published outputs, the latest run winning."""
    return published.consolidate_published_reports(_reports(spark, tables_dir))


def restated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security-days whose values differ between the runs that reported them."""
    return published.restated_values(_reports(spark, tables_dir))


def report_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published run: rows, securities, date range, and null or infinite changes."""
    return published.report_run_summary(_reports(spark, tables_dir))


def report_change_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated report rows whose change disagrees with their reported opening prices."""
    consolidated = published.consolidate_published_reports(_reports(spark, tables_dir))
    return published.report_change_consistency(consolidated)

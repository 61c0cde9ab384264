"""Jobs over raw landing-file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.sources import landing as ops
from dailybars.tables import read_table
from dailybars.workspace import new_run_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_file_lines")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines parsed into text columns aligned by header name."""
    return ops.csv_scan(_lines(spark, tables_dir))


def union_files_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines as one typed bar table, whatever each file's header order."""
    return ops.union_files_by_name(_lines(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct header layouts among landing files, with file counts."""
    return ops.header_layouts(_lines(spark, tables_dir))


def write_validated_lines(validated: DataFrame, path: str) -> None:
    """Append all lines in one pass: accepted ones as typed bars under ``accepted=true``, the rest under ``accepted=false``."""
    (validated.withColumn("accepted", F.col("status") == "ok")
     .write.mode("append").partitionBy("accepted").parquet(path))


def landing_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every landing line, load good ones as bars and quarantine the rest.

    Returns the status of every non-blank data line, read back from the written
    table, whose two parts together account for them all.
    """
    path = f"{new_run_dir(spark, 'landing')}/lines"
    validated = ops.validate_landing_lines(_lines(spark, tables_dir))
    write_validated_lines(validated, path)
    return spark.read.schema(validated.schema).parquet(path).select(ops.KEY, ops.LINE_NO, "status", ops.LINE)


def landing_vs_bars_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and volume per security and date: accepted landing lines against the bars table."""
    validated = ops.validate_landing_lines(_lines(spark, tables_dir))
    accepted = validated.where(F.col("status") == "ok")
    return ops.reconcile_with_bars(accepted, read_table(spark, tables_dir, "price_bars"))

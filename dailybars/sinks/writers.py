"""Writing reports: format allow-list, empty-output guard and run-stamped outputs.

Each run writes its report to a new output named ``<prefix><stamp>.<format>``
under the target root, so earlier runs are kept; writing again with the same
run time replaces only that output.  Outputs are folders of part files.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.errors import WrongFormatError

SUPPORTED_FORMATS = ("csv", "parquet")
DEFAULT_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def check_format(fmt: str) -> str:
    if fmt not in SUPPORTED_FORMATS:
        raise WrongFormatError(f"unsupported output format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    return fmt


def write_table(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV (header, doubled-quote escaping, values untrimmed) or Parquet."""
    writer = df.write.mode(mode).format(check_format(fmt))
    if fmt == "csv":
        writer = (writer.option("header", True).option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    writer.save(path)


def guarded_write(df: DataFrame, path: str, fmt: str) -> str | None:
    """Replace what is at ``path`` with ``df``; an empty table writes nothing.

    Emptiness is checked before the format, as an empty report is not an
    error.  The frame is persisted so the emptiness probe and the write share
    one computation.  Returns the path written, or None.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            return None
        write_table(df, path, check_format(fmt))
        return path
    finally:
        df.unpersist()


def stamped_key(prefix: str, run_ts: dt.datetime, fmt: str,
                stamp_format: str = DEFAULT_STAMP_FORMAT) -> str:
    """``<prefix><run time formatted>.<format>``, the output key of one run."""
    return f"{prefix}{run_ts.strftime(stamp_format)}.{fmt}"


def write_stamped(df: DataFrame, root: str, prefix: str, run_ts: dt.datetime, fmt: str,
                  stamp_format: str = DEFAULT_STAMP_FORMAT) -> str | None:
    """Write a run's report to its own stamped output under ``root``; returns its key or None."""
    key = stamped_key(prefix, run_ts, check_format(fmt), stamp_format)
    written = guarded_write(df, f"{root.rstrip('/')}/{key}", fmt)
    return key if written else None


def list_outputs(spark: SparkSession, root: str, prefix: str, fmt: str = "parquet",
                 schema: str | None = None) -> DataFrame:
    """One row per output under ``prefix`` with its row count, read from the outputs themselves."""
    pattern = f"{root.rstrip('/')}/{prefix}*.{fmt}"
    reader = spark.read.format(check_format(fmt))
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if schema:
        reader = reader.schema(schema)
    df = reader.load(pattern)
    key = F.regexp_extract(F.col("_metadata.file_path"),
                           "(" + re.escape(prefix) + r"[^/]*\." + re.escape(fmt) + r")/[^/]+$", 1)
    return df.select(key.alias("report_key")).groupBy("report_key").agg(
        F.count(F.lit(1)).alias("n_rows"))


def write_by_date(df: DataFrame, path: str, fmt: str = "parquet", date_col: str = "Date") -> str | None:
    """Write the report partitioned by day, replacing only the days present in ``df``.

    With dynamic partition overwrite, reprocessing after a gap rewrites the
    days it covers instead of repeating their rows in another output; days
    not in ``df`` are left alone.  An empty report writes nothing.
    """
    check_format(fmt)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            return None
        writer = (df.repartition(date_col).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy(date_col).format(fmt))
        if fmt == "csv":
            writer = (writer.option("header", True).option("escape", '"')
                      .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
        writer.save(path)
        return path
    finally:
        df.unpersist()


def read_by_date(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a by-date report back with its schema, so the day stays text rather than an inferred date."""
    reader = spark.read.schema(schema).format(check_format(fmt))
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.load(path)

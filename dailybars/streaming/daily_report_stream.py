"""The daily report kept current by Structured Streaming.

Newly landed bar files form a file stream; the query's checkpoint plays the
part of the processed-dates ledger.  Each micro-batch:

1. appends its complete bars to a bar table partitioned by day and batch
   (overwriting exactly that batch's partitions, so a replayed batch writes
   the same files again instead of adding rows);
2. stores the batch's own daily figures beside the bars, and replaces each
   touched day in the daily table by the combined figures of all its batches,
   so a few late bars do not cause a day's bars to be read again;
3. rewrites the report of the touched days, and of each touched security's
   next traded day, whose change is measured against a touched one.

Late bars for an old day therefore restate that day and the next ones its
securities traded on; the files of all other days stay as they are.
Only these days (bounded by the calendar) reach the Spark driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dailybars.columns import BarColumns, ReportColumns
from dailybars.operators.cleaning import drop_incomplete
from dailybars.operators.daily import combine_daily, daily_aggregate, report_from_daily
from dailybars.sinks.markers import create_marker, read_marker
from dailybars.sources.files import path_exists

BARS = BarColumns()
REPORT = ReportColumns()

BATCH = "batch"


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # The schema keeps the partition column ``Date`` as text.
    return spark.read.schema(schema).parquet(path)


def _add_missing_figures(spark: SparkSession, store: str, batch_id: int, schema: StructType, cols: BarColumns) -> None:
    """Give the batches of a store that holds only bars so far their daily figures, once."""
    marker = f"{store}/daily_by_batch_complete"
    if read_marker(spark, marker) is not None:
        return
    if path_exists(spark, f"{store}/bars"):
        bars = _read(spark, f"{store}/bars", schema)
        for earlier in sorted(r[0] for r in bars.where(F.col(BATCH) != batch_id).select(BATCH).distinct().collect()):
            _store_figures(bars.where(F.col(BATCH) == earlier), earlier, store, cols)
    create_marker(spark, marker, "every batch has its figures")


def _store_figures(bars: DataFrame, batch_id: int, store: str, cols: BarColumns) -> StructType:
    """Write a batch's own daily figures, by day and batch; returns their schema."""
    figures = daily_aggregate(bars.drop(BATCH), cols).withColumn(BATCH, F.lit(batch_id))
    _overwrite_partitions(figures.repartition(cols.date), f"{store}/daily_by_batch", cols.date, BATCH)
    return figures.schema


def report_batch(batch: DataFrame, batch_id: int, store: str, cols: BarColumns = BARS,
                 report: ReportColumns = REPORT) -> None:
    """Fold one micro-batch of landed bars into the bar, daily and report tables under ``store``."""
    spark = batch.sparkSession
    complete = drop_incomplete(batch, cols).withColumn(BATCH, F.lit(batch_id))
    _add_missing_figures(spark, store, batch_id, complete.schema, cols)
    with ThreadPoolExecutor(2) as pool:  # a batch of few files leaves cores free for both
        bars = pool.submit(_overwrite_partitions, complete, f"{store}/bars", cols.date, BATCH)
        schema = pool.submit(_store_figures, complete, batch_id, store, cols).result()
        bars.result()
    figures = _read(spark, f"{store}/daily_by_batch", schema)
    touched = sorted(r[0] for r in figures.where(F.col(BATCH) == batch_id).select(cols.date).distinct().collect())
    if not touched:
        return

    daily_path, report_path, day = f"{store}/daily", f"{store}/report", F.col(cols.date)
    daily = combine_daily(figures.where(day.isin(touched)), cols)
    _overwrite_partitions(daily.repartition(cols.date), daily_path, cols.date)

    all_daily = _read(spark, daily_path, daily.schema)
    first = touched[0]
    changed = figures.where(day.isin(touched) & (F.col(BATCH) == batch_id)).select(cols.isin, cols.date, F.lit(True).alias("_changed"))
    before = F.lag("_changed").over(Window.partitionBy(cols.isin).orderBy(cols.date))
    restated = sorted(r[0] for r in all_daily.where(day >= first).select(cols.isin, cols.date)
                      .join(changed, [cols.isin, cols.date], "left").withColumn("_before", before)
                      .where("_changed or _before").select(cols.date).distinct().collect())
    earlier = (all_daily.where(day < first)
               .groupBy(cols.isin).agg(F.max(F.struct(cols.date, "open")).alias("_r"))
               .select(cols.isin, "_r.*"))
    window_rows = all_daily.where((day >= first) & (day <= restated[-1])).unionByName(earlier, allowMissingColumns=True)
    rows = report_from_daily(window_rows, first, cols, report).where(day.isin(restated))
    _overwrite_partitions(rows.repartition(cols.date), report_path, cols.date)


def read_streamed_report(spark: SparkSession, store: str, cols: BarColumns = BARS,
                         report: ReportColumns = REPORT) -> DataFrame:
    """The report table kept by the stream, in the report's column order."""
    schema = (f"`{cols.isin}` string, `{report.opening}` double, `{report.closing}` double, "
              f"`{report.minimum}` double, `{report.maximum}` double, `{report.volume}` bigint, "
              f"`{report.change}` double, `{cols.date}` string")
    df = spark.read.schema(schema).parquet(f"{store}/report")
    return df.select(cols.isin, cols.date, report.opening, report.closing, report.minimum,
                     report.maximum, report.volume, report.change)


def start_daily_report_stream(spark: SparkSession, source_path: str, schema: StructType | str,
                              store: str, checkpoint_path: str, files_per_batch: int = 64,
                              source_format: str = "parquet", cols: BarColumns = BARS,
                              report: ReportColumns = REPORT) -> StreamingQuery:
    """Process the bar files landed under ``source_path`` so far, then stop (``availableNow``).

    Run it on a schedule; the checkpoint remembers which files are done, and
    every write is a partition overwrite, so a restart never duplicates rows.
    """
    stream = (spark.readStream.format(source_format).schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).load(source_path))
    return (
        stream.writeStream
        .foreachBatch(lambda df, batch_id: report_batch(df, batch_id, store, cols, report))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )

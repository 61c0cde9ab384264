"""A stored bar table that a stream feeds and that keeps few files per trading day.

Each batch writes its rows together with those of every touched day's open file, a file with fewer than
``FILE_ROWS`` rows, and then a new list of the table's files. Full files are never written again, so a batch
rewrites at most ``FILE_ROWS`` rows a day. Readers take the latest complete list, so they see all batches up to
one and none in part, whatever is being written. A batch that comes again finds its list and changes nothing;
a table therefore belongs to one stream and its checkpoint.

New rows for a day that still fits one file are written alone first and then joined to the open file by one task,
so late bars do not send the rows already stored through a shuffle.

Files that no list names any more stay until the store's owner removes them, since someone may still be
reading them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dailybars.columns import BarColumns
from dailybars.sinks.markers import create_marker, read_marker
from dailybars.sources.files import literal_path

BARS = BarColumns()

FILE_ROWS = 1_000_000

#: Days whose new rows are joined to their open file at the same time.
JOINED_AT_ONCE = 16

LIST = "day string, file string, n_rows long, batch long"

#: Partition column of the stored files; the bars keep their own date.
DAY = "stored_day"


def _latest(spark: SparkSession, store: str) -> tuple[int, int, str | None]:
    """The number of the latest complete file list, its batch and its folder; -1 twice if there is none.

    Lists are numbered without gaps, so the last one is found by doubling and halving steps.
    """
    name = lambda number: read_marker(spark, f"{store}/lists/{number}")
    step = 1
    while name(step - 1) is not None:
        step *= 2
    low, high = step // 2 - 1, step - 1  # the first exists (or is -1), the second does not
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if name(middle) is not None else (low, middle)
    if low < 0:
        return -1, -1, None
    batch, _, folder = name(low).partition(" ")
    return low, int(batch), folder


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """``day, file, n_rows, batch`` for every file a reader of the table opens now."""
    latest = _latest(spark, store)[2]
    return spark.read.schema(LIST).parquet(latest) if latest else spark.createDataFrame([], LIST)


def _read(spark: SparkSession, schema: StructType, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[literal_path(f) for f in files])


def read_bar_store(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The table as of its latest complete batch. Only file names, one for each day and million rows, reach the driver."""
    return _read(spark, schema, [r["file"] for r in stored_files(spark, store).select("file").collect()])


def _files_under(spark: SparkSession, folder: str, schema: StructType, day: Column) -> DataFrame:
    """``day, file, n_rows`` of the files just written under a folder."""
    rows = spark.read.schema(StructType(schema.fields)).option("recursiveFileLookup", True).parquet(folder)
    return rows.select(day.alias("day"), F.col("_metadata.file_path").alias("file")).groupBy("day", "file").agg(F.count("*").alias("n_rows"))


def store_batch(batch: DataFrame, batch_id: int, store: str, cols: BarColumns = BARS, file_rows: int = FILE_ROWS) -> None:
    """Add a batch's rows to the table, once; repeated rows stay repeated and no value changes."""
    spark = batch.sparkSession
    number, last, _ = _latest(spark, store)
    if batch_id <= last:  # a stream's batches ascend
        return
    current = stored_files(spark, store)
    day = F.coalesce(F.col(cols.date).cast("string"), F.lit(""))
    opened = current.where(F.col("n_rows") < file_rows).groupBy("day").agg(F.collect_list("file").alias("files"), F.sum("n_rows").alias("kept"))
    touched = batch.groupBy(day.alias("day")).agg(F.count("*").alias("added")).join(opened, "day", "left").collect()
    # each part of a day is one file; parts are dealt by hash, so a little over FILE_ROWS on average fills nearly all
    parts = {r["day"]: max(int((r["added"] + (r["kept"] or 0)) / (file_rows * 1.05)), 1) for r in touched}
    reopened = {r["day"]: r["files"] for r in touched if r["files"]}
    # where all fits one file, the new rows alone are shuffled and then joined to the open file
    joined = {d: files for d, files in reopened.items() if parts[d] == 1}
    rows = batch.unionByName(_read(spark, batch.schema, [f for d, files in reopened.items() if d not in joined for f in files]))
    deal = F.broadcast(spark.createDataFrame(list(parts.items()), f"{DAY} string, parts long"))
    spread = rows.withColumn(DAY, day).join(deal, DAY).withColumn("part", F.pmod(F.xxhash64(*batch.columns), F.col("parts")))
    attempt = f"{store}/files/{batch_id}-{uuid.uuid4().hex}"
    spread.repartition(DAY, "part").drop("part", "parts").write.partitionBy(DAY).parquet(attempt)
    written = _files_under(spark, attempt, batch.schema, day)
    if joined:
        fresh = written.where(F.col("day").isin(list(joined))).select("day", "file").collect()
        for r in fresh:
            joined[r["day"]] = [*joined[r["day"]], r["file"]]
        with ThreadPoolExecutor(JOINED_AT_ONCE) as pool:  # one small task a day
            list(pool.map(lambda job: _read(spark, batch.schema, job[1]).coalesce(1).write.parquet(f"{attempt}-joined/{job[0]}"),
                          enumerate(joined.values())))
        written = written.where(~F.col("day").isin(list(joined))).unionByName(_files_under(spark, f"{attempt}-joined", batch.schema, day))
    written = written.withColumn("batch", F.lit(batch_id).cast("long"))
    kept = current.where(~F.col("file").isin([f for files in reopened.values() for f in files])).select("day", "file", "n_rows", "batch")
    listed = f"{store}/file-lists/{batch_id}-{uuid.uuid4().hex}"
    kept.unionByName(written).coalesce(1).write.parquet(listed)
    if not create_marker(spark, f"{store}/lists/{number + 1}", f"{batch_id} {listed}"):
        raise RuntimeError(f"another stream writes to {store}")


def start_bar_store_stream(spark: SparkSession, source_path: str, schema: StructType | str, store: str, checkpoint_path: str,
                           files_per_batch: int = 64, source_format: str = "parquet", cols: BarColumns = BARS) -> StreamingQuery:
    """Add the bar files landed under ``source_path`` so far to the table, then stop (``availableNow``)."""
    stream = (spark.readStream.format(source_format).schema(schema).option("maxFilesPerTrigger", files_per_batch).load(source_path))
    return (stream.writeStream.foreachBatch(lambda df, batch_id: store_batch(df, batch_id, store, cols))
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())

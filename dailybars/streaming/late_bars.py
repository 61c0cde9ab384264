"""A streaming alert on bar rows that arrive a calendar day or more after their trading date.

The alert is a stateless filter, so it needs no watermark and holds no
state: each micro-batch of newly landed bar files yields its late rows.
Output goes to a file sink whose commit log, together with the query's
checkpoint, makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dailybars.columns import BarColumns
from dailybars.functions.dates import utc_date

BARS = BarColumns()


def late_bar_alerts(bars: DataFrame, cols: BarColumns = BARS, landed_col: str = "ingested_at",
                    key_col: str = "source_key") -> DataFrame:
    """Rows whose landing time falls on a later UTC day than their trading date, with the days late."""
    trade_day = F.try_to_date(F.col(cols.date), "yyyy-MM-dd")
    days_late = F.datediff(utc_date(F.col(landed_col)), trade_day)
    return (
        bars.select(cols.isin, cols.date, cols.time, key_col, landed_col,
                    days_late.cast("int").alias("days_late"))
        .where(F.col("days_late") > 0)
    )


def start_late_bar_alerts(spark: SparkSession, source_path: str, schema: StructType | str,
                          sink_path: str, checkpoint_path: str, files_per_batch: int = 64,
                          source_format: str = "parquet") -> StreamingQuery:
    """Process every bar file landed under ``source_path`` so far, then stop.

    Uses ``availableNow``, so a scheduler can run it periodically; a restart
    from the same checkpoint resumes after the last committed batch and
    never emits a row twice.
    """
    stream = (spark.readStream.format(source_format).schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).load(source_path))
    return (
        late_bar_alerts(stream).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink_path)
    )

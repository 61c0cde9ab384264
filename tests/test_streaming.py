"""The late-bar alert as a stream: exactly-once output across a restart."""

import datetime as dt

from dailybars.streaming.late_bars import late_bar_alerts, start_late_bar_alerts

SCHEMA = "ISIN string, Date string, Time string, source_key string, ingested_at timestamp"


def test_stream_emits_late_rows_once(spark, scratch):
    utc = dt.timezone.utc
    rows = [("A", "2025-02-03", "09:00", "k1", dt.datetime(2025, 2, 3, 10, tzinfo=utc)),
            ("B", "2025-02-03", "09:00", "k2", dt.datetime(2025, 2, 5, 1, tzinfo=utc)),
            ("B", "2025-02-03", "09:00", "k2", dt.datetime(2025, 2, 5, 1, tzinfo=utc)),
            ("C", "2025-02-03", "23:59", "k3", dt.datetime(2025, 2, 4, 0, 0, tzinfo=utc))]
    df = spark.createDataFrame(rows, SCHEMA)
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    df.limit(2).write.parquet(src)
    start_late_bar_alerts(spark, src, SCHEMA, sink, ckpt, files_per_batch=1).awaitTermination()
    df.exceptAll(df.limit(2)).write.mode("append").parquet(src)
    for _ in range(2):
        start_late_bar_alerts(spark, src, SCHEMA, sink, ckpt, files_per_batch=1).awaitTermination()
    out = sorted((r["ISIN"], r["days_late"]) for r in spark.read.parquet(sink).collect())
    assert out == [("B", 2), ("B", 2), ("C", 1)]
    batch = sorted((r["ISIN"], r["days_late"]) for r in late_bar_alerts(df).collect())
    assert batch == out

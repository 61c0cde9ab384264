"""The streamed report equals the batch report, with late bars and a restart."""

from pyspark.sql import functions as F

from dailybars.operators.cleaning import drop_incomplete
from dailybars.operators.daily import daily_report
from dailybars.streaming import daily_report_stream as stream
from dailybars.streaming.daily_report_stream import read_streamed_report, start_daily_report_stream
from tests.bars_fixture import EDGE_BARS, GOLDEN_BARS, bars_df


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_batch_report(spark, scratch):
    all_bars = bars_df(spark, GOLDEN_BARS + EDGE_BARS)
    src, store, ckpt = f"{scratch}/landed", f"{scratch}/store", f"{scratch}/ckpt"
    # First delivery: days up to 04-17; then later days, plus a late bar for 04-17.
    all_bars.where(F.col("Date") <= "2021-04-17").write.parquet(src)
    start_daily_report_stream(spark, src, all_bars.schema, store, ckpt, files_per_batch=1).awaitTermination()
    all_bars.where(F.col("Date") > "2021-04-17").write.mode("append").parquet(src)
    late = bars_df(spark, [("AT0000A0E9W5", "SANT", "2021-04-17", "09:00", 19.0, 19.0, 18.0, 20.0, 5)])
    late.write.mode("append").parquet(src)
    for _ in range(2):
        start_daily_report_stream(spark, src, all_bars.schema, store, ckpt, files_per_batch=1).awaitTermination()
    expected = daily_report(all_bars.unionByName(late), None)
    assert rows(read_streamed_report(spark, store)) == rows(expected)


def test_late_bars_leave_other_days_alone(spark, scratch):
    import glob
    # invented bars: A trades daily, B skips a day
    bar = lambda isin, day, price: (isin, isin, f"2021-04-{day}", "09:00", price, price, price, price, 5)
    src, store, ckpt = f"{scratch}/landed", f"{scratch}/store", f"{scratch}/ckpt"
    on_time = bars_df(spark, [bar("A", d, float(d)) for d in range(12, 18)] + [bar("B", d, float(d)) for d in (12, 13, 15, 16)])
    late = bars_df(spark, [bar("B", 13, 99.0), bar("C", 13, 1.0)])
    files = lambda: {f for f in glob.glob(f"{store}/report/*/*.parquet")}
    for landed in (on_time, late):
        before = files()
        landed.write.mode("append").parquet(src)
        start_daily_report_stream(spark, src, on_time.schema, store, ckpt).awaitTermination()
    kept = {f.split("Date=")[1][:10] for f in before & files()}
    assert kept == {f"2021-04-{d}" for d in (12, 14, 16, 17)}
    assert rows(read_streamed_report(spark, store)) == rows(daily_report(on_time.unionByName(late), None))


def test_only_new_bars_are_aggregated(spark, scratch, monkeypatch):
    aggregated, plain = [], stream.daily_aggregate
    monkeypatch.setattr(stream, "daily_aggregate", lambda bars, *a: aggregated.append(bars.count()) or plain(bars, *a))
    late = bars_df(spark, [("AT0000A0E9W5", "SANT", "2021-04-17", "09:00", 19.0, 19.0, 18.0, 20.0, 5)])
    on_time = bars_df(spark, GOLDEN_BARS)
    for number, batch in enumerate((on_time, late)):
        stream.report_batch(batch, number, scratch)
    stream.report_batch(late, 1, scratch)  # delivered again
    assert aggregated == [len(GOLDEN_BARS), 1, 1]
    assert rows(read_streamed_report(spark, scratch)) == rows(daily_report(on_time.unionByName(late), None))


def test_store_that_holds_only_bars(spark, scratch):
    on_time = bars_df(spark, GOLDEN_BARS)
    late = bars_df(spark, [("AT0000A0E9W5", "SANT", "2021-04-15", "09:00", 19.0, 19.0, 18.0, 20.0, 5)])
    for number, earlier in enumerate((on_time.where("Date <= '2021-04-17'"), on_time.where("Date > '2021-04-17'"))):
        drop_incomplete(earlier).withColumn("batch", F.lit(number)).write.mode("append").partitionBy("Date", "batch").parquet(f"{scratch}/bars")
        stream.daily_aggregate(earlier).write.mode("append").partitionBy("Date").parquet(f"{scratch}/daily")
    stream.report_batch(late, 2, scratch)
    expected = [r for r in rows(daily_report(on_time.unionByName(late), None)) if r[1] <= "2021-04-16"]
    assert rows(read_streamed_report(spark, scratch)) == expected


def test_first_batch_without_complete_bars(spark, scratch):
    bars = bars_df(spark, GOLDEN_BARS)
    stream.report_batch(bars.limit(0), 0, scratch)
    stream.report_batch(bars, 1, scratch)
    assert rows(read_streamed_report(spark, scratch)) == rows(daily_report(bars, None))

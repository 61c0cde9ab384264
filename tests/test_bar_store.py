"""The streamed bar table: every row once, few files, batches that come again, readers in between."""

from dailybars.streaming.bar_store import read_bar_store, store_batch, stored_files

SCHEMA = "ISIN string, Date string, TradedVolume long"


def test_batches_add_up_and_files_stay_few(spark, scratch):
    store, all_rows, schema = f"{scratch}/store", [], None
    for batch in range(7):
        # invented bars: the first day gets rows in every batch, others now and then; some rows repeat, one has no date
        rows = [("a", "2025-02-03", i % 4) for i in range(batch * 10)] + [("b", f"2025-02-0{4 + batch % 3}", None), ("c", None, batch)]
        df = spark.createDataFrame(rows, SCHEMA)
        schema = df.schema
        earlier = read_bar_store(spark, store, schema)
        store_batch(df, batch, store, file_rows=40)
        store_batch(df, batch, store, file_rows=40)  # delivered again
        assert earlier.count() == len(all_rows)  # a reader from before still sees the table as it was
        all_rows += rows
        key = lambda r: tuple((v is None, str(v)) for v in r)
        assert sorted(map(tuple, read_bar_store(spark, store, schema).collect()), key=key) == sorted(all_rows, key=key)
    files = {}
    for row in stored_files(spark, store).collect():
        files.setdefault(row.day, []).append(row.n_rows)
    for day, sizes in files.items():
        assert len(sizes) <= -(-sum(sizes) // 40), (day, sizes)


def test_late_bars_are_dealt_out_alone(spark, scratch, monkeypatch):
    kind, moved = type(spark.range(1)), []
    plain = kind.repartition
    monkeypatch.setattr(kind, "repartition", lambda df, *by: moved.append(df.count()) or plain(df, *by))
    # invented bars: a day, and three that come late
    for batch, n in enumerate((50, 3)):
        df = spark.createDataFrame([("a", "2025-02-03", i) for i in range(n)], SCHEMA)
        store_batch(df, batch, f"{scratch}/store")
    assert moved == [50, 3]
    assert read_bar_store(spark, f"{scratch}/store", df.schema).count() == 53
    assert [r["n_rows"] for r in stored_files(spark, f"{scratch}/store").collect()] == [53]

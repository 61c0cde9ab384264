"""Sinks and file sources on local folders the tests build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dailybars.errors import SourceRootError, WrongFormatError
from dailybars.sinks import writers
from dailybars.sources import files
from tests.bars_fixture import GOLDEN_BARS
from tests.test_plans import plan_text

HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def write_golden_files(root):
    """One CSV per bar under <Date>/<Date>_BINS_XETR<hour>.csv."""
    for r in GOLDEN_BARS:
        line = ",".join(str(v) for v in r)
        write_text(f"{root}/{r[2]}/{r[2]}_BINS_XETR{r[3][:2]}.csv", HEADER + "\n" + line + "\n")


def test_list_by_prefix(spark, scratch):
    write_text(f"{scratch}/prefix/test1.csv", "col1,col2\nA,B\n")
    write_text(f"{scratch}/prefix/test2.csv", "col1,col2\nC,D\n")
    found = sorted(os.path.basename(r["path"]) for r in files.list_by_prefix(spark, scratch, "prefix/").collect())
    assert found == ["test1.csv", "test2.csv"]
    assert files.list_by_prefix(spark, scratch, "no-prefix/").count() == 0


def test_read_csv_shape_and_values(spark, scratch):
    write_text(f"{scratch}/t.csv", 'col1,col2\nval1,"va""l2"\n')
    df = files.read_csv(spark, f"{scratch}/t.csv")
    assert df.columns == ["col1", "col2"]
    assert [tuple(r) for r in df.collect()] == [("val1", 'va"l2')]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame([("A", "B"), ("C", "D")], "col1 string, col2 string")
    path = writers.guarded_write(df, f"{scratch}/out.{fmt}", fmt)
    back = spark.read.format(fmt).option("header", True).load(path)
    assert sorted(tuple(r) for r in back.collect()) == [("A", "B"), ("C", "D")]


def test_empty_write_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], "col1 string")
    assert writers.guarded_write(empty, f"{scratch}/empty", "wrong_format") is None
    assert not os.path.exists(f"{scratch}/empty")


def test_unknown_format_raises(spark, scratch):
    df = spark.createDataFrame([("A", "B")], "col1 string, col2 string")
    with pytest.raises(WrongFormatError):
        writers.guarded_write(df, f"{scratch}/x", "wrong_format")


def test_stamped_outputs_keep_earlier_runs(spark, scratch):
    df = spark.createDataFrame([("A",), ("B",)], "x string")
    t1, t2 = dt.datetime(2025, 3, 27, 18), dt.datetime(2025, 3, 28, 18)
    assert writers.write_stamped(df, scratch, "report1/r_", t1, "parquet") == "report1/r_20250327_180000.parquet"
    writers.write_stamped(df.limit(1), scratch, "report1/r_", t2, "parquet")
    writers.write_stamped(df.limit(1), scratch, "report1/r_", t2, "parquet")
    got = {r[0]: r[1] for r in writers.list_outputs(spark, scratch, "report1/r_").collect()}
    assert got == {"report1/r_20250327_180000.parquet": 2, "report1/r_20250328_180000.parquet": 1}


def test_dated_scan_skips_days_without_files(spark, scratch):
    write_golden_files(scratch)
    dates = ["2021-04-16", "2021-04-17", "2021-04-18", "2021-04-19", "2021-04-20"]
    bars = files.read_dated_bars(spark, scratch, dates)
    assert bars.count() == 8
    assert dict(bars.dtypes)["TradedVolume"] == "bigint"
    assert files.read_dated_bars(spark, scratch, ["2021-05-01"]).count() == 0
    assert files.read_dated_bars(spark, scratch, []).count() == 0
    with pytest.raises(SourceRootError):
        files.read_dated_bars(spark, f"{scratch}/mistyped", dates)


def test_mixed_headers_align_by_name(spark, scratch):
    # Invented rows: a reordered header with an extra column, quoted fields, a 877.0 volume,
    # missing-value tokens, a header-only file and a zero-byte file.
    write_text(f"{scratch}/2021-04-16/a.csv", HEADER + "\nX1,M,2021-04-16,09:00,1.5,2,1,3,877.0\n")
    write_text(f"{scratch}/2021-04-16/b.csv",
               "Date,Time,ISIN,Mnemonic,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume,Venue\n"
               '2021-04-16,10:00,X2,"M, ""q""",2.5,2,1,3,10,XETR\n'
               "2021-04-16,11:00,X3,NA,2.5,2,1,3,10,XETR\n")
    write_text(f"{scratch}/2021-04-16/c.csv", HEADER + "\n")
    write_text(f"{scratch}/2021-04-16/d.csv", "")
    bars = files.read_dated_bars(spark, scratch, ["2021-04-16"])
    rows = {r["ISIN"]: r for r in bars.collect()}
    assert set(rows) == {"X1", "X2", "X3"}
    assert rows["X1"]["TradedVolume"] == 877 and rows["X1"]["StartPrice"] == 1.5
    assert rows["X2"]["Mnemonic"] == 'M, "q"' and rows["X2"]["Time"] == "10:00"
    assert rows["X3"]["Mnemonic"] is None


def test_declared_header_rejects_reordered_files(spark, scratch):
    write_text(f"{scratch}/2021-04-16/b.csv",
               "Date,Time,ISIN,Mnemonic,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume\n"
               "2021-04-16,10:00,X2,M,2.5,2,1,3,10\n")
    bars = files.read_dated_bars(spark, scratch, ["2021-04-16"], header=HEADER.split(","))
    with pytest.raises(Exception):
        bars.collect()


def test_storage_root_settings():
    from dailybars.sources.roots import StorageRoot
    root = StorageRoot("s3a://src-bucket/data", "https://s3.eu-central-1.amazonaws.com", "eu-central-1")
    assert root.settings() == {
        "fs.s3a.bucket.src-bucket.endpoint": "https://s3.eu-central-1.amazonaws.com",
        "fs.s3a.bucket.src-bucket.endpoint.region": "eu-central-1",
    }
    assert StorageRoot("file:///tmp/x").settings() == {}
    assert root.path("/meta/ledger") == "s3a://src-bucket/data/meta/ledger"


def test_scale_settings():
    from dailybars.settings import scale_settings
    s = scale_settings(100 * 1024 ** 4, 8000)
    assert s["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert scale_settings(10, 4)["spark.sql.shuffle.partitions"] == "8"


def test_dated_scan_lists_only_pending_dates(spark, scratch):
    write_golden_files(scratch)
    bars = files.read_dated_bars(spark, scratch, ["2021-04-17", "2021-04-18"], header=HEADER.split(","))
    listed = {f.rsplit("/", 2)[-2] for f in bars.inputFiles()}
    assert listed == {"2021-04-17", "2021-04-18"}


def test_encoding_alias_and_quoted_newlines(spark, scratch):
    path = f"{scratch}/latin.csv"
    with open(path, "wb") as f:
        f.write("ISIN,SecurityDesc\nX1,FÄHR AG\n".encode("latin-1"))
    rows = files.read_csv(spark, path, encoding="latin-1").collect()
    assert rows[0]["SecurityDesc"] == "FÄHR AG"
    write_text(f"{scratch}/multi.csv", 'ISIN,SecurityDesc\nX1,"line one\nline two"\nX2,plain\n')
    rows = files.read_csv(spark, f"{scratch}/multi.csv", multi_line=True).orderBy("ISIN").collect()
    assert [r["SecurityDesc"] for r in rows] == ["line one\nline two", "plain"]


def test_dated_scan_keeps_delivered_columns(spark, scratch):
    from dailybars.columns import FULL_BAR_COLUMNS
    full = ",".join(FULL_BAR_COLUMNS)
    write_text(f"{scratch}/2021-04-16/a.csv",
               full + "\nX1,M,Desc ,Common stock,EUR,123,2021-04-16,9:05,1.5,2,1,1.8,877.0,3\n")
    bars = files.read_dated_bars(spark, scratch, ["2021-04-16"], columns=FULL_BAR_COLUMNS)
    row = bars.first()
    types = dict(bars.dtypes)
    assert (types["SecurityID"], types["NumberOfTrades"], types["TradedVolume"]) == ("bigint", "int", "bigint")
    assert (row["SecurityID"], row["NumberOfTrades"], row["SecurityDesc"]) == (123, 3, "Desc")
    empty = files.read_dated_bars(spark, scratch, [], columns=FULL_BAR_COLUMNS)
    assert dict(empty.dtypes) == types


def test_byte_order_mark_files(spark, scratch):
    write_text(f"{scratch}/2021-04-16/a.csv", "\ufeff" + HEADER + "\nX1,M,2021-04-16,09:00,1.5,2,1,3,10\n")
    write_text(f"{scratch}/2021-04-16/b.csv", HEADER + "\nX2,M,2021-04-16,09:01,1.5,2,1,3,20\n")
    for header in (None, HEADER.split(",")):
        bars = files.read_dated_bars(spark, scratch, ["2021-04-16"], header=header)
        assert sorted((r["ISIN"], r["TradedVolume"]) for r in bars.collect()) == [("X1", 10), ("X2", 20)]


def test_csv_outputs_by_stamp_and_by_date(spark, scratch):
    df = spark.createDataFrame([("A", "2021-04-16", 1.5), ("B", "2021-04-17", 2.5)],
                               "ISIN string, Date string, p double")
    writers.write_stamped(df, scratch, "out/r_", dt.datetime(2021, 4, 17, 9), "csv")
    assert [tuple(r) for r in writers.list_outputs(spark, scratch, "out/r_", "csv").collect()] == [
        ("out/r_20210417_090000.csv", 2)]
    path = f"{scratch}/by_date"
    writers.write_by_date(df, path, "csv")
    writers.write_by_date(df.where("Date = '2021-04-17'").selectExpr("ISIN", "Date", "p * 2 AS p"), path, "csv")
    back = writers.read_by_date(spark, path, "ISIN string, p double, Date string", "csv")
    assert sorted(tuple(r) for r in back.collect()) == [("A", 1.5, "2021-04-16"), ("B", 5.0, "2021-04-17")]
    assert writers.write_by_date(df.limit(0), path, "csv") is None


def test_csv_round_trip_keeps_special_doubles(spark, scratch):
    df = spark.createDataFrame([("A", float("inf")), ("B", float("-inf")), ("C", float("nan")), ("D", None)],
                               "k string, `change_prev_closing_%` double")
    path = writers.guarded_write(df, f"{scratch}/special.csv", "csv")
    back = {r[0]: r[1] for r in files.read_csv(spark, path, schema=df.schema).collect()}
    assert back["A"] == float("inf") and back["B"] == float("-inf") and back["C"] != back["C"] and back["D"] is None


def test_header_lookup_does_not_sort_lines(spark, scratch, monkeypatch):
    write_text(f"{scratch}/2021-04-16/a b.csv", HEADER + "\r\nX1,M,2021-04-16,09:00,1.5,2,1,3,10\r\n")
    write_text(f"{scratch}/2021-04-16/b.csv", HEADER + "\nX2,M,2021-04-16,09:01,1.5,2,1,3,20\n")
    write_text(f"{scratch}/2021-04-16/c.csv", "ISIN,Date\nX3,2021-04-16\n")
    write_text(f"{scratch}/2021-04-16/d.csv", "")
    plans, materialize = [], files.materialize
    monkeypatch.setattr(files, "materialize", lambda df: plans.append(plan_text(df, "simple")) or materialize(df))
    found = {os.path.basename(r["file"]): r["header"] for r in files.first_lines(spark, f"{scratch}/2021-04-16*").collect()}
    assert found == {"a%20b.csv": HEADER, "b.csv": HEADER, "c.csv": "ISIN,Date"}
    assert files.read_dated_bars(spark, scratch, ["2021-04-16"]).count() == 3
    assert plans and not any("Sort" in plan for plan in plans)

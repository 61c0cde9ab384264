"""The ledger: pending ranges for every ledger state, validation and append-only storage."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailybars.errors import LedgerFormatError
from dailybars.plans import ledger as L

T = dt.date(2024, 6, 12)


def d(n: int) -> dt.date:
    return T - dt.timedelta(days=n)


def ledger_df(spark, dates, stamp="2024-06-01 10:00:00"):
    return spark.createDataFrame([(x.isoformat(), stamp) for x in dates],
                                 "source_date string, datetime_of_processing string")


def pending(spark, ledger, first):
    rows = L.pending_range(spark, ledger, first, T).orderBy("source_date").collect()
    return [r["source_date"] for r in rows], {r["cutoff"] for r in rows}


def test_no_ledger_reads_from_day_before_first(spark):
    dates, cutoffs = pending(spark, None, d(2))
    assert dates == [d(3), d(2), d(1), T] and cutoffs == {d(2)}


@pytest.mark.parametrize("first,cutoff,start", [(1, 1, 2), (4, 2, 3), (7, 7, 8)])
def test_ledger_with_gaps(spark, first, cutoff, start):
    ledger = ledger_df(spark, [d(3), d(4)])
    dates, cutoffs = pending(spark, ledger, d(first))
    assert cutoffs == {d(cutoff)}
    assert dates == [d(n) for n in range(start, -1, -1)]


def test_complete_ledger_gives_nothing(spark):
    ledger = ledger_df(spark, [T, d(1)])
    assert pending(spark, ledger, T) == ([], set())
    gap = L.earliest_gap(L.missing_dates(spark, L.processed_dates(ledger), T, T)).first()
    assert gap["cutoff"] is None and gap["n_missing"] == 0


def test_future_first_date_without_ledger(spark):
    dates, cutoffs = pending(spark, None, T + dt.timedelta(days=1))
    assert dates == [T] and cutoffs == {T + dt.timedelta(days=1)}
    dates, _ = pending(spark, None, T + dt.timedelta(days=3))
    assert dates == []


def test_wrong_ledger_columns_raise(spark):
    bad = spark.createDataFrame([("2024-06-01", "x")], "wrong_column string, datetime_of_processing string")
    with pytest.raises(LedgerFormatError):
        L.pending_range(spark, bad, d(1), T)
    swapped = spark.createDataFrame([("x", "2024-06-01")], "datetime_of_processing string, source_date string")
    assert L.validate_ledger(swapped).columns == ["source_date", "datetime_of_processing"]


def test_processed_dates_trim_dedupe_and_fail_on_garbage(spark):
    # A leading blank and a date-only processing time, as some stored ledgers have.
    rows = [(" 2024-06-01", " 2024-06-02"), ("2024-06-01", "2024-06-03 10:00:00")]
    ledger = spark.createDataFrame(rows, "source_date string, datetime_of_processing string")
    assert [r[0] for r in L.processed_dates(ledger).collect()] == [dt.date(2024, 6, 1)]
    bad = spark.createDataFrame([("not a date", "x")], "source_date string, datetime_of_processing string")
    with pytest.raises(Exception):
        L.processed_dates(bad).collect()


def test_dates_to_record_exclude_lookback(spark):
    ledger = ledger_df(spark, [d(3), d(4)])
    pend = L.pending_range(spark, ledger, d(4), T)
    rec = [r[0] for r in L.dates_to_record(pend).orderBy("source_date").collect()]
    assert rec == [d(2), d(1), T]


def test_append_creates_then_appends_in_order(spark, scratch):
    path = f"{scratch}/meta/ledger"
    assert L.read_ledger(spark, path) is None
    new = spark.createDataFrame([(d(1),), (T,)], "source_date date")
    assert L.append_ledger(spark, path, new, "2024-06-12 09:00:00")
    first = L.read_ledger(spark, path).collect()
    assert sorted((r[0], r[1]) for r in first) == [(d(1).isoformat(), "2024-06-12 09:00:00"),
                                                   (T.isoformat(), "2024-06-12 09:00:00")]
    more = spark.createDataFrame([(T,)], "source_date date")
    L.append_ledger(spark, path, more, "2024-06-12 10:00:00")
    assert L.read_ledger(spark, path).count() == 3


def test_append_nothing_writes_nothing(spark, scratch):
    path = f"{scratch}/meta/ledger"
    empty = spark.createDataFrame([], "source_date date")
    assert not L.append_ledger(spark, path, empty, "2024-06-12 09:00:00")
    assert L.read_ledger(spark, path) is None


def test_append_keeps_old_blanks_and_validates_first(spark, scratch):
    from dailybars.sinks.writers import write_table
    path = f"{scratch}/ledger"
    old = spark.createDataFrame([(" 2021-04-12", " 2021-04-12")], "source_date string, datetime_of_processing string")
    write_table(old, path, "csv")
    L.append_ledger(spark, path, spark.createDataFrame([(dt.date(2021, 4, 16),)], "source_date date"), "2021-04-17 00:00:00")
    rows = sorted(tuple(r) for r in L.read_ledger(spark, path).collect())
    assert rows == [(" 2021-04-12", " 2021-04-12"), ("2021-04-16", "2021-04-17 00:00:00")]
    bad_path = f"{scratch}/bad"
    write_table(spark.createDataFrame([("a", "b", "c")], "x string, y string, z string"), bad_path, "csv")
    with pytest.raises(LedgerFormatError):
        L.append_ledger(spark, bad_path, spark.createDataFrame([(T,)], "source_date date"), "2024-06-12 00:00:00")
    assert spark.read.csv(bad_path, header=True).count() == 1


def test_ledger_union_keeps_duplicates(spark):
    old = ledger_df(spark, [d(1), d(2)])
    new = L.ledger_rows(spark.createDataFrame([(d(1),)], "source_date date"), "2024-06-12 09:00:00")
    assert L.ledger_union(old, new).count() == 3


def test_date_scalars(spark):
    ledger = spark.createDataFrame([(" 2025-02-02", " 2025-02-05")], "source_date string, datetime_of_processing string")
    r = L.date_scalars(ledger, "2025-02-03").first()
    assert (r["source_date"], r["prev_day"], r["day_offset"], r["iso"], r["processed_on"]) == (
        dt.date(2025, 2, 2), dt.date(2025, 2, 1), -1, "2025-02-02", dt.date(2025, 2, 5))


def test_duplicate_dates(spark):
    rows = [("2025-02-03", "2025-02-03 18:00:00"), (" 2025-02-03", " 2025-02-10"), ("2025-02-04", "x")]
    ledger = spark.createDataFrame(rows, "source_date string, datetime_of_processing string")
    out = L.ledger_duplicate_dates(ledger).collect()
    assert [tuple(r) for r in out] == [("2025-02-03", 2, "2025-02-03 18:00:00", "2025-02-10")]


def test_single_file_ledger_is_read_but_not_appended(spark, scratch):
    import os
    path = f"{scratch}/ledger.csv"
    with open(path, "w") as f:
        f.write("source_date,datetime_of_processing\n2021-04-12,2021-04-12 08:00:00\n")
    assert L.read_ledger(spark, path).count() == 1
    with pytest.raises(LedgerFormatError):
        L.append_ledger(spark, path, spark.createDataFrame([(T,)], "source_date date"), "2024-06-12 00:00:00")
    assert os.path.isfile(path)

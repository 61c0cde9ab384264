"""No run may record a day whose bars it did not read: odd file names, headers and fields, and long date lists."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailybars.errors import SourceRootError
from dailybars.operators import objects
from dailybars.operators.forecast import next_day_volume_forecast
from dailybars.plans.job import JobSpec, rows_of_dates, run_incremental_job
from dailybars.plans.ledger import read_ledger
from dailybars.sources import files, landing
from dailybars.sources.roots import StorageRoot
from tests.test_storage import HEADER, write_text

DAY = "2021-04-17"
# an invented bar
BAR = {"ISIN": "QM0000000001", "Mnemonic": "AAA", "Date": DAY, "Time": "09:00", "StartPrice": "10.0", "MaxPrice": "12.0",
       "MinPrice": "9.0", "EndPrice": "11.0", "TradedVolume": "5"}


def line(**changes) -> str:
    return ",".join((BAR | changes).get(name, "x") for name in HEADER.split(","))


def run(spark, scratch):
    spec = JobSpec(source=StorageRoot(f"{scratch}/src"), target=StorageRoot(f"{scratch}/tgt"), first_date=DAY)
    result = run_incremental_job(spark, spec, dt.date(2021, 4, 17), dt.datetime(2021, 4, 17, 18))
    return spark.read.parquet(spec.target.path(result.report_key)).count()


@pytest.mark.parametrize("name, header, bar", [
    ("a b [1].csv", HEADER, line()),
    ("a.csv", ",".join(f'"{n}"' for n in HEADER.split(",")), line()),
    ("a.csv", HEADER, line(Mnemonic='"A\nB"')),
])
def test_odd_files_are_reported(spark, scratch, name, header, bar):
    write_text(f"{scratch}/src/{DAY}/{name}", f"{header}\n{bar}\n")
    write_text(f"{scratch}/src/{DAY}/plain.csv", f"{HEADER}\n{line(ISIN='QM0000000002')}\n")
    assert run(spark, scratch) == 2


def test_an_absent_column_stops_the_run(spark, scratch):
    write_text(f"{scratch}/src/{DAY}/a.csv", f"{HEADER.replace('StartPrice', 'Start')}\n{line()}\n")
    with pytest.raises(SourceRootError, match="StartPrice"):
        run(spark, scratch)
    assert read_ledger(spark, f"{scratch}/tgt/meta/report1/ledger") is None


def test_long_date_lists_keep_their_gaps(spark):
    days = [(dt.date(2010, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(6000)]
    bars = spark.createDataFrame([(f"{d}/x.csv",) for d in days] + [("README",)], "source_key string")
    wanted = [d for i, d in enumerate(days) if i % 6]
    assert rows_of_dates(bars, wanted).count() == len(wanted) == 5000


def test_long_and_half_quoted_fields(spark):
    long = "x,\"\"" * 200_000
    row = spark.range(1).select(landing.split_fields(F.lit(f'a,"{long}","abc"def, "q" ,')).alias("f")).first().f
    assert [len(row), row[0], len(row[1]), row[2], row[4]] == [5, "a", len(long) + 2, '"abc"def', ""]
    names = spark.range(1).select(landing.header_names(F.lit('"ISIN", "Da,te",Time')).alias("n")).first().n
    assert names == ["ISIN", "Da,te", "Time"]


def test_path_checks_use_the_session_settings(spark, scratch):
    StorageRoot(f"file://{scratch}", endpoint="http://store.example").apply(spark)
    spark.conf.set("fs.probe.endpoint", "http://store.example")  # known to the session alone
    try:
        assert files._file_system(spark, f"file://{scratch}")[1].getConf().get("fs.probe.endpoint") == "http://store.example"
        assert files.path_exists(spark, f"file://{scratch}") and not files.is_file(spark, scratch)
    finally:
        spark.conf.unset("fs.probe.endpoint")


def test_bars_read_by_a_later_run_are_not_missed(spark):
    ledger = spark.createDataFrame([("2025-02-03", "2025-02-03 18:00:00"), ("2025-02-03", "2025-02-05 18:00:00")],
                                   "source_date string, datetime_of_processing string")
    at = lambda day: dt.datetime(2025, 2, day, 12)
    bars = spark.createDataFrame([("2025-02-03/a", at(3), 1, "A"), ("2025-02-03/b", at(4), 2, "B"), ("2025-02-03/c", at(6), 4, "C")],
                                 "source_key string, ingested_at timestamp, TradedVolume long, ISIN string")
    row, = objects.missed_bars_by_date(bars, ledger).collect()
    assert (row.n_rows, row.n_missed_rows, row.missed_volume, row.n_isins_missed) == (3, 1, 4, 1)


def test_short_history_gives_null_forecasts(spark):
    rows = [("A", f"2025-02-{d:02d}", 100 + d) for d in range(1, 7)]
    found = next_day_volume_forecast(spark.createDataFrame(rows, "ISIN string, Date string, daily_traded_volume long"))
    assert all(r.forecast_next_volume is None for r in found.collect())

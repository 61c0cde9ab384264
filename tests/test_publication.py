"""Publishing once: one of several runs publishes, and a run that broke off goes on where it stopped."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from dailybars.plans.ledger import append_ledger, read_ledger
from dailybars.plans.publication import publish_once
from dailybars.sinks.markers import create_marker, read_marker

RUN_TIME = dt.datetime(2025, 3, 1, 18)


def test_only_one_of_many_creates_a_marker(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        made = list(pool.map(lambda i: create_marker(spark, f"{scratch}/m/one", f"run {i}"), range(16)))
    assert made.count(True) == 1
    assert read_marker(spark, f"{scratch}/m/one") == f"run {made.index(True)}"
    assert read_marker(spark, f"{scratch}/m/none") is None


def test_broken_off_run_is_finished_once(spark, scratch):
    report = spark.createDataFrame([("a", "2025-02-28", 1.0), ("b", "2025-02-28", 2.0)], "ISIN string, Date string, price double")
    dates = spark.sql("SELECT explode(sequence(date'2025-02-28', date'2025-03-01')) AS source_date")

    def publish(name, record=append_ledger):
        return publish_once(spark, report, dates, "2025-02-28", scratch, "meta/ledger", "out/report_", RUN_TIME, name, record=record)

    def fail(*_):
        raise OSError("no ledger today")

    with pytest.raises(OSError):
        publish("one", fail)
    assert read_ledger(spark, f"{scratch}/meta/ledger") is None
    assert publish("two") is None
    key = publish("one")
    assert key == "out/report_20250301_180000.parquet" and publish("one") == key and publish("two") is None
    assert spark.read.parquet(f"{scratch}/{key}").count() == 2
    assert read_ledger(spark, f"{scratch}/meta/ledger").count() == 2


def test_empty_report_still_records_its_dates(spark, scratch):
    nothing = spark.createDataFrame([], "ISIN string, Date string, price double")
    dates = spark.sql("SELECT date'2025-03-01' AS source_date")
    publish_once(spark, nothing, dates, "2025-03-01", scratch, "meta/ledger", "out/report_", RUN_TIME, "one")
    assert read_ledger(spark, f"{scratch}/meta/ledger").count() == 1

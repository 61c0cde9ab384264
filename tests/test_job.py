"""The incremental job end to end on local folders, with a fixed clock."""

import datetime as dt

from dailybars.plans.job import JobSpec, run_incremental_job, spec_from_config
from dailybars.plans.ledger import read_ledger
from dailybars.sources.roots import StorageRoot
from tests.bars_fixture import GOLDEN_REPORT
from tests.test_storage import write_golden_files

RUN = dt.datetime(2021, 4, 20, 18, 0, 0)


def make_spec(scratch, first="2021-04-17"):
    return JobSpec(source=StorageRoot(f"{scratch}/src"), target=StorageRoot(f"{scratch}/tgt"), first_date=first)


def test_first_run_reports_and_records_today(spark, scratch):
    write_golden_files(f"{scratch}/src")
    spec = make_spec(scratch)
    result = run_incremental_job(spark, spec, dt.date(2021, 4, 20), RUN)
    assert result.plan.cutoff == "2021-04-17"
    assert result.report_key == "report1/daily_report1_20210420_180000.parquet"
    report = spark.read.parquet(spec.target.path(result.report_key))
    assert [tuple(r) for r in report.orderBy("Date").collect()] == GOLDEN_REPORT
    ledger = sorted(r["source_date"] for r in read_ledger(spark, spec.target.path(spec.ledger_key)).collect())
    assert ledger == ["2021-04-17", "2021-04-18", "2021-04-19", "2021-04-20"]


def test_rerun_same_day_adds_nothing(spark, scratch):
    write_golden_files(f"{scratch}/src")
    spec = make_spec(scratch)
    run_incremental_job(spark, spec, dt.date(2021, 4, 20), RUN)
    again = run_incremental_job(spark, spec, dt.date(2021, 4, 20), RUN + dt.timedelta(hours=1))
    assert again.report_key is None and again.plan.read_dates == []
    assert read_ledger(spark, spec.target.path(spec.ledger_key)).count() == 4


def test_gap_backfill_rereads_from_the_gap(spark, scratch):
    write_golden_files(f"{scratch}/src")
    spec = make_spec(scratch)
    run_incremental_job(spark, spec, dt.date(2021, 4, 17), RUN)
    later = run_incremental_job(spark, spec, dt.date(2021, 4, 20), RUN + dt.timedelta(days=1))
    assert later.plan.cutoff == "2021-04-18" and later.plan.read_dates[0] == "2021-04-17"
    report = spark.read.parquet(spec.target.path(later.report_key))
    assert [tuple(r) for r in report.orderBy("Date").collect()] == GOLDEN_REPORT[1:]


def test_run_without_data_still_records(spark, scratch):
    write_golden_files(f"{scratch}/src")
    spec = make_spec(scratch, first="2021-05-01")
    result = run_incremental_job(spark, spec, dt.date(2021, 5, 2), RUN)
    assert result.report_key is None
    assert read_ledger(spark, spec.target.path(spec.ledger_key)).count() == 2


def test_spec_from_config():
    spec = spec_from_config({
        "source": {"root": "s3a://src", "endpoint": "https://e", "region": "eu-central-1",
                   "first_date": "2022-12-30"},
        "target": {"root": "s3a://tgt", "prefix": "report1/x_", "format": "csv",
                   "columns": {"change": "change_prev_closing_%"}},
        "ledger_key": "meta/report1/ledger",
    })
    assert spec.source.bucket == "src" and spec.output_format == "csv" and spec.first_date == "2022-12-30"


def test_by_date_layout_replaces_reprocessed_days(spark, scratch):
    import dataclasses
    from dailybars.sinks.writers import read_by_date
    write_golden_files(f"{scratch}/src")
    spec = dataclasses.replace(make_spec(scratch), output_layout="by_date")
    run_incremental_job(spark, spec, dt.date(2021, 4, 18), RUN)
    # A later run after a gap reprocesses 04-18 and adds 04-19.
    from dailybars.plans.ledger import read_ledger as read
    path = spec.target.path(spec.ledger_key)
    kept = read(spark, path).where("source_date <> '2021-04-18'")
    fresh = f"{scratch}/tgt2"
    from dailybars.sinks.writers import write_table
    write_table(kept, f"{fresh}/{spec.ledger_key}", "csv")
    import shutil
    shutil.copytree(spec.target.path("report1/daily_report1"), f"{fresh}/report1/daily_report1")
    spec2 = dataclasses.replace(spec, target=StorageRoot(fresh))
    run_incremental_job(spark, spec2, dt.date(2021, 4, 20), RUN + dt.timedelta(days=2))
    schema = ("ISIN string, opening_price_eur double, closing_price_eur double, minimum_price_eur double, "
              "maximum_price_eur double, daily_traded_volume bigint, `change_prev_closing_%` double, Date string")
    back = read_by_date(spark, f"{fresh}/report1/daily_report1", schema)
    rows = sorted((r["Date"], r["opening_price_eur"]) for r in back.collect())
    assert rows == [("2021-04-17", 20.21), ("2021-04-18", 20.58), ("2021-04-19", 23.58)]


def test_command_line_run(spark, scratch):
    import json
    from dailybars.__main__ import main
    write_golden_files(f"{scratch}/src")
    config = {"source": {"root": f"{scratch}/src", "first_date": "2021-04-17"},
              "target": {"root": f"{scratch}/tgt"}, "ledger_key": "meta/ledger"}
    path = f"{scratch}/job.json"
    with open(path, "w") as f:
        json.dump(config, f)
    summary = main([path, "--as-of", "2021-04-20", "--run-ts", "2021-04-20T18:00:00"])
    assert summary["cutoff"] == "2021-04-17"
    assert summary["report_key"] == "report1/daily_report1_20210420_180000.parquet"
    assert summary["recorded_dates"] == ["2021-04-17", "2021-04-18", "2021-04-19", "2021-04-20"]


def test_command_line_reads_yaml(spark, scratch):
    import pytest
    yaml = pytest.importorskip("yaml")
    from dailybars.__main__ import load_config
    path = f"{scratch}/job.yaml"
    with open(path, "w") as f:
        yaml.safe_dump({"source": {"root": "s3a://src", "first_date": "2025-02-03"},
                        "target": {"root": "s3a://tgt", "layout": "by_date"}}, f)
    from dailybars.plans.job import spec_from_config
    spec = spec_from_config(load_config(path))
    assert spec.output_layout == "by_date" and spec.source.bucket == "src"


def test_parquet_source_reads_only_pending_partitions(spark, scratch):
    import dataclasses
    from dailybars.sources.files import read_dated_table
    from tests.bars_fixture import GOLDEN_BARS, bars_df
    bars_df(spark, GOLDEN_BARS).write.partitionBy("Date").parquet(f"{scratch}/src")
    scan = read_dated_table(spark, f"{scratch}/src", ["2021-04-17", "2021-04-18"])
    from pyspark.sql import functions as F
    read = {r[0].split("Date=")[1].split("/")[0] for r in scan.select(F.col("_metadata.file_path")).distinct().collect()}
    assert read == {"2021-04-17", "2021-04-18"}
    from tests.test_plans import plan_text
    assert "PartitionFilters: [" in plan_text(scan) and " IN (" in plan_text(scan).split("PartitionFilters: [")[1]
    spec = dataclasses.replace(make_spec(scratch), source_format="parquet")
    result = run_incremental_job(spark, spec, dt.date(2021, 4, 20), RUN)
    report = spark.read.parquet(spec.target.path(result.report_key))
    got = sorted((r["Date"], r["opening_price_eur"], r["change_prev_closing_%"]) for r in report.collect())
    assert got == [(r[1], r[2], r[7]) for r in GOLDEN_REPORT]


def test_incremental_runs_equal_one_backfill(spark, scratch):
    write_golden_files(f"{scratch}/src")
    daily_spec = JobSpec(source=StorageRoot(f"{scratch}/src"), target=StorageRoot(f"{scratch}/daily"),
                         first_date="2021-04-16")
    keys = [run_incremental_job(spark, daily_spec, dt.date(2021, 4, d), RUN + dt.timedelta(days=d)).report_key
            for d in (16, 17, 18, 19)]
    incremental = [tuple(r) for k in keys for r in spark.read.parquet(daily_spec.target.path(k)).collect()]
    backfill_spec = JobSpec(source=StorageRoot(f"{scratch}/src"), target=StorageRoot(f"{scratch}/once"),
                            first_date="2021-04-16")
    once = run_incremental_job(spark, backfill_spec, dt.date(2021, 4, 19), RUN)
    backfill = [tuple(r) for r in spark.read.parquet(backfill_spec.target.path(once.report_key)).collect()]
    assert sorted(incremental) == sorted(backfill) and len(backfill) == 4


def test_carried_prices_equal_one_backfill(spark, scratch):
    """Daily runs over a weekend give the changes of one run over all days."""
    import dataclasses
    from dailybars.sinks.writers import write_table
    from tests.test_storage import HEADER, write_text
    # invented bars: one security trades every weekday, one on the first and last day only
    days = ["2021-04-15", "2021-04-16", "2021-04-19", "2021-04-20", "2021-04-21"]
    for i, d in enumerate(days):
        lines = [f"A,A,{d},09:00,{10 + i},1,1,1,5"] + ([f"B,B,{d},09:00,{20 + i},1,1,1,5"] if i in (0, 4) else [])
        write_text(f"{scratch}/src/{d}/bars.csv", "\n".join([HEADER, *lines, ""]))
    spec = dataclasses.replace(make_spec(scratch, "2021-04-15"), carry_prices=True)
    results = [run_incremental_job(spark, spec, dt.date(2021, 4, d), dt.datetime(2021, 4, d, 18)) for d in range(15, 22)]
    assert results[-1].plan.read_dates == ["2021-04-20", "2021-04-21"]  # no more than without carried prices
    changes = {(r.ISIN, r.Date): r["change_prev_closing_%"] for x in results if x.report_key
               for r in spark.read.parquet(spec.target.path(x.report_key)).collect()}
    once = dataclasses.replace(make_spec(scratch, "2021-04-15"), target=StorageRoot(f"{scratch}/once"))
    whole = run_incremental_job(spark, once, dt.date(2021, 4, 21), RUN)
    expected = {(r.ISIN, r.Date): r["change_prev_closing_%"] for r in spark.read.parquet(once.target.path(whole.report_key)).collect()}
    assert changes == expected and expected["B", "2021-04-21"] == 20.0
    # the option is switched on late: without a stored set the run reads all days, and reports from the cutoff on
    late = dataclasses.replace(spec, target=StorageRoot(f"{scratch}/late"))
    kept = read_ledger(spark, once.target.path(once.ledger_key)).where("source_date < '2021-04-21'")
    write_table(kept, late.target.path(late.ledger_key), "csv")
    last = run_incremental_job(spark, late, dt.date(2021, 4, 21), dt.datetime(2021, 4, 21, 19))
    rows = {(r.ISIN, r.Date): r["change_prev_closing_%"] for r in spark.read.parquet(late.target.path(last.report_key)).collect()}
    assert rows == {k: v for k, v in expected.items() if k[1] == "2021-04-21"}


def test_prices_found_anew_replace_stored_ones(spark, scratch):
    from dailybars.plans.last_prices import StoredPrices, find_last_prices
    from dailybars.sinks.markers import create_marker
    first, second, again = (StoredPrices(*x) for x in (("1", "2021-04-01", "2021-04-05"), ("2", "2021-04-07", "2021-04-09"), ("3", "2021-04-08", "2021-04-12")))
    for s in (first, second, again):
        create_marker(spark, f"{scratch}/{s.name}", "")
    assert find_last_prices(spark, scratch, "2021-04-13") == again
    assert find_last_prices(spark, scratch, "2021-04-12") == first  # the third run started within the days of the second set
    assert find_last_prices(spark, scratch, "2021-04-05") is None


def test_report_for_run_reads_landed_pending_objects_only(spark):
    from dailybars.plans.job import RunPlan, report_for_run
    utc = dt.timezone.utc
    schema = ("ISIN string, Mnemonic string, Date string, Time string, StartPrice double, EndPrice double, "
              "MinPrice double, MaxPrice double, TradedVolume bigint, source_key string, ingested_at timestamp")
    rows = [  # invented bars: one on time, one landed after the run, one under a date not read
        ("X", "M", "2025-03-03", "09:00", 10.0, 10.0, 10.0, 10.0, 1, "2025-03-03/a.csv", dt.datetime(2025, 3, 3, 10, tzinfo=utc)),
        ("X", "M", "2025-03-03", "10:00", 11.0, 11.0, 11.0, 11.0, 2, "2025-03-03/b.csv", dt.datetime(2025, 3, 29, 10, tzinfo=utc)),
        ("X", "M", "2025-03-02", "09:00", 9.0, 9.0, 9.0, 9.0, 4, "2025-03-02/a.csv", dt.datetime(2025, 3, 2, 10, tzinfo=utc)),
    ]
    bars = spark.createDataFrame(rows, schema)
    plan = RunPlan("2025-03-03", ["2025-03-03"], ["2025-03-03"])
    out = report_for_run(bars, plan, "2025-03-28 18:00:00").collect()
    assert [(r["Date"], r["closing_price_eur"], r["daily_traded_volume"]) for r in out] == [("2025-03-03", 10.0, 1)]


def test_example_config_builds_a_spec():
    import pathlib
    import pytest
    pytest.importorskip("yaml")
    from dailybars.__main__ import load_config
    path = pathlib.Path(__file__).resolve().parents[1] / "examples" / "job.yaml"
    spec = spec_from_config(load_config(str(path)))
    assert spec.source.bucket == "source-bucket" and spec.target.region == "us-east-2"
    assert spec.source_format == "csv" and spec.output_layout == "stamped"
    assert spec.source.settings()["fs.s3a.bucket.source-bucket.endpoint.region"] == "eu-central-1"

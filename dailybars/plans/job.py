"""The incremental daily-report job: plan, read, report, publish, record.

A run asks the ledger which dates are pending, reads only those dates'
source objects, builds the report, writes it to a new run-stamped output,
and only then appends the recorded dates to the ledger.  The ledger is
validated before anything is written, so a malformed ledger cannot leave a
report behind without its ledger rows.  A retry with the same run time
overwrites its own output.  One writer per ledger is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.columns import LEDGER_DATE_FORMAT, BarColumns, LedgerColumns, ReportColumns
from dailybars.functions.dates import parse_utc_timestamp
from dailybars.operators.cleaning import drop_incomplete
from dailybars.operators.daily import daily_aggregate, daily_report, report_from_daily
from dailybars.plans.last_prices import StoredPrices, days_between, find_last_prices, store_last_prices, with_last_prices
from dailybars.plans.ledger import append_ledger, pending_range, read_ledger, validate_ledger
from dailybars.sinks.writers import DEFAULT_STAMP_FORMAT, check_format, write_by_date, write_stamped
from dailybars.sources.files import read_dated_bars, read_dated_table
from dailybars.sources.roots import StorageRoot
from dailybars.workspace import materialize

LEDGER = LedgerColumns()


@dataclass(frozen=True)
class RunPlan:
    """What one run reads and records: the cutoff, the dates read and the dates recorded."""

    cutoff: str | None
    read_dates: list[str]
    record_dates: list[str]


@dataclass(frozen=True)
class JobSpec:
    """A configured report job: locations, first date, column roles, output naming and format.

    With ``carry_prices``, changes are right however long a security did not trade before the run's
    cutoff: each run keeps every security's last prices for the next one, beside the ledger.
    """

    source: StorageRoot
    target: StorageRoot
    first_date: str
    ledger_key: str = "meta/report1/ledger"
    report_prefix: str = "report1/daily_report1_"
    stamp_format: str = DEFAULT_STAMP_FORMAT
    output_format: str = "parquet"
    bar_columns: BarColumns = field(default_factory=BarColumns)
    report_columns: ReportColumns = field(default_factory=ReportColumns)
    source_header: tuple[str, ...] | None = None
    source_folder: str = "{date}"
    source_encoding: str = "utf-8"
    source_separator: str = ","
    source_multi_line: bool = True  # quoted fields may hold line breaks; each file is then read by one task
    source_format: str = "csv"
    output_layout: str = "stamped"
    change_basis: str = "open"
    rename_keys: bool = False
    lookback_days: int = 1
    carry_prices: bool = False


@dataclass(frozen=True)
class RunResult:
    plan: RunPlan
    report_key: str | None


def plan_run(spark: SparkSession, ledger: DataFrame | None, first_date, as_of,
             lookback_days: int = 1) -> RunPlan:
    """The run's cutoff and dates; only these calendar-bounded dates reach the Spark driver."""
    pending = pending_range(spark, ledger, first_date, as_of, lookback_days=lookback_days)
    rows = pending.orderBy(LEDGER.source_date).collect()
    if not rows:
        return RunPlan(None, [], [])
    cutoff = rows[0]["cutoff"]
    read = [r[LEDGER.source_date] for r in rows]
    return RunPlan(cutoff.isoformat(), [d.isoformat() for d in read],
                   [d.isoformat() for d in read if d >= cutoff])


def rows_of_dates(bars: DataFrame, dates: list[str], key_col: str = "source_key") -> DataFrame:
    """Rows read from objects under any of the given ``yyyy-MM-dd`` prefixes (all columns, repeats kept).

    The range from the first to the last date reaches the Parquet scan as a
    pushed filter; a set look-up then keeps the listed dates, however many.
    """
    if not dates:
        return bars.limit(0)
    key, last = F.col(key_col), max(dates)
    after = last[:-1] + chr(ord(last[-1]) + 1)  # the first text after all that start with the last date
    return bars.where((key >= min(dates)) & (key < after) & F.substring(key, 1, 10).isin(dates))


def report_for_run(bars: DataFrame, plan: RunPlan, run_ts: str | None = None,
                   key_col: str = "source_key", landed_col: str = "ingested_at",
                   cols: BarColumns = BarColumns(), report: ReportColumns = ReportColumns()) -> DataFrame:
    """The report a run publishes from a table of delivered bar rows.

    Reads the rows of objects under the run's dates that had landed by
    ``run_ts`` (UTC), and reports from the cutoff on.
    """
    rows = rows_of_dates(bars, plan.read_dates, key_col)
    if run_ts is not None:
        rows = rows.where(F.col(landed_col) <= parse_utc_timestamp(F.lit(run_ts), "yyyy-MM-dd HH:mm:ss"))
    return daily_report(rows, plan.cutoff, cols, report)


def _dates_frame(spark: SparkSession, dates: list[str]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], f"{LEDGER.source_date} string").select(
        F.to_date(F.col(LEDGER.source_date), LEDGER_DATE_FORMAT).alias(LEDGER.source_date))


def publish_report(spark: SparkSession, report: DataFrame, spec: JobSpec, plan: RunPlan,
                   run_ts: dt.datetime) -> str | None:
    """Validate the ledger, write the report, then append the recorded dates.

    The report goes to a new run-stamped output, or with the ``by_date``
    layout into one table partitioned by day where the run's days replace
    their earlier rows.  The ledger advances even when the report is empty
    (then no output is written).
    """
    check_format(spec.output_format)
    ledger_path = spec.target.path(spec.ledger_key)
    existing = read_ledger(spark, ledger_path)
    if existing is not None:
        validate_ledger(existing)
    if spec.output_layout == "by_date":
        key = spec.report_prefix.rstrip("_/") if write_by_date(
            report, spec.target.path(spec.report_prefix.rstrip("_/")), spec.output_format,
            spec.report_columns.date if spec.rename_keys else spec.bar_columns.date) else None
    elif spec.output_layout == "stamped":
        key = write_stamped(report, spec.target.uri, spec.report_prefix, run_ts,
                            spec.output_format, spec.stamp_format)
    else:
        raise ValueError("output_layout must be 'stamped' or 'by_date'")
    append_ledger(spark, ledger_path, _dates_frame(spark, plan.record_dates),
                  run_ts.strftime("%Y-%m-%d %H:%M:%S"))
    return key


def run_incremental_job(spark: SparkSession, spec: JobSpec, as_of: dt.date,
                        run_ts: dt.datetime) -> RunResult:
    """Run the whole job once: a second run on the same day finds nothing pending."""
    spec.source.apply(spark)
    spec.target.apply(spark)
    ledger = read_ledger(spark, spec.target.path(spec.ledger_key))
    plan = plan_run(spark, ledger, spec.first_date, as_of, spec.lookback_days)
    if not plan.read_dates:
        return RunResult(plan, None)
    prices_folder, last = spec.target.path(f"{spec.ledger_key}.last-prices"), None
    if spec.carry_prices:
        last = find_last_prices(spark, prices_folder, plan.read_dates[0])
        lookback = dt.timedelta(days=spec.lookback_days)
        start = (dt.date.fromisoformat(last.through) + dt.timedelta(days=1) if last
                 else dt.date.fromisoformat(spec.first_date) - lookback).isoformat()
        plan = replace(plan, read_dates=days_between(min(start, plan.read_dates[0]), plan.read_dates[-1]))
    if spec.source_format == "csv":
        header = list(spec.source_header) if spec.source_header else None
        bars = read_dated_bars(spark, spec.source.uri, plan.read_dates, header, spec.bar_columns,
                               spec.source_encoding, spec.source_folder, sep=spec.source_separator,
                               multi_line=spec.source_multi_line)
    else:
        bars = read_dated_table(spark, spec.source.uri, plan.read_dates, spec.bar_columns,
                                spec.source_format)
    if not spec.carry_prices:
        report = daily_report(bars, plan.cutoff, spec.bar_columns, spec.report_columns,
                              change_basis=spec.change_basis, rename_keys=spec.rename_keys)
        return RunResult(plan, publish_report(spark, report, spec, plan, run_ts))
    daily = daily_aggregate(drop_incomplete(bars, spec.bar_columns), spec.bar_columns)
    daily = materialize(with_last_prices(daily, prices_folder, last, spec.bar_columns))
    report = report_from_daily(daily, plan.cutoff, spec.bar_columns, spec.report_columns, spec.change_basis,
                               rename_keys=spec.rename_keys)
    key = publish_report(spark, report, spec, plan, run_ts)
    through = dt.date.fromisoformat(plan.read_dates[-1]) - lookback  # the next run reads the days after it again
    store_last_prices(daily, prices_folder, StoredPrices(run_ts.strftime("%Y%m%d%H%M%S"), plan.cutoff, through.isoformat()),
                      spec.bar_columns)
    return RunResult(plan, key)


def spec_from_config(config: dict) -> JobSpec:
    """Build a job spec from a nested configuration mapping (for example, parsed YAML).

    Sections: ``source`` (root URI, endpoint, region, credential variable
    names, first date, optional header), ``target`` (the same location keys,
    plus prefix, stamp format, output format and report column names),
    ``columns`` (bar column roles) and ``ledger_key``.
    """
    src, tgt = config["source"], config["target"]

    def root(section):
        return StorageRoot(section["root"], section.get("endpoint"), section.get("region"),
                           section.get("access_key_env"), section.get("secret_key_env"))

    report_names = {k: v for k, v in tgt.get("columns", {}).items()}
    return JobSpec(
        source=root(src), target=root(tgt), first_date=src["first_date"],
        ledger_key=config.get("ledger_key", "meta/report1/ledger"),
        report_prefix=tgt.get("prefix", "report1/daily_report1_"),
        stamp_format=tgt.get("stamp_format", DEFAULT_STAMP_FORMAT),
        output_format=tgt.get("format", "parquet"),
        bar_columns=BarColumns(**config.get("columns", {})),
        report_columns=ReportColumns(**report_names),
        source_header=tuple(src["header"]) if src.get("header") else None,
        source_folder=src.get("folder", "{date}"),
        source_encoding=src.get("encoding", "utf-8"),
        source_separator=src.get("separator", ","),
        source_multi_line=src.get("multi_line", True),
        source_format=src.get("format", "csv"),
        output_layout=tgt.get("layout", "stamped"),
        change_basis=tgt.get("change_basis", "open"),
        rename_keys=tgt.get("rename_keys", False),
        carry_prices=tgt.get("carry_prices", False),
    )

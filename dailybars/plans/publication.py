"""Publishing a run's report and ledger rows exactly once, with several runs at work.

The dates a run publishes start at its cutoff, the earliest date that the ledger lacks. Once published, a
cutoff never comes back, so it names the publication: the run that creates the cutoff's marker
publishes, and all others stop. A second marker says that the report is written. A run that broke off
and starts again under its own name goes on from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.columns import LedgerColumns
from dailybars.plans.ledger import append_ledger, processed_dates, read_ledger, validate_ledger
from dailybars.sinks.markers import create_marker, read_marker
from dailybars.sinks.writers import DEFAULT_STAMP_FORMAT, check_format, stamped_key, write_stamped

LEDGER = LedgerColumns()


def publish_once(spark: SparkSession, report: DataFrame, record_dates: DataFrame, cutoff: str, root: str, ledger_key: str,
                 prefix: str, run_ts: dt.datetime, run_name: str, fmt: str = "parquet", stamp_format: str = DEFAULT_STAMP_FORMAT,
                 record: Callable[[SparkSession, str, DataFrame, str], object] = append_ledger) -> str | None:
    """Publish ``report`` and record its dates, unless another run does; returns the output's key, or None then.

    ``run_name`` tells runs apart and stays the same when a run starts again, as must ``run_ts``. Only the publishing
    run writes anything. The ledger is validated first. ``record`` adds the dates to the ledger in one step.
    An empty report writes no output, but its dates are recorded.
    """
    key = stamped_key(prefix, run_ts, check_format(fmt), stamp_format)
    root = root.rstrip("/")
    ledger_path, marker = f"{root}/{ledger_key}", f"{root}/{ledger_key}.publications/{cutoff}"
    ledger = read_ledger(spark, ledger_path)
    if ledger is not None:
        validate_ledger(ledger)
    if not create_marker(spark, f"{marker}.run", run_name) and read_marker(spark, f"{marker}.run") != run_name:
        return None
    if read_marker(spark, f"{marker}.report") is None:
        write_stamped(report, root, prefix, run_ts, fmt, stamp_format)  # replaces what a broken-off write left
        create_marker(spark, f"{marker}.report", key)
    done = ledger is not None and not processed_dates(ledger).where(F.col(LEDGER.source_date) == F.to_date(F.lit(cutoff))).isEmpty()
    if not done:
        record(spark, ledger_path, record_dates, run_ts.strftime("%Y-%m-%d %H:%M:%S"))
    return key

"""dailybars: incremental daily market-data reporting on Spark.

The library turns intraday exchange price bars into a per-security daily
report (open, close, low, high, traded volume and day-over-day change),
keeps a ledger of processed dates so each run resumes at the earliest gap,
and offers the data-quality, delivery-monitoring and analytics jobs a team
running such a report needs.  Every operator is a plain function over Spark
DataFrames and Columns, built from Spark's own functions.
"""

from dailybars.columns import BarColumns, LedgerColumns, ReportColumns
from dailybars.operators.daily import daily_report
from dailybars.plans.job import JobSpec, run_incremental_job, spec_from_config
from dailybars.sources.roots import StorageRoot
from dailybars.streaming.daily_report_stream import start_daily_report_stream

__all__ = [
    "BarColumns", "ReportColumns", "LedgerColumns", "daily_report", "JobSpec",
    "run_incremental_job", "spec_from_config", "StorageRoot", "start_daily_report_stream",
]

"""Run the incremental daily-report job once: ``python -m dailybars CONFIG [--as-of DAY] [--run-ts TIME]``.

CONFIG is a JSON file (or YAML, when PyYAML is installed) with the sections
``spec_from_config`` reads.  The session comes from ``spark-submit`` or the
environment; the job prints what it read, reported and recorded.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from pathlib import Path

from dailybars.plans.job import run_incremental_job, spec_from_config


def load_config(path: str) -> dict:
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as e:
            raise SystemExit("YAML configs need PyYAML; use a JSON config instead") from e
        return yaml.safe_load(text)
    return json.loads(text)


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="python -m dailybars", description="Run the daily report job once.")
    parser.add_argument("config", help="job configuration (JSON, or YAML with PyYAML)")
    parser.add_argument("--as-of", help="last day to cover, yyyy-MM-dd (default: today)")
    parser.add_argument("--run-ts", help="run time, yyyy-MM-ddTHH:MM:SS (default: now)")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName("dailybars").getOrCreate()
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
    run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now()
    result = run_incremental_job(spark, spec_from_config(load_config(args.config)), as_of, run_ts)
    summary = {"cutoff": result.plan.cutoff, "read_dates": result.plan.read_dates,
               "recorded_dates": result.plan.record_dates, "report_key": result.report_key}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])

"""Published-report audits on small built rows (keys and prices invented)."""

import datetime as dt

from dailybars.operators import published as P

SCHEMA = ("report_key string, ISIN string, Date string, opening_price_eur double, closing_price_eur double, "
          "minimum_price_eur double, maximum_price_eur double, daily_traded_volume bigint, "
          "change_prev_closing_pct double")
INF = float("inf")
ROWS = [
    # Same values in two runs, including a null change: not restated.
    ("r/d_20250110_180000.parquet", "A", "2025-01-10", 1.0, 1.0, 1.0, 1.0, 5, None),
    ("r/d_20250112_090000.parquet", "A", "2025-01-10", 1.0, 1.0, 1.0, 1.0, 5, None),
    # Infinity equals infinity: not restated.
    ("r/d_20250110_180000.parquet", "B", "2025-01-10", 2.0, 2.0, 2.0, 2.0, 5, INF),
    ("r/d_20250112_090000.parquet", "B", "2025-01-10", 2.0, 2.0, 2.0, 2.0, 5, INF),
    # An amended open in a later run: restated.
    ("r/d_20250110_180000.parquet", "C", "2025-01-10", 3.0, 3.0, 3.0, 3.0, 5, 1.0),
    ("r/d_20250112_090000.parquet", "C", "2025-01-10", 3.5, 3.0, 3.0, 3.0, 5, 1.0),
    ("r/d_20250111_180000.parquet", "C", "2025-01-11", 3.5, 3.0, 3.0, 3.0, 5, 0.0),
]


def test_restated_values_and_consolidation(spark):
    reports = spark.createDataFrame(ROWS, SCHEMA)
    restated = [r.asDict() for r in P.restated_values(reports).collect()]
    assert restated == [{"ISIN": "C", "Date": "2025-01-10", "first_key": "r/d_20250110_180000.parquet",
                         "last_key": "r/d_20250112_090000.parquet", "first_open": 3.0, "last_open": 3.5,
                         "n_distinct_open": 2}]
    latest = {(r["ISIN"], r["Date"]): r["opening_price_eur"] for r in P.consolidate_published_reports(reports).collect()}
    assert latest[("C", "2025-01-10")] == 3.5
    consistency = {(r["ISIN"], r["Date"]): (r["reported"], r["expected"])
                   for r in P.report_change_consistency(P.consolidate_published_reports(reports)).collect()}
    # B and C report a change on their first day, where none can be computed; C's 01-11
    # claims 0.0, which matches 3.5 -> 3.5.
    assert consistency == {("B", "2025-01-10"): (INF, None), ("C", "2025-01-10"): (1.0, None)}


def test_run_summary(spark):
    summary = {r["report_key"]: r for r in P.report_run_summary(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    first = summary["r/d_20250110_180000.parquet"]
    assert (first["n_rows"], first["n_isins"], first["n_null_change"], first["n_infinite_change"]) == (3, 3, 1, 1)
    assert first["run_ts"] == dt.datetime(2025, 1, 10, 18, 0)  # the session time zone is UTC

"""Repeated and corrected bars on small built rows (values invented)."""

import datetime as dt
import re

from dailybars.jobs import bars as jobs
from dailybars.operators import cleaning as C
from dailybars.operators import quality as Q
from tests.test_plans import plan_text

NAN = float("nan")
SCHEMA = ("ISIN string, Mnemonic string, SecurityDesc string, Date string, Time string, StartPrice double, MaxPrice double, "
          "MinPrice double, EndPrice double, TradedVolume bigint, source_key string, ingested_at timestamp")


def bar(isin, time="09:00", start=1.0, high=1.0, low=1.0, end=1.0, volume=5, key="a.csv", desc="x", day="2025-02-03", landed="2025-02-03 10:00:00"):
    return (isin, "M", desc, day, time, start, high, low, end, volume, key, dt.datetime.fromisoformat(landed + "+00:00"))


ROWS = [
    bar("A"), bar("A"), bar("A"),  # three copies
    bar("B", start=NAN), bar("B", start=NAN),  # NaN equals NaN
    bar("C", desc=None), bar("C", desc=None),  # null equals null
    bar("D", high=2.0, low=None), bar("D", high=None, low=2.0),  # the same values in other columns
    bar("E", start=0.0), bar("E", start=-0.0),  # zeros of either sign
    bar("F", desc="x"), bar("F", desc="y"),  # differ in a column that is not returned
    bar("G", volume=7), bar("G", volume=8, key="a_corr.csv"), bar("G", time="9:01"),  # one minute corrected
    bar("H", landed="2025-02-05 10:00:00"),  # landed two days late
]


def test_repeated_rows(spark):
    out = C.duplicate_bars(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted((r["ISIN"], r["copies"]) for r in out) == [("A", 3), ("B", 2), ("C", 2), ("E", 2)]


def test_corrections_replace_originals_and_repeats_go(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    expected = ["A", "B", "C", "D", "D", "E", "F", "F", "G", "G", "H"]
    for keep in (None, ["ISIN", "Time", "TradedVolume"]):
        out = C.corrected_bars(table, keep=keep)
        assert out.columns == (keep or table.columns)
        rows = out.collect()
        assert sorted(r["ISIN"] for r in rows) == expected
        assert sorted((r["Time"], r["TradedVolume"]) for r in rows if r["ISIN"] == "G") == [("09:00", 8), ("9:01", 5)]


def test_quality_counts_of_a_day(spark):
    (row,) = Q.bar_quality_by_day(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert row.asDict() == {"Date": "2025-02-03", "n_rows": 17, "n_incomplete": 4, "n_repeat_extra": 5, "n_zero_price": 2,
                            "n_unpadded_time": 1, "n_late": 1}


def test_only_digests_of_whole_rows_are_shuffled(spark, sf001):
    for job in (jobs.duplicate_bars, jobs.bar_quality_by_day, jobs.correction_report_changes):
        plan = plan_text(job(spark, sf001), "simple")
        keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
        assert any("_digest_1" in k for k in keys)
        assert not any("SecurityDesc" in k for k in keys)

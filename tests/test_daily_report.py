"""The daily report and its steps on small built tables."""

import math

from pyspark.sql import functions as F

from dailybars.operators import cleaning, daily
from tests.bars_fixture import EDGE_BARS, EDGE_REPORT, GOLDEN_BARS, GOLDEN_REPORT, bars_df


def _rows(df):
    return [tuple(r) for r in df.orderBy("ISIN", "Date").collect()]


def test_golden_report(spark):
    bars = bars_df(spark, GOLDEN_BARS[1:])  # the run reads 04-16 through 04-19
    report = daily.daily_report(bars, "2021-04-17")
    assert report.columns == ["ISIN", "Date", "opening_price_eur", "closing_price_eur",
                              "minimum_price_eur", "maximum_price_eur", "daily_traded_volume",
                              "change_prev_closing_%"]
    assert _rows(report) == GOLDEN_REPORT
    types = dict(report.dtypes)
    assert types["daily_traded_volume"] == "bigint" and types["Date"] == "string"


def test_edge_cases(spark):
    report = daily.daily_report(bars_df(spark, EDGE_BARS), "2021-04-17")
    got = {(r[0], r[1]): tuple(r[2:]) for r in report.collect()}
    assert set(got) == set(EDGE_REPORT)
    for key, expected in EDGE_REPORT.items():
        row = got[key]
        for a, e in zip(row, expected):
            if e is None:
                assert a is None, (key, row)
            elif isinstance(e, float) and math.isinf(e):
                assert a == e, (key, row)
            else:
                assert a == e, (key, row)


def test_cutoff_after_lag_keeps_lookback_change(spark):
    bars = bars_df(spark, EDGE_BARS)
    gap_from_19 = daily.daily_report(bars.where(F.col("Date") >= "2021-04-19"), "2021-04-19")
    row = gap_from_19.where(F.col("ISIN") == "GAP").first()
    assert row["change_prev_closing_%"] is None


def test_empty_input_keeps_schema(spark):
    empty = bars_df(spark, [])
    report = daily.daily_report(empty, "2021-04-17")
    assert report.count() == 0
    assert len(report.columns) == 8


def test_change_basis_close(spark):
    bars = bars_df(spark, GOLDEN_BARS[1:])
    report = daily.daily_report(bars, "2021-04-17", change_basis="close")
    assert _rows(report)[0][-1] == 0.0


def test_rename_keys_option(spark):
    report = daily.daily_report(bars_df(spark, GOLDEN_BARS[1:]), "2021-04-17", rename_keys=True)
    assert report.columns[:2] == ["isin", "date"]


def test_drop_incomplete_drops_nan_and_unused_columns(spark):
    kept = cleaning.drop_incomplete(bars_df(spark, EDGE_BARS))
    assert kept.where(F.col("ISIN").isin("NUL", "NAN")).count() == 1
    quarantined = cleaning.quarantine_incomplete(bars_df(spark, EDGE_BARS)).collect()
    missing = sorted(tuple(r["missing"]) for r in quarantined)
    assert missing == [("EndPrice",), ("Mnemonic",), ("StartPrice",)]
    assert kept.count() + len(quarantined) == len(EDGE_BARS)


def test_repartitioning_does_not_change_report(spark):
    bars = bars_df(spark, EDGE_BARS + GOLDEN_BARS)
    a = sorted(map(str, daily.daily_report(bars, "2021-04-16").collect()))
    b = sorted(map(str, daily.daily_report(bars.repartition(7).orderBy(F.rand(3)), "2021-04-16").collect()))
    assert a == b


def test_volume_is_conserved(spark):
    bars = bars_df(spark, EDGE_BARS + GOLDEN_BARS)
    complete = cleaning.drop_incomplete(bars)
    total = complete.agg(F.sum("TradedVolume")).first()[0]
    rolled = daily.daily_rollup(bars).agg(F.sum("volume")).first()[0]
    assert total == rolled


def test_hourly_rollup_orders_by_clock_minute(spark):
    rows = [("H", "M", "2021-04-19", "9:59", 1.0, 1.0, 1.0, 1.0, 1),
            ("H", "M", "2021-04-19", "09:05", 2.0, 1.0, 1.0, 1.0, 1)]
    out = daily.hourly_bars_rollup(bars_df(spark, rows)).first()
    assert (out["hour"], out["open"], out["close"], out["n_bars"]) == (9, 2.0, 1.0, 2)


def test_round_measures_rounds_only_floats(spark):
    from dailybars.functions.numeric import round_measures
    df = spark.createDataFrame([("a", 0.125, 1.015, 7, float("inf"))], "k string, x double, y double, n bigint, z double")
    assert tuple(round_measures(df).first()) == ("a", 0.12, 1.01, 7, float("inf"))


def test_unreadable_minute_sorts_last_within_the_hour(spark):
    # A malformed minute, made up for the test.
    rows = [("H", "M", "2021-04-19", "9:xx", 5.0, 1.0, 1.0, 9.0, 1),
            ("H", "M", "2021-04-19", "9:30", 2.0, 1.0, 1.0, 9.0, 1),
            ("H", "M", "2021-04-19", "9:10", 3.0, 1.0, 1.0, 9.0, 1)]
    out = daily.hourly_bars_rollup(bars_df(spark, rows)).first()
    assert (out["hour"], out["open"], out["close"]) == (9, 3.0, 5.0)

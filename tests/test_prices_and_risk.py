"""Gapless prices, the momentum rule, market beta, correlations and volume profiles on small built rows."""

import pytest
from dailybars.operators.prices import filled_daily_prices, momentum_backtest
from dailybars.operators.risk import correlated_securities, market_beta

REPORT = "ISIN string, Date string, closing_price_eur double, daily_traded_volume long, `change_prev_closing_%` double"


def _report(spark, rows):
    return spark.createDataFrame(rows, REPORT)


def test_prices_are_carried_within_a_securitys_own_range(spark):
    rows = [("a", "2025-02-03", 5.0, 10, None), ("a", "2025-02-07", 6.0, 20, None), ("b", "2025-02-04", 0.0, 1, None),
            ("b", "2025-02-06", 2.0, 2, None), ("c", "2025-02-05", 9.0, 3, None)]
    found = sorted(map(tuple, filled_daily_prices(_report(spark, rows)).collect()))
    assert found == [("a", "2025-02-03", 5.0, 10, True, 0), ("a", "2025-02-04", 5.0, 0, False, 1), ("a", "2025-02-05", 5.0, 0, False, 2),
                     ("a", "2025-02-06", 5.0, 0, False, 3), ("a", "2025-02-07", 6.0, 20, True, 0), ("b", "2025-02-04", 0.0, 1, True, 0),
                     ("b", "2025-02-05", 0.0, 0, False, 1), ("b", "2025-02-06", 2.0, 2, True, 0), ("c", "2025-02-05", 9.0, 3, True, 0)]
    assert filled_daily_prices(_report(spark, [])).count() == 0


def test_momentum_holds_the_strongest(spark):
    closes = {"a": [1, 2, 4, 8], "b": [1, 3, 3, 6], "c": [5, 0, 5, 5]}
    rows = [(isin, f"2025-02-0{3 + i}", float(c), 1, None) for isin, cs in closes.items() for i, c in enumerate(cs)]
    found = [tuple(r) for r in momentum_backtest(filled_daily_prices(_report(spark, rows)), days=1, one_in=2).orderBy("Date").collect()]
    # day 2: b rose threefold, a twofold, c has no price, so one is held; day 3: a is first of two, c had no price before
    assert found == [("2025-02-05", 1, pytest.approx(0.0), pytest.approx(100.0)), ("2025-02-06", 1, pytest.approx(1.0), pytest.approx(200.0))]


def test_beta_and_its_nulls(spark):
    changes = {"a": [1.0, 3.0, None], "b": [3.0, 9.0, float("inf")], "c": [2.0, 2.0, None], "d": [None, None, 4.0]}
    rows = [(isin, f"2025-02-0{4 + i}", 1.0, 1, r) for isin, rs in changes.items() for i, r in enumerate(rs)]
    found = {r.ISIN: tuple(r)[1:] for r in market_beta(_report(spark, rows)).collect()}
    # the market moves by 2, then by 14 / 3
    assert found["a"] == (2, pytest.approx(2 ** 0.5), pytest.approx(2 / (8 / 3)), pytest.approx(1.0))
    assert found["b"][2] == pytest.approx(6 / (8 / 3)) and found["c"] == (2, 0.0, 0.0, None) and found["d"] == (1, None, None, None)


def test_correlations_need_common_days_and_variation(spark):
    days = [f"2025-02-{d:02d}" for d in range(1, 9)]
    changes = {"a": range(8), "b": [2 * x for x in range(8)], "c": [-x for x in range(8)], "d": [5] * 8, "e": [1, 2, 3]}
    rows = [(isin, day, 1.0, 1, float(r)) for isin, rs in changes.items() for day, r in zip(days, rs)]
    found = sorted(map(tuple, correlated_securities(_report(spark, rows), k=1, min_days=4).collect()))
    assert found == [("a", 1, "b", pytest.approx(1.0), 8), ("b", 1, "a", pytest.approx(1.0), 8), ("c", 1, "a", pytest.approx(-1.0), 8)]
    assert correlated_securities(_report(spark, [])).count() == 0

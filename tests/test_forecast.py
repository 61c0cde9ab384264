"""The next-day volume forecast beats a constant guess on held-out days."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from dailybars.jobs.forecast import next_day_volume_forecast
from dailybars.operators.forecast import forecast_error


def test_forecast_held_out_accuracy(spark, sf001):
    preds = next_day_volume_forecast(spark, sf001).cache()
    err = forecast_error(preds).first()
    assert err["n"] > 100
    train = preds.where(F.col("split") == "train")
    mean_log = train.agg(F.avg(F.log1p(F.col("actual_next_volume").cast("double")))).first()[0]
    held = preds.where(F.col("split") == "holdout")
    const_mae = held.agg(F.avg(F.abs(F.log1p(F.col("actual_next_volume").cast("double")) - F.lit(mean_log)))).first()[0]
    assert err["model_mae"] < const_mae
    assert err["model_mae"] <= err["last_value_mae"] * 1.05
    assert preds.where(F.col("split") == "forecast").where(F.col("forecast_next_volume").isNull()).count() == 0


def test_forecast_on_empty_history(spark):
    from dailybars.operators.daily import daily_report
    from dailybars.operators.forecast import next_day_volume_forecast as forecast
    from tests.bars_fixture import bars_df
    out = forecast(daily_report(bars_df(spark, []), None))
    assert out.count() == 0 and "forecast_next_volume" in out.columns

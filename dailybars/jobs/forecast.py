"""The next-day volume forecast over the bar table's daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailybars.operators import daily, forecast
from dailybars.tables import read_table


def next_day_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next traded day volume per security, fitted on the report's history and scored on held-out days."""
    report = daily.daily_report(read_table(spark, tables_dir, "price_bars"), cutoff=None)
    return forecast.next_day_volume_forecast(report)

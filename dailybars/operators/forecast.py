"""Forecasting each security's next traded day volume from its daily report history.

Features come from windows over each security's own daily rows (bounded by
the calendar): today's log volume, the four previous days', their mean and
the weekday.  A linear model on log volume is fitted with Spark ML, whose
normal-equation solver aggregates a small Gram matrix across the cluster, so
training never gathers rows in one place.  The last held-out days measure
accuracy; each security's latest day gets a forecast for its next traded day.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.columns import BarColumns, ReportColumns
from dailybars.workspace import materialize

BARS = BarColumns()
REPORT = ReportColumns()

HISTORY = 5
FEATURES = ["lv0", "lv1", "lv2", "lv3", "lv4", "lv_mean", "weekday"]


def volume_features(report: DataFrame, cols: BarColumns = BARS, rep: ReportColumns = REPORT) -> DataFrame:
    """Per security and day: log-volume history features, the next traded day and its log volume."""
    w = Window.partitionBy(cols.isin).orderBy(cols.date)
    recent = w.rowsBetween(-(HISTORY - 1), 0)
    lv = F.log1p(F.greatest(F.col(rep.volume), F.lit(0)).cast("double"))
    day = F.try_to_date(F.col(cols.date), "yyyy-MM-dd")
    base = report.select(cols.isin, cols.date, rep.volume, lv.alias("lv0"),
                         F.dayofweek(day).cast("double").alias("weekday"))
    return base.select(
        "*",
        *[F.lag("lv0", i).over(w).alias(f"lv{i}") for i in range(1, HISTORY)],
        F.avg("lv0").over(recent).alias("lv_mean"),
        F.lead(cols.date, 1).over(w).alias("next_date"),
        F.lead("lv0", 1).over(w).alias("label"),
        F.lead(rep.volume, 1).over(w).alias("actual_next_volume"),
    ).where(F.col(f"lv{HISTORY - 1}").isNotNull())


def next_day_volume_forecast(report: DataFrame, holdout_days: int = 5, cols: BarColumns = BARS,
                             rep: ReportColumns = REPORT) -> DataFrame:
    """Fit on all but the last ``holdout_days`` dates; predict the held-out days and each next day.

    The feature rows (one per security and day) are materialized once, so
    finding the last date, fitting and predicting do not each recompute the
    report from the bars.

    ``split`` is ``train``, ``holdout`` (next day within the last
    ``holdout_days`` calendar days, used to measure accuracy) or ``forecast`` (the next day is not known yet).
    """
    feats = materialize(volume_features(report, cols, rep))
    last = feats.agg(F.max(cols.date).alias("d")).first()["d"]
    out_cols = [cols.isin, cols.date, rep.volume, "next_date", "actual_next_volume"]
    if last is None:
        return feats.select(*out_cols, F.lit(None).cast("bigint").alias("forecast_next_volume"),
                            F.lit("forecast").alias("split"))
    cut = F.date_format(F.date_sub(F.to_date(F.lit(last)), holdout_days), "yyyy-MM-dd")
    split = (F.when(F.col("next_date").isNull(), F.lit("forecast"))
             .when(F.col("next_date") > cut, F.lit("holdout"))
             .otherwise(F.lit("train")))
    labelled = feats.withColumn("split", split)
    if not labelled.where("split = 'train' and label is not null").limit(1).count():  # too short a history to fit
        return labelled.select(*out_cols, F.lit(None).cast("bigint").alias("forecast_next_volume"), "split")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                             regParam=0.01, elasticNetParam=0.0).fit(
        assembled.where(F.col("split") == "train"))
    predicted = model.transform(assembled)
    return predicted.select(
        *out_cols,
        F.greatest(F.round(F.expm1(F.col("prediction"))), F.lit(0.0)).cast("bigint").alias("forecast_next_volume"),
        "split",
    )


def forecast_error(predictions: DataFrame, rep: ReportColumns = REPORT) -> DataFrame:
    """Mean absolute log error on held-out days: the model, the previous-day value and the mean."""
    held = predictions.where(F.col("split") == "holdout")
    actual = F.log1p(F.col("actual_next_volume").cast("double"))
    return held.agg(
        F.avg(F.abs(F.log1p(F.col("forecast_next_volume").cast("double")) - actual)).alias("model_mae"),
        F.avg(F.abs(F.log1p(F.col(rep.volume).cast("double")) - actual)).alias("last_value_mae"),
        F.count(F.lit(1)).alias("n"),
    )

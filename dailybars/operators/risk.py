"""Risk figures from daily percent changes: market sensitivity and the securities that move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.columns import BarColumns, ReportColumns
from dailybars.operators.analytics import finite
from dailybars.operators.prices import market_days
from dailybars.workspace import materialize

BARS = BarColumns()
REPORT = ReportColumns()

#: Securities compared with as many others at once.
BLOCK_SECURITIES = 512


def market_beta(report: DataFrame, cols: BarColumns = BARS, rep: ReportColumns = REPORT) -> DataFrame:
    """Per security: volatility of its daily changes, and their beta to and correlation with the market's.

    The market's change is the mean change of all securities that day. All three figures are null for a
    single day, beta also if the market does not vary on the security's days, and correlation if either does
    not. Covariance and variance are partial aggregates, and the join back brings one number a day.
    """
    moves = report.where(finite(F.col(rep.change))).select(cols.isin, cols.date, F.col(rep.change).alias("r"))
    market = moves.groupBy(cols.date).agg(F.avg("r").alias("m"))
    figures = moves.join(market, cols.date).groupBy(cols.isin).agg(
        F.count("*").alias("n_days"), F.stddev_samp("r").alias("volatility"), F.covar_samp("r", "m").alias("together"),
        F.var_samp("m").alias("market"),
        (F.min("m") < F.max("m")).alias("market_varies"), (F.min("r") < F.max("r")).alias("varies"))
    correlation = F.try_divide(F.col("together"), F.col("volatility") * F.sqrt("market"))
    return figures.select(
        cols.isin, "n_days", "volatility", F.when(F.col("market_varies"), F.try_divide("together", "market")).alias("beta"),
        F.when(F.col("market_varies") & F.col("varies"), correlation).alias("correlation"))


def _correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlations of all rows of ``x`` with all of ``y`` over the days both have, and how many these are.

    Where there are fewer than ``min_days``, or one does not vary over them, the correlation is -inf.
    """
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    square_x, square_y = n * ((x * x) @ has_y.T), n * (has_x @ (y * y).T)
    spread_x, spread_y = square_x - sum_x ** 2, square_y - sum_y ** 2
    counts = (n >= min_days) & (spread_x > 1e-12 * square_x) & (spread_y > 1e-12 * square_y)
    product = np.sqrt(np.where(counts, spread_x * spread_y, 1))
    return np.where(counts, np.clip((n * (x @ y.T) - sum_x * sum_y) / product, -1, 1), -np.inf), n


def correlated_securities(report: DataFrame, k: int = 5, min_days: int = 20, cols: BarColumns = BARS,
                          rep: ReportColumns = REPORT) -> DataFrame:
    """Per security, the ``k`` others whose daily changes correlate most with its own, over the days both have.

    A security's changes are one short row of numbers, as long as the calendar. Blocks of such rows meet in
    matrix products, and each meeting keeps only the best ``k`` of every security, so no list of pairs arises.
    """
    moves = report.where(finite(F.col(rep.change)))
    # changes are rounded to cents: as whole numbers of cents, sums over days are exact
    days = market_days(moves, cols)
    length = days.count()
    rows = (moves.join(days, cols.date).groupBy(cols.isin)
            .agg(F.collect_list((F.col("day_no") - 1).cast("int")).alias("days"), F.collect_list(F.rint(F.col(rep.change) * 100)).alias("moves")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_SECURITIES):
                part = batch.slice(first, BLOCK_SECURITIES)
                values = np.full((part.num_rows, length), np.nan)
                for row, (at, moved) in enumerate(zip(part.column("days"), part.column("moves"), strict=True)):
                    values[row, at.values.to_numpy()] = moved.values.to_numpy()
                yield pa.record_batch({"names": [part.column("isin").to_pylist()], "rows": [values.tobytes()]})

    blocks = materialize(rows.withColumnRenamed(cols.isin, "isin").mapInArrow(pack, "names array<string>, rows binary")
                         .withColumn("block", F.monotonically_increasing_id()))
    others = blocks.select(F.col("block").alias("with"), F.col("names").alias("other_names"), F.col("rows").alias("other_rows"))
    places = [r["block"] for r in blocks.select("block").collect()]  # one number for every 512 securities
    meetings = blocks.withColumn("with", F.explode(F.array(*[F.lit(p).cast("long") for p in places]))) if places else blocks.withColumn("with", F.col("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                x, y = (np.frombuffer(row[name]).reshape(-1, length) for name in ("rows", "other_rows"))
                found, n = _correlations(np.nan_to_num(x), (~np.isnan(x)).astype(float), np.nan_to_num(y), (~np.isnan(y)).astype(float), min_days)
                names, other_names = np.array(row["names"], object), np.array(row["other_names"], object)
                found[names[:, None] == other_names[None, :]] = -np.inf
                order = np.argsort(other_names.astype(str), kind="stable")  # ties go to the smaller name
                best = order[np.argsort(-found[:, order], axis=1, kind="stable")[:, :k]]
                left = np.repeat(np.arange(len(names)), best.shape[1])
                keep = np.isfinite(found[left, best.ravel()])
                left, right = left[keep], best.ravel()[keep]
                yield pa.record_batch({"isin": pa.array(names[left], pa.string()), "other_isin": pa.array(other_names[right], pa.string()),
                                       "correlation": found[left, right], "n_days": n[left, right].astype(np.int64)})

    pairs = meetings.join(others, "with").select("names", "rows", "other_names", "other_rows").mapInArrow(
        compare, "isin string, other_isin string, correlation double, n_days long")
    best = Window.partitionBy("isin").orderBy(F.desc("correlation"), "other_isin")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("isin").alias(cols.isin), "rank", "other_isin", "correlation", "n_days"))

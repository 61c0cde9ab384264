"""Projection, cleaning and repair of intraday bar rows.

All of these are narrow transformations (no shuffle) except the two that
must compare rows with each other: ``duplicate_bars`` and ``corrected_bars``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.columns import BarColumns, ReportColumns
from dailybars.functions.numeric import is_missing

BARS = BarColumns()
REPORT = ReportColumns()


def select_columns(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Keep the nine configured source columns, in configured order.

    A missing column fails the job at analysis time.
    """
    missing = [c for c in cols.source_columns if c not in bars.columns]
    if missing:
        raise KeyError(f"bar table lacks columns {missing}")
    return bars.select(*cols.source_columns)


def _missing_flags(bars: DataFrame, names: list[str]) -> list[tuple[str, Column]]:
    types = {f.name: f.dataType for f in bars.schema.fields}
    return [(n, is_missing(F.col(n), types[n])) for n in names]


def incomplete_condition(bars: DataFrame, cols: BarColumns = BARS) -> Column:
    """True for a row with a null, or a NaN double, in any of the nine columns."""
    flags = [flag for _, flag in _missing_flags(bars, cols.source_columns)]
    cond = flags[0]
    for flag in flags[1:]:
        cond = cond | flag
    return cond


def drop_incomplete(bars: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Drop every bar missing a value in any of the nine selected columns.

    Even Mnemonic and EndPrice, which no report figure uses, drop the row.
    NaN counts as missing; infinity, zero prices and zero volume do not.
    Repeated rows stay repeated.
    """
    selected = select_columns(bars, cols)
    return selected.dropna(how="any")


def missing_columns(bars: DataFrame, cols: BarColumns = BARS) -> Column:
    """Array of the names of the nine columns that are missing in a row, in column order."""
    names = [F.when(flag, F.lit(name)) for name, flag in _missing_flags(bars, cols.source_columns)]
    return F.array_compact(F.array(*names))


def quarantine_incomplete(bars: DataFrame, cols: BarColumns = BARS,
                          keep: list[str] | None = None) -> DataFrame:
    """The rows ``drop_incomplete`` removes, each with the list of its missing columns.

    Together with the output of ``drop_incomplete`` this accounts for every
    input row, so losses stay visible.
    """
    keep = keep if keep is not None else [
        c for c in (cols.isin, cols.date, cols.time, "source_key", "ingested_at")
        if c in bars.columns
    ]
    return (
        bars.where(incomplete_condition(bars, cols))
        .select(*keep, missing_columns(bars, cols).alias("missing"))
    )


def rename_columns(bars: DataFrame, cols: BarColumns = BARS,
                   report: ReportColumns = REPORT) -> DataFrame:
    """Give the low, high and volume columns their report names; order is unchanged."""
    return bars.withColumnsRenamed({
        cols.min_price: report.minimum,
        cols.max_price: report.maximum,
        cols.volume: report.volume,
    })


def date_cutoff(df: DataFrame, cutoff: str, date_col: str = BARS.date) -> DataFrame:
    """Keep rows whose own date text is on or after ``cutoff``; there is no upper bound."""
    return df.where(F.col(date_col) >= F.lit(cutoff))


def row_digest(bars: DataFrame) -> list[Column]:
    """Two 64-bit hashes that stand for all columns of a row when rows are compared.

    Rows that grouping treats as equal have equal digests: two nulls, two NaN
    values, or zeros of either sign.  The hash skips nulls, so which columns
    are null is hashed as well.  The hashes take the columns in opposite
    orders; two different rows share both about once in 2**128 pairs.
    """
    values = [F.col(f"`{c}`") for c in bars.columns]
    parts = values + [v.isNull() for v in values]
    return [F.xxhash64(*parts).alias("_digest_1"), F.xxhash64(*reversed(parts)).alias("_digest_2")]


def duplicate_bars(bars: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their copy count.

    Two nulls, and two NaN values, count as equal.  Only the kept columns and
    a digest of the whole row are shuffled.  The partial aggregate collapses
    repeats before that, so a busy security does not concentrate raw rows in
    one task.
    """
    keep = keep or ["ISIN", "Date", "Time", "StartPrice", "TradedVolume", "source_key"]
    slim = bars.select(*keep, *row_digest(bars))
    return (
        slim.groupBy(*slim.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*keep, "copies")
    )


CORRECTION_SUFFIX = "_corr.csv"


def corrected_bars(bars: DataFrame, cols: BarColumns = BARS, key_col: str = "source_key",
                   keep: list[str] | None = None) -> DataFrame:
    """Apply redelivered corrections, then drop exact repeats.

    A correction object's key ends in ``_corr.csv``; its original is the same
    key without ``_corr``.  A row of an original object is dropped when its
    correction object holds a row for the same security, date and time.
    Rows identical in every column are then kept once.  Running it twice
    gives the same rows.  With ``keep``, only those columns are returned, and
    only they and a digest of the whole row are shuffled to find repeats.
    """
    key = F.col(key_col)
    is_correction = key.endswith(CORRECTION_SUFFIX)
    original_key = F.concat(
        F.expr(f"left({key_col}, length({key_col}) - {len(CORRECTION_SUFFIX)})"),
        F.lit(".csv"),
    )
    corrected = (
        bars.where(is_correction)
        .select(original_key.alias(key_col), cols.isin, cols.date, cols.time)
        .distinct()
    )
    join_keys = [key_col, cols.isin, cols.date, cols.time]
    if keep is None:
        return bars.join(corrected, on=join_keys, how="left_anti").dropDuplicates().select(*bars.columns)
    slim = bars.select(*dict.fromkeys([*join_keys, *keep]), *row_digest(bars))
    kept = slim.join(corrected, on=join_keys, how="left_anti")
    return kept.select(*keep, "_digest_1", "_digest_2").dropDuplicates().select(*keep)


def price_sanity_violations(bars: DataFrame, cols: BarColumns = BARS,
                            keep: list[str] | None = None) -> DataFrame:
    """Flag bars whose prices are non-positive or inconsistent with their own range.

    Only rows with all four prices present (not null, not NaN) are checked;
    the reason is the first that holds of ``non_positive``,
    ``low_above_high`` and ``outside_range``.
    """
    keep = keep or [cols.isin, cols.date, cols.time, "source_key"]
    s, e, lo, hi = (F.col(c) for c in (cols.start_price, cols.end_price,
                                       cols.min_price, cols.max_price))
    present = None
    for c in (s, e, lo, hi):
        ok = c.isNotNull() & ~F.isnan(c)
        present = ok if present is None else present & ok
    reason = (
        F.when((s <= 0) | (e <= 0) | (lo <= 0) | (hi <= 0), F.lit("non_positive"))
        .when(lo > hi, F.lit("low_above_high"))
        .when((s < lo) | (s > hi) | (e < lo) | (e > hi), F.lit("outside_range"))
    )
    return (
        bars.where(present)
        .select(*keep, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )

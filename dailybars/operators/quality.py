"""Data-quality views of the bar table: per-day counts, reference data, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.columns import BarColumns, ReportColumns
from dailybars.functions.dates import utc_date
from dailybars.operators.cleaning import corrected_bars, incomplete_condition, row_digest
from dailybars.operators.daily import daily_report

BARS = BarColumns()
REPORT = ReportColumns()

PADDED_TIME = r"^\d{2}:\d{2}$"


def bar_quality_by_day(bars: DataFrame, cols: BarColumns = BARS,
                       ingested_col: str = "ingested_at") -> DataFrame:
    """Per trading date: rows, incomplete, repeated, zero-price, unpadded-time and late rows.

    Each row shrinks to its date, its flags and a digest of all its columns.
    Identical rows are then collapsed with their count (partial aggregation
    does most of it before the shuffle); every flag is weighted by that
    count, and the repeats beyond the first copy are ``count - 1``.
    """
    trade_day = F.try_to_date(F.col(cols.date), "yyyy-MM-dd")
    flags = {
        "n_incomplete": incomplete_condition(bars, cols),
        "n_zero_price": F.col(cols.start_price) == 0,
        "n_unpadded_time": ~F.col(cols.time).rlike(PADDED_TIME),
        "n_late": utc_date(F.col(ingested_col)) > trade_day,
    }
    slim = bars.select(cols.date, *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()],
                       *row_digest(bars))
    distinct_rows = slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(name):
        return F.sum(F.when(F.col(name), n).otherwise(F.lit(0))).alias(name)

    return distinct_rows.groupBy(cols.date).agg(
        F.sum(n).alias("n_rows"),
        weighted("n_incomplete"),
        F.sum(n - 1).alias("n_repeat_extra"),
        weighted("n_zero_price"),
        weighted("n_unpadded_time"),
        weighted("n_late"),
    )


# Whole-number attributes are compared as numbers in this type.
WHOLE = "decimal(38,0)"

REFERENCE_ATTRIBUTES = ["Mnemonic", "SecurityDesc", "SecurityType", "Currency", "SecurityID"]


def security_reference(bars: DataFrame, cols: BarColumns = BARS,
                       attributes: list[str] | None = None) -> DataFrame:
    """One descriptive record per security: each attribute's most frequent non-null value.

    Ties go to the smallest value (text by code point, numbers numerically).
    Bars first collapse to distinct attribute combinations per security,
    which are few, so the later unpivot and per-security aggregation handle
    small data however busy a security is.
    """
    attributes = attributes or REFERENCE_ATTRIBUTES
    types = {f.name: f.dataType.simpleString() for f in bars.schema.fields}
    numeric = {a for a in attributes if types[a] in ("bigint", "int", "smallint", "tinyint")}
    # Distinct combinations are few per security, so one shuffle by security
    # serves both later groupings, which each group by security and more.
    combos = bars.groupBy(cols.isin, *attributes).agg(F.count(F.lit(1)).alias("_c")).repartition(cols.isin)
    entries = F.array(*[
        F.struct(
            F.lit(a).alias("attr"),
            (F.lit(None).cast("string") if a in numeric else F.col(a).cast("string")).alias("s"),
            (F.col(a).cast(WHOLE) if a in numeric else F.lit(None).cast(WHOLE)).alias("x"),
            F.col(a).isNull().alias("is_null"),
        )
        for a in attributes
    ])
    values = (
        combos.select(cols.isin, "_c", F.explode(entries).alias("e"))
        .groupBy(cols.isin, "e.attr", "e.s", "e.x", "e.is_null")
        .agg(F.sum("_c").alias("cnt"))
    )
    present = ~F.col("is_null")
    aggs, counts = [], []
    for a in attributes:
        mine = (F.col("attr") == a) & present
        aggs.append(F.min(F.when(mine, F.struct((-F.col("cnt")).alias("neg"), F.col("x"), F.col("s"))))
                    .alias(f"_{a}"))
        counts.append(F.count_if(mine).alias(f"_n_{a}"))
    wide = values.groupBy(cols.isin).agg(*aggs, *counts)
    out = []
    for a in attributes:
        field = "x" if a in numeric else "s"
        out.append(F.col(f"_{a}.{field}").cast(types[a]).alias(a))
    n_variants = F.greatest(*[F.col(f"_n_{a}") for a in attributes]).cast("int")
    return wide.select(cols.isin, *out, n_variants.alias("n_variants"))


def security_day_coverage(complete: DataFrame, cols: BarColumns = BARS) -> DataFrame:
    """Per security: first and last traded day, days traded, and market days missed between.

    Market days are the distinct dates present.  Each gets its position in
    date order; a security missed ``(position(last) - position(first) + 1) -
    days traded`` of them.  The market-day table has one row per trading
    date, so its single ordered window is bounded by the calendar; the joins
    against it are left to adaptive execution to broadcast by measured size.
    """
    days = complete.select(cols.isin, cols.date).distinct()
    per_security = days.groupBy(cols.isin).agg(
        F.min(cols.date).alias("first_date"),
        F.max(cols.date).alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
    )
    market = days.select(cols.date).distinct().withColumn(
        "_pos", F.row_number().over(Window.orderBy(cols.date)))
    first_pos = market.select(F.col(cols.date).alias("first_date"), F.col("_pos").alias("_p1"))
    last_pos = market.select(F.col(cols.date).alias("last_date"), F.col("_pos").alias("_p2"))
    return (
        per_security.join(first_pos, "first_date").join(last_pos, "last_date")
        .select(cols.isin, "first_date", "last_date", "n_days",
                (F.col("_p2") - F.col("_p1") + 1 - F.col("n_days")).cast("bigint").alias("n_missed"))
    )


def correction_report_changes(bars: DataFrame, cutoff: str | None, cols: BarColumns = BARS,
                              rep: ReportColumns = REPORT) -> DataFrame:
    """Security-days whose report figures change once redelivered corrections are applied.

    Compares the report over the bars as delivered with the report over the
    corrected bars; a day present on one side only also counts.  Both reports
    are one row per security and day, so the full outer join sees bounded rows.
    """
    keys = [cols.isin, cols.date]
    values = [rep.opening, rep.closing, rep.minimum, rep.maximum, rep.volume, rep.change]

    def side(report: DataFrame, suffix: str) -> DataFrame:
        return report.select(*keys, *[F.col(f"`{v}`").alias(f"{v}{suffix}") for v in values])

    delivered = side(daily_report(bars, cutoff, cols, rep), "_delivered")
    corrected = side(daily_report(corrected_bars(bars, cols, keep=cols.source_columns), cutoff, cols, rep), "_corrected")
    joined = delivered.join(corrected, keys, "full_outer")
    changed = None
    for v in values:
        differs = ~F.col(f"`{v}_delivered`").eqNullSafe(F.col(f"`{v}_corrected`"))
        changed = differs if changed is None else changed | differs
    return joined.where(changed).select(
        *keys,
        F.col(f"{rep.opening}_delivered").alias("open_delivered"),
        F.col(f"{rep.opening}_corrected").alias("open_corrected"),
        F.col(f"{rep.closing}_delivered").alias("close_delivered"),
        F.col(f"{rep.closing}_corrected").alias("close_corrected"),
        F.col(f"{rep.volume}_delivered").alias("volume_delivered"),
        F.col(f"{rep.volume}_corrected").alias("volume_corrected"),
    )

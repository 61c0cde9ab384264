"""Numeric expressions: rounding, percent change and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def round_half_even(col: Column, decimals: int = 2) -> Column:
    """Round as a float column is rounded in the report: scale, ``rint``, scale back.

    ``rint`` rounds half to even on the scaled binary value, which is what the
    report's rounding does; Spark's ``round`` (half up) and ``bround`` (half
    even on the decimal expansion) both differ on values such as 0.125 and
    1.015.  Infinity and NaN pass through unchanged.
    """
    scale = float(10 ** decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``, computed in that order.

    A missing previous value gives null.  A previous value of zero gives
    +infinity or -infinity by the sign of ``current``, and null when
    ``current`` is zero as well.  The division only runs on a non-zero
    divisor, so the expression is safe under ANSI mode.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(previous.isNull(), F.lit(None).cast("double"))
        .when(previous == 0,
              F.when(current > 0, inf).when(current < 0, -inf))
        .otherwise((current - previous) / previous * F.lit(100.0))
    )


def is_missing(col: Column, data_type) -> Column:
    """True when a value is null, or NaN for floating-point columns."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def round_measures(df, decimals: int = 2):
    """Round every floating-point column of ``df`` with ``round_half_even``; other columns are unchanged."""
    from pyspark.sql.types import DoubleType, FloatType
    return df.select(*[
        round_half_even(F.col(f"`{f.name}`"), decimals).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])

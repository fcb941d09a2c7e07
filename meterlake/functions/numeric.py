"""Numeric helpers: rounding, guarded division and defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's HALF_UP ``round``)."""
    return F.round(c, places)


def guarded_ratio(numerator: Column, denominator: Column, otherwise: float | None = 0.0) -> Column:
    """``numerator / denominator`` when the denominator is above 0, else ``otherwise``.

    A null denominator also falls to ``otherwise``; the division only runs on
    the guarded branch, so ANSI mode never sees a zero divisor.
    """
    fallback = F.lit(otherwise).cast("double")
    return F.when(denominator > 0, numerator.cast("double") / denominator).otherwise(fallback)


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` as a double, null when ``whole`` is null or 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def zero_default(c: Column, zero: float | int = 0) -> Column:
    """Replace a null aggregate by zero of the same kind."""
    return F.coalesce(c, F.lit(zero))

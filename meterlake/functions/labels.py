"""Display labels and colour bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_label(hour: Column) -> Column:
    """12-hour clock label: 0 is ``12 AM``, 12 is ``12 PM``, 13 is ``1 PM``."""
    h12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    suffix = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.concat_ws(" ", h12.cast("string"), suffix)


def band(value: Column, base: str, steps: Sequence[tuple[float, str]]) -> Column:
    """Colour of ``value``: ``base`` below the first step, else the highest step reached.

    ``steps`` are ``(lower_bound, colour)`` pairs in rising order; lower
    bounds are inclusive. Null and NaN values get a null colour.
    """
    out = F.lit(base)
    for bound, colour in steps:
        out = F.when(value >= F.lit(float(bound)), F.lit(colour)).otherwise(out)
    undefined = value.isNull() | F.isnan(value)
    return F.when(undefined, F.lit(None).cast("string")).otherwise(out)

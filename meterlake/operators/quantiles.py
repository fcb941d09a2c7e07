"""Exact quantiles per group without holding a group's values together.

For the sorted values v1..vn of a group, quantile q is the value at 0-based
position ``q (n - 1)``, interpolated linearly between its neighbours (the
definition of Spark's ``percentile``).

Equal values are counted first, map-side. The counts are added up on a grid of
value ranges shared by all groups, and a running sum over a group's few ranges
tells which of them hold the wanted ranks. Only the values in those ranges are
then put in order. Every step is a grouped sum or a sorted running sum, which
spills when it must, so one group may hold any share of the rows, and any number
of them may be equal.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import materialize

#: Ranges per doubling of a value, and the value below which ranges are no longer split.
STEPS, FINEST = 32, 1e-6


def value_range(value: Column) -> Column:
    """The number of the range a value falls in, in the order of the values; NaN comes last."""
    steps = F.least(F.log2(F.abs(value) / F.lit(FINEST) + 1) * STEPS, F.lit(1e6))
    return F.when(F.isnan(value), F.lit(1 << 40)).otherwise(F.signum(value).cast("long") * F.floor(steps))


def _ranks(n: Column, quantiles: Sequence[float]) -> list[tuple[Column, Column, Column]]:
    """Position of each quantile and the 1-based ranks on either side of it."""
    positions = [(n - 1).cast("double") * F.lit(float(q)) for q in quantiles]
    return [(p, F.floor(p).cast("long") + 1, F.ceil(p).cast("long") + 1) for p in positions]


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(operator.and_, [left[c].eqNullSafe(right[c]) for c in columns])


def _cell_bit(own: Sequence[str]) -> Column:
    """One of 64 bits for the cell named by its ``own`` columns; cells may share a bit."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.lit(0), *own), F.lit(64)).cast("int"))


def _holding(places: DataFrame, bit: Column) -> DataFrame:
    """The places whose cell may have values in the range; the others surely have none."""
    return places.where(F.col("held").bitwiseAND(bit) != 0)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    cells: Sequence[str] | None = None,
    widen: Callable[[DataFrame], DataFrame] = lambda counts: counts,
    narrow: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """``keys..., n, q`` with ``q`` the array of exact quantiles in order, one row per group.

    Null values are skipped; NaN sorts above every number. Where groups overlap, as
    sliding windows do, rows carry the keys of disjoint ``cells``; ``widen`` gives
    counts per cell the keys of all groups that hold it, and ``narrow`` gives groups
    the keys of their cells. Values are then kept once, whatever the overlap. Each
    range of a group remembers in the 64 bits of ``held`` which cells have values
    in it, so that it is not sent to the others.
    """
    cells = list(cells or keys)
    bit = _cell_bit([c for c in cells if c not in keys])
    values = df.select(*cells, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    values = materialize(values.groupBy(*cells, "v").agg(F.count(F.lit(1)).alias("c")).withColumn("range", value_range(F.col("v"))))

    group = Window.partitionBy(*keys)
    upto = group.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = values.groupBy(*cells, "range").agg(F.sum("c").alias("c")).withColumn("held", bit)
    ranges = widen(counts).groupBy(*keys, "range").agg(F.sum("c").alias("c"), F.bit_or("held").alias("held"))
    ranges = ranges.withColumns({"n": F.sum("c").over(group), "through": F.sum("c").over(upto)})
    ranks = F.array_distinct(F.array(*[r for _, low, high in _ranks(F.col("n"), quantiles) for r in (low, high)]))
    inside = F.filter(ranks, lambda r: (r > F.col("through") - F.col("c")) & (r <= F.col("through")))
    wanted = ranges.select(*keys, "range", "held", "n", (F.col("through") - F.col("c")).alias("below"), inside.alias("ranks")).where(F.size("ranks") > 0)

    places = _holding(narrow(wanted), bit)
    near = places.join(values, _same(places, values, [*cells, "range"])).select(*[places[c] for c in keys], places["range"], "n", "below", "ranks", "v", "c")
    near = near.groupBy(*keys, "range", "n", "below", "ranks", "v").agg(F.sum("c").alias("c"))
    order = Window.partitionBy(*keys, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("through", F.col("below") + F.sum("c").over(order))
    hit = F.filter("ranks", lambda r: (r > F.col("through") - F.col("c")) & (r <= F.col("through")))
    found = near.select(*keys, "n", "v", F.explode(hit).alias("rank")).groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def between(position: Column, low: Column, high: Column) -> Column:
        a, b = F.element_at("at", low), F.element_at("at", high)
        return F.when((low == high) | (a == b), a).otherwise((F.ceil(position) - position) * a + (position - F.floor(position)) * b)

    return found.select(*keys, "n", F.array(*[between(*r) for r in _ranks(F.col("n"), quantiles)]).alias("q"))

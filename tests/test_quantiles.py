"""Exact group quantiles agree with brute force and never gather a group."""

from __future__ import annotations

import math
import random

import pytest

from meterlake.operators import quantiles
from meterlake.operators.quantiles import exact_quantiles

QS = (0.0, 0.25, 0.5, 0.95, 1.0)


def brute(values, q):
    v = sorted(values, key=lambda x: (math.isnan(x), x))
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or v[lo] == v[hi]:
        return v[lo]
    return (hi - pos) * v[lo] + (pos - lo) * v[hi]


def groups_data(seed=1):
    rng = random.Random(seed)
    groups = {
        "hot": [round(rng.expovariate(1.5), 6) for _ in range(3000)],
        "ties": [1.0] * 500 + [2.0] * 700 + [0.5] * 3,
        "spread": [rng.choice([1e-6, 1e6]) * rng.random() for _ in range(900)],
        "small": [3.0, 1.0, 2.0],
        "one": [42.0],
        "with_nan": [1.0, 2.0, float("nan"), 3.0] * 100,
        "negative": [rng.uniform(-5, 5) for _ in range(1200)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    rows += [("small", None)]
    return groups, rows


def test_quantiles_match_brute_force(spark):
    groups, rows = groups_data()
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: (r.n, r.q) for r in exact_quantiles(df, ["g"], "v", QS).collect()}
    assert set(out) == set(groups)
    for g, values in groups.items():
        n, qs = out[g]
        assert n == len(values)
        for q, got in zip(QS, qs):
            want = brute(values, q)
            if math.isnan(want):
                assert math.isnan(got)
            else:
                assert got == pytest.approx(want, rel=1e-12, abs=1e-12), (g, q)


def test_a_hot_group_of_equal_values_is_counted_not_gathered(spark):
    from tests.rows import plan_text

    df = spark.range(50_000).selectExpr("'hot' AS g", "2.5D AS v")
    found = exact_quantiles(df, ["g"], "v", QS)
    assert "percentile" not in plan_text(found, "simple")
    row = found.collect()[0]
    assert row.n == 50_000 and list(row.q) == [2.5] * len(QS)


def test_null_keys_are_a_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    assert {r.g: list(r.q) for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()} == {None: [2.0], "a": [5.0]}


def test_ranges_go_only_to_cells_that_may_hold_them(spark):
    """Of the 20 cells of a window with one value, those without it are mostly left out, never the one with it."""
    bit = quantiles._cell_bit(["cell"])
    held = spark.range(100).selectExpr("id AS g", "id * 20 + id % 20 AS cell").withColumn("held", bit).drop("cell")
    places = held.selectExpr("g", "held", "explode(sequence(g * 20, g * 20 + 19)) AS cell")
    kept = {(r.g, r.cell) for r in quantiles._holding(places, bit).collect()}
    assert kept >= {(g, g * 20 + g % 20) for g in range(100)}
    assert len(kept) < 200

"""Randomised rows checked row by row against a plain-Python statement of the rules."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meterlake.operators import enrich, quality
from tests.rows import trip, trips

REASONS = [
    "null_pickup_datetime",
    "null_dropoff_datetime",
    "dropoff_before_pickup",
    "zero_or_negative_distance",
    "negative_fare",
    "negative_total_amount",
    "zero_or_negative_passengers",
]


def gt(a, b):
    """SQL ``a > b`` with NaN above every number; None when undecided."""
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a):
        return not (isinstance(b, float) and math.isnan(b))
    if isinstance(b, float) and math.isnan(b):
        return False
    return a > b


def ge(a, b):
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a):
        return True
    if isinstance(b, float) and math.isnan(b):
        return False
    return a >= b


def rule_values(r):
    return [
        r["p"] is not None,
        r["d"] is not None,
        gt(r["d"], r["p"]),
        gt(r["dist"], 0.0),
        ge(r["fare"], 0.0),
        ge(r["total"], 0.0),
        gt(r["pax"], 0),
    ]


def expected(r):
    values = rule_values(r)
    if any(v is False for v in values):
        verdict = False
    elif any(v is None for v in values):
        verdict = None
    else:
        verdict = True
    reason = next((REASONS[i] for i, v in enumerate(values) if v is False), None)
    columns = [None, None, None, "trip_distance", "fare_amount", "total_amount", "passenger_count"]
    undecided = next((f"null_{columns[i]}" for i, v in enumerate(values) if v is None and columns[i]), None)
    return verdict, reason, reason or undecided


def random_rows(seed=20240115, n=600):
    rng = random.Random(seed)
    base = datetime(2024, 3, 10, 0, 0, 0)

    def maybe(value, p_null=0.08):
        return None if rng.random() < p_null else value

    def amount():
        return rng.choice([0.0, -0.0, -1.5, 12.25, float("nan"), 3.0, -100.0])

    rows = []
    for i in range(n):
        p = maybe(base + timedelta(seconds=rng.randint(0, 6 * 3600), microseconds=rng.choice([0, 250_000, 999_999])))
        gap = timedelta(seconds=rng.choice([-60, 0, 1, 59, 3600, 86400 * 3]), microseconds=rng.choice([0, 500_000]))
        d = maybe(None if p is None else p + gap) if p is not None else maybe(base)
        rows.append(
            {
                "i": i,
                "p": p,
                "d": d,
                "dist": maybe(rng.choice([0.0, -1.0, 0.01, 2.5, float("nan"), 1e9])),
                "fare": maybe(amount()),
                "total": maybe(amount()),
                "pax": maybe(rng.choice([0, -1, 1, 2, 6, 9])),
            }
        )
    return rows


def test_rules_reasons_and_time_attributes_row_by_row(spark):
    rows = random_rows()
    built = [
        trip(
            VendorID=r["i"],
            tpep_pickup_datetime=r["p"],
            tpep_dropoff_datetime=r["d"],
            trip_distance=r["dist"],
            fare_amount=r["fare"],
            total_amount=r["total"],
            passenger_count=r["pax"],
        )
        for r in rows
    ]
    df = trips(spark, *built)
    judged = quality.rule_verdict(df).select("VendorID", "dq_valid", "dq_fail_reason")
    strict = quality.strict_rejects(df).select("VendorID", F.col("dq_fail_reason").alias("strict_reason"))
    timed = enrich.trip_time_attributes(df).select(
        "VendorID", "trip_duration_minutes", "pickup_date", "pickup_hour", "day_of_week_num"
    )
    out = {r.VendorID: r for r in judged.join(strict, "VendorID", "left").join(timed, "VendorID").collect()}
    assert len(out) == len(rows)
    for r in rows:
        verdict, reason, strict_reason = expected(r)
        got = out[r["i"]]
        assert (got.dq_valid, got.dq_fail_reason) == (verdict, reason), r
        assert got.strict_reason == (None if verdict else strict_reason), r
        if r["p"] is not None and r["d"] is not None:
            seconds = int(r["d"].replace(microsecond=0).timestamp()) - int(r["p"].replace(microsecond=0).timestamp())
            assert got.trip_duration_minutes == seconds / 60.0, r
        else:
            assert got.trip_duration_minutes is None
        if r["p"] is not None:
            assert (got.pickup_date, got.pickup_hour) == (r["p"].date(), r["p"].hour)
            assert got.day_of_week_num == (r["p"].isoweekday() % 7) + 1

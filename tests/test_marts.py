"""The four gold marts and the data-quality join."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import types as T

from meterlake.operators import marts

MART_INPUT = T.StructType(
    [
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("trip_duration_minutes", T.DoubleType()),
    ]
)

DEFAULT = {
    "pickup_date": date(2024, 1, 15),
    "pickup_borough": "Manhattan",
    "pickup_zone": "Midtown Center",
    "dropoff_zone": "JFK Airport",
    "pickup_hour": 10,
    "total_amount": 25.0,
    "fare_amount": 20.0,
    "passenger_count": 1,
    "trip_distance": 5.0,
    "trip_duration_minutes": 30.0,
}


def silver(spark, *overrides):
    rows = [tuple({**DEFAULT, **o}[f.name] for f in MART_INPUT.fields) for o in overrides]
    return spark.createDataFrame(rows, MART_INPUT)


def test_daily_revenue_measures(spark):
    df = silver(spark, {}, {"total_amount": 30.0, "fare_amount": 24.0, "passenger_count": 2})
    row = marts.daily_revenue_by_zone(df).first()
    assert (row.total_trips, row.total_revenue, row.total_passengers, row.avg_fare) == (2, 55.0, 3, 22.0)


def test_daily_revenue_groups(spark):
    assert marts.daily_revenue_by_zone(silver(spark, {}, {"pickup_zone": "Other"})).count() == 2
    assert marts.daily_revenue_by_zone(silver(spark, {}, {"pickup_date": date(2024, 1, 16)})).count() == 2
    assert marts.daily_revenue_by_zone(silver(spark, {}, {"pickup_zone": None})).count() == 1


def test_null_borough_is_its_own_group(spark):
    out = marts.daily_revenue_by_zone(silver(spark, {}, {"pickup_borough": None})).collect()
    assert sorted((r.pickup_borough or "") for r in out) == ["", "Manhattan"]


def test_daily_revenue_order(spark):
    df = silver(
        spark,
        {"pickup_date": date(2024, 1, 14), "total_amount": 100.0},
        {"pickup_zone": "A", "total_amount": 10.0},
        {"pickup_zone": "B", "total_amount": 50.0},
    )
    out = [(r.pickup_date, r.pickup_zone) for r in marts.daily_revenue_by_zone(df).collect()]
    assert out == [(date(2024, 1, 15), "B"), (date(2024, 1, 15), "A"), (date(2024, 1, 14), "Midtown Center")]


def test_nan_makes_its_mean_nan(spark):
    row = marts.route_summary(silver(spark, {}, {"trip_distance": float("nan")})).first()
    assert math.isnan(row.avg_distance) and row.avg_fare == 20.0


def test_hourly_speed(spark):
    assert marts.hourly_performance(silver(spark, {})).first().avg_speed_mph == 10.0
    zero = marts.hourly_performance(silver(spark, {"trip_duration_minutes": 0.0})).first()
    assert zero.avg_speed_mph == 0.0


def test_hourly_speed_is_a_ratio_of_means(spark):
    df = silver(spark, {"trip_distance": 4.0, "trip_duration_minutes": 20.0}, {"trip_distance": 6.0, "trip_duration_minutes": 40.0})
    row = marts.hourly_performance(df).first()
    assert (row.total_trips, row.avg_distance_miles, row.avg_duration_minutes) == (2, 5.0, 30.0)
    assert row.avg_speed_mph == pytest.approx(10.0)


def test_hours_present_and_ascending(spark):
    out = marts.hourly_performance(silver(spark, *[{"pickup_hour": h} for h in (23, 5, 12, 0)])).collect()
    assert [r.pickup_hour for r in out] == [0, 5, 12, 23]
    all_hours = marts.hourly_performance(silver(spark, *[{"pickup_hour": h} for h in range(24)]))
    assert all_hours.count() == 24


def test_route_measures_and_filters(spark):
    df = silver(
        spark,
        {"trip_distance": 10.0, "fare_amount": 30.0},
        {"trip_distance": 20.0, "fare_amount": 50.0},
        {"pickup_zone": None},
        {"dropoff_zone": None},
        {"pickup_zone": "JFK Airport", "dropoff_zone": "Midtown Center"},
    )
    out = {(r.pickup_zone, r.dropoff_zone): r for r in marts.route_summary(df).collect()}
    assert set(out) == {("Midtown Center", "JFK Airport"), ("JFK Airport", "Midtown Center")}
    row = out[("Midtown Center", "JFK Airport")]
    assert (row.total_trips, row.avg_distance, row.avg_fare) == (2, 15.0, 40.0)


def test_routes_busiest_first(spark):
    df = silver(spark, *([{"pickup_zone": "A"}] * 2 + [{"pickup_zone": "B"}] * 5))
    assert [r.total_trips for r in marts.route_summary(df).collect()] == [5, 2]


DAILY_INVALID = "dq_date date, dq_fail_reason string, invalid_records bigint"
DAILY_VALID = "dq_date date, valid_records bigint"


def test_dq_summary_dates_meet_and_stay_apart(spark):
    invalid = spark.createDataFrame(
        [(date(2024, 1, 15), "negative_fare", 3), (date(2024, 1, 15), "dropoff_before_pickup", 2), (None, "x", 1)],
        DAILY_INVALID,
    )
    valid = spark.createDataFrame([(date(2024, 1, 15), 10), (date(2024, 1, 16), 7)], DAILY_VALID)
    out = sorted(
        (tuple(r) for r in marts.dq_summary(invalid, valid).collect()), key=lambda r: (str(r[0]), str(r[1]))
    )
    assert out == [
        (date(2024, 1, 15), "dropoff_before_pickup", 2, 10),
        (date(2024, 1, 15), "negative_fare", 3, 10),
        (date(2024, 1, 16), None, None, 7),
        (None, "x", 1, None),
    ]


def test_marts_from_one_rollup_equal_the_direct_marts(spark):
    from tests.conftest import data_dir
    from tests.frames import assert_same_rows, spark_rows
    from meterlake.queries import silver_frame

    silver = silver_frame(spark, data_dir("odd"))
    rollup = marts.trip_rollup(silver)
    pairs = [
        (marts.daily_revenue_from_rollup(rollup), marts.daily_revenue_by_zone(silver, ordered=False)),
        (marts.hourly_from_rollup(rollup), marts.hourly_performance(silver, ordered=False)),
        (marts.routes_from_rollup(rollup), marts.route_summary(silver, ordered=False)),
        (marts.valid_daily_from_rollup(rollup), marts.dq_valid_daily(silver)),
    ]
    for got, want in pairs:
        assert_same_rows(spark_rows(got), spark_rows(want), rel=1e-12)


def test_rollup_does_not_grow_with_the_trips(spark):
    """480 trips that differ in day, hour and route make 10 zone-days, 24 hours and 4 routes."""
    silver = spark.range(480).selectExpr(
        "date_add(DATE'2024-01-01', int(id % 5)) AS pickup_date", "int(id / 5) % 24 AS pickup_hour", "'North' AS pickup_borough",
        "concat('from ', int(id / 120) % 2) AS pickup_zone", "concat('to ', int(id / 240)) AS dropoff_zone",
        "1.0D AS total_amount", "1 AS passenger_count", "1.0D AS fare_amount", "1.0D AS trip_distance", "1.0D AS trip_duration_minutes",
    )
    rollup = marts.trip_rollup(silver)
    assert rollup.count() == 10 + 24 + 4
    assert marts.valid_daily_from_rollup(rollup).agg({"valid_records": "sum"}).first()[0] == 480

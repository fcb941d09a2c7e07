"""The seven rules, the three-way split and the run statistics."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from meterlake.operators import quality
from tests.conftest import data_dir
from tests.rows import plan_text, trip, trips

T0 = datetime(2024, 1, 15, 10, 0, 0)


def verdict_of(spark, **overrides):
    row = quality.rule_verdict(trips(spark, trip(**overrides))).select("dq_valid", "dq_fail_reason").first()
    return row.dq_valid, row.dq_fail_reason


@pytest.mark.parametrize(
    "overrides",
    [{}, {"fare_amount": 0.0}, {"total_amount": 0.0}, {"trip_distance": 0.01}, {"passenger_count": 6}],
)
def test_valid_rows(spark, overrides):
    assert verdict_of(spark, **overrides) == (True, None)


@pytest.mark.parametrize(
    "overrides, reason",
    [
        ({"tpep_pickup_datetime": None}, "null_pickup_datetime"),
        ({"tpep_dropoff_datetime": None}, "null_dropoff_datetime"),
        ({"tpep_pickup_datetime": None, "tpep_dropoff_datetime": None}, "null_pickup_datetime"),
        ({"tpep_dropoff_datetime": T0 - timedelta(minutes=5)}, "dropoff_before_pickup"),
        ({"tpep_dropoff_datetime": T0}, "dropoff_before_pickup"),
        ({"trip_distance": 0.0}, "zero_or_negative_distance"),
        ({"trip_distance": -1.0}, "zero_or_negative_distance"),
        ({"fare_amount": -0.01}, "negative_fare"),
        ({"fare_amount": -100.0}, "negative_fare"),
        ({"total_amount": -0.01}, "negative_total_amount"),
        ({"passenger_count": 0}, "zero_or_negative_passengers"),
        ({"passenger_count": -1}, "zero_or_negative_passengers"),
    ],
)
def test_rejected_rows_carry_first_reason(spark, overrides, reason):
    assert verdict_of(spark, **overrides) == (False, reason)


def test_one_second_after_pickup_is_valid(spark):
    assert verdict_of(spark, tpep_dropoff_datetime=T0 + timedelta(seconds=1)) == (True, None)


def test_sub_second_times_compare_as_stored(spark):
    later = T0 + timedelta(microseconds=300_000)
    assert verdict_of(spark, tpep_dropoff_datetime=later) == (True, None)


def test_several_failures_report_the_first_in_rule_order(spark):
    got = verdict_of(spark, trip_distance=0.0, fare_amount=-1.0, passenger_count=0)
    assert got == (False, "zero_or_negative_distance")


def test_unknown_rule_is_passed_over_for_a_later_false_one(spark):
    assert verdict_of(spark, trip_distance=None, fare_amount=-1.0) == (False, "negative_fare")


@pytest.mark.parametrize("column", ["trip_distance", "fare_amount", "total_amount", "passenger_count"])
def test_null_numeric_leaves_row_unclassified(spark, column):
    assert verdict_of(spark, **{column: None}) == (None, None)


def test_nan_exceeds_every_number(spark):
    assert verdict_of(spark, trip_distance=float("nan")) == (True, None)


def test_split_two_valid_two_rejected(spark):
    df = trips(spark, trip(), trip(), trip(fare_amount=-5.0), trip(trip_distance=0.0))
    assert quality.valid_rows(df).count() == 2
    assert quality.rejected_rows(df).count() == 2
    assert quality.unclassified_rows(df).count() == 0


def test_strict_split_names_the_first_undecided_column(spark):
    df = trips(
        spark,
        trip(trip_distance=None, passenger_count=None),
        trip(total_amount=None),
        trip(passenger_count=None),
        trip(fare_amount=-1.0, total_amount=None),
        trip(),
    )
    reasons = sorted(r.dq_fail_reason for r in quality.strict_rejects(df).collect())
    assert reasons == ["negative_fare", "null_passenger_count", "null_total_amount", "null_trip_distance"]


def test_no_rejects_gives_empty_breakdown(spark):
    df = trips(spark, trip(), trip())
    assert quality.reason_breakdown(quality.rejected_rows(df)).count() == 0


def test_run_stats_on_empty_input(spark):
    empty = trips(spark, trip()).limit(0)
    row = quality.run_stats(empty).first()
    assert (row.total_records, row.valid_records, row.invalid_records, row.unclassified_records) == (0, 0, 0, 0)
    assert row.invalid_rate_pct == 0.0


def test_caller_supplied_rules(spark):
    rules = (*quality.TRIP_RULES, quality.Rule("too_far", "trip_distance < 100", "trip_distance"))
    df = trips(spark, trip(trip_distance=150.0), trip())
    assert [r.dq_fail_reason for r in quality.rejected_rows(df, rules).collect()] == ["too_far"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_holds_every_row_once(spark, scale):
    raw = spark.read.parquet(f"{data_dir(scale)}/taxi_trips.parquet")
    stats = quality.run_stats(raw).first()
    assert stats.valid_records + stats.invalid_records + stats.unclassified_records == stats.total_records
    assert quality.valid_rows(raw).count() + quality.strict_rejects(raw).count() == raw.count()
    assert quality.reason_breakdown(quality.rejected_rows(raw)).groupBy().sum("count").first()[0] == (
        stats.invalid_records
    )
    assert quality.rejected_rows(raw).where("dq_fail_reason = 'multiple_failures'").count() == 0


def test_rule_filter_reaches_the_scan(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/taxi_trips.parquet")
    plan = plan_text(quality.valid_rows(raw))
    assert "IsNotNull(tpep_pickup_datetime)" in plan
    assert "GreaterThan(trip_distance,0.0)" in plan
    assert "GreaterThanOrEqual(fare_amount,0.0)" in plan

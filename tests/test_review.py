"""Comparison of stored rows copy by copy, trips judged anew, and trips far from their zone's median."""

from __future__ import annotations

import os

import pytest

from meterlake import queries_sql
from meterlake.operators import anomalies, quality
from meterlake.plans import review, stages
from meterlake.schema import BRONZE_TRIPS, GOLD_ROUTES, QUARANTINE_TRIPS, SILVER_TRIPS
from meterlake.sources.lake import Lake
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck, spark_rows
from tests.rows import plan_text, trip, trips


def test_rows_compare_copy_by_copy(spark):
    nan = float("nan")
    names = "f string, v double, w string, batch int"
    expected = spark.createDataFrame([("a", nan, None, 1), ("a", -0.0, "x", 1), ("a", 1.0, "x", 1), ("a", 1.0, "x", 1), ("a", 1.0, "x", 1), (None, 1.0, "x", 1)], names)
    stored = spark.createDataFrame([("a", nan, None, 2), ("a", 0.0, "x", 2), ("a", 1.0, "x", 2), ("b", None, None, 2), ("b", None, None, 2)], names)
    got = {tuple(r) for r in review.row_differences(expected, stored, "f", ["batch"]).collect()}
    assert got == {("a", 5, 3, 2, 0), ("b", 0, 2, 0, 2), (None, 1, 0, 1, 0)}


def test_compared_rows_travel_as_digests(spark):
    names = "f string, v string, w string"
    expected, stored = spark.createDataFrame([("a", None, "x")], names), spark.createDataFrame([("a", "x", None)], names)
    found = review.row_differences(expected, stored, "f")
    assert [tuple(r) for r in found.collect()] == [("a", 1, 1, 1, 1)]
    sent = [line for line in plan_text(found, "simple").splitlines() if "keys=[f#" in line]
    assert sent and not any("v#" in line or "w#" in line for line in sent)


def test_changed_rules_leave_what_a_clean_run_leaves(spark, scratch):
    raw, zones = os.path.join(scratch, "raw"), os.path.join(scratch, "zones.csv")
    trips(spark, trip(), trip(passenger_count=0), trip(passenger_count=None), trip(fare_amount=-1.0), trip(trip_distance=90.0)).write.parquet(raw)
    with open(zones, "w", encoding="utf-8") as fh:
        fh.write("LocationID,Borough,Zone,service_zone\n132,North,Harbour,Core Zone\n161,South,Mill,Core Zone\n")
    rules = (*quality.TRIP_RULES[:-1], quality.Rule("too_far", "trip_distance < 50", "trip_distance"))
    lake, clean = Lake(spark, os.path.join(scratch, "lake")), Lake(spark, os.path.join(scratch, "clean"))
    stages.daily_layers(spark, lake, raw, zones)
    bronze = sorted(map(repr, lake.read(*BRONZE_TRIPS).collect()))
    moves = {tuple(r) for r in review.rejudge(spark, lake, rules).collect()}
    assert moves == {
        ("valid", "valid", None, 1), ("rejected", "valid", None, 1), ("undecided", "valid", None, 1),
        ("rejected", "rejected", "negative_fare", 1), ("valid", "rejected", "too_far", 1),
    }
    stages.daily_layers(spark, clean, raw, zones, rules=rules)
    for table in (SILVER_TRIPS, QUARANTINE_TRIPS, GOLD_ROUTES):
        left, right = (sorted(map(repr, at.read(*table).drop("ingested_at", "batch_id").collect())) for at in (lake, clean))
        assert left == right
    assert sorted(map(repr, lake.read(*BRONZE_TRIPS).collect())) == bronze


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_anomalies_match_their_statement(spark, scale):
    from meterlake import queries

    assert_same_rows(spark_rows(queries.trip_anomaly_scan(spark, data_dir(scale))), duck(data_dir(scale), queries_sql.TRIP_ANOMALY_SCAN_SQL))


def test_zone_with_only_nan_distances(spark):
    nan = float("nan")
    found = anomalies.trip_anomalies(trips(spark, trip(trip_distance=nan), trip(trip_distance=nan)))
    assert [(r.measure, r.zone_median, r.direction) for r in found.collect()] == [("trip_distance", None, "high")] * 2

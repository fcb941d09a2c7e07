"""Time attributes, canonical names, zone enrichment and the silver layout."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from meterlake.operators import enrich
from meterlake.schema import SILVER_COLUMNS, TRIP_RENAMES
from tests.rows import plan_text, trip, trips, zones


def durations(spark, *pairs):
    rows = [trip(tpep_pickup_datetime=p, tpep_dropoff_datetime=d) for p, d in pairs]
    out = enrich.trip_time_attributes(trips(spark, *rows))
    return [r.trip_duration_minutes for r in out.collect()]


def test_duration_minutes(spark):
    pairs = [
        (datetime(2024, 1, 15, 10), datetime(2024, 1, 15, 11)),
        (datetime(2024, 1, 15, 9), datetime(2024, 1, 15, 10, 30)),
        (datetime(2024, 1, 15, 10), datetime(2024, 1, 15, 10, 5)),
    ]
    assert durations(spark, *pairs) == [60.0, 90.0, 5.0]


def test_duration_truncates_each_end_to_the_second(spark):
    pair = (datetime(2024, 1, 15, 10, 0, 0, 900_000), datetime(2024, 1, 15, 10, 1, 0, 100_000))
    assert durations(spark, pair) == [1.0]


def test_duration_across_the_clock_change_is_the_plain_difference(spark):
    pair = (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 10))
    assert durations(spark, pair) == [100.0]


def test_duration_is_negative_when_dropoff_precedes_pickup(spark):
    assert durations(spark, (datetime(2024, 1, 15, 10), datetime(2024, 1, 15, 9, 30))) == [-30.0]


def test_duration_is_null_without_a_time(spark):
    assert durations(spark, (datetime(2024, 1, 15, 10), None)) == [None]


def test_duration_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert durations(spark, (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 10))) == [100.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "pickup, day, hour, name, num",
    [
        (datetime(2024, 1, 15, 14, 30), date(2024, 1, 15), 14, "Monday", 2),
        (datetime(2024, 1, 15, 0, 5), date(2024, 1, 15), 0, "Monday", 2),
        (datetime(2024, 1, 14, 23, 59), date(2024, 1, 14), 23, "Sunday", 1),
        (datetime(2024, 1, 20, 12, 0), date(2024, 1, 20), 12, "Saturday", 7),
    ],
)
def test_calendar_attributes(spark, pickup, day, hour, name, num):
    out = enrich.trip_time_attributes(trips(spark, trip(tpep_pickup_datetime=pickup))).first()
    assert (out.pickup_date, out.pickup_hour, out.day_of_week, out.day_of_week_num) == (day, hour, name, num)


def test_weekday_names_are_looked_up_not_formatted(spark):
    week = [trip(tpep_pickup_datetime=datetime(2024, 1, day, 12)) for day in range(14, 21)]
    out = enrich.trip_time_attributes(trips(spark, *week, trip(tpep_pickup_datetime=None)))
    names = {r.day_of_week_num: r.day_of_week for r in out.collect()}
    assert names == {1: "Sunday", 2: "Monday", 3: "Tuesday", 4: "Wednesday", 5: "Thursday", 6: "Friday", 7: "Saturday", None: None}
    assert "date_format" not in plan_text(out)


def test_canonical_rename(spark):
    out = enrich.canonical_rename(trips(spark, trip()))
    for old, new in TRIP_RENAMES.items():
        assert old not in out.columns and new in out.columns
    assert len(out.columns) == 19


def test_rename_skips_absent_columns(spark):
    df = trips(spark, trip()).select("VendorID", "fare_amount")
    assert enrich.canonical_rename(df).columns == ["vendor_id", "fare_amount"]


def enriched(spark, pairs, zone_rows=None):
    rows = [trip(PULocationID=p, DOLocationID=d) for p, d in pairs]
    df = enrich.canonical_rename(trips(spark, *rows))
    return enrich.zone_enrich(df, zones(spark) if zone_rows is None else zones(spark, zone_rows))


def test_zone_names_for_both_roles(spark):
    row = enriched(spark, [(132, 161)]).first()
    assert (row.pickup_zone, row.pickup_borough, row.pickup_service_zone) == ("JFK Airport", "Queens", "Airports")
    assert (row.dropoff_zone, row.dropoff_borough) == ("Midtown Center", "Manhattan")


def test_unmatched_id_gives_nulls_and_keeps_the_row(spark):
    out = enriched(spark, [(132, 161), (999, 161), (998, 997)]).collect()
    assert len(out) == 3
    by_pickup = {r.pickup_location_id: r for r in out}
    assert by_pickup[999].pickup_zone is None and by_pickup[999].dropoff_zone == "Midtown Center"
    assert by_pickup[998].pickup_zone is None and by_pickup[998].dropoff_zone is None


def test_duplicate_lookup_id_multiplies_rows(spark):
    doubled = [(132, "Queens", "JFK Airport", "Airports"), (132, "Queens", "JFK Alt", "Airports")]
    assert enriched(spark, [(132, 132)], doubled).count() == 4


def test_names_are_copied_as_stored(spark):
    odd = [(7, "Queens", "Astoria  ", None), (8, None, "Café Élysée", "N/A")]
    row = enriched(spark, [(7, 8)], odd).first()
    assert (row.pickup_zone, row.pickup_service_zone) == ("Astoria  ", None)
    assert (row.dropoff_zone, row.dropoff_borough) == ("Café Élysée", None)


def test_both_lookups_are_broadcast_and_trips_not_shuffled(spark):
    plan = plan_text(enriched(spark, [(132, 161)]), "simple")
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_silver_layout(spark):
    from meterlake.operators.audit import audit_stamp

    stamped = audit_stamp(trips(spark, trip(), trip(fare_amount=-1.0)), source_file="drop.parquet")
    out = enrich.silver_trips(stamped, zones(spark))
    assert tuple(out.columns) == SILVER_COLUMNS
    assert out.count() == 1


def test_silver_plan_stays_in_the_jvm(spark):
    from meterlake.operators.audit import audit_stamp
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/taxi_trips.parquet")
    out = enrich.silver_trips(audit_stamp(raw), spark.read.parquet(f"{folder}/taxi_zones.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(out, "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    import re

    assert len(re.findall(r"\*\(\d+\) BroadcastHashJoin", plan)) == 2
    assert "ReusedExchange" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_lookup_over_the_bound_is_joined_without_broadcast(spark):
    df = enrich.canonical_rename(trips(spark, trip(), trip(PULocationID=999)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = enrich.zone_enrich(df, zones(spark), max_broadcast_rows=1)
        plan = plan_text(out, "simple")
        assert "BroadcastHashJoin" not in plan
        assert out.count() == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

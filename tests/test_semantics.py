"""Orderings and cross-mart relations of the registered jobs over real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterlake import queries as q
from meterlake.operators import marts
from tests.conftest import data_dir


def ordered_values(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_daily_mart_newest_date_then_largest_revenue(spark, folder):
    rows = ordered_values(q.daily_revenue_by_zone(spark, folder), "pickup_date", "total_revenue")
    keys = [(-d.toordinal(), -r) for d, r in rows]
    assert keys == sorted(keys)


def test_hourly_and_trend_ascending(spark, folder):
    hours = [h for (h,) in ordered_values(q.hourly_demand(spark, folder), "pickup_hour")]
    assert hours == sorted(hours)
    dates = [d for (d,) in ordered_values(q.daily_trend(spark, folder), "pickup_date")]
    assert dates == sorted(dates)


def test_routes_busiest_first_and_ranks_in_order(spark, folder):
    trips = [t for (t,) in ordered_values(q.route_summary(spark, folder), "total_trips")]
    assert trips == sorted(trips, reverse=True)
    ranked = ordered_values(q.top_routes_ranked(spark, folder), "rank", "total_trips")
    assert [r for r, _ in ranked] == list(range(1, 11))
    assert [t for _, t in ranked] == sorted((t for _, t in ranked), reverse=True)


def test_mart_totals_differ_by_their_zone_filters(spark, folder):
    silver = q.silver_frame(spark, folder)
    hourly = marts.hourly_performance(silver).agg(F.sum("total_trips")).first()[0]
    daily = marts.daily_revenue_by_zone(silver).agg(F.sum("total_trips")).first()[0]
    routes = marts.route_summary(silver).agg(F.sum("total_trips")).first()[0]
    assert hourly == silver.count()
    assert hourly >= daily >= routes
    assert daily == silver.where("pickup_zone IS NOT NULL").count()
    assert routes == silver.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL").count()


def test_ids_sharing_a_zone_name_merge_in_the_marts(spark):
    from tests.rows import trip, trips, zones
    from meterlake.operators import enrich
    from meterlake.operators.audit import audit_stamp

    shared = [(56, "Queens", "Corona", "Boro Zone"), (57, "Queens", "Corona", "Boro Zone"), (1, "EWR", "Newark Airport", "EWR")]
    raw = trips(spark, trip(PULocationID=56, DOLocationID=1), trip(PULocationID=57, DOLocationID=1))
    silver = enrich.silver_trips(audit_stamp(raw, source_file="drop.parquet"), zones(spark, shared))
    assert [tuple(r) for r in marts.route_summary(silver).select("pickup_zone", "total_trips").collect()] == [("Corona", 2)]
    assert marts.daily_revenue_by_zone(silver).first().total_trips == 2

"""Top-k reports, headline figures and dashboard pages."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.operators import reports

DAILY = "pickup_date date, pickup_borough string, pickup_zone string, total_trips bigint, total_revenue double, total_passengers bigint, avg_fare double"
HOURLY = "pickup_hour int, total_trips bigint, avg_duration_minutes double, avg_distance_miles double, avg_speed_mph double"
ROUTES = "pickup_zone string, dropoff_zone string, total_trips bigint, avg_distance double, avg_fare double"
SUMMARY = "dq_date date, dq_fail_reason string, invalid_records bigint, valid_records bigint"

D1, D2 = date(2024, 1, 15), date(2024, 1, 16)


def daily(spark, rows):
    return spark.createDataFrame(rows, DAILY)


def hourly(spark, rows):
    return spark.createDataFrame(rows, HOURLY)


def routes(spark, rows):
    return spark.createDataFrame(rows, ROUTES)


def test_top_revenue_ties_broken_by_keys(spark):
    df = daily(
        spark,
        [
            (D2, "B", "z", 1, 100.0, 1, 1.0),
            (D1, "B", "z", 1, 100.0, 1, 1.0),
            (D1, "A", "z", 1, 100.0, 1, 1.0),
            (D1, None, "z", 1, 100.0, 1, 1.0),
            (D1, "A", "y", 1, 99.999, 1, 1.0),
        ],
    )
    out = [(r.pickup_date, r.pickup_borough) for r in reports.top_revenue_zone_days(df, k=4).collect()]
    assert out == [(D1, "A"), (D1, "B"), (D1, None), (D2, "B")]


def test_top_revenue_rounds_half_away_from_zero(spark):
    df = daily(spark, [(D1, "A", "z", 1, 1.005, 1, 1.0), (D1, "A", "y", 1, 2.675, 1, 1.0)])
    assert sorted(r.total_revenue_usd for r in reports.top_revenue_zone_days(df).collect()) == [1.01, 2.68]


def test_fewer_rows_than_k(spark):
    assert reports.top_revenue_zone_days(daily(spark, [(D1, "A", "z", 1, 1.0, 1, 1.0)]), k=5).count() == 1


def test_slowest_hours_rank_by_rounded_speed_nan_after_numbers(spark):
    df = hourly(
        spark,
        [
            (1, 5, 10.0, 1.0, 12.34),
            (2, 5, 10.0, 1.0, 12.26),
            (3, 5, 10.0, 1.0, float("nan")),
            (4, 5, 10.0, 1.0, None),
            (5, 5, 10.0, 1.0, 30.0),
        ],
    )
    assert [r.pickup_hour for r in reports.slowest_hours(df).collect()] == [1, 2, 5, 3, 4]


def test_popular_routes_keep_unknown(spark):
    df = routes(spark, [("Unknown", "A", 9, 1.25, 10.005), ("A", "B", 3, 2.0, 5.0)])
    top = reports.popular_routes(df).first()
    assert (top.pickup_zone, top.avg_dist_miles, top.avg_fare_usd) == ("Unknown", 1.3, 10.01)


def test_top_routes_ranked_excludes_only_the_exact_sentinel(spark):
    df = routes(
        spark,
        [
            ("Unknown", "A", 50, 1.0, 1.0),
            ("A", "Unknown", 40, 1.0, 1.0),
            ("Unknown Sector", "A", 30, 1.0, 1.0),
            ("unknown", "A", 30, 1.0, 1.0),
            ("B", "C", 30, 1.0, 1.0),
        ],
    )
    out = [(r.rank, r.pickup_zone) for r in reports.top_routes_ranked(df).collect()]
    assert out == [(1, "B"), (2, "Unknown Sector"), (3, "unknown")]


def test_top_pickup_zones_sum_routes_and_filter_pickup_only(spark):
    df = routes(
        spark,
        [("A", "Unknown", 5, 1.0, 1.0), ("A", "B", 4, 1.0, 1.0), ("Unknown", "A", 100, 1.0, 1.0), ("B", "A", 9, 1.0, 1.0)],
    )
    assert [(r.pickup_zone, r.trips) for r in reports.top_pickup_zones(df).collect()] == [("A", 9), ("B", 9)]


@pytest.mark.parametrize("hour, label", [(0, "12 AM"), (1, "1 AM"), (11, "11 AM"), (12, "12 PM"), (13, "1 PM"), (23, "11 PM")])
def test_hour_labels(spark, hour, label):
    df = hourly(spark, [(hour, 1, 1.0, 1.0, 1.0)])
    assert reports.peak_hour(reports.hourly_demand(df)).first().hour_label == label


def test_peak_hour_earliest_wins_a_tie(spark):
    df = reports.hourly_demand(hourly(spark, [(9, 10, 1.0, 1.0, 1.0), (7, 10, 1.0, 1.0, 1.0), (8, 3, 1.0, 1.0, 1.0)]))
    assert reports.peak_hour(df).first().pickup_hour == 7
    flags = {r.pickup_hour: r.is_peak for r in reports.demand_page(df).collect()}
    assert flags == {7: True, 8: False, 9: False}


def test_peak_hour_of_nothing_is_no_row(spark):
    assert reports.peak_hour(reports.hourly_demand(hourly(spark, []))).count() == 0


def test_kpis_plain_and_weighted_means(spark):
    d = daily(spark, [(D1, "A", "z", 1, 10.0, 1, 10.0), (D1, "A", "y", 3, 60.0, 3, 20.0)])
    h = hourly(spark, [(1, 1, 10.0, 1.0, 1.0), (2, 3, 30.0, 1.0, 1.0)])
    plain = reports.overview_kpis(d, h).first()
    assert (plain.total_trips, plain.total_revenue, plain.average_fare, plain.average_duration_minutes) == (4, 70.0, 15.0, 20.0)
    weighted = reports.overview_kpis(d, h, weighted=True).first()
    assert (weighted.average_fare, weighted.average_duration_minutes) == (17.5, 25.0)


def test_kpis_are_zero_on_empty_marts(spark):
    row = reports.overview_kpis(daily(spark, []), hourly(spark, [])).first()
    assert tuple(row) == (0, 0.0, 0.0, 0.0)


def test_overview_page_without_trend_is_one_headline_row(spark):
    kpis = reports.overview_kpis(daily(spark, []), hourly(spark, []))
    out = reports.overview_page(kpis, reports.daily_trend(daily(spark, []))).collect()
    assert [tuple(r) for r in out] == [(None, None, None, 0, 0.0, 0.0, 0.0)]


def test_overview_page_repeats_headline_on_each_trend_row(spark):
    d = daily(spark, [(D2, "A", "z", 1, 10.0, 1, 10.0), (D1, "A", "y", 3, 60.0, 3, 20.0)])
    kpis = reports.overview_kpis(d, hourly(spark, [(1, 1, 10.0, 1.0, 1.0)]))
    out = reports.overview_page(kpis, reports.daily_trend(d)).collect()
    assert [r.pickup_date for r in out] == [D1, D2]
    assert {r.kpi_total_trips for r in out} == {4}


def test_daily_trend_by_day(spark):
    d = daily(spark, [(D1, "A", "z", 1, 10.0, 1, 10.0), (D1, "A", "y", 3, 60.0, 3, 20.0), (D2, "B", "x", 2, 5.0, 2, 2.5)])
    assert [tuple(r) for r in reports.daily_trend(d, by_day=True).collect()] == [(D1, 70.0, 4), (D2, 5.0, 2)]
    assert reports.daily_trend(d).count() == 3


def test_dq_health_counts_valid_once_per_row(spark):
    s = spark.createDataFrame([(D1, "a", 2, 10), (D1, "b", 3, 10), (D2, None, None, 5)], SUMMARY)
    assert tuple(reports.dq_health(s).first()) == (25, 5, 16.67)


def test_dq_health_can_count_each_dates_valid_rows_once(spark):
    s = spark.createDataFrame([(D1, "a", 2, 10), (D1, "b", 3, 10), (D2, None, None, 5)], SUMMARY)
    assert tuple(reports.dq_health(s, valid_once=True).first()) == (15, 5, 25.0)


def test_dq_health_null_when_a_side_is_missing(spark):
    s = spark.createDataFrame([(D2, None, None, 5)], SUMMARY)
    assert tuple(reports.dq_health(s).first()) == (5, None, None)


def test_locations_page_sections(spark):
    df = routes(spark, [("A", "B", 5, 1.0, 1.0), ("B", "A", 3, 1.0, 1.0)])
    out = [tuple(r) for r in reports.locations_page(df).orderBy("section", "rank").collect()]
    assert out == [
        ("top_pickups", 1, "A", None, 5),
        ("top_pickups", 2, "B", None, 3),
        ("top_routes", 1, "A", "B", 5),
        ("top_routes", 2, "B", "A", 3),
    ]


def test_top_k_plans_as_take_ordered(spark):
    from tests.rows import plan_text

    df = routes(spark, [("A", "B", 5, 1.0, 1.0)]).where(F.lit(True))
    assert "TakeOrderedAndProject" in plan_text(reports.popular_routes(df), "simple")

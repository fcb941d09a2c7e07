"""The borough mart, the dashboard table and the request forecast gap against plain Python."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from meterlake import queries
from meterlake.operators import monitoring, reports
from tests.conftest import data_dir


def test_boroughs_count_both_ends_of_each_trip(spark, scratch):
    silver = queries.silver_frame(spark, data_dir("sf0.001")).select("pickup_borough", "dropoff_borough", "total_amount").collect()
    rows = {r.borough: r for r in queries.borough_breakdown(spark, data_dir("sf0.001"), scratch).collect()}
    starts, ends = Counter(r.pickup_borough for r in silver), Counter(r.dropoff_borough for r in silver)
    assert set(rows) == set(starts) | set(ends)
    for name, row in rows.items():
        assert (row.pickups, row.dropoffs) == (starts[name], ends[name])
        assert row.total_revenue == pytest.approx(sum(r.total_amount for r in silver if r.pickup_borough == name))
        assert row.pickup_share_pct == pytest.approx(100 * starts[name] / len(silver))


def test_dashboard_holds_all_sections(spark):
    folder = data_dir("sf0.001")
    marts = queries.daily_revenue_by_zone(spark, folder), queries.hourly_performance(spark, folder), queries.route_summary(spark, folder)
    rows = reports.dashboard(*marts).collect()
    sections = Counter(r.section for r in rows)
    assert sections == {"summary": 1, "daily_trend": marts[0].count(), "demand": marts[1].count(), "top_pickups": 10, "top_routes": 10}
    kpis = queries.overview_kpis(spark, folder).first()
    summary = next(r for r in rows if r.section == "summary")
    assert summary.total_trips == kpis.total_trips and summary.total_revenue == pytest.approx(kpis.total_revenue)
    assert sorted(r["rank"] for r in rows if r.section == "top_pickups") == list(range(1, 11))
    assert all(r.total_trips is not None for r in rows)


def test_forecast_gap_compares_with_four_weeks_before(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    seen = [("/a", week, 10) for week in range(5)] + [("/b", week, 40) for week in range(4)] + [("/a", 5, 90)]
    rows, n = [], 0
    for handler, week, times in seen:
        for k in range(times):
            n += 1
            rows.append((n, start + timedelta(weeks=week, seconds=k), handler))
    rows.append(rows[0])  # delivered twice
    found = monitoring.volume_forecast_gap(spark.createDataFrame(rows, "request_id long, ts timestamp, handler string")).collect()
    got = {(r.handler, int((r.hour_start.replace(tzinfo=timezone.utc) - start).days / 7)): (r.requests, r.expected, r.gap, r.unusual) for r in found}
    assert got == {
        ("/a", 4): (10, 10.0, 0.0, False),
        ("/a", 5): (90, 10.0, 80.0, True),
        ("/b", 4): (0, 40.0, -40.0, True),
        ("/b", 5): (0, 30.0, -30.0, True),
    }

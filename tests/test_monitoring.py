"""Gauge health and request windows on small hand-made logs, checked by brute force."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from meterlake.operators import monitoring as mon

UTC = timezone.utc
T0 = datetime(2024, 1, 1, 12, 0, 0, tzinfo=UTC)
SAMPLES = "ts timestamp, job string, instance string, metric string, value double"
REQUESTS = "request_id bigint, ts timestamp, method string, handler string, status_code int, duration_seconds double, instance string"


def samples(spark, rows):
    return spark.createDataFrame(rows, SAMPLES)


def test_latest_gauge_ignores_arrival_order_and_takes_larger_on_tie(spark):
    rows = [
        (T0 + timedelta(hours=2), "silver_transform", "a", "silver_invalid_rows", 5.0),
        (T0, "silver_transform", "a", "silver_invalid_rows", 9.0),
        (T0 + timedelta(hours=2), "silver_transform", "a", "silver_invalid_rows", 7.0),
        (T0 + timedelta(hours=2), "silver_transform", "a", "silver_invalid_rows", 7.0),
        (T0, "silver_transform", "b", "silver_invalid_rows", 1.0),
    ]
    out = {r.instance: (r.ts, r.value) for r in mon.stage_gauge_latest(samples(spark, rows)).collect()}
    assert out["a"][1] == 7.0 and out["b"][1] == 1.0


def test_alert_limits_are_strict_and_nan_never_alerts(spark):
    rows = [
        (T0, "silver_transform", "a", "silver_invalid_rate_pct", 10.0),
        (T0, "silver_transform", "a", "silver_invalid_rate_pct", 10.5),
        (T0, "silver_transform", "a", "silver_invalid_rate_pct", 10.5),
        (T0, "silver_transform", "a", "silver_invalid_rate_pct", float("nan")),
        (T0, "silver_transform", "a", "silver_duration_seconds", 3600.0),
        (T0, "silver_transform", "a", "silver_duration_seconds", 3600.5),
        (T0, "gold_aggregation", "a", "gold_duration_seconds", 99999.0),
    ]
    out = sorted((r.alert, r.value) for r in mon.threshold_alerts(samples(spark, rows)).collect())
    assert out == [("PipelineStageTooSlow", 3600.5), ("SilverHighDQFailureRate", 10.5)]


@pytest.mark.parametrize(
    "metric, value, band",
    [
        ("silver_invalid_rate_pct", 4.99, "green"),
        ("silver_invalid_rate_pct", 5.0, "yellow"),
        ("silver_invalid_rate_pct", 9.99, "yellow"),
        ("silver_invalid_rate_pct", 10.0, "red"),
        ("silver_invalid_rate_pct", float("nan"), None),
        ("silver_invalid_rows", 999.0, "green"),
        ("silver_invalid_rows", 1000.0, "red"),
    ],
)
def test_severity_bands(spark, metric, value, band):
    latest = mon.stage_gauge_latest(samples(spark, [(T0, "silver_transform", "a", metric, value)]))
    assert mon.severity_bands(latest).first().band == band


def test_health_board_leaves_missing_gauges_null(spark):
    rows = [
        (T0, "bronze_ingestion", "a", "bronze_rows_written", 100.0),
        (T0, "silver_transform", "a", "silver_invalid_rate_pct", 6.0),
        (T0, "silver_transform", "b", "silver_invalid_rows", 2000.0),
    ]
    board = {r.instance: r for r in mon.stage_health_board(mon.stage_gauge_latest(samples(spark, rows))).collect()}
    assert board["a"].bronze_rows_written == 100.0 and board["a"].gold_duration_seconds is None
    assert (board["a"].rate_band, board["a"].invalid_rows_band) == ("yellow", None)
    assert (board["b"].rate_band, board["b"].invalid_rows_band) == (None, "red")


# Made-up request log for the tests: ids, routes and timings are invented.
def request_log(seed=3, n=400, span_s=1800):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = T0 + timedelta(seconds=rng.uniform(0, span_s))
        status = rng.choice([200, 200, 200, 304, 404, 500, 503])
        duration = None if i % 37 == 0 else round(rng.expovariate(2.0), 6)
        rows.append((i, ts, "GET", rng.choice(["/api/overview", "/api/demand"]), status, duration, "api-a"))
    rows += rows[:20]
    rows.append((9999, T0 + timedelta(seconds=15 * 40), "GET", "/health", 200, 0.5, "api-b"))
    return rows


def windows_of(ts, size_s, slide_s):
    epoch = ts.timestamp()
    last = math.floor(epoch / slide_s) * slide_s
    start = last
    while start > epoch - size_s:
        yield start
        start -= slide_s


def brute(rows, size_s, slide_s, key):
    unique = {r[0]: r for r in rows}.values()
    groups: dict = {}
    for r in unique:
        for start in windows_of(r[1], size_s, slide_s):
            groups.setdefault((start, *key(r)), []).append(r)
    return groups


def test_request_rate_matches_brute_force(spark):
    rows = request_log()
    got = {
        (r.window_start.replace(tzinfo=UTC).timestamp(), r.method, r.handler, r.status_code): (r.requests, r.rate_per_sec)
        for r in mon.request_rate(spark.createDataFrame(rows, REQUESTS)).collect()
    }
    want = {k: (len(v), len(v) / 60) for k, v in brute(rows, 60, 15, lambda r: (r[2], r[3], r[4])).items()}
    assert got == want


def test_window_bounds_are_half_open(spark):
    rows = [(1, T0, "GET", "/x", 200, 0.1, "a")]
    starts = sorted(r.window_start for r in mon.request_rate(spark.createDataFrame(rows, REQUESTS)).collect())
    assert [s.replace(tzinfo=UTC) for s in starts] == [T0 - timedelta(seconds=s) for s in (45, 30, 15, 0)]


def test_error_rate_matches_brute_force(spark):
    rows = request_log()
    got = {
        r.window_start.replace(tzinfo=UTC).timestamp(): (r.requests, r.errors, r.error_rate_pct)
        for r in mon.error_rate(spark.createDataFrame(rows, REQUESTS)).collect()
    }
    want = {}
    for (start,), v in brute(rows, 300, 15, lambda r: ()).items():
        errors = sum(1 for r in v if 500 <= r[4] <= 599)
        want[start] = (len(v), errors, 100.0 * errors / len(v))
    assert got == want


def interpolated(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def timed_groups(rows):
    timed = [r for r in rows if r[5] is not None]
    return {k[0]: [r[5] for r in v] for k, v in brute(timed, 300, 15, lambda r: ()).items()}


def test_exact_quantiles_match_brute_force(spark):
    rows = request_log()
    groups = timed_groups(rows)
    df = spark.createDataFrame(rows, REQUESTS)
    out = mon.latency_quantiles(df, exact=True).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[r.window_start.replace(tzinfo=UTC).timestamp()]
        assert r.requests == len(values)
        assert r.p50_seconds == pytest.approx(interpolated(values, 0.5))
        assert r.p95_seconds == pytest.approx(interpolated(values, 0.95))


def test_approx_quantiles_are_window_values_within_rank_error(spark):
    rows = request_log(n=1500)
    groups = timed_groups(rows)
    for r in mon.latency_quantiles(spark.createDataFrame(rows, REQUESTS), exact=False).collect():
        values = sorted(groups[r.window_start.replace(tzinfo=UTC).timestamp()])
        n = len(values)
        for q, est in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be one of the window's durations"
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert any(lo <= k <= hi for k in ranks)


QUANTILE_ROWS = "window_start timestamp, window_end timestamp, requests bigint, p50_seconds double, p95_seconds double"


def quantile_rows(spark, start, p95s):
    rows = []
    for i, p in enumerate(p95s):
        s = start + timedelta(seconds=15 * i)
        if p is not None:
            rows.append((s, s + timedelta(minutes=5), 10, 0.1, p))
    return spark.createDataFrame(rows, QUANTILE_ROWS)


def test_breach_needs_five_minutes_of_window_ends(spark):
    held = mon.sustained_latency_breach(quantile_rows(spark, T0, [3.0] * 21)).collect()
    assert len(held) == 1 and held[0].windows == 21
    assert held[0].fired_at.replace(tzinfo=UTC) == T0 + timedelta(minutes=5) + timedelta(minutes=5)
    assert mon.sustained_latency_breach(quantile_rows(spark, T0, [3.0] * 20)).count() == 0


def test_breach_is_broken_by_a_gap_or_a_low_window(spark):
    p95s = [3.0] * 15 + [1.0] + [3.0] * 15 + [None] + [3.0] * 25
    out = mon.sustained_latency_breach(quantile_rows(spark, T0, p95s)).collect()
    assert [r.windows for r in out] == [25]


def test_breach_across_midnight_and_whole_days(spark):
    start = datetime(2024, 1, 1, 23, 50, tzinfo=UTC)
    steps = 2 * 5760 + 100
    out = mon.sustained_latency_breach(quantile_rows(spark, start, [2.5] * steps + [1.0] + [4.0] * 30)).collect()
    out = sorted(out, key=lambda r: r.breach_start)
    assert [r.windows for r in out] == [steps, 30]
    assert out[0].peak_p95_seconds == 2.5 and out[1].peak_p95_seconds == 4.0


def test_latency_by_route_matches_brute_force(spark):
    rows = request_log()
    timed = [r for r in rows if r[5] is not None]
    groups = {(k[0], k[1]): [r[5] for r in v] for k, v in brute(timed, 300, 15, lambda r: (r[3],)).items()}
    out = mon.latency_by_route(spark.createDataFrame(rows, REQUESTS)).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r.window_start.replace(tzinfo=UTC).timestamp(), r.handler)]
        assert r.requests == len(values)
        assert r.p95_seconds == pytest.approx(interpolated(values, 0.95))


def test_window_counts_combine_map_side_before_the_shuffle(spark):
    from tests.rows import plan_text

    plan = plan_text(mon.request_rate(spark.createDataFrame(request_log(n=20), REQUESTS)), "simple")
    agg_lines = [line for line in plan.splitlines() if "HashAggregate" in line]
    assert any("partial_count" in line for line in agg_lines)


def test_alert_metric_filter_reaches_the_scan(spark):
    from tests.conftest import data_dir
    from tests.rows import plan_text

    metrics = spark.read.parquet(f"{data_dir('sf0.001')}/stage_metrics.parquet")
    plan = plan_text(mon.threshold_alerts(metrics))
    assert "In(metric, [silver_duration_seconds,silver_invalid_rate_pct])" in plan


def test_requests_are_counted_before_windows_are_expanded(spark):
    from tests.rows import plan_text

    df = spark.createDataFrame(request_log(), REQUESTS)
    for report in (mon.request_rate(df), mon.error_rate(df)):
        plan = plan_text(report, "simple")
        assert "SortAggregate" not in plan
        # Plans read from the result down: the expansion stands above the counts per slice.
        assert plan.index("Expand") < plan.rindex("HashAggregate")


def timeline_brute(rows):
    """Each push joins the latest bronze push at or before it, per instance."""
    gauges = {"bronze_ingestion": "bronze_duration_seconds", "silver_transform": "silver_duration_seconds", "gold_aggregation": "gold_duration_seconds"}
    pushes = {}
    for ts, job, inst, metric, value in rows:
        if gauges.get(job) == metric:
            key = (inst, job, ts)
            pushes[key] = max(pushes.get(key, value), value)
    runs = {}
    for (inst, job, ts), dur in pushes.items():
        starts = [t for (i, j, t) in pushes if i == inst and j == "bronze_ingestion" and t <= ts]
        start = max(starts) if starts else None
        runs.setdefault((inst, start), {})[job] = max(runs.get((inst, start), {}).get(job, (ts, dur)), (ts, dur))
    return runs


def test_stage_run_timeline_matches_brute_force(spark):
    day = datetime(2024, 1, 1, 23, 50, tzinfo=UTC)
    rows = []

    def push(at, job, metric, value, inst="a"):
        rows.append((at, job, inst, metric, value))

    # A run across midnight, a run whose gold failed, a run whose silver failed,
    # a day with no bronze push of its own, and a late-arriving copy.
    push(day, "bronze_ingestion", "bronze_duration_seconds", 30.0)
    push(day, "bronze_ingestion", "bronze_rows_written", 100.0)
    push(day + timedelta(minutes=15), "silver_transform", "silver_duration_seconds", 50.0)
    push(day + timedelta(minutes=20), "gold_aggregation", "gold_duration_seconds", 70.0)
    push(day + timedelta(hours=3), "bronze_ingestion", "bronze_duration_seconds", 31.0)
    push(day + timedelta(hours=3, minutes=2), "silver_transform", "silver_duration_seconds", 51.0)
    push(day + timedelta(hours=5), "bronze_ingestion", "bronze_duration_seconds", 32.0)
    push(day + timedelta(days=2), "silver_transform", "silver_duration_seconds", 52.0)
    push(day + timedelta(hours=5), "bronze_ingestion", "bronze_duration_seconds", 32.0)
    push(day + timedelta(minutes=1), "bronze_ingestion", "bronze_duration_seconds", 33.0, inst="b")
    out = mon.stage_run_timeline(spark.createDataFrame(rows, SAMPLES)).collect()
    want = timeline_brute(rows)
    assert len(out) == len(want)
    for r in out:
        start = r.run_start.replace(tzinfo=UTC) if r.run_start else None
        stages = want[(r.instance, start)]
        assert r.bronze_duration_seconds == stages.get("bronze_ingestion", (None, None))[1]
        assert r.silver_duration_seconds == stages.get("silver_transform", (None, None))[1]
        assert r.gold_duration_seconds == stages.get("gold_aggregation", (None, None))[1]
        assert r.stages_pushed == len(stages)
    stops = sorted((r.instance, r.stopped_before or "") for r in out)
    assert stops == [("a", ""), ("a", "gold"), ("a", "gold"), ("b", "silver")]



def test_stage_duration_trend_matches_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for i in range(120):
        at = T0 + timedelta(hours=rng.uniform(0, 24 * 40))
        rows.append((at, "silver_transform", rng.choice(["a", "b"]), "silver_duration_seconds", round(rng.uniform(10, 500), 3)))
    rows.append((T0 + timedelta(days=7), "silver_transform", "a", "silver_duration_seconds", 1.0))
    rows.append((T0, "silver_transform", "a", "silver_duration_seconds", 2.0))
    out = mon.stage_duration_trend(spark.createDataFrame(rows, SAMPLES)).collect()
    pushes = {}
    for ts, job, inst, metric, value in rows:
        pushes[(inst, ts)] = max(pushes.get((inst, ts), value), value)
    assert len(out) == len(pushes)
    for r in out:
        at = r.ts.replace(tzinfo=UTC)
        window = [v for (inst, ts), v in pushes.items() if inst == r.instance and at - timedelta(days=7) <= ts <= at]
        assert r.runs == len(window)
        assert r.median_seconds == pytest.approx(interpolated(window, 0.5))

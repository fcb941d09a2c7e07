"""Health metrics over stage gauges and API request logs.

Gauges: latest value per series, threshold alerts, colour bands and a
one-row-per-deployment board. Requests: sliding-window rates, error
percentages and latency quantiles, plus sustained-breach episodes.

Sliding windows start at multiples of the slide since the epoch (UTC), so
they are independent of the session time zone. Every windowed aggregate is
a Spark ``window`` grouping: each row is expanded into the windows that hold
it inside the task, and counts and sketches are combined map-side before the
shuffle, so a busy window never sends its raw rows to one reducer.
Repeated deliveries of a request are removed first by a shuffle on the
request id, which spreads evenly whatever the traffic shape.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.labels import band
from meterlake.operators.quantiles import exact_quantiles
from meterlake.session import materialize

# --- stage gauges -----------------------------------------------------------

SERIES = ("job", "instance", "metric")


def stage_gauge_latest(samples: DataFrame) -> DataFrame:
    """Per (job, instance, metric): ts and value of the newest sample.

    File order does not matter; exact repeats are one sample; on equal
    times the larger value wins (the max of the (ts, value) pair).
    """
    latest = samples.groupBy(*SERIES).agg(F.max(F.struct("ts", "value")).alias("latest"))
    return latest.select(*SERIES, F.col("latest.ts").alias("ts"), F.col("latest.value").alias("value"))


@dataclass(frozen=True)
class AlertRule:
    """A gauge sample above ``limit`` (strictly) raises ``alert``."""

    alert: str
    metric: str
    limit: float


# Alert rules of the pipeline: name, gauge and strict upper limit.
ALERT_RULES: tuple[AlertRule, ...] = (
    AlertRule("SilverHighDQFailureRate", "silver_invalid_rate_pct", 10.0),
    AlertRule("PipelineStageTooSlow", "silver_duration_seconds", 3600.0),
)


def threshold_alerts(samples: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES) -> DataFrame:
    """Distinct samples that break a rule, with the rule's alert name; NaN never alerts.

    The metric filter reaches the scan, and repeats are removed only among
    the breaking samples.
    """
    alert = F.lit(None).cast("string")
    for rule in reversed(rules):
        breaks = (F.col("metric") == rule.metric) & (F.col("value") > rule.limit)
        alert = F.when(breaks, F.lit(rule.alert)).otherwise(alert)
    candidates = samples.where(F.col("metric").isin([r.metric for r in rules]) & ~F.isnan("value"))
    flagged = candidates.withColumn("alert", alert).where(F.col("alert").isNotNull())
    return flagged.select("alert", "job", "instance", "metric", "ts", "value").distinct()


# Dashboard colour steps per gauge: colour below the first step, then (lower bound, colour).
GAUGE_BANDS: dict[str, tuple[str, tuple[tuple[float, str], ...]]] = {
    "silver_invalid_rate_pct": ("green", ((5.0, "yellow"), (10.0, "red"))),
    "silver_invalid_rows": ("green", ((1000.0, "red"),)),
}

# API error-rate colour steps, in percent.
ERROR_RATE_BANDS: tuple[str, tuple[tuple[float, str], ...]] = ("green", ((1.0, "yellow"), (5.0, "red")))


def gauge_band(metric: str, value: Column) -> Column:
    """Colour of a value of ``metric`` by its dashboard steps."""
    base, steps = GAUGE_BANDS[metric]
    return band(value, base, steps)


def severity_bands(latest: DataFrame) -> DataFrame:
    """Colour of the latest quality gauges (invalid rate and invalid rows)."""
    colour = F.lit(None).cast("string")
    for metric in GAUGE_BANDS:
        colour = F.when(F.col("metric") == metric, gauge_band(metric, F.col("value"))).otherwise(colour)
    return latest.where(F.col("metric").isin(list(GAUGE_BANDS))).select(
        "job", "instance", "metric", "value", colour.alias("band")
    )


# Gauges shown on the health board, one column each.
BOARD_GAUGES: tuple[str, ...] = (
    "bronze_duration_seconds",
    "silver_duration_seconds",
    "gold_duration_seconds",
    "bronze_rows_written",
    "silver_valid_rows",
    "gold_daily_summary_rows",
    "silver_invalid_rows",
    "silver_invalid_rate_pct",
)


# Stage job -> its duration gauge, in run order.
STAGE_DURATIONS: tuple[tuple[str, str], ...] = (
    ("bronze_ingestion", "bronze_duration_seconds"),
    ("silver_transform", "silver_duration_seconds"),
    ("gold_aggregation", "gold_duration_seconds"),
)


def stage_pushes(samples: DataFrame) -> DataFrame:
    """One row per stage push: ``instance, job, ts, duration`` from the stage's own duration gauge."""
    own_gauge = reduce(
        lambda a, b: a | b, [(F.col("job") == job) & (F.col("metric") == gauge) for job, gauge in STAGE_DURATIONS]
    )
    return samples.where(own_gauge).groupBy("instance", "job", "ts").agg(F.max("value").alias("duration"))


def stage_duration_trend(samples: DataFrame, days: int = 7) -> DataFrame:
    """Each stage push with the median and count of its stage's durations over the last ``days`` days.

    The look-back is [ts - days, ts] for the same deployment and stage. Rows
    are placed in buckets of ``days`` days, each also copied into the next
    bucket, so every look-back lies inside one bucket of two spans' pushes:
    a window partition never holds more than that, whatever the history.
    """
    span_s = int(days) * 86400
    home = F.floor(F.unix_seconds("ts") / F.lit(span_s)).cast("bigint")
    spread = (
        stage_pushes(samples)
        .withColumns({"home": home, "t_us": F.unix_micros("ts")})
        .withColumn("bucket", F.explode(F.array(F.col("home"), F.col("home") + 1)))
    )
    back = Window.partitionBy("instance", "job", "bucket").orderBy("t_us").rangeBetween(-span_s * 1_000_000, 0)
    rolled = spread.select(
        "instance",
        "job",
        "ts",
        "home",
        "bucket",
        F.col("duration").alias("duration_seconds"),
        F.percentile("duration", 0.5).over(back).alias("median_seconds"),
        F.count(F.lit(1)).over(back).alias("runs"),
    )
    return rolled.where(F.col("bucket") == F.col("home")).drop("home", "bucket")


def stage_run_timeline(samples: DataFrame) -> DataFrame:
    """One row per deployment and run: each stage's duration and push time, and where it stopped.

    A run starts with a bronze push; a later push of the same deployment
    belongs to the run of the latest bronze push at or before it (an as-of
    match on push time, so arrival order does not matter). That look-back
    runs per deployment and day, and a push with no bronze push earlier that
    day takes the last one of the days before, carried over a table of one
    row per deployment and day. ``stopped_before`` names the first stage that
    pushed nothing (a failed stage pushes nothing, nor do the stages after it).
    """
    bronze_job = STAGE_DURATIONS[0][0]
    pushes = stage_pushes(samples)
    is_bronze = F.col("job") == F.lit(bronze_job)
    marked = pushes.withColumns(
        {
            "day": F.floor(F.unix_seconds("ts") / F.lit(86400)).cast("bigint"),
            "bronze_ts": F.when(is_bronze, F.col("ts")),
            "bronze_first": F.when(is_bronze, F.lit(0)).otherwise(F.lit(1)),
        }
    )
    same_day = (
        Window.partitionBy("instance", "day")
        .orderBy("ts", "bronze_first")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = marked.withColumn("run_start", F.max("bronze_ts").over(same_day))
    day_last = marked.where(is_bronze).groupBy("instance", "day").agg(F.max("ts").alias("last_bronze"))
    before = Window.partitionBy("instance").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        marked.select("instance", "day")
        .distinct()
        .join(day_last, ["instance", "day"], "left")
        .withColumn("carried_start", F.max("last_bronze").over(before))
        .select("instance", "day", "carried_start")
    )
    runs = local.join(carried, ["instance", "day"], "left").withColumn(
        "run_start", F.coalesce(F.col("run_start"), F.col("carried_start"))
    )

    def latest(job: str) -> Column:
        return F.max(F.when(F.col("job") == job, F.struct("ts", "duration")))

    per_run = runs.groupBy("instance", "run_start").agg(
        *[latest(job)["duration"].alias(gauge) for job, gauge in STAGE_DURATIONS],
        latest(STAGE_DURATIONS[1][0])["ts"].alias("silver_pushed_at"),
        latest(STAGE_DURATIONS[2][0])["ts"].alias("gold_pushed_at"),
        F.count_distinct("job").cast("int").alias("stages_pushed"),
    )
    stopped = (
        F.when(F.col("bronze_duration_seconds").isNull(), F.lit("bronze"))
        .when(F.col("silver_pushed_at").isNull(), F.lit("silver"))
        .when(F.col("gold_pushed_at").isNull(), F.lit("gold"))
    )
    return per_run.withColumn("stopped_before", stopped)


def stage_health_board(latest: DataFrame) -> DataFrame:
    """One row per instance: the latest value of each board gauge and two colour bands.

    A gauge never pushed for an instance is null, and so is its band.
    """
    per_gauge = [
        F.max(F.when(F.col("metric") == g, F.struct("ts", "value")))["value"].alias(g) for g in BOARD_GAUGES
    ]
    board = latest.groupBy("instance").agg(*per_gauge)
    return board.withColumns(
        {
            "rate_band": gauge_band("silver_invalid_rate_pct", F.col("silver_invalid_rate_pct")),
            "invalid_rows_band": gauge_band("silver_invalid_rows", F.col("silver_invalid_rows")),
        }
    )


# --- API requests -----------------------------------------------------------


def unique_requests(requests: DataFrame, *columns: str, key: str = "request_id") -> DataFrame:
    """The given columns once per request id; repeated deliveries are whole-row copies.

    Grouping by the few columns a report needs keeps the aggregate hash-based, texts included.
    """
    return requests.select(key, *columns).distinct()


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def with_window(df: DataFrame, size_s: int, slide_s: int, ts: str = "ts") -> DataFrame:
    """Each row once per sliding window ``[start, start + size)`` that holds it."""
    return df.withColumn("window", F.window(ts, _seconds(size_s), _seconds(slide_s)))


def with_slice(df: DataFrame, size_s: int, slide_s: int, ts: str = "ts") -> DataFrame:
    """Each row with the start of its ``slice``, the longest span that no sliding window cuts."""
    return df.withColumn("slice", F.window(ts, _seconds(math.gcd(int(size_s), int(slide_s)))).start)


def _window_bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def request_rate(
    requests: DataFrame,
    size_s: int = 60,
    slide_s: int = 15,
    labels: Sequence[str] = ("method", "handler", "status_code"),
) -> DataFrame:
    """Requests and requests per second per sliding window and label set.

    Requests are counted per slice first; only the counts are then copied into the windows that hold the slice.
    """
    slices = with_slice(unique_requests(requests, "ts", *labels), size_s, slide_s)
    slices = slices.groupBy("slice", *labels).agg(F.count(F.lit(1)).alias("requests"))
    counted = (
        with_window(slices, size_s, slide_s, "slice").groupBy("window", *labels).agg(F.sum("requests").alias("requests"))
    )
    return counted.select(
        *_window_bounds(),
        *labels,
        "requests",
        (F.col("requests") / F.lit(float(size_s))).alias("rate_per_sec"),
    )


def error_rate(requests: DataFrame, size_s: int = 300, slide_s: int = 15) -> DataFrame:
    """All requests, 5xx responses and their percentage per sliding window, counted per slice first."""
    is_error = F.col("status_code").between(500, 599)
    slices = with_slice(unique_requests(requests, "ts", "status_code"), size_s, slide_s).groupBy("slice")
    slices = slices.agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("errors"))
    counted = (
        with_window(slices, size_s, slide_s, "slice")
        .groupBy("window")
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    )
    pct = F.col("errors").cast("double") * F.lit(100.0) / F.col("requests").cast("double")
    return counted.select(*_window_bounds(), "requests", "errors", pct.alias("error_rate_pct"))


def api_error_bands(rates: DataFrame) -> DataFrame:
    """Colour of each window's error percentage."""
    base, steps = ERROR_RATE_BANDS
    return rates.select(
        "window_start", "window_end", "error_rate_pct", band(F.col("error_rate_pct"), base, steps).alias("band")
    )


def volume_forecast_gap(requests: DataFrame, weeks: int = 4, deviations: float = 3.0) -> DataFrame:
    """Requests per route and UTC hour against the mean of the same hour in the weeks before.

    A gap is unusual beyond about ``deviations`` standard deviations of a count. Each
    hour's count is also handed to the hours it predicts, so silent routes keep their
    rows and one grouped sum does the comparison. Hours without ``weeks`` of history
    before them are left out.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600)
    counts = unique_requests(requests, "ts", "handler").groupBy("handler", hour.alias("hour")).agg(F.count(F.lit(1)).alias("c"))
    counts = materialize(counts.where("hour is not null"))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    ahead = F.explode(F.array(*[F.struct(F.lit(k * 168).alias("hours"), F.lit(k == 0).alias("own")) for k in range(weeks + 1)]))
    given = counts.select("handler", "hour", "c", ahead.alias("to"))
    hours = given.groupBy("handler", (F.col("hour") + F.col("to.hours")).alias("hour")).agg(
        F.sum(F.when(F.col("to.own"), F.col("c")).otherwise(0)).alias("requests"),
        (F.sum(F.when(F.col("to.own"), 0).otherwise(F.col("c"))) / F.lit(float(weeks))).alias("expected"),
    )
    hours = hours.where(F.col("hour").between((span["first"] or 0) + weeks * 168, span["last"] or 0))
    gap = F.col("requests") - F.col("expected")
    limit = F.greatest("expected", F.lit(1.0)) * deviations**2
    return hours.select("handler", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "requests", "expected", gap.alias("gap"), (gap * gap > limit).alias("unusual"))


QUANTILES = (0.5, 0.95)


def _sliding_quantiles(requests: DataFrame, size_s: int, slide_s: int, labels: Sequence[str] = ()) -> DataFrame:
    """Exact QUANTILES of the durations per sliding window and label set."""
    timed = unique_requests(requests, "ts", "duration_seconds", *labels)
    width = F.expr(f"INTERVAL {math.gcd(int(size_s), int(slide_s))} SECONDS")
    bounds = ["window_start", "window_end"]

    def widen(counts: DataFrame) -> DataFrame:
        return with_window(counts, size_s, slide_s, "slice").select(*_window_bounds(), *labels, "range", "c", "held")

    def narrow(windows: DataFrame) -> DataFrame:
        return windows.withColumn("slice", F.explode(F.sequence("window_start", F.col("window_end") - width, width)))

    return exact_quantiles(
        with_slice(timed, size_s, slide_s), [*bounds, *labels], "duration_seconds", QUANTILES, ["slice", *labels], widen, narrow
    )


def latency_quantiles(
    requests: DataFrame,
    size_s: int = 300,
    slide_s: int = 15,
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Median and 95th-percentile duration per sliding window, over non-null durations.

    ``exact`` interpolates linearly at position ``1 + q (n - 1)`` of the
    sorted durations (see :func:`meterlake.operators.quantiles.exact_quantiles`,
    which never holds a window's durations together). Otherwise ``percentile_approx`` returns a duration of the
    window whose rank is within ``n / accuracy`` of ``q n``, from a sketch of
    bounded size that merges map-side.
    """
    if exact:
        grouped = _sliding_quantiles(requests, size_s, slide_s).withColumnRenamed("n", "requests")
    else:
        timed = unique_requests(requests, "ts", "duration_seconds").where(F.col("duration_seconds").isNotNull())
        windowed = with_window(timed, size_s, slide_s).select(*_window_bounds(), "duration_seconds")
        qs = F.array(*[F.lit(q) for q in QUANTILES])
        grouped = windowed.groupBy("window_start", "window_end").agg(
            F.count(F.lit(1)).alias("requests"),
            F.percentile_approx(F.col("duration_seconds"), qs, accuracy).alias("q"),
        )
    return grouped.select(
        "window_start",
        "window_end",
        "requests",
        F.col("q")[0].cast("double").alias("p50_seconds"),
        F.col("q")[1].cast("double").alias("p95_seconds"),
    )


def latency_by_route(
    requests: DataFrame,
    size_s: int = 300,
    slide_s: int = 15,
) -> DataFrame:
    """Exact median and 95th-percentile duration per sliding window and route (handler).

    Shows which route drives a slow period. Routes compare exactly as
    received; the quantiles are those of :func:`latency_quantiles`.
    """
    keys = ["window_start", "window_end", "handler"]
    grouped = _sliding_quantiles(requests, size_s, slide_s, ["handler"])
    return grouped.select(
        *keys,
        F.col("n").alias("requests"),
        F.col("q")[0].cast("double").alias("p50_seconds"),
        F.col("q")[1].cast("double").alias("p95_seconds"),
    )


def sustained_latency_breach(
    quantiles: DataFrame,
    limit_s: float = 2.0,
    hold_s: int = 300,
    slide_s: int = 15,
) -> DataFrame:
    """Episodes where p95 latency stayed above ``limit_s`` for at least ``hold_s``.

    An episode is a maximal run of breaching windows whose starts follow at
    ``slide_s`` steps. Runs are found without a global sort: a window starts
    a run when the window one step earlier does not breach (an anti join),
    and every breaching window takes the latest run start at or before it.
    That look-back runs per day, whose windows are bounded by the day's
    steps; a run that began on an earlier day takes the last start of the
    days before, carried over a table of one row per day.
    """
    step = F.floor(F.unix_seconds(F.col("window_start")) / F.lit(slide_s)).cast("bigint")
    steps_per_day = 86400 // slide_s
    # The breaching windows are read by several branches below: compute them once.
    hot = materialize(
        quantiles.where(F.col("p95_seconds") > limit_s).select(step.alias("step"), "window_end", "p95_seconds")
    )
    earlier = hot.select((F.col("step") + 1).alias("step"))
    starts = hot.join(earlier, "step", "left_anti").select("step", F.lit(True).alias("is_start"))
    marked = (
        hot.join(starts, "step", "left")
        .withColumn("day", F.floor(F.col("step") / F.lit(steps_per_day)).cast("bigint"))
        .withColumn("start_mark", F.when(F.col("is_start"), F.col("step")))
    )
    same_day = Window.partitionBy("day").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = marked.withColumn("run_start", F.max("start_mark").over(same_day))
    day_last_start = starts.groupBy(
        F.floor(F.col("step") / F.lit(steps_per_day)).cast("bigint").alias("day")
    ).agg(F.max("step").alias("last_start"))
    # One row per day with breaching windows: the last run start of the days before it.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        marked.select("day")
        .distinct()
        .join(day_last_start, "day", "left")
        .withColumn("carried_start", F.max("last_start").over(before))
        .select("day", "carried_start")
    )
    runs = local.join(carried, "day", "left").withColumn(
        "run_start", F.coalesce(F.col("run_start"), F.col("carried_start"))
    )
    episodes = runs.groupBy("run_start").agg(
        F.min("window_end").alias("breach_start"),
        F.max("window_end").alias("breach_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("p95_seconds").alias("peak_p95_seconds"),
    )
    held = F.unix_micros(F.col("breach_end")) - F.unix_micros(F.col("breach_start")) >= F.lit(hold_s * 1_000_000)
    return episodes.where(held).select(
        "breach_start",
        "breach_end",
        "windows",
        "peak_p95_seconds",
        (F.col("breach_start") + F.expr(f"INTERVAL {int(hold_s)} SECONDS")).alias("fired_at"),
    )

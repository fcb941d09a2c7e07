"""Ready-made jobs over a folder of source tables, one function per report or table.

Each function takes a session and the folder holding the source tables
(``taxi_trips``, ``taxi_zones``, ``api_requests``, ``stage_metrics``, one
Parquet file or folder each) and returns a DataFrame. Jobs that store a
table (silver, marts) write it under a lake root, by default a new folder
under the cluster's shared checkpoint folder, and return the stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import anomalies, demand, enrich, marts, monitoring, quality, reports
from meterlake.operators.audit import RunStamp, audit_stamp
from meterlake.schema import GOLD_BOROUGHS, GOLD_DAILY_REVENUE, GOLD_DQ_SUMMARY, GOLD_HOURLY, GOLD_ROUTES, SILVER_TRIPS
from meterlake.session import materialize, run_dir, shared_dir
from meterlake.sources.lake import Lake
from meterlake.streaming import gauges as gauge_stream
from meterlake.streaming import requests as request_stream


@dataclass(frozen=True)
class SourceTables:
    """The source tables of one folder, each read as a plain Parquet scan."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Where table ``name`` lives in the folder."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def file_name(self, name: str) -> str:
        """The last path segment of table ``name``."""
        return self.path(name).rsplit("/", 1)[-1]

    def stream_path(self, name: str) -> str:
        """A pattern that finds table ``name`` for a file stream, be it one file or a folder of files."""
        return f"{self.path(name)[:-1]}[t]"

    def read(self, name: str) -> DataFrame:
        """Table ``name`` as a Parquet scan."""
        return self.spark.read.parquet(self.path(name))

    def trips(self) -> DataFrame:
        """Raw trip records."""
        return self.read("taxi_trips")

    def zones(self) -> DataFrame:
        """The zone lookup."""
        return self.read("taxi_zones")

    def requests(self) -> DataFrame:
        """API request log."""
        return self.read("api_requests")

    def stage_metrics(self) -> DataFrame:
        """Stage gauge samples."""
        return self.read("stage_metrics")


def _lake(spark: SparkSession, lake_root: str | None, purpose: str) -> Lake:
    return Lake(spark, lake_root or run_dir(spark, purpose))


def _stamp(ingested_at: datetime | None, batch_id: str | None) -> RunStamp:
    if ingested_at is None:
        return RunStamp(batch_id=batch_id or "")
    return RunStamp(ingested_at=ingested_at, batch_id=batch_id or "")


# --- quality split ----------------------------------------------------------


def trip_rule_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw trip with its verdict (true, false or null) and first failing rule."""
    return quality.rule_verdict(SourceTables(spark, source_dir).trips())


def valid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips that pass all seven rules, unchanged."""
    return quality.valid_rows(SourceTables(spark, source_dir).trips())


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with a false rule, labelled with the first one."""
    return quality.rejected_rows(SourceTables(spark, source_dir).trips())


def unclassified_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with no false rule but an undecidable one."""
    return quality.unclassified_rows(SourceTables(spark, source_dir).trips())


def trip_quality_split_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-valid raw trip, undecidable ones with a ``null_<column>`` reason."""
    return quality.strict_rejects(SourceTables(spark, source_dir).trips())


def trip_anomaly_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips whose distance, duration or charge is far from the median of their pickup zone."""
    return anomalies.trip_anomalies(valid_trips(spark, source_dir))


def zone_demand_forecast(spark: SparkSession, source_dir: str, start: datetime = datetime(2024, 3, 25)) -> DataFrame:
    """Next week's pickups per zone and hour, beside those that took place."""
    return demand.zone_demand_forecast(valid_trips(spark, source_dir), start)


def dq_reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected trips per reason, largest first."""
    return quality.reason_breakdown(rejected_trips(spark, source_dir))


def dq_run_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Input, valid, rejected and unclassified counts of one split, with the rejected rate."""
    return quality.run_stats(SourceTables(spark, source_dir).trips())


# --- silver building blocks -------------------------------------------------


def audit_stamp_trips(
    spark: SparkSession, source_dir: str, ingested_at: datetime | None = None, batch_id: str | None = None
) -> DataFrame:
    """Raw trips with ingestion time, source file name and batch id."""
    return audit_stamp(SourceTables(spark, source_dir).trips(), _stamp(ingested_at, batch_id))


def canonical_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips under canonical snake_case names."""
    return enrich.canonical_rename(SourceTables(spark, source_dir).trips())


def trip_time_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with duration, pickup date, hour and weekday."""
    return enrich.trip_time_attributes(SourceTables(spark, source_dir).trips())


def zone_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renamed trips with pickup and dropoff zone, borough and service zone."""
    tables = SourceTables(spark, source_dir)
    return enrich.zone_enrich(enrich.canonical_rename(tables.trips()), tables.zones())


def _stamped_trips(tables: SourceTables, stamp: RunStamp, lineage: bool) -> DataFrame:
    """Raw trips with audit columns; per-row file names only when ``lineage`` is kept.

    Jobs that only aggregate never read the scan's file metadata: the file
    name is then the table's own, a literal that Catalyst prunes away.
    """
    source = None if lineage else tables.file_name("taxi_trips")
    return audit_stamp(tables.trips(), stamp, source_file=source)


def silver_frame(
    spark: SparkSession,
    source_dir: str,
    ingested_at: datetime | None = None,
    batch_id: str | None = None,
    lineage: bool = False,
) -> DataFrame:
    """The silver rows computed from the source tables, not stored."""
    tables = SourceTables(spark, source_dir)
    stamped = _stamped_trips(tables, _stamp(ingested_at, batch_id), lineage)
    return enrich.silver_trips(stamped, tables.zones())


def silver_trips(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    ingested_at: datetime | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Store the silver table, replacing the previous one, and return its rows.

    Without a lake root the table lies in the session's shared folder, the same one for every call.
    """
    lake = Lake(spark, lake_root or f"{shared_dir(spark).rstrip('/')}/lake")
    lake.overwrite(silver_frame(spark, source_dir, ingested_at, batch_id, lineage=True), *SILVER_TRIPS)
    return lake.read(*SILVER_TRIPS)


# --- marts ------------------------------------------------------------------


def _stored(spark: SparkSession, mart: DataFrame, location: tuple[str, str], lake_root: str | None) -> DataFrame:
    lake = _lake(spark, lake_root, "gold")
    lake.overwrite(mart, *location)
    return lake.read(*location)


def daily_revenue_by_zone(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store the daily revenue mart and return it, newest date and largest revenue first."""
    mart = marts.daily_revenue_by_zone(silver_frame(spark, source_dir), ordered=False)
    stored = _stored(spark, mart, GOLD_DAILY_REVENUE, lake_root)
    return stored.orderBy(F.desc("pickup_date"), F.desc("total_revenue"))


def hourly_performance(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store the hourly mart and return it by hour."""
    mart = marts.hourly_performance(silver_frame(spark, source_dir), ordered=False)
    return _stored(spark, mart, GOLD_HOURLY, lake_root).orderBy("pickup_hour")


def route_summary(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store the route mart and return it, busiest route first."""
    mart = marts.route_summary(silver_frame(spark, source_dir), ordered=False)
    return _stored(spark, mart, GOLD_ROUTES, lake_root).orderBy(F.desc("total_trips"))


def dq_valid_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows per pickup date."""
    return marts.dq_valid_daily(silver_frame(spark, source_dir))


def _quarantine(spark: SparkSession, source_dir: str, ingested_at: datetime | None) -> DataFrame:
    stamped = _stamped_trips(SourceTables(spark, source_dir), _stamp(ingested_at, None), lineage=False)
    return quality.rejected_rows(stamped)


def dq_invalid_daily(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None) -> DataFrame:
    """Rejected trips per ingestion date (UTC) and reason."""
    return marts.dq_invalid_daily(_quarantine(spark, source_dir, ingested_at))


def dq_summary_frame(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None) -> DataFrame:
    """The data-quality mart computed from the source tables, not stored."""
    silver = silver_frame(spark, source_dir, ingested_at)
    return marts.dq_summary(marts.dq_invalid_daily(_quarantine(spark, source_dir, ingested_at)), marts.dq_valid_daily(silver))


def dq_summary(
    spark: SparkSession, source_dir: str, ingested_at: datetime | None = None, lake_root: str | None = None
) -> DataFrame:
    """Store the data-quality mart (rejects by ingestion date beside valid rows by pickup date)."""
    return _stored(spark, dq_summary_frame(spark, source_dir, ingested_at), GOLD_DQ_SUMMARY, lake_root)


def dq_summary_by_pickup_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data-quality mart with rejects dated by their pickup reading."""
    invalid = marts.dq_invalid_by_pickup_date(_quarantine(spark, source_dir, None))
    return marts.dq_summary(invalid, marts.dq_valid_daily(silver_frame(spark, source_dir)))


def dq_health(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None) -> DataFrame:
    """Total valid, total invalid and the failure rate over the data-quality mart."""
    return reports.dq_health(dq_summary_frame(spark, source_dir, ingested_at))


def dq_health_valid_once(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None) -> DataFrame:
    """The quality health figures with each date's valid count added once, not once per reason."""
    return reports.dq_health(dq_summary_frame(spark, source_dir, ingested_at), valid_once=True)


# --- reports and pages --------------------------------------------------------
# These take a folder of source tables, or a Lake whose stored marts they then serve without reading trips.


def _materialized(df: DataFrame) -> DataFrame:
    """A small mart used more than once, checkpointed to the shared folder (lineage cut)."""
    return materialize(df)


def _mart(spark: SparkSession, source: str | Lake, table: tuple[str, str], build, reused: bool) -> DataFrame:
    """A mart as stored in a lake, or built from the source tables."""
    if isinstance(source, Lake):
        return source.read(*table)
    mart = build(silver_frame(spark, source), ordered=False)
    return _materialized(mart) if reused else mart


def _daily(spark: SparkSession, source: str | Lake, reused: bool = False) -> DataFrame:
    return _mart(spark, source, GOLD_DAILY_REVENUE, marts.daily_revenue_by_zone, reused)


def _hourly(spark: SparkSession, source: str | Lake, reused: bool = False) -> DataFrame:
    return _mart(spark, source, GOLD_HOURLY, marts.hourly_performance, reused)


def _routes(spark: SparkSession, source: str | Lake, reused: bool = False) -> DataFrame:
    return _mart(spark, source, GOLD_ROUTES, marts.route_summary, reused)


def _daily_and_hourly(spark: SparkSession, source: str | Lake) -> tuple[DataFrame, DataFrame]:
    """Both marts; without a lake they come from one pass over the trips."""
    if isinstance(source, Lake):
        return _daily(spark, source), _hourly(spark, source)
    rollup = materialize(marts.trip_rollup(silver_frame(spark, source)))
    return marts.daily_revenue_from_rollup(rollup), marts.hourly_from_rollup(rollup)


def overview_kpis(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """Headline figures; means are plain means of the marts' group means."""
    return reports.overview_kpis(*_daily_and_hourly(spark, source_dir))


def overview_kpis_weighted(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """Headline figures with trip-weighted mean fare and duration."""
    return reports.overview_kpis(*_daily_and_hourly(spark, source_dir), weighted=True)


def daily_trend(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """Revenue and trips per zone-day, by date."""
    return reports.daily_trend(_daily(spark, source_dir))


def daily_trend_by_day(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """Revenue and trips summed per pickup date."""
    return reports.daily_trend(_daily(spark, source_dir), by_day=True)


def hourly_demand(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """Trips, duration and speed per hour."""
    return reports.hourly_demand(_hourly(spark, source_dir))


def top_revenue_zone_days(spark: SparkSession, source_dir: str | Lake, k: int = 5) -> DataFrame:
    """The k zone-days with the most revenue."""
    return reports.top_revenue_zone_days(_daily(spark, source_dir), k)


def slowest_hours(spark: SparkSession, source_dir: str | Lake, k: int = 5) -> DataFrame:
    """The k hours with the lowest rounded speed."""
    return reports.slowest_hours(_hourly(spark, source_dir), k)


def popular_routes(spark: SparkSession, source_dir: str | Lake, k: int = 5) -> DataFrame:
    """The k busiest routes with rounded distance and fare."""
    return reports.popular_routes(_routes(spark, source_dir), k)


def top_routes_ranked(spark: SparkSession, source_dir: str | Lake, k: int = 10) -> DataFrame:
    """The k busiest routes between known zones, ranked."""
    return reports.top_routes_ranked(_routes(spark, source_dir), k)


def top_pickup_zones(spark: SparkSession, source_dir: str | Lake, k: int = 10) -> DataFrame:
    """The k pickup zones with the most trips over their routes."""
    return reports.top_pickup_zones(_routes(spark, source_dir), k)


def peak_hour(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """The busiest hour with its 12-hour clock label."""
    return reports.peak_hour(reports.hourly_demand(_hourly(spark, source_dir)))


def demand_page(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """Every hour's demand with clock label and peak flag."""
    return reports.demand_page(reports.hourly_demand(_hourly(spark, source_dir, reused=True)))


def locations_page(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """Top routes and top pickup zones, ranked, in one result."""
    return reports.locations_page(_routes(spark, source_dir, reused=True))


def overview_page(spark: SparkSession, source_dir: str | Lake) -> DataFrame:
    """Headline figures beside the per zone-day revenue trend."""
    daily, hourly = _daily_and_hourly(spark, source_dir)
    kpis = _materialized(reports.overview_kpis(daily, hourly))
    return reports.overview_page(kpis, reports.daily_trend(daily))


# --- monitoring -------------------------------------------------------------


def stage_gauge_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest sample of every gauge series."""
    return monitoring.stage_gauge_latest(SourceTables(spark, source_dir).stage_metrics())


def threshold_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gauge samples that break an alert limit."""
    return monitoring.threshold_alerts(SourceTables(spark, source_dir).stage_metrics())


def severity_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Colour bands of the latest quality gauges."""
    return monitoring.severity_bands(stage_gauge_latest(spark, source_dir))


def stage_health_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """One health row per deployment."""
    return monitoring.stage_health_board(stage_gauge_latest(spark, source_dir))


def stage_run_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per deployment and run: stage durations, push times and the stage where it stopped."""
    return monitoring.stage_run_timeline(SourceTables(spark, source_dir).stage_metrics())


def stage_duration_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stage push with its stage's median duration over the preceding seven days."""
    return monitoring.stage_duration_trend(SourceTables(spark, source_dir).stage_metrics())


def request_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per second over one-minute windows sliding by 15 s."""
    return monitoring.request_rate(SourceTables(spark, source_dir).requests())


def latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact p50 and p95 latency over five-minute windows sliding by 15 s."""
    return monitoring.latency_quantiles(SourceTables(spark, source_dir).requests(), exact=True)


def latency_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-estimated p50 and p95 latency over five-minute windows."""
    return monitoring.latency_quantiles(SourceTables(spark, source_dir).requests(), exact=False)


def request_latency_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact p50 and p95 latency per route over five-minute windows sliding by 15 s."""
    return monitoring.latency_by_route(SourceTables(spark, source_dir).requests())


def error_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of 5xx responses over five-minute windows."""
    return monitoring.error_rate(SourceTables(spark, source_dir).requests())


def api_error_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Colour band of each five-minute error rate."""
    return monitoring.api_error_bands(error_rate(spark, source_dir))


def sustained_latency_breach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes of p95 latency above 2 s held for five minutes or more."""
    return monitoring.sustained_latency_breach(latency_quantiles(spark, source_dir))


# --- streams ------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, work_root: str | None, purpose: str) -> tuple[str, str]:
    root = work_root or run_dir(spark, purpose)
    return f"{root}/result", f"{root}/_checkpoint"


def _request_stream(spark: SparkSession, source_dir: str, metric: str, work_root: str | None, allowance: str):
    tables = SourceTables(spark, source_dir)
    sink, checkpoint = _stream_dirs(spark, work_root, metric)
    return request_stream.maintain(
        spark,
        metric,
        tables.stream_path("api_requests"),
        tables.requests().schema,
        sink,
        checkpoint,
        allowance,
    )


def request_rate_stream(
    spark: SparkSession, source_dir: str, work_root: str | None = None, allowance: str = "6 hours"
) -> DataFrame:
    """Per-minute request rates maintained from the request stream."""
    return _request_stream(spark, source_dir, "request_rate", work_root, allowance)


def error_rate_stream(
    spark: SparkSession, source_dir: str, work_root: str | None = None, allowance: str = "6 hours"
) -> DataFrame:
    """Five-minute error rates maintained from the request stream."""
    return _request_stream(spark, source_dir, "error_rate", work_root, allowance)


def latency_quantiles_stream(
    spark: SparkSession, source_dir: str, work_root: str | None = None, allowance: str = "6 hours"
) -> DataFrame:
    """Sketch-estimated five-minute latency quantiles maintained from the request stream."""
    return _request_stream(spark, source_dir, "latency_quantiles", work_root, allowance)


def stage_gauge_latest_stream(spark: SparkSession, source_dir: str, work_root: str | None = None) -> DataFrame:
    """The newest sample of every gauge series, maintained from the sample stream."""
    tables = SourceTables(spark, source_dir)
    sink, checkpoint = _stream_dirs(spark, work_root, "gauge_latest")
    return gauge_stream.maintain_gauge_latest(
        spark, tables.stream_path("stage_metrics"), tables.stage_metrics().schema, sink, checkpoint
    )


def request_volume_forecast_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each route's requests per hour against the same hour of the previous four weeks."""
    return monitoring.volume_forecast_gap(SourceTables(spark, source_dir).requests())


# --- stored layers ------------------------------------------------------------


def borough_breakdown(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Pickups, dropoffs and revenue per borough, stored as a gold table and read back."""
    lake = _lake(spark, lake_root, "boroughs")
    lake.overwrite(marts.borough_breakdown(silver_frame(spark, source_dir)), *GOLD_BOROUGHS)
    return lake.read(*GOLD_BOROUGHS)


def quarantine_store(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    mode: str = "overwrite",
    strict: bool = False,
    ingested_at: datetime | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Store the rejected trips (stamped, with reason) as the quarantine table and return it.

    The table is written on every run, also when nothing is rejected.
    """
    from meterlake.schema import QUARANTINE_TRIPS

    lake = _lake(spark, lake_root, "quarantine")
    stamped = audit_stamp(SourceTables(spark, source_dir).trips(), _stamp(ingested_at, batch_id))
    lake.write(quality.quarantine_rows(stamped, strict=strict), *QUARANTINE_TRIPS, mode=mode)
    return lake.read(*QUARANTINE_TRIPS)

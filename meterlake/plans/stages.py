"""The daily layered job: bronze ingestion, silver quality split, gold marts.

Stages share only stored tables, read through one :class:`Lake`. Each stage
runs a fixed, small number of write actions over its input and counts rows
during those writes, so no stage evaluates its input more than it writes.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import marts, quality, reports
from meterlake.operators.audit import RunStamp, audit_stamp
from meterlake.operators.enrich import silver_trips
from meterlake.plans.metrics import push_gauges
from meterlake.session import materialize
from meterlake.schema import (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    GOLD_DAILY_REVENUE,
    GOLD_DQ_SUMMARY,
    GOLD_HOURLY,
    GOLD_ROUTES,
    LOADED_FILES,
    QUARANTINE_TRIPS,
    RUN_TABLES,
    SERVING_TABLES,
    SILVER_TRIPS,
    ZONE_COLUMNS,
)
from meterlake.sources.deliveries import current_trips, load_trip_files
from meterlake.sources.files import scan_trip_files, scan_zone_csv
from meterlake.sources.jdbc import JdbcTarget, write_mart
from meterlake.sources.lake import Lake, UnknownRunError, written
from meterlake.streaming.ingest import ingest_trip_files

log = logging.getLogger(__name__)


def _name(table: tuple[str, str]) -> str:
    return "/".join(table)


@dataclass
class StageReport:
    """What a stage wrote, plus any figures it measured."""

    tables: list[tuple[str, int]]
    figures: dict[str, float] = field(default_factory=dict)

    def frame(self, spark: SparkSession) -> DataFrame:
        """The written tables as ``table_name, rows_written`` rows."""
        return written(spark, self.tables)


# --- bronze -----------------------------------------------------------------


def bronze_stage(
    spark: SparkSession,
    lake: Lake,
    raw_folder: str,
    zone_csv: str,
    mode: str = "overwrite",
    stamp: RunStamp | None = None,
    incremental: bool = False,
    instance: str | None = None,
) -> StageReport:
    """Load raw trip files and the zone CSV, stamp lineage, store both bronze tables.

    With ``incremental`` only deliveries not loaded before are added (see
    :mod:`meterlake.sources.deliveries`), by the file stream if one writes the
    table; otherwise every file is loaded in ``mode``. Zones are small and
    always replaced in full when incremental.
    """
    started = time.monotonic()
    stamp = stamp or RunStamp()
    zone_mode = "overwrite" if incremental else mode
    if incremental and lake.is_streamed(*BRONZE_TRIPS):
        trips_written = ingest_trip_files(spark, lake, raw_folder, stamp)
    elif incremental or mode == "overwrite":
        trips_written = load_trip_files(spark, lake, raw_folder, stamp, replace=not incremental)
    else:
        trips_written = lake.write(audit_stamp(scan_trip_files(spark, raw_folder), stamp), *BRONZE_TRIPS, mode=mode)
    zones = audit_stamp(scan_zone_csv(spark, zone_csv), stamp)
    zones_written = lake.write(zones, *BRONZE_ZONES, mode=zone_mode)
    elapsed = time.monotonic() - started
    push_gauges(
        lake,
        "bronze_ingestion",
        {"bronze_rows_written": trips_written, "bronze_duration_seconds": elapsed},
        instance,
    )
    return StageReport([(_name(BRONZE_TRIPS), trips_written), (_name(BRONZE_ZONES), zones_written)])


# --- silver -----------------------------------------------------------------


def silver_stage(
    spark: SparkSession,
    lake: Lake,
    mode: str = "overwrite",
    strict: bool = False,
    rules: Sequence[quality.Rule] = quality.TRIP_RULES,
    instance: str | None = None,
) -> StageReport:
    """Split bronze trips by the rules, store the quarantine (always) and the silver table.

    Of a file that was delivered more than once only the latest delivery counts.
    The split counts (total, valid, rejected, unclassified) are observed
    during the quarantine write, so they cost no extra pass. Unclassified
    rows go to neither table unless ``strict`` quarantines them.
    """
    started = time.monotonic()
    bronze = current_trips(lake)
    zones = lake.read(*BRONZE_ZONES).select(*ZONE_COLUMNS)
    split = Observation("silver_split")
    observed = bronze.observe(split, *quality.split_counts(rules))
    rejected_written = lake.write(quality.quarantine_rows(observed, rules, strict), *QUARANTINE_TRIPS, mode=mode)
    counts = {k: int(v or 0) for k, v in split.get.items()}
    silver_written = lake.write(silver_trips(bronze, zones, rules), *SILVER_TRIPS, mode=mode)
    total = counts.get("total_records", 0)
    rate = (rejected_written / total * 100.0) if total else 0.0
    figures = {**{k: float(v) for k, v in counts.items()}, "invalid_rate_pct": rate}
    log.info("silver split: %s", figures)
    push_gauges(
        lake,
        "silver_transform",
        {
            "silver_valid_rows": counts.get("valid_records", 0),
            "silver_invalid_rows": rejected_written,
            "silver_invalid_rate_pct": rate,
            "silver_duration_seconds": time.monotonic() - started,
        },
        instance,
    )
    return StageReport(
        [(_name(QUARANTINE_TRIPS), rejected_written), (_name(SILVER_TRIPS), silver_written)],
        figures,
    )


# --- gold -------------------------------------------------------------------


def build_marts(silver: DataFrame, quarantine: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """The four gold marts, unordered, keyed by their lake location.

    Silver is scanned once into :func:`meterlake.operators.marts.trip_rollup`,
    which is checkpointed to the shared folder (cutting lineage, and
    surviving lost executors) and re-aggregated into each mart.
    """
    rollup = materialize(marts.trip_rollup(silver))
    return {
        GOLD_DAILY_REVENUE: marts.daily_revenue_from_rollup(rollup),
        GOLD_HOURLY: marts.hourly_from_rollup(rollup),
        GOLD_ROUTES: marts.routes_from_rollup(rollup),
        GOLD_DQ_SUMMARY: marts.dq_summary(marts.dq_invalid_daily(quarantine), marts.valid_daily_from_rollup(rollup)),
    }


def gold_stage(
    spark: SparkSession,
    lake: Lake,
    target: JdbcTarget | None = None,
    instance: str | None = None,
) -> StageReport:
    """Build and store the four marts; with a database, publish each stored mart too."""
    started = time.monotonic()
    silver = lake.read(*SILVER_TRIPS)
    quarantine = lake.read(*QUARANTINE_TRIPS)
    tables: list[tuple[str, int]] = []
    for location, mart in build_marts(silver, quarantine).items():
        tables.append((_name(location), lake.overwrite(mart, *location)))
        if target is not None:
            write_mart(lake.read(*location), target, SERVING_TABLES[location[1]])
    counts = dict(tables)
    push_gauges(
        lake,
        "gold_aggregation",
        {
            "gold_daily_summary_rows": counts[_name(GOLD_DAILY_REVENUE)],
            "gold_hourly_demand_rows": counts[_name(GOLD_HOURLY)],
            "gold_duration_seconds": time.monotonic() - started,
        },
        instance,
    )
    return StageReport(tables)


# --- the daily run ----------------------------------------------------------

STAGES = ("bronze", "silver", "gold")


def daily_layers(
    spark: SparkSession,
    lake: Lake,
    raw_folder: str,
    zone_csv: str,
    target: JdbcTarget | None = None,
    strict: bool = False,
    instance: str | None = None,
    stamp: RunStamp | None = None,
    rules: Sequence[quality.Rule] = quality.TRIP_RULES,
) -> list[tuple[str, str]]:
    """Run bronze, silver, gold in order, stopping at the first failed stage.

    Bronze takes only files not loaded before; silver and gold are rebuilt
    from the whole bronze table and overwritten, so a rerun after a failed
    or stopped run leaves the same tables as one clean run. When all stages
    succeed, the state of the lake is kept under the stamp's batch id
    (see :func:`rollback`).
    Returns ``(stage, status)`` with status succeeded, failed or not_run.
    """
    stamp = stamp or RunStamp()
    steps: list[Callable[[], StageReport]] = [
        lambda: bronze_stage(spark, lake, raw_folder, zone_csv, stamp=stamp, incremental=True, instance=instance),
        lambda: silver_stage(spark, lake, mode="overwrite", strict=strict, rules=rules, instance=instance),
        lambda: gold_stage(spark, lake, target, instance=instance),
    ]
    statuses: list[tuple[str, str]] = []
    failed = False
    for stage, step in zip(STAGES, steps):
        if failed:
            statuses.append((stage, "not_run"))
            continue
        try:
            step()
            statuses.append((stage, "succeeded"))
        except Exception:
            log.exception("stage %s failed", stage)
            statuses.append((stage, "failed"))
            failed = True
    if not failed:
        lake.mark_run(stamp.batch_id)
    return statuses


def rollback(spark: SparkSession, lake: Lake, batch_id: str) -> DataFrame:
    """Return all layers together to their state after an earlier successful run.

    One row per table with its rows before and after. Files loaded since that
    run are forgotten, so the next daily run loads them again. The stage gauges
    stay. An unknown batch id is an error and changes nothing.
    """

    def rows() -> dict[str, int]:
        return {_name(t): lake.read(*t).count() if lake.exists(*t) else 0 for t in RUN_TABLES}

    if batch_id not in lake.runs():
        raise UnknownRunError(batch_id)
    before = rows()
    lake.restore(batch_id, [*RUN_TABLES, LOADED_FILES])
    after = rows()
    return spark.createDataFrame([(t, n, after[t]) for t, n in before.items()], "table_name string, rows_before bigint, rows_after bigint")


def revenue_restatement(lake: Lake, before: str, after: str) -> DataFrame:
    """Figures of the daily revenue mart that changed between two runs, named by their batch ids.

    The figures are those stored at the time. An unknown batch id is an error.
    """
    return reports.revenue_changes(lake.read(*GOLD_DAILY_REVENUE, run=before), lake.read(*GOLD_DAILY_REVENUE, run=after))


def stage_statuses(spark: SparkSession, statuses: list[tuple[str, str]]) -> DataFrame:
    """The ``stage, status`` rows of a daily run as a DataFrame."""
    return spark.createDataFrame(statuses, "stage string, status string")


# --- validation and publishing ---------------------------------------------


def _as_lines(report: str, df: DataFrame) -> DataFrame:
    """Each row as ``report, position, line``: values joined by `` | ``, null as NULL."""
    plain = {c: F.call_function("format_number", F.col(c), F.lit("0.0#####")) if kind == "double" else F.col(c).cast("string") for c, kind in df.dtypes}
    values = [F.coalesce(text, F.lit("NULL")) for c, text in plain.items() if c != "position"]
    return df.select(
        F.lit(report).alias("report"),
        F.col("position").cast("int").alias("position"),
        F.concat_ws(" | ", *values).alias("line"),
    )


def gold_validation(spark: SparkSession, lake: Lake) -> DataFrame:
    """The four validation reports over the stored marts, one row per report line.

    Each report is small (top k or one row); ``position`` numbers its rows
    from 1 in report order.
    """
    daily = lake.read(*GOLD_DAILY_REVENUE)
    hourly = lake.read(*GOLD_HOURLY)
    routes = lake.read(*GOLD_ROUTES)
    summary = lake.read(*GOLD_DQ_SUMMARY)
    parts = [
        _as_lines("top_revenue_zone_days", reports.top_revenue_zone_days(daily, position="position")),
        _as_lines("slowest_hours", reports.slowest_hours(hourly, position="position")),
        _as_lines("popular_routes", reports.popular_routes(routes, position="position")),
        _as_lines("dq_health", reports.dq_health(summary).withColumn("position", F.lit(1))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_marts(spark: SparkSession, lake: Lake, target: JdbcTarget) -> DataFrame:
    """Replace each serving table by its stored mart; skip absent or empty marts.

    A stored mart is an aggregate, so counting it first is cheap.
    Status per mart: published (with its rows), skipped_missing,
    skipped_empty (serving table untouched) or failed; a failure does not
    stop the next mart.
    """
    results: list[tuple[str, str, int]] = []
    for folder, table in SERVING_TABLES.items():
        try:
            if not lake.exists("gold", folder):
                results.append((table, "skipped_missing", 0))
                continue
            mart = lake.read("gold", folder)
            rows = mart.count()
            if rows == 0:
                results.append((table, "skipped_empty", 0))
                continue
            write_mart(mart, target, table)
            results.append((table, "published", rows))
        except Exception:
            log.exception("publishing %s failed", table)
            results.append((table, "failed", 0))
    return spark.createDataFrame(results, "table_name string, status string, rows bigint")

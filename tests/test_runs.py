"""Runs of the lake: safe writes, returning to earlier runs, corrected files and files of different layouts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterlake.operators.audit import RunStamp
from meterlake.operators import reports
from meterlake.plans import stages
from meterlake.schema import BRONZE_TRIPS, GOLD_DAILY_REVENUE, GOLD_ROUTES, LOADED_FILES, QUARANTINE_TRIPS, RUN_TABLES, SILVER_TRIPS
from meterlake.sources.deliveries import current_trips, load_trip_files
from meterlake.sources.lake import Lake, UnknownRunError
from tests.rows import trip, trips


def deliver(df, folder, name):
    """Put ``df`` into the folder as one Parquet file of that name, in place of an older one."""
    made = os.path.join(tempfile.mkdtemp(prefix="delivery-"), "made")
    df.coalesce(1).write.parquet(made)
    shutil.copy(glob.glob(os.path.join(made, "*.parquet"))[0], os.path.join(folder, name))


@pytest.fixture()
def drop(spark, scratch):
    """A raw folder, a zone lookup and a lake."""
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    zones = os.path.join(scratch, "zones.csv")
    with open(zones, "w", encoding="utf-8") as fh:
        fh.write("LocationID,Borough,Zone,service_zone\n1,North,Harbour,Core Zone\n2,South,Mill,Core Zone\n")
    return Lake(spark, os.path.join(scratch, "lake")), raw, zones


def content(df):
    """The rows in an order of their own, as text so that NaN equals NaN."""
    return sorted(repr(tuple(row)) for row in df.collect())


class Stopped(RuntimeError):
    """The process died here."""


class DyingLake(Lake):
    """A lake whose writer dies after the rows are written and before readers see them."""

    def publish(self, changes, run=None):
        raise Stopped


def test_stopped_write_leaves_the_old_rows_readable(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), "gold", "t")
    with pytest.raises(Stopped):
        DyingLake(spark, scratch).overwrite(spark.range(9), "gold", "t")
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("bad row"))).alias("id"))
    with pytest.raises(PySparkException):
        lake.overwrite(failing, "gold", "t")
    assert content(lake.read("gold", "t")) == ["(0,)", "(1,)", "(2,)"]


def test_table_may_be_overwritten_from_itself_and_readers_keep_their_rows(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), "gold", "t")
    before = lake.read("gold", "t")
    lake.overwrite(lake.read("gold", "t").where("id > 0"), "gold", "t")
    assert content(lake.read("gold", "t")) == ["(1,)", "(2,)"] and before.count() == 3


def test_state_file_cut_short_is_passed_over(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), "gold", "t")
    with open(os.path.join(scratch, "_states", "00000000", "0000000002.json"), "w", encoding="utf-8") as fh:
        fh.write('{"gold/t": {"sch')
    assert lake.read("gold", "t").count() == 3
    lake.overwrite(spark.range(4), "gold", "t")
    assert lake.read("gold", "t").count() == 4


def test_states_go_on_over_many_folders(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), "gold", "t")
    for k in range(105):
        lake.mark_run(f"run/{k}")
    lake.overwrite(spark.range(4), "gold", "t")
    assert lake.read("gold", "t").count() == 4 and lake.read("gold", "t", run="run/3").count() == 3
    assert lake.runs() == [f"run/{k}" for k in range(105)]


def test_unused_folders_are_those_of_older_runs_only(spark, scratch):
    lake = Lake(spark, scratch)
    for rows in (1, 2, 3):
        lake.overwrite(spark.range(rows), "gold", "t")
        lake.mark_run(f"run{rows}")
    unused = lake.unused_folders(keep=2)
    assert [spark.read.parquet(folder).count() for folder in unused] == [1]
    assert len(lake.unused_folders(keep=1)) == 2
    with pytest.raises(ValueError):
        lake.unused_folders(keep=0)


def test_rollback_returns_all_tables_and_forgets_the_files(spark, drop):
    lake, raw, zones = drop
    stamps = [RunStamp(datetime(2024, 4, day, 6), f"run{day}") for day in (1, 2, 3)]
    kept = {}
    for day, stamp in enumerate(stamps):
        deliver(trips(spark, *[trip(PULocationID=1, trip_distance=1.0 + day), trip(trip_distance=-1.0)] * (day + 1)), raw, f"trips_{day}.parquet")
        assert {s for _, s in stages.daily_layers(spark, lake, raw, zones, stamp=stamp)} == {"succeeded"}
        if day == 0:
            kept = {table: content(lake.read(*table)) for table in RUN_TABLES}
        full = content(lake.read(*GOLD_ROUTES))
    with pytest.raises(UnknownRunError):
        stages.rollback(spark, lake, "run9")
    assert lake.read(*BRONZE_TRIPS).count() == 12
    report = {r.table_name: (r.rows_before, r.rows_after) for r in stages.rollback(spark, lake, "run1").collect()}
    assert len(report) == 8 and report["bronze/yellow_taxi"] == (12, 2) and report["quarantine/yellow_taxi"] == (6, 1)
    assert {table: content(lake.read(*table)) for table in RUN_TABLES} == kept
    stages.daily_layers(spark, lake, raw, zones)
    assert lake.read(*BRONZE_TRIPS).groupBy("source_file").count().orderBy("source_file").collect() == [
        ("trips_0.parquet", 2), ("trips_1.parquet", 4), ("trips_2.parquet", 6)
    ]
    assert content(lake.read(*GOLD_ROUTES)) == full
    assert content(lake.read(*GOLD_ROUTES, run="run3")) == full


def test_restated_revenue_lists_changed_zone_days_only(spark):
    names = "pickup_date date, pickup_borough string, pickup_zone string, total_trips bigint, total_revenue double"
    day, nan = date(2024, 1, 1), float("nan")
    before = [(day, None, "a", 1, 5.0), (day, "N", "b", 1, nan), (day, "N", "c", 2, 1.0), (day, "N", "d", 1, 1.0), (day, "N", "e", 1, nan), (None, None, None, 1, 1.0)]
    after = [(day, None, "a", 1, 5.0 + 1e-12), (day, "N", "b", 1, nan), (day, "N", "c", 3, 1.0), (day, "N", "e", 1, 1.0), (day, "N", "f", 1, 2.0), (None, None, None, 1, 2.0)]
    old, new = spark.createDataFrame(before, names), spark.createDataFrame(after, names)
    want = {(day, "N", "c", 2, 3, 1.0, 1.0), (day, "N", "d", 1, None, 1.0, None), (day, "N", "f", None, 1, None, 2.0), (None, None, None, 1, 1, 1.0, 2.0)}
    got = {tuple(r) for r in reports.revenue_changes(old, new).where("pickup_zone is null or pickup_zone != 'e'").collect()}
    assert got == want
    assert reports.revenue_changes(old, new).where("pickup_zone = 'e'").count() == 1
    swapped = {(*r[:3], r[4], r[3], r[6], r[5]) for r in reports.revenue_changes(new, old).collect() if r[2] != "e"}
    assert swapped == want


def test_silver_job_replaces_its_table(spark, scratch):
    from meterlake import queries
    from tests.conftest import data_dir

    first = queries.silver_trips(spark, data_dir("sf0.001"), lake_root=scratch, batch_id="one").count()
    stored = queries.silver_trips(spark, data_dir("sf0.001"), lake_root=scratch, batch_id="two")
    assert stored.count() == first and {r.batch_id for r in stored.select("batch_id").distinct().collect()} == {"two"}


def test_failed_run_is_not_restorable(spark, drop):
    lake, raw, _ = drop
    deliver(trips(spark, trip()), raw, "a.parquet")
    stages.daily_layers(spark, lake, raw, "/no/such/zones.csv", stamp=RunStamp(batch_id="broken"))
    assert lake.runs() == []


def test_corrected_file_replaces_its_first_delivery(spark, drop):
    lake, raw, zones = drop
    deliver(trips(spark, trip(total_amount=5.0, PULocationID=1)), raw, "a.parquet")
    deliver(trips(spark, trip(total_amount=7.0), trip(total_amount=7.0), trip(total_amount=-7.0)), raw, "b.parquet")
    # Runs on one day may share their time stamp; the order of loading counts.
    same = datetime(2024, 4, 1, 6)
    stages.daily_layers(spark, lake, raw, zones, stamp=RunStamp(same, "first"))
    deliver(trips(spark, trip(total_amount=8.0, PULocationID=1)), raw, "b.parquet")
    stages.daily_layers(spark, lake, raw, zones, stamp=RunStamp(same, "second"))
    assert lake.read(*BRONZE_TRIPS).groupBy("source_file", "batch_id").count().orderBy("source_file", "batch_id").collect() == [
        ("a.parquet", "first", 1), ("b.parquet", "first", 3), ("b.parquet", "second", 1)
    ]
    assert sorted(r.total_amount for r in lake.read(*SILVER_TRIPS).collect()) == [5.0, 8.0]
    assert lake.read(*QUARANTINE_TRIPS).count() == 0
    assert lake.read(*GOLD_DAILY_REVENUE).agg(F.sum("total_revenue")).first()[0] == 13.0
    marts = content(lake.read(*GOLD_DAILY_REVENUE))
    stages.daily_layers(spark, lake, raw, zones)
    assert lake.read(*BRONZE_TRIPS).count() == 5 and content(lake.read(*GOLD_DAILY_REVENUE)) == marts
    assert "_delivery" not in current_trips(lake).columns


def test_equal_names_in_other_folders_are_other_files(spark, drop):
    lake, raw, _ = drop
    for month in ("jan", "feb"):
        os.makedirs(os.path.join(raw, month))
        deliver(trips(spark, trip(extra=1.0)), os.path.join(raw, month), "trips [1] 100%.parquet")
    load_trip_files(spark, lake, raw)
    deliver(trips(spark, trip(extra=2.0)), os.path.join(raw, "feb"), "trips [1] 100%.parquet")
    assert load_trip_files(spark, lake, raw) == 1
    assert sorted(r.extra for r in current_trips(lake).collect()) == [1.0, 2.0]


def test_load_stopped_before_its_end_loses_and_repeats_nothing(spark, drop):
    lake, raw, _ = drop
    deliver(trips(spark, trip()), raw, "a.parquet")
    load_trip_files(spark, lake, raw)
    deliver(trips(spark, trip(), trip()), raw, "b.parquet")
    with pytest.raises(Stopped):
        load_trip_files(spark, DyingLake(spark, lake.root), raw)
    assert lake.read(*BRONZE_TRIPS).count() == 1
    assert load_trip_files(spark, lake, raw) == 2 and load_trip_files(spark, lake, raw) == 0
    assert lake.read(*BRONZE_TRIPS).count() == 3


def layouts(spark):
    """The same trips as files of three years would hold them."""
    rows = trips(spark, trip(extra=0.5), trip(passenger_count=None, trip_distance=float("nan")), trip(extra=-0.0))
    early = rows.drop("Airport_fee", "congestion_surcharge").withColumn("passenger_count", F.col("passenger_count").cast("double"))
    late = rows.withColumnRenamed("Airport_fee", "airport_fee").withColumn("VendorID", F.col("VendorID").cast("bigint"))
    return rows, {"early": early, "middle": rows, "late": late.withColumns({"curb_fee": F.lit(0.75), "A_code": F.lit(3)})}


@pytest.mark.parametrize("order", [["early", "middle", "late"], ["late", "early", "middle"], None])
def test_files_of_different_layouts_become_one_table(spark, drop, order):
    lake, raw, _ = drop
    rows, files = layouts(spark)
    for name in order or files:
        deliver(files[name], raw, f"{name}.parquet")
        if order:
            load_trip_files(spark, lake, raw)
    load_trip_files(spark, lake, raw)
    stored = lake.read(*BRONZE_TRIPS)
    assert stored.dtypes[:21] == [*rows.dtypes, ("a_code", "double"), ("curb_fee", "double")]
    bare = rows.withColumns({"Airport_fee": F.lit(None).cast("double"), "congestion_surcharge": F.lit(None).cast("double")})
    for name, (want, fee) in {"early": (bare, None), "middle": (rows, None), "late": (rows, 0.75)}.items():
        got = stored.where(F.col("source_file") == f"{name}.parquet")
        assert content(got.select(rows.columns)) == content(want)
        assert {r.curb_fee for r in got.collect()} == {fee}


@pytest.mark.parametrize(
    "column, value, kind",
    [("passenger_count", 1.5, "double"), ("VendorID", 2**40, "bigint"), ("RatecodeID", float("nan"), "double"), ("payment_type", "007", "string"), ("fare_amount", 2**53 + 1, "bigint")],
)
def test_value_that_does_not_fit_is_refused_and_nothing_is_loaded(spark, drop, column, value, kind):
    lake, raw, _ = drop
    deliver(trips(spark, trip()), raw, "a.parquet")
    load_trip_files(spark, lake, raw)
    deliver(trips(spark, trip()), raw, "good.parquet")
    deliver(trips(spark, trip()).withColumn(column, F.lit(value).cast(kind)), raw, "odd.parquet")
    with pytest.raises(PySparkException, match=f"(?s){column}.*odd.parquet"):
        load_trip_files(spark, lake, raw)
    assert lake.read(*BRONZE_TRIPS).count() == 1 and lake.read(*LOADED_FILES).count() == 1

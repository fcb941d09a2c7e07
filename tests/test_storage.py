"""Lake writes and reads, raw scans, serving types, the database and incremental loading."""

from __future__ import annotations

import math
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterlake.operators.audit import RunStamp, audit_stamp, new_batch_id
from meterlake.sources import files
from meterlake.sources.lake import StreamedTableError, Lake, SchemaMismatchError
from meterlake.streaming.ingest import ingest_trip_files
from tests.conftest import data_dir
from tests.rows import trip, trips


def test_overwrite_replaces_and_counts(spark, scratch):
    lake = Lake(spark, scratch)
    assert lake.overwrite(trips(spark, trip(), trip(), trip()), "bronze", "t") == 3
    assert lake.overwrite(trips(spark, trip(fare_amount=1.0)), "bronze", "t") == 1
    assert [r.fare_amount for r in lake.read("bronze", "t").collect()] == [1.0]


def test_empty_overwrite_leaves_an_empty_table_with_schema(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(trips(spark, trip()), "quarantine", "t")
    assert lake.overwrite(trips(spark, trip()).limit(0), "quarantine", "t") == 0
    stored = lake.read("quarantine", "t")
    assert stored.count() == 0 and len(stored.columns) == 19


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        Lake(spark, scratch).read("silver", "absent").collect()


def test_append_keeps_repeats_and_creates_missing_tables(spark, scratch):
    lake = Lake(spark, scratch)
    batch = trips(spark, trip(), trip())
    lake.append(batch, "bronze", "t")
    lake.append(batch, "bronze", "t")
    assert lake.read("bronze", "t").count() == 4


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.withColumnRenamed("fare_amount", "fare"),
        lambda df: df.select(*reversed(df.columns)),
        lambda df: df.withColumn("passenger_count", F.col("passenger_count").cast("bigint")),
        lambda df: df.withColumn("extra_column", F.lit(1)),
    ],
)
def test_append_refuses_a_different_schema(spark, scratch, change):
    lake = Lake(spark, scratch)
    lake.append(trips(spark, trip()), "bronze", "t")
    with pytest.raises(SchemaMismatchError):
        lake.append(change(trips(spark, trip(), trip())), "bronze", "t")
    assert lake.read("bronze", "t").count() == 1


def test_batch_id_format():
    from datetime import datetime, timezone

    bid = new_batch_id(datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc))
    assert bid.startswith("batch_20240102_030405_") and len(bid) == len("batch_20240102_030405_") + 6
    assert all(c in "0123456789abcdef" for c in bid[-6:])


def test_audit_stamp_names_the_file_and_shares_one_stamp(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/taxi_trips.parquet")
    stamp = RunStamp()
    out = audit_stamp(raw, stamp)
    assert out.columns[-3:] == ["ingested_at", "source_file", "batch_id"]
    names = out.select("source_file", "batch_id", "ingested_at").distinct().collect()
    assert len(names) == 1 and names[0].source_file == "taxi_trips.parquet" and names[0].batch_id == stamp.batch_id
    assert out.count() == raw.count()


def test_scan_takes_only_parquet_files(spark, scratch):
    folder = os.path.join(scratch, "raw")
    trips(spark, trip(), trip()).repartition(2).write.parquet(folder)
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a trip file\n")
    assert files.scan_trip_files(spark, folder).count() == 2


def test_zone_csv_round_trip_keeps_text_exactly(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    # Made-up lookup rows with awkward text: quotes, commas, spaces, non-ASCII, empty fields.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("LocationID,Borough,Zone,service_zone\n")
        fh.write('1,EWR,"Newark, Airport",EWR\n')
        fh.write('2,Queens,"The ""Rock""",Boro Zone\n')
        fh.write("3,,Trailing  ,\n")
        fh.write("4,Manhattan,Café Élysée,Yellow Zone\n")
    out = {r.LocationID: r for r in files.scan_zone_csv(spark, path).collect()}
    assert out[1].Zone == "Newark, Airport" and out[2].Zone == 'The "Rock"'
    assert out[3].Zone == "Trailing  " and out[3].Borough is None and out[3].service_zone is None
    assert out[4].Zone == "Café Élysée"
    assert dict(files.scan_zone_csv(spark, path).dtypes)["LocationID"] == "int"


def split_into_files(spark, folder, parts):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/taxi_trips.parquet")
    for i, part in enumerate(raw.randomSplit([1.0] * parts, 11)):
        part.coalesce(1).write.mode("append").parquet(folder)
    return raw.count()


def test_incremental_ingest_loads_each_file_once(spark, scratch):
    raw = os.path.join(scratch, "raw")
    lake = Lake(spark, os.path.join(scratch, "lake"))
    total = split_into_files(spark, raw, 2)
    added = ingest_trip_files(spark, lake, raw)
    assert added == total
    assert ingest_trip_files(spark, lake, raw) == 0
    extra = trips(spark, trip(), trip())
    extra.coalesce(1).write.mode("append").parquet(raw)
    assert ingest_trip_files(spark, lake, raw) == 2
    stored = lake.read("bronze", "yellow_taxi")
    assert stored.count() == total + 2
    per_file = stored.groupBy("source_file").agg(F.countDistinct("batch_id").alias("b")).collect()
    assert all(r.b == 1 for r in per_file) and len(per_file) == 3


def test_file_stream_ingest_neither_loses_nor_repeats(spark, scratch):
    raw = os.path.join(scratch, "raw")
    lake = Lake(spark, os.path.join(scratch, "lake"))
    total = split_into_files(spark, raw, 2)
    ingest_trip_files(spark, lake, raw)
    ingest_trip_files(spark, lake, raw)
    trips(spark, trip()).coalesce(1).write.mode("append").parquet(raw)
    ingest_trip_files(spark, lake, raw)
    stored = lake.read("bronze", "yellow_taxi")
    assert stored.count() == total + 1
    assert stored.select("source_file").distinct().count() == 3


def test_incremental_ingest_of_an_empty_folder_adds_nothing(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    lake = Lake(spark, os.path.join(scratch, "lake"))
    assert ingest_trip_files(spark, lake, raw) == 0
    assert not lake.exists("bronze", "yellow_taxi")


def test_half_committed_files_are_not_read_and_load_once(spark, scratch):
    raw, lake = os.path.join(scratch, "raw"), Lake(spark, os.path.join(scratch, "lake"))
    total = split_into_files(spark, raw, 2)
    # A run stopped while it moved its files into place leaves one behind.
    half = audit_stamp(spark.read.parquet(raw), RunStamp()).limit(7).coalesce(1)
    half.write.parquet(lake.path("bronze", "yellow_taxi"))
    assert ingest_trip_files(spark, lake, raw) == total
    assert ingest_trip_files(spark, lake, raw) == 0
    assert lake.read("bronze", "yellow_taxi").count() == total


@pytest.mark.parametrize("folders", [("month=1", "month=2"), ("jan", "feb/late")])
def test_equal_and_odd_file_names_in_subfolders_all_load(spark, scratch, folders):
    import glob
    import shutil

    lake = Lake(spark, os.path.join(scratch, "lake"))
    trips(spark, trip(), trip()).coalesce(1).write.parquet(os.path.join(scratch, "one"))
    part = glob.glob(os.path.join(scratch, "one", "*.parquet"))[0]
    for folder in folders:
        os.makedirs(os.path.join(scratch, "raw", folder))
        shutil.copy(part, os.path.join(scratch, "raw", folder, "trips 100% 2024-01.parquet"))
    assert ingest_trip_files(spark, lake, os.path.join(scratch, "raw")) == 4
    assert lake.read("bronze", "yellow_taxi").count() == 4


def test_appending_to_a_streamed_table_is_refused(spark, scratch):
    raw, lake = os.path.join(scratch, "raw"), Lake(spark, os.path.join(scratch, "lake"))
    total = split_into_files(spark, raw, 1)
    ingest_trip_files(spark, lake, raw)
    with pytest.raises(StreamedTableError):
        lake.append(lake.read("bronze", "yellow_taxi"), "bronze", "yellow_taxi")
    assert lake.read("bronze", "yellow_taxi").count() == total


def test_file_stream_stopped_after_one_batch_resumes_exactly(spark, scratch):
    from meterlake.streaming.ingest import start_trip_file_ingest

    raw = os.path.join(scratch, "raw")
    lake = Lake(spark, os.path.join(scratch, "lake"))
    total = split_into_files(spark, raw, 3)
    import time

    running = start_trip_file_ingest(spark, lake, raw, max_files_per_trigger=1, available_now=False, interval="30 seconds")
    deadline = time.time() + 120
    while not any(p["numInputRows"] > 0 for p in running.recentProgress) and time.time() < deadline:
        time.sleep(0.5)
    running.stop()
    partial = lake.read("bronze", "yellow_taxi").count()
    assert 0 < partial < total
    ingest_trip_files(spark, lake, raw)
    stored = lake.read("bronze", "yellow_taxi")
    assert stored.count() == total
    assert stored.select("source_file").distinct().count() == 3

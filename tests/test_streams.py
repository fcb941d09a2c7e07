"""Streaming forms agree with the batch jobs and survive a restart from the checkpoint."""

from __future__ import annotations

import os
import shutil

from meterlake import queries
from meterlake.operators import monitoring as mon
from meterlake.streaming import gauges, requests
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows


def staged_copy(spark, scratch, table):
    """The table as two arriving files: rows before the middle time, then the rest."""
    from pyspark.sql import functions as F

    src = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    middle = src.select(F.percentile_approx("ts", 0.5)).first()[0]
    first, second = src.where(F.col("ts") < F.lit(middle)), src.where(F.col("ts") >= F.lit(middle))
    folder = os.path.join(scratch, "in")
    first.coalesce(1).write.parquet(os.path.join(scratch, "stage_a"))
    second.coalesce(1).write.parquet(os.path.join(scratch, "stage_b"))
    os.makedirs(folder)
    return src, folder


def move_parts(src_dir, dst_dir, tag):
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src_dir, name), os.path.join(dst_dir, f"{tag}-{name}"))


def test_request_rate_stream_restarts_without_double_counting(spark, scratch):
    src, folder = staged_copy(spark, scratch, "api_requests")
    sink, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    move_parts(os.path.join(scratch, "stage_a"), folder, "a")
    requests.maintain(spark, "request_rate", folder, src.schema, sink, ck)
    move_parts(os.path.join(scratch, "stage_b"), folder, "b")
    requests.maintain(spark, "request_rate", folder, src.schema, sink, ck)
    got = requests.maintain(spark, "request_rate", folder, src.schema, sink, ck)
    assert_same_rows(spark_rows(got), spark_rows(mon.request_rate(src)))


def test_error_rate_and_quantile_streams_match_batch(spark, scratch):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/api_requests.parquet")
    folder = data_dir("sf0.001")
    er = requests.maintain(
        spark, "error_rate", folder, src.schema, os.path.join(scratch, "e"), os.path.join(scratch, "eck"),
        file_glob="api_requests.parquet",
    )
    assert_same_rows(spark_rows(er), spark_rows(mon.error_rate(src)))
    lq = requests.maintain(
        spark, "latency_quantiles", folder, src.schema, os.path.join(scratch, "q"), os.path.join(scratch, "qck"),
        file_glob="api_requests.parquet",
    )
    exact = {r.window_start: r for r in mon.latency_quantiles(src).collect()}
    got = {r.window_start: r for r in lq.collect()}
    assert {k: r.requests for k, r in got.items()} == {k: r.requests for k, r in exact.items()}
    # With fewer requests than the sketch's accuracy, an estimate is a neighbour of the exact position.
    assert all(r.p50_seconds <= exact[k].p95_seconds and r.p95_seconds >= exact[k].p50_seconds for k, r in got.items())


def test_streams_read_tables_stored_as_one_file_or_as_a_folder(spark, scratch):
    for name in ("api_requests", "stage_metrics"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for report in (queries.request_rate_stream, queries.error_rate_stream, queries.latency_quantiles_stream, queries.stage_gauge_latest_stream):
        folder = report(spark, scratch)
        assert folder.count() == report(spark, data_dir("sf0.001")).count() > 0


def test_gauge_stream_keeps_the_newest_sample(spark, scratch):
    src, folder = staged_copy(spark, scratch, "stage_metrics")
    sink, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    move_parts(os.path.join(scratch, "stage_b"), folder, "b")
    gauges.maintain_gauge_latest(spark, folder, src.schema, sink, ck)
    move_parts(os.path.join(scratch, "stage_a"), folder, "a")
    got = gauges.maintain_gauge_latest(spark, folder, src.schema, sink, ck)
    assert_same_rows(spark_rows(got), spark_rows(mon.stage_gauge_latest(src)))


def test_stream_over_an_empty_folder_has_an_empty_result(spark, scratch):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/api_requests.parquet")
    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    got = requests.maintain(spark, "error_rate", folder, src.schema, os.path.join(scratch, "o"), os.path.join(scratch, "c"))
    assert got.count() == 0
    assert got.columns == ["window_start", "window_end", "requests", "errors", "error_rate_pct"]

"""The command line runs the daily job and single reports."""

from __future__ import annotations

import os

from meterlake import __main__ as cli
from meterlake.sources.lake import Lake
from tests.conftest import data_dir


def test_report_names_cover_the_table_jobs():
    names = cli.report_names()
    assert {"daily_revenue_by_zone", "top_routes_ranked", "latency_quantiles", "stage_health_board"} <= set(names)
    assert "silver_frame" in names or "silver_trips" in names


def test_daily_and_report_commands(spark, scratch):
    raw = os.path.join(scratch, "raw")
    spark.read.parquet(f"{data_dir('sf0.001')}/taxi_trips.parquet").write.parquet(raw)
    zones = os.path.join(scratch, "zones")
    spark.read.parquet(f"{data_dir('sf0.001')}/taxi_zones.parquet").coalesce(1).write.option("header", True).option(
        "escape", '"'
    ).option("ignoreTrailingWhiteSpace", False).csv(zones)
    lake = os.path.join(scratch, "lake")
    assert cli.main(["daily", "--lake", lake, "--raw", raw, "--zones", zones]) == 0
    assert cli.main(["validate", "--lake", lake, "--out", os.path.join(scratch, "lines")]) == 0
    assert spark.read.option("header", True).csv(os.path.join(scratch, "lines")).count() == 16
    run = Lake(spark, lake).runs()[0]
    assert cli.main(["rollback", "--lake", lake]) == 0 and cli.main(["rollback", "--lake", lake, "--run", run]) == 0
    out = os.path.join(scratch, "top")
    assert cli.main(["report", "top_routes_ranked", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    # Pages come from the stored marts alone: the other layers are out of reach here.
    for layer in ("bronze", "silver", "quarantine"):
        os.rename(os.path.join(lake, layer), os.path.join(scratch, f"away-{layer}"))
    for page in ("overview_page", "demand_page", "locations_page", "daily_trend"):
        assert cli.main(["report", page, "--lake", lake, "--out", os.path.join(scratch, page)]) == 0
        assert spark.read.parquet(os.path.join(scratch, page)).count() > 0

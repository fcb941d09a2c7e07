"""The demand forecast beats last week's figures and learns from earlier trips only."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterlake import queries
from meterlake.operators.demand import zone_demand_forecast
from tests.conftest import data_dir
from tests.rows import trip, trips

START = datetime(2024, 3, 25)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_error_is_well_below_that_of_last_week(spark, scale):
    valid = queries.valid_trips(spark, data_dir(scale))
    rows = zone_demand_forecast(valid, START).toPandas()
    picked = valid.select("PULocationID", F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour_start"))
    counts = {(r.PULocationID, r.hour_start): r["count"] for r in picked.groupBy("PULocationID", "hour_start").count().collect()}
    before = [counts.get((z, h - timedelta(days=7)), 0) for z, h in zip(rows.PULocationID, rows.hour_start.dt.to_pydatetime())]
    actual = [counts.get((z, h), 0) for z, h in zip(rows.PULocationID, rows.hour_start.dt.to_pydatetime())]
    zones = valid.where(F.col("tpep_pickup_datetime") < F.lit(START)).select("PULocationID").distinct().count()
    assert len(rows) == 168 * zones and list(rows.actual_trips) == actual
    assert (rows.predicted_trips >= 0).all() and (rows.predicted_trips < 1e9).all()
    assert ((rows.predicted_trips - rows.actual_trips) ** 2).mean() <= 0.75 * ((before - rows.actual_trips) ** 2).mean()


def test_later_trips_change_actual_trips_only(spark):
    def at(zone, moment):
        return trip(PULocationID=zone, tpep_pickup_datetime=moment)

    early = [at(1, START - timedelta(days=7)), at(2, START - timedelta(days=900)), at(1, START - timedelta(microseconds=1))]
    late = [at(1, START), at(1, START + timedelta(minutes=59)), at(3, START), at(1, START + timedelta(days=7))]
    one = {(r.PULocationID, r.hour_start): r for r in zone_demand_forecast(trips(spark, *early), START).collect()}
    two = {(r.PULocationID, r.hour_start): r for r in zone_demand_forecast(trips(spark, *early, *late), START).collect()}
    assert {z for z, _ in two} == {1, 2} and len(two) == 336
    assert {k: r.predicted_trips for k, r in one.items()} == {k: r.predicted_trips for k, r in two.items()}
    assert two[1, START].actual_trips == 2 and sum(r.actual_trips for r in two.values()) == 2
    assert two[1, START].predicted_trips > 0 and two[2, START].predicted_trips == 0

"""A forecast of pickups per zone and hour, learned from past trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = 168


def zone_demand_forecast(valid: DataFrame, start: datetime, weeks: int = 12, trust: float = 12.0) -> DataFrame:
    """PULocationID, hour_start, actual_trips and predicted_trips for the 168 hours from ``start``.

    The model knows each zone's mean pickups per hour and the weekly course of
    all zones together. A zone's own mean in an hour of the week is drawn towards
    what these two suggest, as if ``trust`` more weeks had shown that; so quiet
    zones follow the common course and busy ones mostly their own.

    It learns from the ``weeks`` before ``start``, leaving out weeks without any
    trip. Every zone with an earlier trip is listed; one whose trips are all
    older is forecast to have none. Trips from ``start`` on count as actual
    trips only. Trips are counted per zone and hour before anything is shuffled.
    """
    first = F.lit(start.isoformat(" ")).cast("timestamp_ntz")
    hour = F.floor((F.unix_timestamp("tpep_pickup_datetime") - F.unix_timestamp(first)) / 3600).cast("int")
    # All that lies further back only tells that a zone exists.
    hour = F.greatest(hour, F.lit(-HOURS * weeks - 1))
    counts = valid.select("PULocationID", hour.alias("hour")).where(F.col("hour") < HOURS).groupBy("PULocationID", "hour").agg(F.count(F.lit(1)).alias("trips"))
    zones = counts.where("hour < 0").select("PULocationID").distinct()
    past = counts.where((F.col("hour") < 0) & (F.col("hour") >= -HOURS * weeks))
    seen = past.select(F.floor(F.col("hour") / HOURS)).distinct().agg(F.greatest(F.count(F.lit(1)), F.lit(1))).scalar()

    slot = past.groupBy("PULocationID", F.pmod("hour", F.lit(HOURS)).alias("hour")).agg(F.sum("trips").alias("own"))
    total = past.agg(F.sum("trips")).scalar()
    level = slot.groupBy("PULocationID").agg(F.sum("own").alias("zone_trips"))
    course = slot.groupBy("hour").agg((F.sum("own") / total).alias("share"))
    now = counts.where("hour >= 0").withColumnRenamed("trips", "actual")

    hours = zones.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
    rows = hours.join(slot, ["PULocationID", "hour"], "left").join(level, "PULocationID", "left").join(course, "hour", "left").join(now, ["PULocationID", "hour"], "left")
    suggested = F.coalesce("zone_trips", F.lit(0)) * F.coalesce("share", F.lit(0.0)) / seen
    predicted = (F.coalesce("own", F.lit(0)) + trust * suggested) / (seen + trust)
    hour_start = first + F.make_dt_interval(hours=F.col("hour"))
    return rows.select("PULocationID", hour_start.alias("hour_start"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_trips"), predicted.alias("predicted_trips"))

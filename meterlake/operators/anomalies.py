"""Trips that pass all quality rules but lie far from what is usual for their pickup zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.time import trip_duration_minutes
from meterlake.operators.enrich import fits_broadcast
from meterlake.operators.quantiles import exact_quantiles

MEASURES = ("trip_distance", "trip_duration_minutes", "total_amount")
TRIP_COLUMNS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")


def zone_medians(trips: DataFrame) -> DataFrame:
    """PULocationID and the exact median of each measure there, NaN left out; null where nothing is left.

    Medians come from counts per distinct value, so no task holds a zone's trips.
    """
    medians = [
        exact_quantiles(trips.where(~F.isnan(m)), ["PULocationID"], m, [0.5]).select("PULocationID", F.col("q")[0].alias(f"{m}_median"))
        for m in MEASURES
    ]
    zones = trips.select("PULocationID").distinct()
    return reduce(lambda a, b: a.join(b, "PULocationID", "left"), medians, zones)


def trip_anomalies(valid: DataFrame, factor: float = 10.0) -> DataFrame:
    """One row per valid trip and measure that is ``factor`` times above or below its zone's median.

    A NaN value is always high. Only the few medians travel to the trips, which
    are never shuffled by zone, so a busy zone slows no task.
    """
    trips = valid.withColumn("trip_duration_minutes", trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    medians = zone_medians(trips)
    # Zones are a few hundred; a key with far more values is joined by shuffle.
    medians = F.broadcast(medians) if fits_broadcast(medians) else medians
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), F.col(f"{m}_median").alias("zone_median")) for m in MEASURES])
    high = F.isnan("m.value") | (F.col("m.value") > factor * F.col("m.zone_median"))
    low = factor * F.col("m.value") < F.col("m.zone_median")
    found = trips.join(medians, "PULocationID").select(*TRIP_COLUMNS, F.explode(measures).alias("m"))
    found = found.select(*TRIP_COLUMNS, "m.*", F.when(high, "high").when(low, "low").alias("direction"))
    return found.where("direction is not null")

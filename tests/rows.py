"""Small hand-built inputs: a default trip row with overrides, and zone rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.schema import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, ZONE_SCHEMA

DEFAULT_TRIP = {
    "VendorID": 1,
    "tpep_pickup_datetime": datetime(2024, 1, 15, 10, 0, 0),
    "tpep_dropoff_datetime": datetime(2024, 1, 15, 10, 30, 0),
    "passenger_count": 1,
    "trip_distance": 5.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 132,
    "DOLocationID": 161,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 25.0,
    "congestion_surcharge": 0.5,
    "Airport_fee": 0.0,
}

ZONES = [
    (132, "Queens", "JFK Airport", "Airports"),
    (161, "Manhattan", "Midtown Center", "Yellow Zone"),
    (1, "EWR", "Newark Airport", "EWR"),
]


def trip(**overrides) -> tuple:
    row = {**DEFAULT_TRIP, **overrides}
    return tuple(row[c] for c in RAW_TRIP_COLUMNS)


def trips(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), RAW_TRIP_SCHEMA)


def zones(spark: SparkSession, rows=ZONES) -> DataFrame:
    return spark.createDataFrame(list(rows), ZONE_SCHEMA)


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()

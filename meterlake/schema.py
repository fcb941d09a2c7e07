"""Table layouts of the trip domain: raw, lookup, audit and silver columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 raw trip columns, in file order.
RAW_TRIP_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)

ZONE_COLUMNS: tuple[str, ...] = ("LocationID", "Borough", "Zone", "service_zone")

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Lineage columns added at ingestion, in stored order.
AUDIT_COLUMNS: tuple[str, ...] = ("ingested_at", "source_file", "batch_id")

# Raw name -> canonical snake_case name, applied on the way to silver.
TRIP_RENAMES: dict[str, str] = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "Airport_fee": "airport_fee",
}

# The fixed 33-column silver layout, in stored order.
SILVER_COLUMNS: tuple[str, ...] = (
    "vendor_id",
    "rate_code_id",
    "payment_type",
    "store_and_fwd_flag",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "pickup_hour",
    "day_of_week",
    "day_of_week_num",
    "trip_duration_minutes",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
    "pickup_location_id",
    "pickup_zone",
    "pickup_borough",
    "pickup_service_zone",
    "dropoff_location_id",
    "dropoff_zone",
    "dropoff_borough",
    "dropoff_service_zone",
    "source_file",
    "ingested_at",
    "batch_id",
)

# Lake locations (layer, table) of the stored tables.
BRONZE_TRIPS = ("bronze", "yellow_taxi")
BRONZE_ZONES = ("bronze", "taxi_zones")
SILVER_TRIPS = ("silver", "yellow_taxi")
QUARANTINE_TRIPS = ("quarantine", "yellow_taxi")
GOLD_DAILY_REVENUE = ("gold", "daily_revenue_by_zone")
GOLD_HOURLY = ("gold", "hourly_performance")
GOLD_ROUTES = ("gold", "route_summary")
GOLD_BOROUGHS = ("gold", "borough_breakdown")
GOLD_DQ_SUMMARY = ("gold", "data_quality_summary")
METRICS_TABLE = ("metrics", "stage_metrics")
# The trip files whose rows bronze holds.
LOADED_FILES = ("bronze", "loaded_files")

# The tables that a daily run leaves behind.
RUN_TABLES = (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    SILVER_TRIPS,
    QUARANTINE_TRIPS,
    GOLD_DAILY_REVENUE,
    GOLD_HOURLY,
    GOLD_ROUTES,
    GOLD_DQ_SUMMARY,
)

# Gold folder -> serving table name.
SERVING_TABLES: dict[str, str] = {
    "daily_revenue_by_zone": "gold_daily_revenue",
    "hourly_performance": "gold_hourly_performance",
    "route_summary": "gold_route_summary",
    "data_quality_summary": "gold_dq_summary",
}

METRIC_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

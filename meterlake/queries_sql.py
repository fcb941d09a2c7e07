"""DuckDB SQL stating what the jobs in :mod:`meterlake.queries` return.

Each constant is a complete query over the source tables registered as
views under their own names (``taxi_trips``, ``taxi_zones``,
``api_requests``, ``stage_metrics``). The tests run them beside the Spark
jobs and compare the results. Spark's ``round`` rounds the shortest
decimal form of a double half away from zero; :func:`_round` does the same
in DuckDB, and every output column is cast to the job's type.
"""

from __future__ import annotations


def _round(expr: str, places: int) -> str:
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE) END"
    )


RAW_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)

# The seven rules and their reasons, in priority order.
VERDICT = """(tpep_pickup_datetime IS NOT NULL)
    AND (tpep_dropoff_datetime IS NOT NULL)
    AND (tpep_dropoff_datetime > tpep_pickup_datetime)
    AND (trip_distance > 0)
    AND (fare_amount >= 0)
    AND (total_amount >= 0)
    AND (passenger_count > 0)"""

FIRST_REASON = """CASE
    WHEN NOT (tpep_pickup_datetime IS NOT NULL) THEN 'null_pickup_datetime'
    WHEN NOT (tpep_dropoff_datetime IS NOT NULL) THEN 'null_dropoff_datetime'
    WHEN NOT (tpep_dropoff_datetime > tpep_pickup_datetime) THEN 'dropoff_before_pickup'
    WHEN NOT (trip_distance > 0) THEN 'zero_or_negative_distance'
    WHEN NOT (fare_amount >= 0) THEN 'negative_fare'
    WHEN NOT (total_amount >= 0) THEN 'negative_total_amount'
    WHEN NOT (passenger_count > 0) THEN 'zero_or_negative_passengers'
  END"""

FIRST_UNDECIDED = """CASE
    WHEN (trip_distance > 0) IS NULL THEN 'null_trip_distance'
    WHEN (fare_amount >= 0) IS NULL THEN 'null_fare_amount'
    WHEN (total_amount >= 0) IS NULL THEN 'null_total_amount'
    WHEN (passenger_count > 0) IS NULL THEN 'null_passenger_count'
  END"""

DURATION = (
    "CAST((epoch_us(tpep_dropoff_datetime) // 1000000) - (epoch_us(tpep_pickup_datetime) // 1000000) AS DOUBLE)"
    " / 60.0"
)

TIME_ATTRIBUTES = f"""{DURATION} AS trip_duration_minutes,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    dayname(tpep_pickup_datetime) AS day_of_week,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week_num"""

RENAMED_COLUMNS = (
    "VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, "
    "passenger_count, trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag, "
    "PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, "
    "Airport_fee AS airport_fee"
)

SILVER = f"""silver AS (
  SELECT t.VendorID AS vendor_id, t.RatecodeID AS rate_code_id, t.payment_type, t.store_and_fwd_flag,
    t.tpep_pickup_datetime AS pickup_datetime, t.tpep_dropoff_datetime AS dropoff_datetime,
    CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    dayname(t.tpep_pickup_datetime) AS day_of_week,
    CAST(dayofweek(t.tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week_num,
    CAST((epoch_us(t.tpep_dropoff_datetime) // 1000000) - (epoch_us(t.tpep_pickup_datetime) // 1000000) AS DOUBLE)
      / 60.0 AS trip_duration_minutes,
    t.passenger_count, t.trip_distance, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
    t.improvement_surcharge, t.congestion_surcharge, t.Airport_fee AS airport_fee, t.total_amount,
    t.PULocationID AS pickup_location_id, pz.Zone AS pickup_zone, pz.Borough AS pickup_borough,
    pz.service_zone AS pickup_service_zone,
    t.DOLocationID AS dropoff_location_id, dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough,
    dz.service_zone AS dropoff_service_zone
  FROM (SELECT * FROM taxi_trips WHERE {VERDICT}) t
  LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
)"""

DAILY = """daily AS (
  SELECT pickup_date, pickup_borough, pickup_zone, COUNT(*) AS total_trips,
    SUM(total_amount) AS total_revenue, CAST(SUM(passenger_count) AS BIGINT) AS total_passengers,
    AVG(fare_amount) AS avg_fare
  FROM silver WHERE pickup_zone IS NOT NULL
  GROUP BY pickup_date, pickup_borough, pickup_zone
)"""

HOURLY = """hourly AS (
  SELECT pickup_hour, COUNT(*) AS total_trips, AVG(trip_duration_minutes) AS avg_duration_minutes,
    AVG(trip_distance) AS avg_distance_miles,
    CASE WHEN AVG(trip_duration_minutes) > 0
      THEN AVG(trip_distance) / (AVG(trip_duration_minutes) / 60.0) ELSE 0.0 END AS avg_speed_mph
  FROM silver GROUP BY pickup_hour
)"""

ROUTES = """routes AS (
  SELECT pickup_zone, dropoff_zone, COUNT(*) AS total_trips, AVG(trip_distance) AS avg_distance,
    AVG(fare_amount) AS avg_fare
  FROM silver WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
  GROUP BY pickup_zone, dropoff_zone
)"""

REJECTED = f"""rejected AS (
  SELECT {RAW_COLUMNS}, {FIRST_REASON} AS dq_fail_reason
  FROM taxi_trips WHERE NOT ({VERDICT})
)"""

RUN_DATE = "CAST(now() AT TIME ZONE 'UTC' AS DATE)"

VALID_DAILY = """valid_daily AS (
  SELECT pickup_date AS dq_date, COUNT(*) AS valid_records FROM silver GROUP BY pickup_date
)"""

INVALID_DAILY = f"""invalid_daily AS (
  SELECT {RUN_DATE} AS dq_date, dq_fail_reason, COUNT(*) AS invalid_records
  FROM rejected GROUP BY dq_fail_reason
)"""

DQ_SUMMARY_BODY = """SELECT COALESCE(i.dq_date, v.dq_date) AS dq_date, i.dq_fail_reason,
    CAST(i.invalid_records AS BIGINT) AS invalid_records, CAST(v.valid_records AS BIGINT) AS valid_records
  FROM invalid_daily i FULL OUTER JOIN valid_daily v ON i.dq_date = v.dq_date"""

# --- quality split ----------------------------------------------------------

TRIP_RULE_VERDICT_SQL = f"""
SELECT {RAW_COLUMNS}, ({VERDICT}) AS dq_valid, {FIRST_REASON} AS dq_fail_reason
FROM taxi_trips
"""

VALID_TRIPS_SQL = f"SELECT {RAW_COLUMNS} FROM taxi_trips WHERE {VERDICT}"

REJECTED_TRIPS_SQL = f"WITH {REJECTED} SELECT * FROM rejected"

UNCLASSIFIED_TRIPS_SQL = f"SELECT {RAW_COLUMNS} FROM taxi_trips WHERE ({VERDICT}) IS NULL"

TRIP_QUALITY_SPLIT_STRICT_SQL = f"""
SELECT {RAW_COLUMNS}, COALESCE({FIRST_REASON}, {FIRST_UNDECIDED}) AS dq_fail_reason
FROM taxi_trips WHERE ({VERDICT}) IS NOT TRUE
"""

DQ_REASON_BREAKDOWN_SQL = f"""
WITH {REJECTED}
SELECT dq_fail_reason, COUNT(*) AS count FROM rejected GROUP BY dq_fail_reason ORDER BY count DESC
"""

DQ_RUN_STATS_SQL = f"""
SELECT COUNT(*) AS total_records,
  COUNT(*) FILTER (WHERE ({VERDICT})) AS valid_records,
  COUNT(*) FILTER (WHERE NOT ({VERDICT})) AS invalid_records,
  COUNT(*) FILTER (WHERE ({VERDICT}) IS NULL) AS unclassified_records,
  CASE WHEN COUNT(*) = 0 THEN 0.0
    ELSE CAST(COUNT(*) FILTER (WHERE NOT ({VERDICT})) AS DOUBLE) * 100.0 / COUNT(*) END AS invalid_rate_pct
FROM taxi_trips
"""

# --- silver building blocks -------------------------------------------------

CANONICAL_RENAME_SQL = f"SELECT {RENAMED_COLUMNS} FROM taxi_trips"

TRIP_TIME_ATTRIBUTES_SQL = f"SELECT {RAW_COLUMNS}, {TIME_ATTRIBUTES} FROM taxi_trips"

ZONE_ENRICH_SQL = f"""
SELECT t.*, pz.Zone AS pickup_zone, pz.Borough AS pickup_borough, pz.service_zone AS pickup_service_zone,
  dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough, dz.service_zone AS dropoff_service_zone
FROM (SELECT {RENAMED_COLUMNS} FROM taxi_trips) t
LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.LocationID
"""

SERVING_TYPE_CAST_SQL = """
SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, CAST(RatecodeID AS BIGINT) AS RatecodeID,
  store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
  CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM taxi_trips
"""

SCAN_TRIP_FILES_SQL = f"SELECT {RAW_COLUMNS} FROM taxi_trips"

SCAN_ZONE_CSV_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

# --- marts ------------------------------------------------------------------

DAILY_REVENUE_BY_ZONE_SQL = f"""
WITH {SILVER}, {DAILY}
SELECT * FROM daily ORDER BY pickup_date DESC, total_revenue DESC
"""

HOURLY_PERFORMANCE_SQL = f"""
WITH {SILVER}, {HOURLY}
SELECT * FROM hourly ORDER BY pickup_hour
"""

ROUTE_SUMMARY_SQL = f"""
WITH {SILVER}, {ROUTES}
SELECT * FROM routes ORDER BY total_trips DESC
"""

DQ_VALID_DAILY_SQL = f"WITH {SILVER}, {VALID_DAILY} SELECT * FROM valid_daily"

DQ_INVALID_DAILY_SQL = f"WITH {REJECTED}, {INVALID_DAILY} SELECT * FROM invalid_daily"

DQ_SUMMARY_SQL = f"WITH {SILVER}, {REJECTED}, {VALID_DAILY}, {INVALID_DAILY} {DQ_SUMMARY_BODY}"

DQ_SUMMARY_BY_PICKUP_DATE_SQL = f"""
WITH {SILVER}, {REJECTED}, {VALID_DAILY},
invalid_daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS dq_date, dq_fail_reason, COUNT(*) AS invalid_records
  FROM rejected GROUP BY 1, 2
)
{DQ_SUMMARY_BODY}
"""

DQ_HEALTH_SQL = f"""
WITH {SILVER}, {REJECTED}, {VALID_DAILY}, {INVALID_DAILY},
summary AS ({DQ_SUMMARY_BODY}),
totals AS (
  SELECT CAST(SUM(valid_records) AS BIGINT) AS total_valid, CAST(SUM(invalid_records) AS BIGINT) AS total_invalid
  FROM summary
)
SELECT total_valid, total_invalid,
  {_round("CAST(total_invalid AS DOUBLE) * 100.0 / NULLIF(CAST(total_valid + total_invalid AS DOUBLE), 0)", 2)}
    AS failure_rate_pct
FROM totals
"""

DQ_HEALTH_VALID_ONCE_SQL = f"""
WITH {SILVER}, {REJECTED}, {VALID_DAILY}, {INVALID_DAILY},
summary AS ({DQ_SUMMARY_BODY}),
per_date AS (
  SELECT dq_date, MAX(valid_records) AS valid_records, SUM(invalid_records) AS invalid_records
  FROM summary GROUP BY dq_date
),
totals AS (
  SELECT CAST(SUM(valid_records) AS BIGINT) AS total_valid, CAST(SUM(invalid_records) AS BIGINT) AS total_invalid
  FROM per_date
)
SELECT total_valid, total_invalid,
  {_round("CAST(total_invalid AS DOUBLE) * 100.0 / NULLIF(CAST(total_valid + total_invalid AS DOUBLE), 0)", 2)}
    AS failure_rate_pct
FROM totals
"""

# --- reports and pages --------------------------------------------------------

OVERVIEW_KPIS_SQL = f"""
WITH {SILVER}, {DAILY}, {HOURLY}
SELECT CAST(COALESCE((SELECT SUM(total_trips) FROM daily), 0) AS BIGINT) AS total_trips,
  CAST(COALESCE((SELECT SUM(total_revenue) FROM daily), 0) AS DOUBLE) AS total_revenue,
  CAST(COALESCE((SELECT AVG(avg_fare) FROM daily), 0) AS DOUBLE) AS average_fare,
  CAST(COALESCE((SELECT AVG(avg_duration_minutes) FROM hourly), 0) AS DOUBLE) AS average_duration_minutes
"""

OVERVIEW_KPIS_WEIGHTED_SQL = f"""
WITH {SILVER}, {DAILY}, {HOURLY}
SELECT CAST(COALESCE((SELECT SUM(total_trips) FROM daily), 0) AS BIGINT) AS total_trips,
  CAST(COALESCE((SELECT SUM(total_revenue) FROM daily), 0) AS DOUBLE) AS total_revenue,
  CAST(COALESCE((SELECT SUM(avg_fare * total_trips) / NULLIF(SUM(total_trips), 0) FROM daily), 0) AS DOUBLE)
    AS average_fare,
  CAST(COALESCE((SELECT SUM(avg_duration_minutes * total_trips) / NULLIF(SUM(total_trips), 0) FROM hourly), 0)
    AS DOUBLE) AS average_duration_minutes
"""

DAILY_TREND_SQL = f"""
WITH {SILVER}, {DAILY}
SELECT pickup_date, total_revenue, total_trips FROM daily ORDER BY pickup_date
"""

DAILY_TREND_BY_DAY_SQL = f"""
WITH {SILVER}, {DAILY}
SELECT pickup_date, SUM(total_revenue) AS total_revenue, CAST(SUM(total_trips) AS BIGINT) AS total_trips
FROM daily GROUP BY pickup_date ORDER BY pickup_date
"""

HOURLY_DEMAND_SQL = f"""
WITH {SILVER}, {HOURLY}
SELECT pickup_hour, total_trips, avg_duration_minutes, avg_speed_mph FROM hourly ORDER BY pickup_hour
"""

TOP_REVENUE_ZONE_DAYS_SQL = f"""
WITH {SILVER}, {DAILY}
SELECT pickup_date, pickup_borough, pickup_zone, total_trips, {_round("total_revenue", 2)} AS total_revenue_usd
FROM daily
ORDER BY total_revenue DESC, pickup_date ASC NULLS LAST, pickup_borough ASC NULLS LAST, pickup_zone ASC NULLS LAST
LIMIT 5
"""

SLOWEST_HOURS_SQL = f"""
WITH {SILVER}, {HOURLY},
rounded AS (
  SELECT pickup_hour, total_trips, {_round("avg_duration_minutes", 1)} AS avg_duration_min,
    {_round("avg_speed_mph", 1)} AS avg_speed_mph
  FROM hourly
)
SELECT * FROM rounded ORDER BY avg_speed_mph ASC NULLS LAST, pickup_hour ASC LIMIT 5
"""

POPULAR_ROUTES_SQL = f"""
WITH {SILVER}, {ROUTES}
SELECT pickup_zone, dropoff_zone, total_trips, {_round("avg_distance", 1)} AS avg_dist_miles,
  {_round("avg_fare", 2)} AS avg_fare_usd
FROM routes
ORDER BY total_trips DESC, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 5
"""

TOP_ROUTES = """top_routes AS (
  SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, pickup_zone, dropoff_zone) AS INTEGER) AS rank,
    pickup_zone, dropoff_zone, total_trips
  FROM routes WHERE pickup_zone <> 'Unknown' AND dropoff_zone <> 'Unknown'
  QUALIFY rank <= 10
)"""

TOP_PICKUPS = """top_pickups AS (
  SELECT pickup_zone, CAST(SUM(total_trips) AS BIGINT) AS trips
  FROM routes WHERE pickup_zone <> 'Unknown' GROUP BY pickup_zone
  ORDER BY trips DESC, pickup_zone LIMIT 10
)"""

TOP_ROUTES_RANKED_SQL = f"WITH {SILVER}, {ROUTES}, {TOP_ROUTES} SELECT * FROM top_routes ORDER BY rank"

TOP_PICKUP_ZONES_SQL = f"WITH {SILVER}, {ROUTES}, {TOP_PICKUPS} SELECT * FROM top_pickups ORDER BY trips DESC, pickup_zone"

HOUR_LABEL = (
    "CAST(CASE WHEN pickup_hour % 12 = 0 THEN 12 ELSE pickup_hour % 12 END AS VARCHAR) || ' ' || "
    "CASE WHEN pickup_hour < 12 THEN 'AM' ELSE 'PM' END"
)

PEAK_HOUR_SQL = f"""
WITH {SILVER}, {HOURLY}
SELECT pickup_hour, total_trips, {HOUR_LABEL} AS hour_label
FROM hourly ORDER BY total_trips DESC, pickup_hour ASC LIMIT 1
"""

DEMAND_PAGE_SQL = f"""
WITH {SILVER}, {HOURLY},
peak AS (SELECT pickup_hour FROM hourly ORDER BY total_trips DESC, pickup_hour ASC LIMIT 1)
SELECT pickup_hour, total_trips, avg_duration_minutes, avg_speed_mph, {HOUR_LABEL} AS hour_label,
  pickup_hour IN (SELECT pickup_hour FROM peak) AS is_peak
FROM hourly ORDER BY pickup_hour
"""

LOCATIONS_PAGE_SQL = f"""
WITH {SILVER}, {ROUTES}, {TOP_ROUTES}, {TOP_PICKUPS}
SELECT 'top_routes' AS section, rank, pickup_zone, dropoff_zone, total_trips FROM top_routes
UNION ALL
SELECT 'top_pickups' AS section,
  CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone) AS INTEGER) AS rank,
  pickup_zone, CAST(NULL AS VARCHAR) AS dropoff_zone, trips AS total_trips
FROM top_pickups
"""

OVERVIEW_PAGE_SQL = f"""
WITH {SILVER}, {DAILY}, {HOURLY},
kpis AS (
  SELECT CAST(COALESCE((SELECT SUM(total_trips) FROM daily), 0) AS BIGINT) AS kpi_total_trips,
    CAST(COALESCE((SELECT SUM(total_revenue) FROM daily), 0) AS DOUBLE) AS kpi_total_revenue,
    CAST(COALESCE((SELECT AVG(avg_fare) FROM daily), 0) AS DOUBLE) AS kpi_average_fare,
    CAST(COALESCE((SELECT AVG(avg_duration_minutes) FROM hourly), 0) AS DOUBLE) AS kpi_average_duration_minutes
)
SELECT d.pickup_date, d.total_revenue, d.total_trips,
  (SELECT kpi_total_trips FROM kpis) AS kpi_total_trips,
  (SELECT kpi_total_revenue FROM kpis) AS kpi_total_revenue,
  (SELECT kpi_average_fare FROM kpis) AS kpi_average_fare,
  (SELECT kpi_average_duration_minutes FROM kpis) AS kpi_average_duration_minutes
FROM daily d
UNION ALL
SELECT CAST(NULL AS DATE), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), kpi_total_trips, kpi_total_revenue,
  kpi_average_fare, kpi_average_duration_minutes
FROM kpis WHERE NOT EXISTS (SELECT 1 FROM daily)
"""

# --- monitoring -------------------------------------------------------------

LATEST = """latest AS (
  SELECT job, instance, metric, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY job, instance, metric ORDER BY ts DESC, value DESC) AS rn
    FROM stage_metrics
  ) WHERE rn = 1
)"""

RATE_BAND = (
    "CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL WHEN {v} >= 10 THEN 'red' WHEN {v} >= 5 THEN 'yellow' "
    "ELSE 'green' END"
)
ROWS_BAND = "CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL WHEN {v} >= 1000 THEN 'red' ELSE 'green' END"

STAGE_GAUGE_LATEST_SQL = f"WITH {LATEST} SELECT * FROM latest"

THRESHOLD_ALERTS_SQL = """
SELECT DISTINCT
  CASE WHEN metric = 'silver_invalid_rate_pct' THEN 'SilverHighDQFailureRate' ELSE 'PipelineStageTooSlow' END AS alert,
  job, instance, metric, ts, value
FROM stage_metrics
WHERE NOT isnan(value)
  AND ((metric = 'silver_invalid_rate_pct' AND value > 10) OR (metric = 'silver_duration_seconds' AND value > 3600))
"""

SEVERITY_BANDS_SQL = f"""
WITH {LATEST}
SELECT job, instance, metric, value,
  CASE WHEN metric = 'silver_invalid_rate_pct' THEN {RATE_BAND.format(v="value")}
    ELSE {ROWS_BAND.format(v="value")} END AS band
FROM latest WHERE metric IN ('silver_invalid_rate_pct', 'silver_invalid_rows')
"""

_BOARD = (
    "bronze_duration_seconds",
    "silver_duration_seconds",
    "gold_duration_seconds",
    "bronze_rows_written",
    "silver_valid_rows",
    "gold_daily_summary_rows",
    "silver_invalid_rows",
    "silver_invalid_rate_pct",
)

STAGE_HEALTH_BOARD_SQL = f"""
WITH {LATEST},
board AS (
  SELECT instance,
    {", ".join(f"MAX(CASE WHEN metric = '{g}' THEN value END) AS {g}" for g in _BOARD)}
  FROM latest GROUP BY instance
)
SELECT *, {RATE_BAND.format(v="silver_invalid_rate_pct")} AS rate_band,
  {ROWS_BAND.format(v="silver_invalid_rows")} AS invalid_rows_band
FROM board
"""


STAGE_RUN_TIMELINE_SQL = """
WITH pushes AS (
  SELECT instance, job, ts, MAX(value) AS duration FROM stage_metrics
  WHERE (job = 'bronze_ingestion' AND metric = 'bronze_duration_seconds')
     OR (job = 'silver_transform' AND metric = 'silver_duration_seconds')
     OR (job = 'gold_aggregation' AND metric = 'gold_duration_seconds')
  GROUP BY instance, job, ts
),
starts AS (SELECT instance, ts AS run_start FROM pushes WHERE job = 'bronze_ingestion'),
assigned AS (
  SELECT p.*, s.run_start FROM pushes p ASOF LEFT JOIN starts s ON p.instance = s.instance AND p.ts >= s.run_start
),
runs AS (
  SELECT instance, run_start,
    arg_max(duration, ts) FILTER (WHERE job = 'bronze_ingestion') AS bronze_duration_seconds,
    arg_max(duration, ts) FILTER (WHERE job = 'silver_transform') AS silver_duration_seconds,
    arg_max(duration, ts) FILTER (WHERE job = 'gold_aggregation') AS gold_duration_seconds,
    MAX(ts) FILTER (WHERE job = 'silver_transform') AS silver_pushed_at,
    MAX(ts) FILTER (WHERE job = 'gold_aggregation') AS gold_pushed_at,
    CAST(COUNT(DISTINCT job) AS INTEGER) AS stages_pushed
  FROM assigned GROUP BY instance, run_start
)
SELECT *, CASE WHEN bronze_duration_seconds IS NULL THEN 'bronze' WHEN silver_pushed_at IS NULL THEN 'silver'
  WHEN gold_pushed_at IS NULL THEN 'gold' END AS stopped_before
FROM runs
"""


STAGE_DURATION_TREND_SQL = """
WITH pushes AS (
  SELECT instance, job, ts, MAX(value) AS duration FROM stage_metrics
  WHERE (job = 'bronze_ingestion' AND metric = 'bronze_duration_seconds')
     OR (job = 'silver_transform' AND metric = 'silver_duration_seconds')
     OR (job = 'gold_aggregation' AND metric = 'gold_duration_seconds')
  GROUP BY instance, job, ts
)
SELECT instance, job, ts, duration AS duration_seconds,
  CAST(quantile_cont(duration, 0.5) OVER back AS DOUBLE) AS median_seconds,
  COUNT(*) OVER back AS runs
FROM pushes
WINDOW back AS (PARTITION BY instance, job ORDER BY ts RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)
"""


def _windowed(size_s: int, slide_s: int, where: str = "TRUE") -> str:
    """Unique requests, each repeated once per sliding window that holds it."""
    per = size_s // slide_s
    return f"""req AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS copy FROM api_requests
  ) WHERE copy = 1 AND {where}
),
windowed AS (
  SELECT *, to_timestamp(((epoch_us(ts) // {slide_s * 1_000_000}) - k) * {slide_s}) AS window_start
  FROM (SELECT *, unnest(range(0, {per})) AS k FROM req)
)"""


REQUEST_RATE_SQL = f"""
WITH {_windowed(60, 15)}
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, method, handler, status_code,
  COUNT(*) AS requests, COUNT(*) / 60.0 AS rate_per_sec
FROM windowed GROUP BY window_start, method, handler, status_code
"""

ERROR_RATE = f"""{_windowed(300, 15)},
rates AS (
  SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, COUNT(*) AS requests,
    COUNT(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors,
    CAST(COUNT(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS DOUBLE) * 100.0 / COUNT(*) AS error_rate_pct
  FROM windowed GROUP BY window_start
)"""

ERROR_RATE_SQL = f"WITH {ERROR_RATE} SELECT * FROM rates"

API_ERROR_BANDS_SQL = f"""
WITH {ERROR_RATE}
SELECT window_start, window_end, error_rate_pct,
  CASE WHEN error_rate_pct IS NULL OR isnan(error_rate_pct) THEN NULL WHEN error_rate_pct >= 5 THEN 'red'
    WHEN error_rate_pct >= 1 THEN 'yellow' ELSE 'green' END AS band
FROM rates
"""

QUANTILES = f"""{_windowed(300, 15, "duration_seconds IS NOT NULL")},
quantiles AS (
  SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, COUNT(*) AS requests,
    CAST(quantile_cont(duration_seconds, 0.5) AS DOUBLE) AS p50_seconds,
    CAST(quantile_cont(duration_seconds, 0.95) AS DOUBLE) AS p95_seconds
  FROM windowed GROUP BY window_start
)"""

LATENCY_QUANTILES_SQL = f"WITH {QUANTILES} SELECT * FROM quantiles"

REQUEST_LATENCY_BY_ROUTE_SQL = f"""
WITH {_windowed(300, 15, "duration_seconds IS NOT NULL")}
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, handler, COUNT(*) AS requests,
  CAST(quantile_cont(duration_seconds, 0.5) AS DOUBLE) AS p50_seconds,
  CAST(quantile_cont(duration_seconds, 0.95) AS DOUBLE) AS p95_seconds
FROM windowed GROUP BY window_start, handler
"""

SUSTAINED_LATENCY_BREACH_SQL = f"""
WITH {QUANTILES},
hot AS (
  SELECT window_end, p95_seconds, epoch_us(window_start) // 15000000 AS step FROM quantiles WHERE p95_seconds > 2.0
),
runs AS (SELECT *, step - row_number() OVER (ORDER BY step) AS run FROM hot)
SELECT MIN(window_end) AS breach_start, MAX(window_end) AS breach_end, COUNT(*) AS windows,
  MAX(p95_seconds) AS peak_p95_seconds, MIN(window_end) + INTERVAL 300 SECOND AS fired_at
FROM runs GROUP BY run
HAVING epoch_us(MAX(window_end)) - epoch_us(MIN(window_end)) >= 300000000
"""

TRIP_ANOMALY_SCAN_SQL = f"""
WITH measured AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    unnest(['trip_distance', 'trip_duration_minutes', 'total_amount']) AS measure,
    unnest([trip_distance, trip_duration_minutes, total_amount]) AS value
  FROM (SELECT {RAW_COLUMNS}, {TIME_ATTRIBUTES} FROM taxi_trips WHERE {VERDICT})
), usual AS (
  SELECT PULocationID, measure, quantile_cont(value, 0.5) FILTER (WHERE NOT isnan(value)) AS zone_median
  FROM measured GROUP BY ALL
)
SELECT * FROM (
  SELECT m.*, zone_median, CASE WHEN isnan(value) OR value > 10 * zone_median THEN 'high' WHEN 10 * value < zone_median THEN 'low' END AS direction
  FROM measured m JOIN usual USING (PULocationID, measure)
) WHERE direction IS NOT NULL
"""

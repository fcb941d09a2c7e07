"""Gold marts over silver trips and the quarantine.

Every measure is ``count``, ``sum`` or ``avg``, which Spark splits into a
map-side partial aggregate and a final merge: a hot key (one pickup zone
can hold a large share of all trips) is pre-aggregated in every task before
the shuffle, so no reducer ever receives its raw rows. Key filters are
written before the aggregate and reach the scan as pushed filters.

``ordered=True`` adds the mart's presentation order. Stored marts are written
unordered, since a later scan promises no order anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numeric import guarded_ratio
from meterlake.functions.time import pickup_date, utc_date
from meterlake.operators.quality import REASON


def _rows() -> Column:
    return F.count(F.lit(1))


def daily_revenue_by_zone(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Trips, revenue, passengers and mean fare per pickup date, borough and zone.

    Rows without a pickup zone are left out; a null borough is a group of its
    own. Names group exactly as stored.
    """
    mart = (
        silver.where(F.col("pickup_zone").isNotNull())
        .groupBy("pickup_date", "pickup_borough", "pickup_zone")
        .agg(
            _rows().alias("total_trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("passenger_count").cast("bigint").alias("total_passengers"),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )
    if ordered:
        mart = mart.orderBy(F.desc("pickup_date"), F.desc("total_revenue"))
    return mart


def hourly_performance(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Trips, mean duration, mean distance and speed per pickup hour.

    Speed is a ratio of means, ``avg_distance / (avg_duration / 60)``, and 0
    when the mean duration is not above 0. Hours without trips are absent.
    """
    grouped = silver.groupBy("pickup_hour").agg(
        _rows().alias("total_trips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("trip_distance").alias("avg_distance_miles"),
    )
    mart = grouped.withColumn(
        "avg_speed_mph",
        guarded_ratio(F.col("avg_distance_miles"), F.col("avg_duration_minutes") / F.lit(60.0)),
    )
    if ordered:
        mart = mart.orderBy("pickup_hour")
    return mart


def route_summary(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Trips, mean distance and mean fare per directed (pickup zone, dropoff zone)."""
    mart = (
        silver.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            _rows().alias("total_trips"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )
    if ordered:
        mart = mart.orderBy(F.desc("total_trips"))
    return mart


def borough_breakdown(silver: DataFrame) -> DataFrame:
    """Pickups, dropoffs, revenue of the pickups and share of all pickups, per borough.

    Each trip counts once where it starts and once where it ends; trips without a
    known borough are a group of their own. Trips are counted per pair of boroughs
    first, so they are read once and only that small table is turned into two sides.
    """
    pairs = silver.groupBy("pickup_borough", "dropoff_borough").agg(_rows().alias("trips"), F.sum("total_amount").alias("revenue"))
    start = F.struct(F.col("pickup_borough").alias("borough"), F.col("trips").alias("pickups"), F.lit(0).cast("long").alias("dropoffs"), "revenue")
    end = F.struct(F.col("dropoff_borough").alias("borough"), F.lit(0).cast("long").alias("pickups"), F.col("trips").alias("dropoffs"), F.lit(0.0).alias("revenue"))
    sides = pairs.select(F.inline(F.array(start, end)))
    sums = sides.groupBy("borough").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))
    return sums.withColumn("pickup_share_pct", F.col("pickups") * 100.0 / F.sum("pickups").over(Window.partitionBy()))


def dq_valid_daily(silver: DataFrame) -> DataFrame:
    """Silver rows per pickup date, as ``dq_date, valid_records``."""
    return silver.groupBy(F.col("pickup_date").alias("dq_date")).agg(_rows().alias("valid_records"))


def dq_invalid_daily(quarantine: DataFrame, date: Column | None = None) -> DataFrame:
    """Quarantined rows per date and reason, as ``dq_date, dq_fail_reason, invalid_records``.

    The date defaults to the UTC calendar date of ``ingested_at``.
    """
    dq_date = date if date is not None else utc_date("ingested_at")
    return quarantine.groupBy(dq_date.alias("dq_date"), F.col(REASON)).agg(
        _rows().alias("invalid_records")
    )


def dq_invalid_by_pickup_date(quarantine: DataFrame) -> DataFrame:
    """:func:`dq_invalid_daily` dated by the raw pickup reading instead of ingestion."""
    return dq_invalid_daily(quarantine, pickup_date("tpep_pickup_datetime"))


def dq_summary(invalid_daily: DataFrame, valid_daily: DataFrame) -> DataFrame:
    """Full outer join of the two daily counts on ``dq_date``; absent sides stay null.

    Both inputs are already aggregated (dates by reasons), so the join moves
    little data. Null dates never match and keep their own rows.
    """
    joined = invalid_daily.join(valid_daily, on="dq_date", how="full_outer")
    return joined.select("dq_date", REASON, "invalid_records", "valid_records")


# --- one pass over silver for every mart -----------------------------------

DAILY, HOURLY, ROUTES = ("pickup_date", "pickup_borough", "pickup_zone"), ("pickup_hour",), ("pickup_zone", "dropoff_zone")
ROLLUP_KEYS = ("pickup_date", "pickup_hour", "pickup_borough", "pickup_zone", "dropoff_zone")


def trip_rollup(silver: DataFrame) -> DataFrame:
    """Counts and sums of silver trips by day and zone, by hour and by route, marked by ``grain``.

    Every mart measure is a count, a sum or a mean (a sum over a count of
    non-null values), so each mart is made from the rows of one grain, and
    silver is scanned once for all of them. Each grain has few groups however
    many trips there are, so tasks add up nearly everything before the shuffle.
    """
    return silver.groupingSets([list(keys) for keys in (DAILY, HOURLY, ROUTES)], *ROLLUP_KEYS).agg(
        F.grouping_id().alias("grain"),
        _rows().alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_n"),
        F.sum("trip_duration_minutes").alias("duration_sum"),
        F.count("trip_duration_minutes").alias("duration_n"),
    )


def _grain(rollup: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows grouped by ``keys``; in their mark each key left out is a set bit, the last key the lowest."""
    mark = sum(1 << bit for bit, key in enumerate(reversed(ROLLUP_KEYS)) if key not in keys)
    return rollup.where(F.col("grain") == mark)


def _mean(total: str, count: str) -> Column:
    return F.when(F.sum(count) > 0, F.sum(total) / F.sum(count))


def daily_revenue_from_rollup(rollup: DataFrame) -> DataFrame:
    """:func:`daily_revenue_by_zone` from :func:`trip_rollup`, unordered."""
    return (
        _grain(rollup, DAILY).where(F.col("pickup_zone").isNotNull())
        .groupBy("pickup_date", "pickup_borough", "pickup_zone")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("passengers").cast("bigint").alias("total_passengers"),
            _mean("fare_sum", "fare_n").alias("avg_fare"),
        )
    )


def hourly_from_rollup(rollup: DataFrame) -> DataFrame:
    """:func:`hourly_performance` from :func:`trip_rollup`, unordered."""
    grouped = _grain(rollup, HOURLY).groupBy("pickup_hour").agg(
        F.sum("trips").alias("total_trips"),
        _mean("duration_sum", "duration_n").alias("avg_duration_minutes"),
        _mean("distance_sum", "distance_n").alias("avg_distance_miles"),
    )
    return grouped.withColumn(
        "avg_speed_mph",
        guarded_ratio(F.col("avg_distance_miles"), F.col("avg_duration_minutes") / F.lit(60.0)),
    )


def routes_from_rollup(rollup: DataFrame) -> DataFrame:
    """:func:`route_summary` from :func:`trip_rollup`, unordered."""
    return (
        _grain(rollup, ROUTES).where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            F.sum("trips").alias("total_trips"),
            _mean("distance_sum", "distance_n").alias("avg_distance"),
            _mean("fare_sum", "fare_n").alias("avg_fare"),
        )
    )


def valid_daily_from_rollup(rollup: DataFrame) -> DataFrame:
    """:func:`dq_valid_daily` from :func:`trip_rollup`."""
    return _grain(rollup, DAILY).groupBy(F.col("pickup_date").alias("dq_date")).agg(F.sum("trips").alias("valid_records"))

"""Dashboard and validation reports over the gold marts.

Every top-k keeps ``orderBy`` next to ``limit`` so Spark plans it as a
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge. Ties are broken by the mart's keys, ascending
with nulls last, so a report is stable whatever the partitioning.
Single-row headline figures are attached to other rows as scalar
subqueries, never by a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.labels import hour_label
from meterlake.functions.numeric import percent, round_half_away, zero_default

UNKNOWN_ZONE = "Unknown"


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1 in ``position`` if named."""
    best = df.orderBy(*order).limit(k)
    return _ranked(best, order, position) if position else best


def _keys_asc(*names: str) -> list[Column]:
    return [F.asc_nulls_last(n) for n in names]


def _ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small, already limited result from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


# --- headline figures -------------------------------------------------------


def overview_kpis(daily: DataFrame, hourly: DataFrame, weighted: bool = False) -> DataFrame:
    """One row: total trips and revenue, mean fare and mean duration, 0 on empty marts.

    By default the means are plain means of the marts' group means (every
    zone-day or hour weighs the same); ``weighted=True`` weighs each by its
    trips, which equals the per-trip mean.
    """
    if weighted:
        fare = F.try_divide(F.sum(F.col("avg_fare") * F.col("total_trips")), F.sum("total_trips"))
        duration = F.try_divide(
            F.sum(F.col("avg_duration_minutes") * F.col("total_trips")), F.sum("total_trips")
        )
    else:
        fare = F.avg("avg_fare")
        duration = F.avg("avg_duration_minutes")
    day = daily.agg(
        zero_default(F.sum("total_trips"), 0).cast("bigint").alias("total_trips"),
        zero_default(F.sum("total_revenue"), 0.0).cast("double").alias("total_revenue"),
        zero_default(fare, 0.0).cast("double").alias("average_fare"),
    )
    mean_duration = hourly.agg(zero_default(duration, 0.0).cast("double").alias("d"))
    return day.withColumn("average_duration_minutes", mean_duration.scalar())


def daily_trend(daily: DataFrame, by_day: bool = False) -> DataFrame:
    """Revenue and trips by pickup date: one row per zone-day, or summed per day."""
    if by_day:
        out = daily.groupBy("pickup_date").agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_trips").alias("total_trips"),
        )
    else:
        out = daily.select("pickup_date", "total_revenue", "total_trips")
    return out.orderBy("pickup_date")


def hourly_demand(hourly: DataFrame) -> DataFrame:
    """Trips, mean duration and speed per hour, by hour."""
    return hourly.select("pickup_hour", "total_trips", "avg_duration_minutes", "avg_speed_mph").orderBy(
        "pickup_hour"
    )


# --- validation reports -----------------------------------------------------


def top_revenue_zone_days(daily: DataFrame, k: int = 5, position: str | None = None) -> DataFrame:
    """The k zone-days with the largest unrounded revenue, revenue rounded to cents."""
    order = [F.desc("total_revenue"), *_keys_asc("pickup_date", "pickup_borough", "pickup_zone")]
    return top_k(daily, k, order, position).select(
        *([position] if position else []),
        "pickup_date",
        "pickup_borough",
        "pickup_zone",
        "total_trips",
        round_half_away(F.col("total_revenue"), 2).alias("total_revenue_usd"),
    )


def slowest_hours(hourly: DataFrame, k: int = 5, position: str | None = None) -> DataFrame:
    """The k hours with the lowest speed rounded to 1 decimal; NaN after numbers, nulls last."""
    rounded = hourly.select(
        "pickup_hour",
        "total_trips",
        round_half_away(F.col("avg_duration_minutes"), 1).alias("avg_duration_min"),
        round_half_away(F.col("avg_speed_mph"), 1).alias("avg_speed_mph"),
    )
    return top_k(rounded, k, [F.asc_nulls_last("avg_speed_mph"), F.asc("pickup_hour")], position)


def popular_routes(routes: DataFrame, k: int = 5, position: str | None = None) -> DataFrame:
    """The k busiest routes, the Unknown zone included, with rounded distance and fare."""
    order = [F.desc("total_trips"), *_keys_asc("pickup_zone", "dropoff_zone")]
    return top_k(routes, k, order, position).select(
        *([position] if position else []),
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        round_half_away(F.col("avg_distance"), 1).alias("avg_dist_miles"),
        round_half_away(F.col("avg_fare"), 2).alias("avg_fare_usd"),
    )


def dq_health(summary: DataFrame, valid_once: bool = False) -> DataFrame:
    """Total valid, total invalid and the failure rate in percent, rounded to 2 places.

    By default a date's valid count is added once per row it appears on (the
    mart repeats it beside each reason). ``valid_once=True`` adds it once per
    date instead, so the rate compares each row with the rows of its day
    once. The rate is null when either sum is null.
    """
    if valid_once:
        per_date = summary.groupBy("dq_date").agg(
            F.max("valid_records").alias("valid_records"), F.sum("invalid_records").alias("invalid_records")
        )
    else:
        per_date = summary
    totals = per_date.agg(
        F.sum("valid_records").cast("bigint").alias("total_valid"),
        F.sum("invalid_records").cast("bigint").alias("total_invalid"),
    )
    rate = percent(F.col("total_invalid"), F.col("total_valid") + F.col("total_invalid"))
    return totals.withColumn("failure_rate_pct", round_half_away(rate, 2))


# --- dashboard pages --------------------------------------------------------


def top_routes_ranked(routes: DataFrame, k: int = 10, sentinel: str = UNKNOWN_ZONE) -> DataFrame:
    """The k busiest routes between known zones, ranked from 1; ties get distinct ranks."""
    known = routes.where((F.col("pickup_zone") != sentinel) & (F.col("dropoff_zone") != sentinel))
    order = [F.desc("total_trips"), *_keys_asc("pickup_zone", "dropoff_zone")]
    best = top_k(known.select("pickup_zone", "dropoff_zone", "total_trips"), k, order)
    return _ranked(best, order).select(
        F.col("rank").cast("int").alias("rank"), "pickup_zone", "dropoff_zone", "total_trips"
    )


def top_pickup_zones(routes: DataFrame, k: int = 10, sentinel: str = UNKNOWN_ZONE) -> DataFrame:
    """Pickup zones by trips summed over their routes, top k, the sentinel pickup excluded."""
    per_zone = (
        routes.where(F.col("pickup_zone") != sentinel)
        .groupBy("pickup_zone")
        .agg(F.sum("total_trips").cast("bigint").alias("trips"))
    )
    return top_k(per_zone, k, [F.desc("trips"), F.asc_nulls_last("pickup_zone")])


def _peak_order() -> list[Column]:
    return [F.desc("total_trips"), F.asc("pickup_hour")]


def peak_hour(demand: DataFrame) -> DataFrame:
    """The busiest hour (earliest on a tie) with its trips and a 12-hour clock label."""
    best = top_k(demand, 1, _peak_order())
    return best.select("pickup_hour", "total_trips", hour_label(F.col("pickup_hour")).alias("hour_label"))


def demand_page(demand: DataFrame) -> DataFrame:
    """Every hour's demand with its clock label and a flag on the peak hour."""
    peak = top_k(demand, 1, _peak_order()).select("pickup_hour").scalar()
    return demand.select(
        "pickup_hour",
        "total_trips",
        "avg_duration_minutes",
        "avg_speed_mph",
        hour_label(F.col("pickup_hour")).alias("hour_label"),
        F.coalesce(F.col("pickup_hour") == peak, F.lit(False)).alias("is_peak"),
    ).orderBy("pickup_hour")


def locations_page(routes: DataFrame, k: int = 10) -> DataFrame:
    """The ranked top routes and the ranked top pickup zones, one section each."""
    route_rows = top_routes_ranked(routes, k).select(
        F.lit("top_routes").alias("section"), "rank", "pickup_zone", "dropoff_zone", "total_trips"
    )
    zones = top_pickup_zones(routes, k)
    zone_rows = _ranked(zones, [F.desc("trips"), F.asc_nulls_last("pickup_zone")]).select(
        F.lit("top_pickups").alias("section"),
        F.col("rank").cast("int").alias("rank"),
        "pickup_zone",
        F.lit(None).cast("string").alias("dropoff_zone"),
        F.col("trips").alias("total_trips"),
    )
    return route_rows.unionByName(zone_rows)


def overview_page(kpis: DataFrame, trend: DataFrame) -> DataFrame:
    """Trend rows each carrying the four headline figures; one headline row if no trend.

    The headline row is attached as one scalar subquery. The trend is empty
    exactly when the headline trip total is 0 (every zone-day has a trip),
    so no extra pass over the trend is needed to decide it.
    """
    kpi_cols = {
        "kpi_total_trips": "total_trips",
        "kpi_total_revenue": "total_revenue",
        "kpi_average_fare": "average_fare",
        "kpi_average_duration_minutes": "average_duration_minutes",
    }
    headline = kpis.select(F.struct(*[F.col(src).alias(name) for name, src in kpi_cols.items()])).scalar()
    rows = trend.select("pickup_date", "total_revenue", "total_trips", *[headline[n].alias(n) for n in kpi_cols])
    headline_only = kpis.where(F.col("total_trips") == 0).select(
        F.lit(None).cast("date").alias("pickup_date"),
        F.lit(None).cast("double").alias("total_revenue"),
        F.lit(None).cast("bigint").alias("total_trips"),
        *[F.col(src).alias(name) for name, src in kpi_cols.items()],
    )
    return rows.unionByName(headline_only).orderBy(F.asc_nulls_last("pickup_date"))


DASHBOARD = (
    "section string, rank int, pickup_date date, pickup_hour int, pickup_zone string, dropoff_zone string, total_trips bigint, "
    "total_revenue double, average_fare double, average_duration_minutes double, avg_speed_mph double"
)


def dashboard(daily: DataFrame, hourly: DataFrame, routes: DataFrame, k: int = 10) -> DataFrame:
    """All sections of the dashboard in one table, from the marts alone; columns a section lacks are null."""
    renamed = {"avg_duration_minutes": "average_duration_minutes", "trips": "total_trips"}
    sections = {
        "summary": overview_kpis(daily, hourly),
        "daily_trend": daily_trend(daily),
        "demand": hourly_demand(hourly),
        "top_pickups": _ranked(top_pickup_zones(routes, k), [F.desc("trips"), F.asc_nulls_last("pickup_zone")]),
        "top_routes": top_routes_ranked(routes, k),
    }
    layout = [column.rsplit(" ", 1) for column in DASHBOARD.split(", ")]
    parts = []
    for name, rows in sections.items():
        rows = rows.withColumnsRenamed(renamed).withColumn("section", F.lit(name))
        parts.append(rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in layout]))
    return reduce(DataFrame.union, parts)


def revenue_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Zone-days whose trips or revenue differ between two states of the daily revenue mart.

    Revenues within a relative ``tolerance`` are equal, as are two NaN. A
    zone-day that only one state has is listed with null for the other.
    """
    keys = ["pickup_date", "pickup_borough", "pickup_zone"]
    figures = ["total_trips", "total_revenue"]
    old = before.select(*[F.col(k).alias(f"old_{k}") for k in keys], *[F.col(f).alias(f"{f}_before") for f in figures])
    new = after.select(*keys, *[F.col(f).alias(f"{f}_after") for f in figures])
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys])
    was, now = F.col("total_revenue_before"), F.col("total_revenue_after")
    gap = F.abs(now - was)
    near = was.eqNullSafe(now) | ((gap <= tolerance * F.greatest(F.abs(was), F.abs(now))) & (gap < float("inf")))
    same = F.col("total_trips_before").eqNullSafe(F.col("total_trips_after")) & F.coalesce(near, F.lit(False))
    # A zone-day without a name still has a count, which tells on which side it was found.
    found = F.col("total_trips_after").isNotNull()
    return old.join(new, same_key, "full").where(~same).select(
        *[F.when(found, F.col(k)).otherwise(F.col(f"old_{k}")).alias(k) for k in keys],
        *[F.col(f"{f}_{side}") for f in figures for side in ("before", "after")],
    )

"""Silver enrichment: canonical names, meter-time attributes and zone names.

The zone lookup is joined in two roles (pickup and dropoff). It is
broadcast only after its row count is checked against a bound, so the fact
table is never shuffled for the join; a lookup over the bound falls back to
a regular join that adaptive execution plans at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import time as tf
from meterlake.operators.audit import RunStamp, audit_stamp
from meterlake.operators.quality import TRIP_RULES, Rule, valid_rows
from meterlake.schema import SILVER_COLUMNS, TRIP_RENAMES

# Largest lookup broadcast to every task; a bigger one is joined by shuffle.
BROADCAST_MAX_ROWS = 100_000

# Lookup column -> suffix of the enriched column, per role.
ZONE_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("Zone", "zone"),
    ("Borough", "borough"),
    ("service_zone", "service_zone"),
)

TRIP_ROLES: tuple[tuple[str, str], ...] = (
    ("pickup", "pickup_location_id"),
    ("dropoff", "dropoff_location_id"),
)


def canonical_rename(df: DataFrame, renames: Mapping[str, str] = TRIP_RENAMES) -> DataFrame:
    """Rename columns by exact name, keeping order; absent sources are skipped."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def trip_time_attributes(
    df: DataFrame,
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
) -> DataFrame:
    """Append duration in minutes, pickup date, hour, weekday name and number."""
    return df.withColumns(
        {
            "trip_duration_minutes": tf.trip_duration_minutes(pickup, dropoff),
            "pickup_date": tf.pickup_date(pickup),
            "pickup_hour": tf.pickup_hour(pickup),
            "day_of_week": tf.day_of_week(pickup),
            "day_of_week_num": tf.day_of_week_num(pickup),
        }
    )


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def zone_enrich(
    trips: DataFrame,
    zones: DataFrame,
    roles: Sequence[tuple[str, str]] = TRIP_ROLES,
    key: str = "LocationID",
    attributes: Sequence[tuple[str, str]] = ZONE_ATTRIBUTES,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join the lookup once per role, adding ``<role>_<attribute>`` columns.

    Values are copied as stored. No match (or a null id) gives nulls; a
    lookup id listed twice yields one row per match, as a join does.
    """
    small = fits_broadcast(zones, max_broadcast_rows)
    out = trips
    for role, id_col in roles:
        join_key = f"__{role}_{key}"
        dim = zones.select(
            F.col(key).alias(join_key),
            *[F.col(src).alias(f"{role}_{suffix}") for src, suffix in attributes],
        )
        if small:
            dim = F.broadcast(dim)
        out = out.join(dim, out[id_col] == dim[join_key], "left").drop(join_key)
    return out


def silver_projection(df: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Exactly the silver layout, in order; any other column is dropped."""
    return df.select(*columns)


def silver_trips(
    stamped: DataFrame,
    zones: DataFrame,
    rules: Sequence[Rule] = TRIP_RULES,
) -> DataFrame:
    """Valid trips with time attributes, canonical names and zone names, 33 columns.

    ``stamped`` carries the raw trip columns and the audit columns.
    """
    valid = valid_rows(stamped, rules)
    derived = canonical_rename(trip_time_attributes(valid))
    return silver_projection(zone_enrich(derived, zones))


def silver_from_raw(
    raw: DataFrame,
    zones: DataFrame,
    stamp: RunStamp | None = None,
    rules: Sequence[Rule] = TRIP_RULES,
) -> DataFrame:
    """:func:`silver_trips` over raw rows straight from a file scan, stamped on the way."""
    return silver_trips(audit_stamp(raw, stamp), zones, rules)

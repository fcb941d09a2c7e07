"""Time and lineage expressions.

Trip times are wall-clock readings (``timestamp_ntz``): every expression here
works on the readings as stored, so the session time zone never shifts a
date, an hour or a duration. Request and gauge times are UTC instants
(``timestamp``); :func:`utc_date` dates them in UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration_minutes(pickup: ColumnOrName, dropoff: ColumnOrName) -> Column:
    """Minutes between two meter readings, each truncated to the whole second.

    ``unix_timestamp`` floors to the second and reads a ``timestamp_ntz`` as a
    plain reading, so a trip across a clock change is the difference of its
    readings. Negative when dropoff precedes pickup; null when either is null.
    """
    seconds = F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))
    return (seconds.cast("double") / F.lit(60.0)).alias("trip_duration_minutes")


def pickup_date(ts: ColumnOrName) -> Column:
    """Calendar date of a reading."""
    return F.to_date(_col(ts))


def pickup_hour(ts: ColumnOrName) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts))


def day_of_week(ts: ColumnOrName) -> Column:
    """Full English weekday name, e.g. Monday; looked up by number, as formatting every reading is slow."""
    return F.elt(day_of_week_num(ts), *map(F.lit, WEEKDAYS))


def day_of_week_num(ts: ColumnOrName) -> Column:
    """Weekday number, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(ts))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date in UTC of a ``timestamp`` instant, independent of the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def file_name_of_row() -> Column:
    """Last path segment of the file a scanned row came from, as the file system names it.

    ``_metadata.file_name`` is percent-encoded like a URI; a literal ``+`` is
    protected before decoding so only percent escapes are undone.
    """
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

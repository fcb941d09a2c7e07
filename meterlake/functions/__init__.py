"""Column expressions shared by the operators; all are built-in Spark functions."""

from meterlake.functions.labels import band, hour_label
from meterlake.functions.numeric import guarded_ratio, percent, round_half_away, zero_default
from meterlake.functions.time import (
    day_of_week,
    day_of_week_num,
    file_name_of_row,
    pickup_date,
    pickup_hour,
    trip_duration_minutes,
    utc_date,
)

__all__ = [
    "band",
    "day_of_week",
    "day_of_week_num",
    "file_name_of_row",
    "guarded_ratio",
    "hour_label",
    "percent",
    "pickup_date",
    "pickup_hour",
    "round_half_away",
    "trip_duration_minutes",
    "utc_date",
    "zero_default",
]

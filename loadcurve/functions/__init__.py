"""Column expressions used by the jobs."""

from loadcurve.functions.dates import (
    current_year,
    date_to_midnight,
    day_of_week,
    day_of_year,
    half_hour,
    half_hour_slot,
    is_on_grid,
    local_wall_clock,
    nearest_slot,
)
from loadcurve.functions.holidays import easter_sunday, public_holiday_flag, zone_code
from loadcurve.functions.parsing import parse_instant
from loadcurve.functions.profiles import clean_profile, strip_text

__all__ = [
    "clean_profile",
    "current_year",
    "date_to_midnight",
    "day_of_week",
    "day_of_year",
    "easter_sunday",
    "half_hour",
    "half_hour_slot",
    "is_on_grid",
    "local_wall_clock",
    "nearest_slot",
    "parse_instant",
    "public_holiday_flag",
    "strip_text",
    "zone_code",
]

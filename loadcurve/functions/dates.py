"""Calendar parts of a timestamp, as the feature table defines them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 1800


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def date_to_midnight(date: Column | str) -> Column:
    """A date as the timestamp of its 00:00 (session zone, UTC in the jobs)."""
    return _c(date).cast("timestamp")


def day_of_week(ts: Column | str) -> Column:
    """Sunday 0, Monday 1, ..., Saturday 6."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def day_of_year(ts: Column | str) -> Column:
    """Day of the year, 1 to 366."""
    return F.dayofyear(_c(ts)).cast("int")


def half_hour(ts: Column | str) -> Column:
    """Twice the hour plus minutes over 30: 10:15 gives 20.5, 23:30 gives 47.0.

    Seconds are ignored and the value is not floored.
    """
    c = _c(ts)
    return (F.hour(c) * 2 + F.minute(c) / 30.0).cast("double")


def is_on_grid(ts: Column | str) -> Column:
    """True when the instant is exactly on a half-hour (minute 0 or 30, no seconds)."""
    return (F.unix_micros(_c(ts)) % (SLOT_SECONDS * 1_000_000)) == 0


def half_hour_slot(ts: Column | str) -> Column:
    """The half-hour slot that contains the instant (floor)."""
    micros = F.unix_micros(_c(ts))
    step = SLOT_SECONDS * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def nearest_slot(ts: Column | str) -> Column:
    """The nearest half-hour slot; exactly halfway rounds to the later slot."""
    micros = F.unix_micros(_c(ts))
    step = SLOT_SECONDS * 1_000_000
    return F.timestamp_micros(F.floor((micros + step // 2) / step) * step)


def local_wall_clock(ts: Column | str, tz: str) -> Column:
    """Wall-clock time of a UTC instant in ``tz``, as a timestamp to take parts from."""
    return F.from_utc_timestamp(_c(ts), tz)


def current_year() -> Column:
    """The calendar year of the session's current date."""
    return F.year(F.current_date())

"""Holiday flags and the date of Easter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONE_FLAGS = ("vacances_zone_a", "vacances_zone_b", "vacances_zone_c")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def zone_code(a: Column | str, b: Column | str, c: Column | str) -> Column:
    """Three characters for zones A, B and C: '1' when the flag is true, else '0'.

    NULL counts as '0', so a reading without a calendar row gets '000'.
    """
    return F.concat(*[F.when(_c(z), F.lit("1")).otherwise(F.lit("0")) for z in (a, b, c)])


def public_holiday_flag(flag: Column | str) -> Column:
    """True only when the flag is true; false and NULL give false."""
    return F.coalesce(_c(flag), F.lit(False))


def easter_sunday(year: Column | str) -> Column:
    """Western (Gregorian) Easter Sunday of a year, as a date.

    The anonymous Gregorian algorithm (Meeus, Astronomical Algorithms) in
    integer column arithmetic, so it runs inside whole-stage codegen.
    """
    y = _c(year).cast("int")
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = (h + l_ - 7 * m + 114) % 31 + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))

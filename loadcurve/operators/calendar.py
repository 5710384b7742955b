"""School and public holiday calendars.

The calendar is a sparse dimension: one row per holiday day and name, with a
flag per school zone and a public-holiday flag. It is built as a Spark job from
two small inputs, school-holiday periods by zone and public-holiday rules, so
any range of years can be produced without a holiday library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import easter_sunday, strip_text, zone_code

ZONES = ("A", "B", "C")
CALENDAR_COLUMNS = (
    "date",
    "nom_vacances",
    "vacances_zone_a",
    "vacances_zone_b",
    "vacances_zone_c",
    "is_public_holiday",
)


def _years_bounds(years: Sequence[int]) -> tuple[F.Column, F.Column]:
    return F.make_date(F.lit(min(years)), F.lit(1), F.lit(1)), F.make_date(F.lit(max(years)), F.lit(12), F.lit(31))


def clean_school_periods(periods: DataFrame) -> DataFrame:
    """Periods the calendar uses: tidy zone and name, known zone, both ends set, in order.

    Zones are trimmed and upper-cased and only A, B and C count. Names are
    trimmed (a NULL name stays NULL and is its own name). Repeated rows stay
    repeated here; they cannot change a flag.
    """
    return periods.select(
        strip_text("nom_vacances").alias("nom_vacances"),
        F.upper(strip_text("zone")).alias("zone"),
        "start_date",
        "end_date",
    ).where(
        F.col("zone").isin(*ZONES)
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    )


def school_holiday_calendar(periods: DataFrame, years: Sequence[int]) -> DataFrame:
    """One row per (date, name) of the years inside at least one clean period of that name.

    Each zone flag is true when a period of that name for that zone covers the
    date. Periods are clipped to the years before they are expanded to days,
    so a period that crosses a year end contributes only its days inside.
    """
    first, last = _years_bounds(years)
    days = (
        clean_school_periods(periods)
        .where((F.col("end_date") >= first) & (F.col("start_date") <= last))
        .select(
            "nom_vacances",
            "zone",
            F.explode(F.sequence(F.greatest("start_date", first), F.least("end_date", last))).alias("date"),
        )
        .where(F.year("date").isin(*years))
    )
    return days.groupBy("date", "nom_vacances").agg(
        F.bool_or(F.col("zone") == "A").alias("vacances_zone_a"),
        F.bool_or(F.col("zone") == "B").alias("vacances_zone_b"),
        F.bool_or(F.col("zone") == "C").alias("vacances_zone_c"),
        F.lit(False).alias("is_public_holiday"),
    ).select(*CALENDAR_COLUMNS)


def public_holiday_calendar(rules: DataFrame, years: Sequence[int]) -> DataFrame:
    """One row per (year, rule): fixed month and day, or Easter Sunday plus an offset.

    Years are generated on the rule rows (no join); Easter is column
    arithmetic. A fixed date that does not exist in a year (29 February) gives
    no row for that year.
    """
    per_year = rules.withColumn("_year", F.explode(F.array(*[F.lit(int(y)) for y in years])))
    fixed = F.try_to_date(F.format_string("%04d-%02d-%02d", "_year", "month", "day"), "yyyy-MM-dd")
    movable = F.date_add(easter_sunday("_year"), F.col("easter_offset"))
    date = F.when(F.col("month").isNotNull() & F.col("day").isNotNull(), fixed).otherwise(movable)
    return per_year.select(
        date.alias("date"),
        F.col("nom_vacances"),
        F.lit(False).alias("vacances_zone_a"),
        F.lit(False).alias("vacances_zone_b"),
        F.lit(False).alias("vacances_zone_c"),
        F.lit(True).alias("is_public_holiday"),
    ).where(F.col("date").isNotNull())


def holiday_calendar(periods: DataFrame, rules: DataFrame, years: Sequence[int]) -> DataFrame:
    """School rows followed by public rows, as a multiset (UNION ALL).

    A date that is both a school and a public holiday appears once from each
    side, each row with its own flags.
    """
    return school_holiday_calendar(periods, years).unionByName(public_holiday_calendar(rules, years))


def calendar_by_day(calendar: DataFrame) -> DataFrame:
    """One row per date with every flag OR-ed, the zone code, and the sorted distinct names."""
    return (
        calendar.groupBy("date")
        .agg(
            F.bool_or("vacances_zone_a").alias("vacances_zone_a"),
            F.bool_or("vacances_zone_b").alias("vacances_zone_b"),
            F.bool_or("vacances_zone_c").alias("vacances_zone_c"),
            F.bool_or("is_public_holiday").alias("is_public_holiday"),
            F.array_sort(F.collect_set("nom_vacances")).alias("names"),
        )
        .select(
            "date",
            "vacances_zone_a",
            "vacances_zone_b",
            "vacances_zone_c",
            "is_public_holiday",
            zone_code("vacances_zone_a", "vacances_zone_b", "vacances_zone_c").alias("fr_holiday"),
            "names",
        )
    )


def school_period_problems(periods: DataFrame) -> DataFrame:
    """Each school-period row the calendar ignores or repairs, with its first problem.

    Problems in order: 'missing_date', 'reversed', 'bad_zone', 'untidy_zone',
    'untidy_name', 'repeated'. Repeated rows give one output row each.
    """
    cols = ["nom_vacances", "zone", "start_date", "end_date"]
    tidy_zone = F.upper(strip_text("zone"))
    counted = periods.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*cols)))
    problem = (
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), "missing_date")
        .when(F.col("end_date") < F.col("start_date"), "reversed")
        .when(F.col("zone").isNull() | ~tidy_zone.isin(*ZONES), "bad_zone")
        .when(F.col("zone") != tidy_zone, "untidy_zone")
        .when(F.col("nom_vacances").isNull() | (F.col("nom_vacances") != strip_text("nom_vacances")), "untidy_name")
        .when(F.col("_copies") > 1, "repeated")
    )
    return counted.select(*cols, problem.alias("problem")).where(F.col("problem").isNotNull())

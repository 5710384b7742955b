"""Calendar construction on the published 2024 calendar and on untidy periods."""

import datetime as dt
from collections import Counter

from dateutil.easter import easter
from pyspark.sql import functions as F

from loadcurve.functions import easter_sunday
from loadcurve.operators import calendar as cal

D = dt.date

# The 2024 school-holiday periods by zone (both ends included) and the French
# public-holiday rules; together they give the published 2024 calendar of
# 163 rows.
PERIODS_2024 = [
    ("Vacances de Noël", z, D(2024, 1, 1), D(2024, 1, 7)) for z in "ABC"
] + [
    ("Vacances d'hiver", "C", D(2024, 2, 10), D(2024, 2, 25)),
    ("Vacances d'hiver", "A", D(2024, 2, 17), D(2024, 3, 3)),
    ("Vacances d'hiver", "B", D(2024, 2, 24), D(2024, 3, 10)),
    ("Vacances de printemps", "C", D(2024, 4, 6), D(2024, 4, 21)),
    ("Vacances de printemps", "A", D(2024, 4, 13), D(2024, 4, 28)),
    ("Vacances de printemps", "B", D(2024, 4, 20), D(2024, 5, 5)),
] + [("Vacances d'été", z, D(2024, 7, 6), D(2024, 9, 1)) for z in "ABC"] + [
    ("Vacances de la Toussaint", z, D(2024, 10, 19), D(2024, 11, 3)) for z in "ABC"
] + [("Vacances de Noël", z, D(2024, 12, 21), D(2024, 12, 31)) for z in "ABC"]

RULES = [
    ("New Year's Day", 1, 1, None),
    ("Labor Day", 5, 1, None),
    ("Victory Day", 5, 8, None),
    ("National Day", 7, 14, None),
    ("Armistice Day", 11, 11, None),
    ("Easter Monday", None, None, 1),
    ("Whit Monday", None, None, 50),
    ("Ascension Day", None, None, 39),
    ("Assumption Day", 8, 15, None),
    ("All Saints' Day", 11, 1, None),
    ("Christmas Day", 12, 25, None),
]

PERIOD_SCHEMA = "nom_vacances string, zone string, start_date date, end_date date"
RULE_SCHEMA = "nom_vacances string, month int, day int, easter_offset int"


def test_published_2024_calendar(spark):
    periods = spark.createDataFrame(PERIODS_2024, PERIOD_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    rows = cal.holiday_calendar(periods, rules, [2024]).collect()
    assert len(rows) == 163
    school = [r for r in rows if not r.is_public_holiday]
    public = [r for r in rows if r.is_public_holiday]
    assert len(school) == 152 and len(public) == 11
    assert len({r.date for r in rows}) == 157
    codes = Counter(
        "".join("1" if f else "0" for f in (r.vacances_zone_a, r.vacances_zone_b, r.vacances_zone_c)) for r in school
    )
    assert codes == {"111": 96, "001": 14, "010": 14, "101": 14, "110": 14}
    dates = {r.nom_vacances: r.date for r in public}
    assert dates["Easter Monday"] == D(2024, 4, 1)
    assert dates["Ascension Day"] == D(2024, 5, 9)
    assert dates["Whit Monday"] == D(2024, 5, 20)


def test_easter_matches_dateutil(spark):
    years = spark.range(1900, 2200).select(F.col("id").cast("int").alias("y"))
    got = {r.y: r.e for r in years.select("y", easter_sunday("y").alias("e")).collect()}
    assert got == {y: easter(y) for y in range(1900, 2200)}


def test_untidy_periods_are_cleaned_and_clipped(spark):
    rows = [
        ("Winter ", " a", D(2023, 12, 30), D(2024, 1, 2)),  # untidy, crosses the year end
        ("Winter", "A", D(2023, 12, 30), D(2024, 1, 2)),  # same period, tidy
        ("Winter", "D", D(2024, 1, 5), D(2024, 1, 6)),  # unknown zone
        ("Reversed", "B", D(2024, 3, 2), D(2024, 3, 1)),
        ("Open", "C", D(2024, 3, 2), None),
        (None, "B", D(2024, 1, 1), D(2024, 1, 1)),
    ]
    periods = spark.createDataFrame(rows, PERIOD_SCHEMA)
    school = cal.school_holiday_calendar(periods, [2024]).collect()
    got = sorted((r.date, r.nom_vacances or "", r.vacances_zone_a, r.vacances_zone_b) for r in school)
    assert got == [
        (D(2024, 1, 1), "", False, True),
        (D(2024, 1, 1), "Winter", True, False),
        (D(2024, 1, 2), "Winter", True, False),
    ]
    problems = sorted((r.nom_vacances or "", r.problem) for r in cal.school_period_problems(periods).collect())
    assert problems == [
        ("", "untidy_name"),
        ("Open", "missing_date"),
        ("Reversed", "reversed"),
        ("Winter", "bad_zone"),
        ("Winter ", "untidy_zone"),
    ]


def test_by_day_merges_flags_and_sorts_names(spark):
    periods = spark.createDataFrame([("Zeta", "A", D(2024, 1, 1), D(2024, 1, 1)), ("Alpha", "C", D(2024, 1, 1), D(2024, 1, 1))], PERIOD_SCHEMA)
    rules = spark.createDataFrame([("New Year", 1, 1, None)], RULE_SCHEMA)
    row = cal.calendar_by_day(cal.holiday_calendar(periods, rules, [2024])).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.fr_holiday, r.is_public_holiday, r.names) == ("101", True, ["Alpha", "New Year", "Zeta"])


def test_missing_fixed_date_gives_no_row(spark):
    rules = spark.createDataFrame([("Leap day", 2, 29, None)], RULE_SCHEMA)
    got = sorted(r.date for r in cal.public_holiday_calendar(rules, [2023, 2024]).collect())
    assert got == [D(2024, 2, 29)]


def test_days_per_zone_has_a_row_for_every_year_and_zone(spark, data_root):
    import os

    from loadcurve.plans.calendars import holiday_days_per_zone

    rows = holiday_days_per_zone(spark, os.path.join(data_root, "sf0.001"), years=(2024, 2031)).collect()
    assert sorted((r.year, r.zone) for r in rows) == [(y, z) for y in (2024, 2031) for z in "ABC"]
    assert all(r.school_days == 0 for r in rows if r.year == 2031)

"""Holiday calendar jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions import day_of_week, day_of_year, half_hour, public_holiday_flag
from loadcurve.functions.dates import SLOT_SECONDS
from loadcurve.operators import calendar as cal
from loadcurve.plans.common import DATA_YEARS, job_store
from loadcurve.schemas import HOLIDAYS
from loadcurve.session import use_utc
from loadcurve.sources import tables


def build_calendar(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    use_utc(spark)
    return cal.holiday_calendar(
        tables.school_periods(spark, data_dir), tables.public_holiday_rules(spark, data_dir), years
    )


def school_holiday_calendar(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """One row per school-holiday day and name of the years, with a flag per zone."""
    use_utc(spark)
    return cal.school_holiday_calendar(tables.school_periods(spark, data_dir), years)


def public_holiday_calendar(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """The public holidays of each year, from fixed-date and Easter-relative rules."""
    use_utc(spark)
    return cal.public_holiday_calendar(tables.public_holiday_rules(spark, data_dir), years)


def holiday_calendar(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """School and public rows together, the calendar the feature join uses."""
    return build_calendar(spark, data_dir, years)


def holiday_calendar_by_day(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """One row per holiday date with all flags combined and the sorted names."""
    return cal.calendar_by_day(build_calendar(spark, data_dir, years))


def calendar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """School-period rows the calendar ignores or repairs, with the first problem of each.

    The rows are also written to the ``school_period_quarantine`` table.
    """
    use_utc(spark)
    problems = cal.school_period_problems(tables.school_periods(spark, data_dir))
    store = job_store(spark, "calendar_validation")
    return spark.read.parquet(store.publish("school_period_quarantine", problems))


def holiday_days_per_zone(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """Per year and zone: school-holiday days, public-holiday days and days that are both.

    Every (year, zone) of the requested years gets a row, with zeros for a
    year without holiday dates.
    """
    by_day = cal.calendar_by_day(build_calendar(spark, data_dir, years))
    zones = F.array(
        *[
            F.struct(F.lit(z).alias("zone"), F.col(f"vacances_zone_{z.lower()}").alias("flag"))
            for z in cal.ZONES
        ]
    )
    per_zone = by_day.select(F.year("date").alias("year"), "is_public_holiday", F.explode(zones).alias("z"))
    counts = per_zone.groupBy("year", F.col("z.zone").alias("zone")).agg(
        F.count_if(F.col("z.flag")).alias("school_days"),
        F.count_if(F.col("is_public_holiday")).alias("public_days"),
        F.count_if(F.col("z.flag") & F.col("is_public_holiday")).alias("both_days"),
    )
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"),
    ).select("year", F.explode(F.array(*[F.lit(z) for z in cal.ZONES])).alias("zone"))
    return grid.join(counts, ["year", "zone"], "left").select(
        "year",
        "zone",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("school_days", "public_days", "both_days")],
    )


def slot_grid(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Every half-hour slot from 1 January of the first year to 31 December 23:30 of the last.

    Generated with ``spark.range``, so the slots are spread over all tasks.
    """
    start = int(datetime(min(years), 1, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000
    end = int(datetime(max(years) + 1, 1, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000
    step = SLOT_SECONDS * 1_000_000
    slot = F.timestamp_micros(F.lit(start) + F.col("id") * step)
    return spark.range((end - start) // step).select(slot.alias("slot"))


def calendar_slots(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """A dense calendar dimension: every half-hour slot of the years with its time features and flags."""
    use_utc(spark)
    merged = cal.calendar_by_day(build_calendar(spark, data_dir, years)).select(
        F.col("date").alias("_date"), "fr_holiday", F.col("is_public_holiday").alias("_public")
    )
    slots = slot_grid(spark, years)
    joined = slots.join(merged, F.to_date(slots["slot"]) == merged["_date"], "left")
    return joined.select(
        "slot",
        day_of_week("slot").alias("day_of_week"),
        day_of_year("slot").alias("day_of_year"),
        half_hour("slot").alias("half_hour"),
        F.coalesce("fr_holiday", F.lit("000")).alias("fr_holiday"),
        public_holiday_flag("_public").alias("is_public_holiday"),
    )


def load_holidays(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """Build the calendar of the years, replace the stored ``holidays`` table and snapshot it as CSV."""
    store = job_store(spark, "load_holidays")
    return publish_holidays(store, build_calendar(spark, data_dir, years))


def publish_holidays(store, calendar: DataFrame) -> DataFrame:
    """Replace the ``holidays`` table of a store with ``calendar`` and write its CSV snapshot."""
    path = store.publish("holidays", calendar.select(*[F.col(f.name).cast(f.dataType) for f in HOLIDAYS.fields]))
    stored = store.spark.read.schema(HOLIDAYS).parquet(path)
    store.snapshot_csv("holidays", stored)
    return stored

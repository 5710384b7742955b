"""Week-ahead forecasts of every sub-profile's coefficients, and how good they would have been."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import seasonal
from loadcurve.operators.calendar import calendar_by_day
from loadcurve.plans.calendars import build_calendar
from loadcurve.plans.common import job_store, profile_series
from loadcurve.session import use_utc
from loadcurve.sources.store import TableStore

SENTINEL = 9999.0
WEEK = dt.timedelta(days=7)
SLOT = dt.timedelta(minutes=30)
MODEL_TABLE = "load_model"


def usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated coefficients without NULLs and without the sentinel."""
    series = profile_series(spark, data_dir).select("sous_profil", "timestamp", "cp")
    return series.where("timestamp is not null and sous_profil is not null").where(F.col("cp") != SENTINEL)


def with_holidays(spark: SparkSession, data_dir: str, rows: DataFrame, years: Sequence[int]) -> DataFrame:
    """Rows with ``school_holiday`` and ``public_holiday``, 1 on such days and else 0."""
    days = calendar_by_day(build_calendar(spark, data_dir, years)).select(
        F.col("date").cast("date").alias("day"), (F.col("fr_holiday") != "000").alias("school"), F.col("is_public_holiday").alias("public"))
    joined = rows.withColumn("day", F.to_date("timestamp")).join(days, "day", "left").drop("day")
    flags = {f"{name}_holiday": F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in ("school", "public")}
    return joined.withColumns(flags).drop("school", "public")


def reading_years(readings: DataFrame) -> range:
    """The years that the readings span."""
    first, last = readings.agg(F.year(F.min("timestamp")), F.year(F.max("timestamp"))).first()
    return range(first or 2000, (last or 2000) + 1)


def backtest_forecasts(readings: DataFrame, year: int) -> DataFrame:
    """A forecast of every reading in the weeks that start on a Monday of ``year``, made at the start of its week.

    Returns sous_profil, cutoff, timestamp, cp, naive (the reading a week earlier, else
    NULL), forecast and n_train, the readings that the fit rests on.
    """
    tested = readings.withColumn("week", seasonal.week_start()).where(F.year("week") == year)
    models = seasonal.fits_before(seasonal.weekly_sums(readings), tested.select("sous_profil", "week"))
    earlier = readings.select("sous_profil", (F.col("timestamp") + F.lit(WEEK)).alias("timestamp"), F.col("cp").alias("naive"))
    return tested.join(models, ["sous_profil", "week"]).join(earlier, ["sous_profil", "timestamp"], "left").select(
        "sous_profil", F.col("week").alias("cutoff"), "timestamp", "cp", "naive", seasonal.forecast().alias("forecast"), "n_train")


def forecast_backtest(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Errors of weekly forecasts over a year, per sub-profile and season, against the week before.

    Shows in which season the model earns its place. All single forecasts are stored, too.
    """
    use_utc(spark)
    store = job_store(spark, "forecast_backtest")
    readings = usable_readings(spark, data_dir)
    store.publish("readings", readings)
    readings = store.read("readings", readings.schema)
    forecasts = backtest_forecasts(with_holidays(spark, data_dir, readings, reading_years(readings)), year)
    store.publish("forecasts", forecasts)
    month = F.month("timestamp")
    season = F.when(month.isin(12, 1, 2), "winter").when(month <= 5, "spring").when(month <= 8, "summer").otherwise("autumn")
    error, naive = F.abs(F.col("forecast") - F.col("cp")), F.abs(F.col("naive") - F.col("cp"))
    measured = store.read("forecasts", forecasts.schema).groupBy("sous_profil", season.alias("season")).agg(
        F.count_distinct("cutoff").alias("n_cutoffs"), F.count("*").alias("n_rows"), F.count("naive").alias("n_compared"),
        F.avg(naive).alias("naive_mae"), F.avg(F.when(F.col("naive").isNotNull(), error)).alias("model_mae"), F.avg(error).alias("model_mae_all"))
    return measured.withColumn("skill", F.when(F.col("naive_mae") != 0, 1 - F.col("model_mae") / F.col("naive_mae")))


def train_week_ahead(spark: SparkSession, data_dir: str, store: TableStore, readings: DataFrame) -> None:
    """Fit every sub-profile on all readings and save the models with the day that they forecast from."""
    # A date has no time zone, so that of the driver's machine changes nothing.
    start = readings.agg(F.date_add(F.to_date(F.max("timestamp")), 1)).first()[0]
    if start is None:
        store.publish(MODEL_TABLE, spark.createDataFrame([], "sous_profil string, start timestamp, n_train bigint, weights array<double>"))
        return
    sums = seasonal.weekly_sums(with_holidays(spark, data_dir, readings, reading_years(readings)))
    active = readings.where(F.col("timestamp") >= F.lit(start - dt.timedelta(days=28)))
    active = active.select("sous_profil", F.lit(start).cast("timestamp").alias("week"))
    store.publish(MODEL_TABLE, seasonal.fits_before(sums, active).withColumnRenamed("week", "start"))


def forecast_week(spark: SparkSession, data_dir: str, store: TableStore, readings: DataFrame) -> DataFrame:
    """The week after the saved models' last reading, half-hour by half-hour, without training.

    ``readings`` give the values a week earlier, and nothing else.
    """
    models = store.read(MODEL_TABLE)
    start = models.agg(F.to_date(F.min("start"))).first()[0]
    if start is None:
        return spark.createDataFrame([], "sous_profil string, timestamp timestamp, cp_week_before double, cp_forecast double")
    slots = F.explode(F.sequence(F.col("start"), F.col("start") + F.lit(WEEK - SLOT), F.lit(SLOT)))
    rows = with_holidays(spark, data_dir, models.withColumn("timestamp", slots), [start.year, start.year + 1])
    earlier = readings.select("sous_profil", (F.col("timestamp") + F.lit(WEEK)).alias("timestamp"), F.col("cp").alias("cp_week_before"))
    return rows.join(earlier.where(F.col("timestamp") >= F.lit(start)), ["sous_profil", "timestamp"], "left").select(
        "sous_profil", "timestamp", "cp_week_before", seasonal.forecast().alias("cp_forecast"))


def week_ahead_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active sub-profile's half-hourly coefficients for the week after the newest data.

    A supplier buys this energy before it is used. Only readings and the calendar are used,
    no weather, since that of the coming week is not measured yet.
    """
    use_utc(spark)
    store = job_store(spark, "week_ahead_load_forecast")
    readings = usable_readings(spark, data_dir)
    store.publish("readings", readings)
    readings = store.read("readings", readings.schema)
    train_week_ahead(spark, data_dir, store, readings)
    return forecast_week(spark, data_dir, store, readings)

"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import records as rec
from loadcurve.session import use_utc, work_dir
from loadcurve.sources import tables
from loadcurve.sources.store import TableStore

# The years the calendar covers, as for the shipped readings (2023 and 2024).
DATA_YEARS = (2023, 2024)


def this_year(spark: SparkSession) -> tuple[int]:
    """The year of the session's current date, for a daily run that builds this year's calendar."""
    from loadcurve.functions import current_year

    return (spark.range(1).select(current_year()).head()[0],)


def job_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh table store for one run of a job, under the shared checkpoint folder."""
    return TableStore(spark, work_dir(spark, job))


def parsed_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rec.parse_temperature_records(tables.temperature_records(spark, data_dir))


def parsed_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rec.parse_coefficient_records(tables.coefficient_records(spark, data_dir))


def deduped_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.dedup_temperatures(parsed_temperatures(spark, data_dir))


def deduped_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.dedup_coefficients(parsed_coefficients(spark, data_dir))


def profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients de-duplicated per instant and cleaned sub-profile."""
    return rec.dedup_coefficients_by_profile(parsed_coefficients(spark, data_dir))

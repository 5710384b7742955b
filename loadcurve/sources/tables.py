"""Read the landed and stored tables of a data folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Instants are
stored without a zone; they are UTC, so the reader casts them to Spark
timestamps (the jobs run with a UTC session). Only the columns a job selects
are read: Parquet column pruning and filter push-down apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, with zone-less instants cast to UTC timestamps."""
    use_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    casts = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*casts)


def read_jdbc(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    """A stored table from a JDBC database.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` to read in parallel ranges.
    """
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()


def temperature_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "temperature_records")


def coefficient_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coefficient_records")


def fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_runs")


def fetch_completions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_completions")


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")


def temperature_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "temperature_store")


def coefficient_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coefficient_store")


def school_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "school_periods")


def public_holiday_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "public_holiday_rules")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options: str) -> None:
    """Write a table to a JDBC database, in parallel from every partition.

    ``mode="overwrite"`` replaces the table (with ``truncate=true`` the table
    definition is kept), ``"append"`` inserts. JDBC has no merge: an upsert is
    computed in Spark (:func:`loadcurve.operators.incremental.upsert_lookback`)
    and written to a staging table, then swapped in by the database.
    """
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**options).mode(mode).save()

"""Data-quality and audit jobs over the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.functions import clean_profile, is_on_grid, nearest_slot, parse_instant
from loadcurve.operators.quantiles import exact_median
from loadcurve.plans.common import job_store, parsed_coefficients, parsed_temperatures, profile_series
from loadcurve.session import checkpoint_dir, use_utc
from loadcurve.sources import tables

LATE_AFTER_DAYS = 14


def _export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dataset, run_id, record_id, timestamp`` of both exports."""
    temps = tables.temperature_records(spark, data_dir).select(
        F.lit("temperature").alias("dataset"), "run_id", "record_id", parse_instant("horodate").alias("timestamp")
    )
    coefs = tables.coefficient_records(spark, data_dir).select(
        F.lit("coefficient").alias("dataset"), "run_id", "record_id", parse_instant("horodate").alias("timestamp")
    )
    return temps.unionByName(coefs)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export run: records, unparseable instants, distinct instants kept, and late records."""
    use_utc(spark)
    runs = tables.fetch_runs(spark, data_dir).where(F.col("source") == "export")
    run_info = runs.select("run_id", "dataset", "started_at")
    records = _export_records(spark, data_dir).join(run_info, ["run_id", "dataset"])
    late_before = F.col("started_at") - F.make_dt_interval(F.lit(LATE_AFTER_DAYS))
    # First per (run, instant), then per run: the distinct count is two
    # partial + final aggregates, and a hot instant is combined map-side.
    per_instant = records.groupBy("run_id", "dataset", "timestamp").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("timestamp") < late_before).alias("_late"),
    )
    per_run = per_instant.groupBy("run_id", "dataset").agg(
        F.sum("_n").alias("n_records"),
        F.sum(F.when(F.col("timestamp").isNull(), F.col("_n")).otherwise(0)).alias("n_bad_time"),
        F.count(F.lit(1)).alias("n_kept"),
        F.sum("_late").alias("n_late"),
    )
    return runs.join(per_run, ["run_id", "dataset"], "left").select(
        "run_id",
        "dataset",
        "status",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "n_bad_time", "n_kept", "n_late")],
    )


def coefficient_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants and sub-profiles delivered at least twice, with how many distinct values they took."""
    # Adding zero makes -0.0 the same value as 0.0.
    parsed = parsed_coefficients(spark, data_dir).select(
        "record_id", "timestamp", clean_profile("sous_profil").alias("sous_profil"), (F.col("cp") + 0.0).alias("cp")
    )
    parsed = parsed.where(F.col("timestamp").isNotNull() & F.col("sous_profil").isNotNull())
    # Copies of a record share its value too, so one shuffle by value is enough to count both records
    # and values. Each task sums up its part of an instant before the second shuffle.
    of_value = Window.partitionBy("timestamp", "sous_profil", "cp").orderBy("record_id")
    ranked = parsed.select("*", F.row_number().over(of_value).alias("_row"), F.rank().over(of_value).alias("_rank"))
    grouped = ranked.groupBy("timestamp", "sous_profil").agg(
        F.count_if(F.col("_row") == F.col("_rank")).alias("n_deliveries"),  # a copy has the rank of the row before
        F.count_if(F.col("_row") == 1).alias("n_values"),
        F.min_by("cp", "record_id").alias("first_cp"),
        F.max_by("cp", "record_id").alias("last_cp"),
    )
    return grouped.where(F.col("n_deliveries") >= 2).select(
        "timestamp",
        "sous_profil",
        "n_deliveries",
        "n_values",
        "first_cp",
        "last_cp",
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature instants delivered more than once with differing values."""
    parsed = parsed_temperatures(spark, data_dir).where(F.col("timestamp").isNotNull())
    grouped = parsed.groupBy("timestamp").agg(
        F.count_distinct("record_id").alias("n_records"),
        F.count_distinct(F.struct("trl", "tnl")).alias("n_versions"),
        F.min("trl").alias("min_trl"),
        F.max("trl").alias("max_trl"),
    )
    return grouped.where(F.col("n_versions") >= 2)


def off_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature records whose instant is not on the half-hour grid, with the nearest slot."""
    parsed = parsed_temperatures(spark, data_dir).where(F.col("timestamp").isNotNull())
    return parsed.where(~is_on_grid("timestamp")).select(
        "record_id", "timestamp", nearest_slot("timestamp").alias("nearest_slot")
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: the newest completed export run, its newest reading, and how old that reading was."""
    use_utc(spark)
    runs = tables.fetch_runs(spark, data_dir)
    completed = runs.where((F.col("source") == "export") & (F.col("status") == "completed"))
    last = completed.groupBy("dataset").agg(F.max("run_id").alias("last_run_id"))
    last = last.join(runs.select(F.col("run_id").alias("last_run_id"), "started_at"), "last_run_id")
    newest = (
        _export_records(spark, data_dir)
        .join(last.select(F.col("last_run_id").alias("run_id"), "dataset"), ["run_id", "dataset"], "left_semi")
        .groupBy("dataset")
        .agg(F.max("timestamp").alias("newest_reading"))
    )
    lag = (F.unix_micros("started_at") - F.unix_micros("newest_reading")) / 3.6e9
    return last.join(newest, "dataset", "left").select(
        "dataset", "last_run_id", "started_at", "newest_reading", lag.alias("lag_hours")
    )


def coefficient_outliers(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Coefficients above ``factor`` times their sub-profile's exact median, or negative.

    Flagged rows are also written to the ``coefficient_quarantine`` table.
    """
    checkpoint_dir(spark)
    # The series feeds several passes of the median and the final flagging;
    # a reliable checkpoint in the shared folder computes it once.
    series = (
        profile_series(spark, data_dir)
        .where(F.col("sous_profil").isNotNull() & F.col("cp").isNotNull())
        .checkpoint(eager=True)
    )
    medians = exact_median(series, ["sous_profil"], "cp").select(
        "sous_profil", F.col("median").alias("profile_median")
    )
    flagged = series.join(medians, "sous_profil").where(
        (F.col("cp") > F.lit(factor) * F.col("profile_median")) | (F.col("cp") < 0)
    )
    result = flagged.select("timestamp", "sous_profil", "cp", "profile_median")
    store = job_store(spark, "coefficient_outliers")
    return spark.read.parquet(store.publish("coefficient_quarantine", result))

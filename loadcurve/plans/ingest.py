"""Jobs that turn landed pages and exported records into typed, clean series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions import clean_profile, parse_instant
from loadcurve.plans.common import (
    deduped_coefficients,
    deduped_temperatures,
    job_store,
    parsed_coefficients,
    parsed_temperatures,
    profile_series,
)
from loadcurve.session import use_utc
from loadcurve.sources import pages as pg
from loadcurve.sources import tables
from loadcurve.sources.completion import run_gaps


def parse_temperature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported temperature records with a parsed UTC timestamp; every record kept."""
    return parsed_temperatures(spark, data_dir)


def parse_coefficient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported coefficient records with a parsed UTC timestamp; codes as delivered."""
    return parsed_coefficients(spark, data_dir)


def dedup_temperature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arrived (smallest ``record_id``) temperature record per instant."""
    return deduped_temperatures(spark, data_dir)


def dedup_coefficient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arrived coefficient record per instant, one sub-profile per instant."""
    return deduped_coefficients(spark, data_dir)


def dedup_coefficients_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arrived coefficient per instant and cleaned sub-profile."""
    return profile_series(spark, data_dir)


def filter_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Exported temperature records of one UTC calendar year, repeats kept."""
    start = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    parsed = parsed_temperatures(spark, data_dir)
    return parsed.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` kept temperature records in arrival order.

    Each kept record is the first of its instant; the top ``n`` by
    ``record_id`` is a partial + final top-k, so no task sorts the export.
    """
    parsed = parsed_temperatures(spark, data_dir)
    kept = parsed.groupBy("timestamp").agg(F.min(F.struct("record_id", "trl", "tnl")).alias("_k"))
    return kept.select("_k.record_id", "timestamp", "_k.trl", "_k.tnl").orderBy("record_id").limit(n)


def _page_records(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    use_utc(spark)
    return pg.page_records(tables.feed_pages(spark, data_dir), tables.fetch_runs(spark, data_dir), dataset)


def ingest_temperature_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every 200 JSON temperature page (every attempt), typed, with its position."""
    recs = _page_records(spark, data_dir, "temperature")
    return recs.select(
        "page_id",
        "pos",
        parse_instant("horodate").alias("timestamp"),
        F.col("temperature_realisee_lissee_degc").alias("trl"),
        F.col("temperature_normale_lissee_degc").alias("tnl"),
    )


def ingest_coefficient_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every 200 JSON coefficient page (every attempt), typed, with its position."""
    recs = _page_records(spark, data_dir, "coefficient")
    return recs.select(
        "page_id",
        "pos",
        parse_instant("horodate").alias("timestamp"),
        "sous_profil",
        F.col("coefficient_ajuste").alias("cp"),
    )


def validate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status, record count and unparseable-instant count of every landed page.

    Pages that are not 'ok' are written to the ``page_quarantine`` table.
    """
    use_utc(spark)
    classified = pg.classify_pages(tables.feed_pages(spark, data_dir))
    store = job_store(spark, "validate_pages")
    path = store.publish("pages", classified)
    result = spark.read.parquet(path)
    store.publish("page_quarantine", result.where(F.col("status") != pg.OK))
    return result


def _scans(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    classified = pg.classify_pages(tables.feed_pages(spark, data_dir))
    return pg.run_scans(classified, tables.fetch_runs(spark, data_dir))


def quarantine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """API runs that cannot load, with the first broken page their scan meets."""
    runs = tables.fetch_runs(spark, data_dir).select("run_id", "dataset")
    bad = _scans(spark, data_dir).where(F.col("bad_page_no").isNotNull())
    return bad.join(runs, "run_id").select("run_id", "dataset", "bad_page_no")


def page_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and records each API run yields under its page budget and empty-page stop."""
    return _scans(spark, data_dir).select("run_id", "pages_used", "records_used")


def profile_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sub-profile spelling with its cleaned name and row count."""
    raw = tables.coefficient_records(spark, data_dir).select(F.col("sous_profil").alias("raw_name"))
    counted = raw.groupBy("raw_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "raw_name",
        clean_profile("raw_name").alias("clean_name"),
        "n_rows",
        F.coalesce(F.col("raw_name") == clean_profile("raw_name"), F.lit(False)).alias("is_clean"),
    )


def complete_api_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every API run against the record total that the feed announces, with the pages it still lacks.

    :func:`loadcurve.sources.completion.complete_runs` fetches those pages.
    """
    return run_gaps(tables.feed_pages(spark, data_dir), tables.fetch_runs(spark, data_dir))

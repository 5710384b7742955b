"""Load jobs: API runs from landed pages, export runs, and the daily refresh.

Temperatures are append-only past the high-water mark; coefficients are
upserted over a seven-day look-back; the holiday calendar is always replaced.
Every load publishes a new table version atomically; loads into a store's own
tables write only the months that change (see :class:`loadcurve.sources.store.TableStore`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions import parse_instant
from loadcurve.operators import incremental as inc
from loadcurve.operators.dedup import first_arrival
from loadcurve.operators.features import model_inputs as build_model_inputs
from loadcurve.plans.calendars import build_calendar, publish_holidays
from loadcurve.plans.common import DATA_YEARS, job_store
from loadcurve.plans.features import FEATURE_TABLE
from loadcurve.schemas import COEFFICIENTS, MODEL_INPUTS, RECORD_SCHEMAS, TEMPERATURES
from loadcurve.session import use_utc
from loadcurve.sources import pages as pg
from loadcurve.sources import tables
from loadcurve.sources.store import NO_MONTH, Changes, Months, TableStore, read_csv_snapshot

DATASET_TABLES = {"temperature": "temperatures", "coefficient": "coefficients"}
DATASET_SCHEMAS = {"temperature": TEMPERATURES, "coefficient": COEFFICIENTS}
#: The tables that a run leaves behind, and the set in which it publishes them together.
STORED_TABLES = ("temperatures", "coefficients", "holidays", FEATURE_TABLE)
RUN_SET = "complete_runs"


# -- batches -----------------------------------------------------------------
def latest_run_id(runs: DataFrame, dataset: str, source: str, smallest: bool = False) -> int | None:
    """The greatest (or smallest) ``run_id`` of a dataset and source; None if there is none.

    One scalar is fetched so that the page or record scan is filtered by a
    literal, which reaches the Parquet reader as a pushed filter.
    """
    pick = F.min("run_id") if smallest else F.max("run_id")
    return runs.where((F.col("dataset") == dataset) & (F.col("source") == source)).select(pick).head()[0]


def _project(records: DataFrame, dataset: str) -> DataFrame:
    ts = parse_instant("horodate").alias("timestamp")
    if dataset == "temperature":
        return records.select(
            "*",
            ts,
            F.col("temperature_realisee_lissee_degc").alias("trl"),
            F.col("temperature_normale_lissee_degc").alias("tnl"),
        )
    return records.select("*", ts, F.col("coefficient_ajuste").alias("cp"))


def decode_run_pages(pages: DataFrame, dataset: str) -> DataFrame:
    """Landed pages with their status and decoded records, without the body text."""
    decoded = pg.decode_pages(pages, RECORD_SCHEMAS[dataset])
    return decoded.select("page_id", "run_id", "page_no", "http_status", "status", "n_records", "_env")


def page_scans(decoded: DataFrame, runs: DataFrame) -> DataFrame:
    """Where each API run's page scan ends, and its first broken page (``bad_page_no``), with which the run has failed."""
    scans = pg.run_scans(decoded.select("run_id", "page_no", "page_id", "status", "n_records"), runs)
    return scans.select("run_id", "scan_end", "bad_page_no")


def api_run_batches(decoded: DataFrame, scans: DataFrame, dataset: str) -> DataFrame:
    """The cleaned batches of API runs: ``run_id`` and the stored columns.

    Takes the latest attempt of each page inside a run's scan, flattens the
    records in page then array order, parses the instant, and keeps the first
    record per run and timestamp (NULL is one group).
    """
    value_cols = [c for c in DATASET_SCHEMAS[dataset].fieldNames() if c != "timestamp"]
    latest = pg.latest_attempts(decoded.select("run_id", "page_no", "page_id")).join(scans, "run_id")
    chosen = latest.where(F.col("page_no") < F.col("scan_end")).select("page_id")
    records = pg.explode_records(decoded.join(chosen, "page_id", "left_semi"), dataset)
    batches = first_arrival(_project(records, dataset), ["run_id", "timestamp"], ["page_no", "pos"], value_cols)
    return batches.select("run_id", *DATASET_SCHEMAS[dataset].fieldNames())


def api_run_batch(pages: DataFrame, runs: DataFrame, run_id: int | None, dataset: str) -> tuple[DataFrame, Column]:
    """The cleaned batch of one API run, and whether the run failed (a scalar subquery); see :func:`api_run_batches`."""
    of_run = F.col("run_id") == F.lit(run_id)
    decoded = decode_run_pages(pages.where(of_run), dataset)
    scans = page_scans(decoded, runs.where(of_run))
    batch = api_run_batches(decoded, scans, dataset)
    failed = scans.select(F.max(F.col("bad_page_no").isNotNull())).scalar()
    return batch.drop("run_id"), F.coalesce(failed, F.lit(False))


def run_failed(spark: SparkSession, data_dir: str, run_id: int, dataset: str) -> bool:
    """Whether the scan of a landed API run meets a broken page."""
    _, failed = api_run_batch(tables.feed_pages(spark, data_dir), tables.fetch_runs(spark, data_dir), run_id, dataset)
    return bool(spark.range(1).select(failed).head()[0])


def export_batches(records: DataFrame, runs: DataFrame, dataset: str) -> DataFrame:
    """Every export run's cleaned batch: ``run_id`` plus the stored columns, first record per instant.

    Exact repeated records (same ``record_id``) count once.
    """
    value_cols = [c for c in DATASET_SCHEMAS[dataset].fieldNames() if c != "timestamp"]
    of_runs = records.join(runs.select("run_id"), "run_id", "left_semi")
    parsed = _project(of_runs, dataset)
    return first_arrival(parsed, ["run_id", "timestamp"], ["record_id"], value_cols)


def export_runs(runs: DataFrame, dataset: str) -> DataFrame:
    return runs.where((F.col("dataset") == dataset) & (F.col("source") == "export"))


def pending_runs(runs: DataFrame) -> DataFrame:
    """Runs that never completed (status other than 'completed', NULL included)."""
    return runs.where(~F.coalesce(F.col("status") == "completed", F.lit(False)))


# -- single-run loads -----------------------------------------------------------
def apply_batch(current: DataFrame, batch: DataFrame, dataset: str, failed: Column | None = None) -> DataFrame:
    """The table after loading one batch: append past the mark, or look-back upsert."""
    cols = DATASET_SCHEMAS[dataset].fieldNames()
    current = current.select(*cols)
    merged = (
        inc.append_after_high_water(current, batch)
        if dataset == "temperature"
        else inc.upsert_lookback(current, batch)
    )
    if failed is None:
        return merged
    return current.where(failed).unionByName(merged.where(~failed))


def load_api_run(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    dataset: str,
    current: DataFrame | None = None,
    run_id: int | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Load one API run of a dataset into ``store`` and snapshot its cleaned batch as CSV.

    ``current`` is the table before the load (the store's own table when
    omitted, empty when absent). A failed run leaves it unchanged; a temperature run
    that asks for a full refresh replaces it, and so does any run with ``full_refresh``.
    Loading the same run again changes nothing.
    """
    use_utc(spark)
    runs = tables.fetch_runs(spark, data_dir)
    if run_id is None:
        run_id = latest_run_id(runs, dataset, "api")
    table = DATASET_TABLES[dataset]
    schema = DATASET_SCHEMAS[dataset]
    batch, failed = api_run_batch(tables.feed_pages(spark, data_dir), runs, run_id, dataset)
    # The flag is settled once, and the batch (bounded by the page budget) is
    # kept for the table write and the snapshot instead of being rebuilt.
    failed = F.lit(bool(spark.range(1).select(failed).head()[0]))
    batch = batch.persist()
    refresh = full_refresh or dataset == "temperature" and bool(runs.where(F.col("run_id") == F.lit(run_id)).agg(F.max("full_refresh")).head()[0])
    if current is None:
        apply_run_to_store(store, dataset, batch, failed, refresh)
    elif refresh:
        store.publish(table, current.select(*schema.fieldNames()).where(failed).unionByName(batch.where(~failed)))
    else:
        store.publish(table, apply_batch(current, batch, dataset, failed))
    store.snapshot_csv(f"{table}_batch", batch.where(~failed))
    batch.unpersist()
    return store.read_or_empty(table, schema)


def _stored_months(store: TableStore, table: str) -> Months | None:
    """The months of a stored table; one that was stored whole is cut into months first."""
    months = store.months(table)
    if months is None and store.exists(table):
        store.publish_months(table, store.read(table))
        months = store.months(table)
    return months


def apply_run_to_store(
    store: TableStore, dataset: str, batch: DataFrame, failed: Column, full_refresh: bool = False
) -> str:
    """Apply one run's cleaned batch to the store's own table; returns the current version.

    A failed run changes nothing. A full refresh, or a table without a mark, is replaced by
    the batch. Otherwise temperatures add the rows past the mark, and coefficients upsert
    the months of the look-back window; all older months stay as they are, unread. The mark
    is kept with the version, so no stored row is read to find it.
    """
    table, schema = DATASET_TABLES[dataset], DATASET_SCHEMAS[dataset]
    if store.spark.range(1).select(failed).head()[0]:
        return store.current_version(table) or store.publish_months(table, store.spark.createDataFrame([], schema))
    batch = batch.select(*schema.fieldNames())
    months = None if full_refresh else _stored_months(store, table)
    if months is None or months.mark is None:
        return store.publish_months(table, batch)
    if dataset == "temperature":
        return store.publish_months(table, batch.where(F.col("timestamp") > F.timestamp_micros(F.lit(months.mark))), replaced=())
    day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=months.mark)).date() - dt.timedelta(days=inc.LOOKBACK_DAYS)
    touched = {month for month, _ in months.parts if month != NO_MONTH and month >= f"{day:%Y-%m}"}
    # The window's months hold the mark, so the upsert finds the same cutoff as in the whole table.
    return store.publish_months(table, inc.upsert_lookback(store.read_months(months, touched), batch), replaced=touched)


class RunStep(NamedTuple):
    """One run of a sequence: its number in the order of application, and the table as it left it."""

    number: int
    run_id: int
    failed: bool
    table: Changes


#: With so many folders of changes, the table's rows are written anew as one.
MOST_PARTS = 50


def table_as_changes(store: TableStore, dataset: str, version: str | None, number: int) -> Changes:
    """A stored version (None: no table) to which runs from ``number`` on can add their changes."""
    table, schema = DATASET_TABLES[dataset], DATASET_SCHEMAS[dataset]
    if version is None:
        return Changes(schema, None, number, number, [])
    changes = store.version_changes(version)
    if changes and len(changes.parts) < MOST_PARTS:
        return changes
    rows = store.read_version(version, schema).select(F.lit(number - 1).cast("long").alias("_run"), *schema.fieldNames())
    part = store.write_changes(table, rows)
    mark = store.read_change_rows(schema, [part]).agg(F.unix_micros(F.max("timestamp"))).head()[0]
    return Changes(schema, mark, number - 1, number - 1, [part])


def log_api_runs(
    store: TableStore, dataset: str, pages: DataFrame, runs: DataFrame, order: Sequence[tuple[int, int, bool]], table: Changes
) -> list[RunStep]:
    """Write what each API run brings to ``table``, all runs in one pass, and return the table after each of them.

    ``order`` lists number, run and full refresh in the order of application; ``pages`` and ``runs``
    hold these runs. The table after a run is the same as when :func:`apply_run_to_store` applies them one by
    one: which rows a run brings depends only on the greatest instant before it, and that
    follows from one row per run. Nothing is published yet.
    """
    cols = DATASET_SCHEMAS[dataset].fieldNames()
    # Scans and batches read the pages many times over; each body is parsed once for all of them.
    decoded = decode_run_pages(pages, dataset).persist()
    scans = page_scans(decoded, runs).persist()
    batches = api_run_batches(decoded, scans, dataset).persist()
    failed = {r.run_id for r in scans.where(F.col("bad_page_no").isNotNull()).select("run_id").collect()}
    newest = dict(map(tuple, batches.groupBy("run_id").agg(F.unix_micros(F.max("timestamp"))).collect()))
    brought, steps = [], []
    for number, run_id, refresh in order:
        if run_id not in failed:
            replaces = refresh or table.mark is None
            brought.append((run_id, number, replaces, table.mark))
            marks = [m for m in (newest.get(run_id), None if replaces else table.mark) if m is not None]
            table = table._replace(mark=max(marks, default=None), first=number if replaces else table.first,
                                   parts=[] if replaces else table.parts)
        table = table._replace(last=number)
        steps.append(RunStep(number, run_id, run_id in failed, table))
    columns = pa.schema({"run_id": pa.int64(), "_run": pa.int64(), "_replaces": pa.bool_(), "_mark": pa.int64()})
    before = store.spark.createDataFrame(pa.Table.from_pylist([dict(zip(columns.names, row)) for row in brought], columns))
    mark = F.timestamp_micros("_mark")
    fresh = F.col("timestamp") > mark if dataset == "temperature" else F.col("timestamp") >= inc.lookback_cutoff(mark)
    part = store.write_changes(DATASET_TABLES[dataset], batches.join(F.broadcast(before), "run_id").where(F.col("_replaces") | fresh).select("_run", *cols))
    if brought:
        store.snapshot_csv(f"{DATASET_TABLES[dataset]}_batch", batches.where(F.col("run_id") == brought[-1][0]).select(*cols))
    for kept in (batches, scans, decoded):
        kept.unpersist()
    return [step._replace(table=step.table._replace(parts=[*step.table.parts, part])) for step in steps]


def apply_api_runs(spark: SparkSession, data_dir: str, store: TableStore, dataset: str) -> DataFrame:
    """Apply every API run of a dataset to the store's table, one run at a time in ``run_id`` order.

    Each run is loaded as :func:`load_api_run` does; a full-refresh run
    replaces the table with its batch (a failed run changes nothing).
    """
    use_utc(spark)
    runs = tables.fetch_runs(spark, data_dir).where((F.col("dataset") == dataset) & (F.col("source") == "api"))
    pages = tables.feed_pages(spark, data_dir)
    for run_id, refresh in runs.select("run_id", F.coalesce("full_refresh", F.lit(False))).orderBy("run_id").collect():
        batch, failed = api_run_batch(pages, runs, run_id, dataset)
        apply_run_to_store(store, dataset, batch, failed, refresh)
    return store.read_or_empty(DATASET_TABLES[dataset], DATASET_SCHEMAS[dataset])


def load_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest temperature API run to the stored temperatures past the high-water mark."""
    use_utc(spark)
    current = tables.temperature_store(spark, data_dir)
    return load_api_run(spark, data_dir, job_store(spark, "load_temperatures"), "temperature", current)


def load_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest coefficient API run into the stored coefficients over a seven-day look-back."""
    use_utc(spark)
    current = tables.coefficient_store(spark, data_dir)
    return load_api_run(spark, data_dir, job_store(spark, "load_coefficients"), "coefficient", current)


# -- the daily run -----------------------------------------------------------------
def refresh_pipeline(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    years: Sequence[int] = DATA_YEARS,
    full_refresh: bool = True,
    calendar_match: str = "instant",
) -> DataFrame:
    """The daily run: (optionally) drop the source tables, load the three sources, rebuild the features.

    A full refresh drops temperatures, coefficients and holidays, so the
    loads start from empty tables; the feature table is kept until it is
    replaced. The three loads are independent Spark jobs submitted
    concurrently; the features are built only after all three succeed, and
    then all four tables are published as one set.
    """
    use_utc(spark)
    if full_refresh:
        for table in ("temperatures", "coefficients", "holidays"):
            store.drop(table)

    def holidays() -> DataFrame:
        return publish_holidays(store, build_calendar(spark, data_dir, years))

    def source(dataset: str):
        return lambda: load_api_run(spark, data_dir, store, dataset)

    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [pool.submit(holidays), pool.submit(source("temperature")), pool.submit(source("coefficient"))]
        calendar, temperatures, coefficients = [f.result() for f in futures]
    features = build_model_inputs(temperatures, coefficients, calendar, calendar_match)
    path = store.publish(FEATURE_TABLE, features)
    store.publish_set(RUN_SET, STORED_TABLES)
    return spark.read.schema(MODEL_INPUTS).parquet(path)


def refresh_all(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """Full refresh from the latest API runs, then the feature table."""
    return refresh_pipeline(spark, data_dir, job_store(spark, "refresh_all"), years, full_refresh=True)


# -- state -------------------------------------------------------------------------
def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest stored timestamp and the row count of each stored table."""
    use_utc(spark)

    def mark(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.max("timestamp").alias("high_water_mark"),
            F.count(F.lit(1)).alias("n_rows"),
        )

    return mark("temperatures", tables.temperature_store(spark, data_dir)).unionByName(
        mark("coefficients", tables.coefficient_store(spark, data_dir))
    )


def lookback_cutoff(spark: SparkSession, data_dir: str, days: int = inc.LOOKBACK_DAYS) -> DataFrame:
    """The stored coefficients' mark, the upsert cutoff it implies, and the stored rows at or after it."""
    use_utc(spark)
    store = tables.coefficient_store(spark, data_dir)
    mark = inc.high_water_mark(store)
    cutoff = inc.lookback_cutoff(mark, days)
    return store.agg(
        mark.alias("high_water_mark"),
        cutoff.alias("cutoff"),
        F.count(F.when(F.col("timestamp") >= cutoff, F.lit(1))).alias("rows_in_window"),
    )


# -- export runs -------------------------------------------------------------------
def _latest_export_batch(spark: SparkSession, data_dir: str, dataset: str, smallest: bool = False) -> DataFrame:
    runs = tables.fetch_runs(spark, data_dir)
    run_id = latest_run_id(runs, dataset, "export", smallest)
    records = tables.read_table(spark, data_dir, f"{dataset}_records").where(F.col("run_id") == F.lit(run_id))
    return export_batches(records, runs.where(F.col("run_id") == F.lit(run_id)), dataset).drop("run_id")


def append_after_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newest exported temperature run to the stored temperatures past their mark."""
    use_utc(spark)
    batch = _latest_export_batch(spark, data_dir, "temperature")
    result = inc.append_after_high_water(tables.temperature_store(spark, data_dir), batch)
    store = job_store(spark, "append_after_high_water")
    return spark.read.schema(TEMPERATURES).parquet(store.publish("temperatures", result))


def upsert_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest exported coefficient run into the stored coefficients; publish atomically."""
    use_utc(spark)
    batch = _latest_export_batch(spark, data_dir, "coefficient")
    result = inc.upsert_lookback(tables.coefficient_store(spark, data_dir), batch)
    store = job_store(spark, "upsert_lookback")
    return spark.read.schema(COEFFICIENTS).parquet(store.publish("coefficients", result))


def bootstrap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of an absent temperatures table: the first export run's whole cleaned batch.

    The table is created with its declared schema even when the batch is empty.
    """
    use_utc(spark)
    batch = _latest_export_batch(spark, data_dir, "temperature", smallest=True)
    store = job_store(spark, "bootstrap_load")
    current = store.read_or_empty("temperatures", TEMPERATURES)
    result = inc.append_after_high_water(current, batch.select(*TEMPERATURES.fieldNames()))
    return spark.read.schema(TEMPERATURES).parquet(store.publish("temperatures", result))


def csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a header CSV snapshot of the stored coefficients and read it back with its schema."""
    use_utc(spark)
    store = job_store(spark, "csv_snapshot")
    stored = tables.coefficient_store(spark, data_dir).select(*COEFFICIENTS.fieldNames())
    path = store.snapshot_csv("coefficients", stored)
    return read_csv_snapshot(spark, path, COEFFICIENTS)


def _replay(
    spark: SparkSession, data_dir: str, dataset: str, initial: DataFrame | None, only_pending: bool
) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    runs = export_runs(tables.fetch_runs(spark, data_dir), dataset)
    if only_pending:
        runs = pending_runs(runs)
    batches = export_batches(tables.read_table(spark, data_dir, f"{dataset}_records"), runs, dataset)
    if dataset == "temperature":
        table = inc.replay_appends(runs, batches, initial)
    else:
        table = inc.replay_upserts(runs, batches, initial)
    return table, runs


def _publish_replay(spark: SparkSession, job: str, dataset: str, table: DataFrame, runs: DataFrame) -> DataFrame:
    store = job_store(spark, job)
    name = DATASET_TABLES[dataset]
    path = store.publish(name, table)
    # Runs are marked completed only after the table that contains them committed.
    ledger = runs.select("run_id", F.lit("completed").alias("status"), F.current_timestamp().alias("applied_at"))
    store.publish("run_ledger", ledger)
    return spark.read.schema(DATASET_SCHEMAS[dataset]).parquet(path)


def replay_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures table rebuilt from nothing by every exported temperature run, in run order."""
    table, runs = _replay(spark, data_dir, "temperature", None, only_pending=False)
    return _publish_replay(spark, "replay_temperature_runs", "temperature", table, runs)


def replay_coefficient_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coefficients table rebuilt from nothing by every exported coefficient run, in run order."""
    table, runs = _replay(spark, data_dir, "coefficient", None, only_pending=False)
    return _publish_replay(spark, "replay_coefficient_runs", "coefficient", table, runs)


def resume_temperature_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply, onto the stored temperatures, the exported temperature runs that never completed."""
    use_utc(spark)
    initial = tables.temperature_store(spark, data_dir)
    table, runs = _replay(spark, data_dir, "temperature", initial, only_pending=True)
    return _publish_replay(spark, "resume_temperature_loads", "temperature", table, runs)


def resume_coefficient_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply, onto the stored coefficients, the exported coefficient runs that never completed."""
    use_utc(spark)
    initial = tables.coefficient_store(spark, data_dir)
    table, runs = _replay(spark, data_dir, "coefficient", initial, only_pending=True)
    return _publish_replay(spark, "resume_coefficient_loads", "coefficient", table, runs)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported temperature records an append-only replay drops because they are at or before the mark."""
    use_utc(spark)
    runs = export_runs(tables.fetch_runs(spark, data_dir), "temperature")
    batches = export_batches(tables.temperature_records(spark, data_dir), runs, "temperature")
    return inc.dropped_late_rows(runs, batches).select("run_id", "timestamp", "trl", "tnl", "mark")

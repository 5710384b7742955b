"""Catch up on missed days: apply their API runs in order, and keep a ledger of what each day changed.

The changes of all missed runs, and the feature tables of all missed days, are computed in
one pass and noted as a plan. Then every run and every day is published in order,
which only writes which of these rows belong to it.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Collection
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.operators.features import join_calendar_at_midnight, project_model_inputs, with_date_parts
from loadcurve.plans.calendars import build_calendar, publish_holidays
from loadcurve.plans.common import job_store
from loadcurve.plans.features import FEATURE_TABLE
from loadcurve.plans.loads import DATASET_SCHEMAS, DATASET_TABLES, RUN_SET, STORED_TABLES, RunStep, log_api_runs, table_as_changes
from loadcurve.schemas import MODEL_INPUTS
from loadcurve.session import use_utc
from loadcurve.sources import tables
from loadcurve.sources.store import Changes, Months, TableSet, TableStore

#: Where the runs and days to publish are noted, with the rows that belong to them.
PLAN = "catch_up_plan"
LEDGER = ("day string, n_runs bigint, n_failed bigint, n_temperatures bigint, n_coefficients bigint, n_features bigint, "
          "newest_temperature bigint, newest_coefficient bigint")


def load_api_run(store: TableStore, dataset: str, table: Changes, run_id: int) -> None:
    """Make the table that run ``run_id`` leaves the current one, unless it or a later one is already."""
    current = store.changes(DATASET_TABLES[dataset])
    if current is None or current.last < table.last:
        store.publish_list(DATASET_TABLES[dataset], table)


def tables_by_day(before: Changes, steps: list[RunStep], ends: list[int]) -> list[Changes]:
    """A table at the end of each day; day i ends with the run numbered ``ends[i]``."""
    after = [before, *(step.table for step in steps)]
    numbers = [table.last for table in after]
    return [after[max(bisect_right(numbers, end) - 1, 0)] for end in ends]


def rows_with_days(store: TableStore, before: Changes, steps: list[RunStep], ends: list[int]) -> DataFrame:
    """The rows of a table with the days (from 0) at whose end it has them: from ``_from`` until before ``_until``."""
    by_day = tables_by_day(before, steps, ends)
    firsts = [table.first for table in by_day]
    # The day on which a run's rows came, and the one on which a later run had replaced the whole table.
    days = [(step.number, bisect_left(ends, step.number), bisect_right(firsts, step.number)) for step in steps]
    runs = store.spark.createDataFrame(days, "_run long, _from int, _replaced int")
    rows = store.read_change_rows(before.schema, dict.fromkeys([*before.parts, *by_day[-1].parts])).where(F.col("_run") >= before.first)
    rows = rows.join(F.broadcast(runs), "_run", "left").withColumns({
        "_from": F.coalesce("_from", F.lit(0)), "_replaced": F.coalesce("_replaced", F.lit(bisect_right(firsts, before.last)))})
    later = Window.partitionBy("timestamp").orderBy("_run").rangeBetween(1, Window.unboundedFollowing)
    keyed = rows.where(F.col("timestamp").isNotNull()).withColumn("_until", F.least(F.min("_from").over(later), "_replaced"))
    rows = keyed.unionByName(rows.where(F.col("timestamp").isNull()).withColumn("_until", F.col("_replaced")))
    return rows.where(F.col("_from") < F.col("_until")).select("_from", "_until", *before.schema.fieldNames())


def each_day(rows: DataFrame) -> DataFrame:
    """Rows with days, once for each of their days (``_day``)."""
    return rows.withColumn("_day", F.explode(F.sequence("_from", F.col("_until") - 1))).drop("_from", "_until")


def count_by_day(rows: DataFrame, n_days: int) -> list[int]:
    """How many rows there are at the end of each day, from how many come and go on it."""
    moves = rows.select(F.explode(F.create_map("_from", F.lit(1), "_until", F.lit(-1))).alias("day", "n"))
    change = dict(map(tuple, moves.groupBy("day").agg(F.sum("n")).collect()))
    return list(accumulate(change.get(day, 0) for day in range(n_days)))


def flagged_readings(spark: SparkSession, data_dir: str, readings: DataFrame, years: dict[int, int]) -> DataFrame:
    """Readings with their days, holiday flags and date parts; ``years`` gives the calendar year of each day.

    A day knows the holidays of its own year only, so the days of a reading are cut into years.
    """
    flagged = []
    for year in sorted(set(years.values())):
        days = [day for day in years if years[day] == year]
        of_year = readings.withColumns({"_from": F.greatest("_from", F.lit(min(days))), "_until": F.least("_until", F.lit(max(days) + 1))})
        flagged.append(join_calendar_at_midnight(of_year.where(F.col("_from") < F.col("_until")), build_calendar(spark, data_dir, [year])))
    return with_date_parts(reduce(DataFrame.unionByName, flagged))


def features_by_day(readings: DataFrame, coefficients: DataFrame, days: Collection[int]) -> DataFrame:
    """The feature tables of ``days``, from flagged readings: ``_day`` and the ten columns."""
    wanted = F.broadcast(readings.sparkSession.createDataFrame([(day,) for day in days], "_day int"))
    # On one day an instant has at most one coefficient, so each reading gives one row.
    joined = each_day(readings).join(wanted, "_day", "left_semi").join(each_day(coefficients), ["_day", "timestamp"], "left")
    return project_model_inputs(joined, "_day")


def plan_days(spark: SparkSession, data_dir: str, store: TableStore, todo: list[Row], closed: TableSet | None) -> list[dict]:
    """Write all rows that the runs ``todo`` and their days bring, and note which belong to which."""
    versions = {}
    for dataset, table in DATASET_TABLES.items():
        path = closed.versions[table][0] if closed else None
        versions[dataset] = f"{store.root}{path}" if path else None if closed else store.current_version(table)
    held = [changes.last for path in versions.values() if path and (changes := store.version_changes(path))]
    start = max(held, default=0) + 2
    order = list(enumerate(todo, start))
    days = {run.day: number for number, run in order}
    ends = list(days.values())
    entries, pages = tables.fetch_runs(spark, data_dir), tables.feed_pages(spark, data_dir)
    loaded, counts, marks, failed, published = {}, [], [], set(), []
    for dataset, path in versions.items():
        before, steps = table_as_changes(store, dataset, path, start), []
        if mine := [(number, run.run_id, run.full_refresh) for number, run in order if run.dataset == dataset]:
            ids = F.broadcast(spark.createDataFrame([(run_id,) for _, run_id, _ in mine], "run_id long"))
            steps = log_api_runs(store, dataset, pages.join(ids, "run_id", "left_semi"), entries.join(ids, "run_id", "left_semi"), mine, before)
        # Counted and joined below; kept once per row, not once per day.
        loaded[dataset] = rows_with_days(store, before, steps, ends).persist()
        counts.append(count_by_day(loaded[dataset], len(days)))
        marks.append([table.mark for table in tables_by_day(before, steps, ends)])
        failed |= {step.number for step in steps if step.failed}
        published += [(step.number, dataset, step.run_id, step.table[1:]) for step in steps if not step.failed]
    runs_of = {day: [number for number, run in order if run.day == day] for day in days}
    years = {i: int(day[:4]) for i, day in enumerate(days) if failed.isdisjoint(runs_of[day])}
    folder, n_features = f"features/{uuid.uuid4().hex}", []
    if years:
        readings = loaded["flagged"] = flagged_readings(spark, data_dir, loaded["temperature"], years).persist()
        n_features = count_by_day(readings, len(days))
        features = features_by_day(readings, loaded["coefficient"], years)
        features.hint("rebalance", "_day").write.partitionBy("_day").parquet(f"{store.root}/{folder}")
    for rows in loaded.values():
        rows.unpersist()
    kept, noted = closed.note["days"][-1][5] if closed else 0, []
    by_number = {number: run for number, *run in published}
    for i, (day, numbers) in enumerate(runs_of.items()):
        kept = n_features[i] if i in years else kept
        noted.append({
            "ledger": [day, len(numbers), len(failed.intersection(numbers)), *(c[i] for c in counts), kept, *(m[i] for m in marks)],
            "runs": [by_number[number] for number in numbers if number in by_number],
            "features": ([("all", f"{folder}/_day={i}")] if kept else []) if i in years else None,
        })
    return noted


def publish_days(spark: SparkSession, data_dir: str, store: TableStore, days: list[dict]) -> None:
    """Publish the runs and days of a plan that are not published yet, in order."""
    closed = store.latest_set(RUN_SET)
    ledger = closed.note["days"] if closed else []
    year = None
    for day in days:
        name = day["ledger"][0]
        if ledger and name <= ledger[-1][0]:
            continue
        for dataset, run_id, table in day["runs"]:
            load_api_run(store, dataset, Changes(DATASET_SCHEMAS[dataset], *table), run_id=run_id)
        if name[:4] != year:
            year = name[:4]
            publish_holidays(store, build_calendar(spark, data_dir, [int(year)]))
        if day["features"] is not None:
            store.publish_list(FEATURE_TABLE, Months(MODEL_INPUTS, None, day["features"]))
        ledger = [*ledger, day["ledger"]]
        store.publish_set(RUN_SET, STORED_TABLES, {"days": ledger})


def catch_up(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Apply all API runs that ``store`` has not seen, day by day; returns the ledger with one row per day.

    A day is the UTC date on which its runs started; its runs are applied in ``run_id``
    order, each to the tables that the run before left. A run with a broken page changes
    nothing, and keeps its day from rebuilding the features. Every day ends with one set of
    the four tables and the ledger, so readers of the set never see half a day. After a stop,
    call this again: it goes on with the first run not yet applied.
    """
    use_utc(spark)
    if plan := store.latest_set(PLAN):
        publish_days(spark, data_dir, store, plan.note["days"])
    closed = store.latest_set(RUN_SET)
    runs = tables.fetch_runs(spark, data_dir).where(F.col("source") == "api")
    runs = runs.select(F.to_date("started_at").cast("string").alias("day"), "run_id", "dataset",
                       F.coalesce("full_refresh", F.lit(False)).alias("full_refresh"))
    if closed:
        runs = runs.where(F.col("day") > closed.note["days"][-1][0])
    # Run entries only: a few for each day.
    if todo := runs.orderBy("day", "run_id").collect():
        store.publish_set(PLAN, (), {"days": plan_days(spark, data_dir, store, todo, closed)})
        publish_days(spark, data_dir, store, store.latest_set(PLAN).note["days"])
    newest = [F.timestamp_micros(c).alias(c) for c in ("newest_temperature", "newest_coefficient")]
    closed = store.latest_set(RUN_SET)
    rows = spark.createDataFrame([tuple(row) for row in closed.note["days"]] if closed else [], LEDGER)
    return rows.select(F.col("day").cast("date").alias("day"), *rows.columns[1:6], *newest)


def catch_up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day with API runs, applied in order from empty tables: its runs, and the tables as they stood after it."""
    return catch_up(spark, data_dir, job_store(spark, "catch_up_days"))

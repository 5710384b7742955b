"""Missed days applied in order, with stops between; pages and calendar are made up for the test."""

import datetime as dt
import json

import pytest

from loadcurve.plans import catch_up as job
from loadcurve.plans.loads import RUN_SET, STORED_TABLES
from loadcurve.schemas import FETCH_RUNS
from loadcurve.sources.store import TableStore


def page(run_id, hours, broken=False):
    """One page with a reading for each hour of January 2025, valued by its run."""
    values = {"temperature_realisee_lissee_degc": float(run_id), "sous_profil": "P", "coefficient_ajuste": float(run_id)}
    records = [{"horodate": f"2025-01-{1 + h // 24:02d}T{h % 24:02d}:00:00Z", **values} for h in hours]
    return (run_id, run_id, 0, 503 if broken else 200, json.dumps({"total_count": len(records), "results": records}))


@pytest.fixture
def folder(spark, scratch):
    runs = [  # run, dataset, day, full refresh
        (1, "temperature", 1, False), (2, "coefficient", 1, False),
        (3, "temperature", 2, False), (4, "coefficient", 2, False), (5, "coefficient", 2, False),
        (6, "temperature", 4, False), (7, "coefficient", 4, True), (8, "temperature", 5, False)]
    entries = [(i, name, "api", dt.datetime(2025, 1, day, 12, tzinfo=dt.timezone.utc), 100, 5, refresh, "completed") for i, name, day, refresh in runs]
    pages = [page(1, range(3)), page(2, range(2)), page(3, range(6)), page(4, range(4), broken=True), page(5, range(1, 5)), page(6, range(8)),
             page(7, range(5, 7)), page(8, range(9))]
    spark.createDataFrame(entries, FETCH_RUNS).write.parquet(f"{scratch}/fetch_runs.parquet")
    spark.createDataFrame(pages, "page_id long, run_id long, page_no int, http_status int, body string").write.parquet(f"{scratch}/feed_pages.parquet")
    spark.createDataFrame([], "nom_vacances string, zone string, start_date date, end_date date").write.parquet(f"{scratch}/school_periods.parquet")
    spark.createDataFrame([("Jour de l'an", 1, 1, None)], "nom_vacances string, month int, day int, easter_offset int").write.parquet(
        f"{scratch}/public_holiday_rules.parquet")
    return scratch


def test_stops_change_no_row_and_readers_see_whole_days(spark, folder, monkeypatch):
    def hour(h):
        return dt.datetime(2025, 1, 1, h)

    expected = [
        (dt.date(2025, 1, 1), 2, 0, 3, 2, 3, hour(2), hour(1)),
        (dt.date(2025, 1, 2), 3, 1, 6, 5, 3, hour(5), hour(4)),  # a failed run: the features stay
        (dt.date(2025, 1, 4), 2, 0, 8, 2, 8, hour(7), hour(6)),  # the full refresh leaves two coefficients
        (dt.date(2025, 1, 5), 1, 0, 9, 2, 9, hour(8), hour(6))]
    store = TableStore(spark, f"{folder}/store")
    load, publish_set = job.load_api_run, TableStore.publish_set

    class Stop(Exception):
        pass

    def load_then_stop(*args, run_id, **options):
        load(*args, run_id=run_id, **options)
        if run_id == 5:
            raise Stop  # loaded, but not yet noted as applied

    with monkeypatch.context() as patch:
        patch.setattr(job, "load_api_run", load_then_stop)
        with pytest.raises(Stop):
            job.catch_up(spark, folder, store)
    whole = store.latest_set(RUN_SET)
    assert [store.read_from(whole, table).count() for table in STORED_TABLES] == [3, 2, 1, 3]
    assert store.read("temperatures").count() == 6  # the next day is half done

    def stop_before_set(self, name, *rest):
        if name == RUN_SET:
            raise Stop
        publish_set(self, name, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "publish_set", stop_before_set)
        with pytest.raises(Stop):
            job.catch_up(spark, folder, store)
    assert [tuple(r) for r in job.catch_up(spark, folder, store).orderBy("day").collect()] == expected
    versions = store.latest_set(RUN_SET)
    assert [tuple(r) for r in job.catch_up(spark, folder, store).orderBy("day").collect()] == expected
    assert store.latest_set(RUN_SET) == versions  # nothing was left to do
    assert store.read_from(whole, "temperatures").count() == 3  # the first day is still there


def test_missed_days_are_read_in_one_pass(spark, folder, monkeypatch):
    passes, log = [], job.log_api_runs

    def counted(store, dataset, *rest):
        passes.append(dataset)
        return log(store, dataset, *rest)

    monkeypatch.setattr(job, "log_api_runs", counted)
    assert job.catch_up(spark, folder, TableStore(spark, f"{folder}/store")).count() == 4
    assert sorted(passes) == ["coefficient", "temperature"]  # not one for each of eight runs


def test_features_of_all_days_are_built_from_rows_read_once(spark, folder, monkeypatch):
    plans, build = [], job.features_by_day

    def watched(*args):
        features = build(*args)
        plans.append(features._jdf.queryExecution().withCachedData().collectLeaves())
        return features

    monkeypatch.setattr(job, "features_by_day", watched)
    store = TableStore(spark, f"{folder}/store")
    ledger = job.catch_up(spark, folder, store).orderBy("day").collect()
    sources = [plans[0].apply(i).nodeName() for i in range(plans[0].size())]
    assert sources.count("InMemoryRelation") == 2 and not [name for name in sources if "parquet" in name or "LogicalRelation" in name]
    assert store.read_from(store.latest_set(RUN_SET), STORED_TABLES[-1]).count() == ledger[-1].n_features


def test_counts_follow_rows_that_come_and_go(spark):
    rows = spark.createDataFrame([(0, 3, "a"), (0, 1, None), (2, 3, "a"), (2, 5, "b")], "_from int, _until int, name string")
    assert job.count_by_day(rows, 5) == [2, 1, 3, 1, 1]
    assert job.count_by_day(rows.where("false"), 2) == [0, 0]
    assert sorted(r._day for r in job.each_day(rows).collect()) == [0, 0, 1, 2, 2, 2, 3, 4]


def test_holidays_that_meet_double_a_midnight_reading_in_its_year_only(spark, folder):
    readings = spark.createDataFrame([(0, 2, dt.datetime(2025, 1, 1)), (0, 2, None)], "_from int, _until int, timestamp timestamp")
    spark.createDataFrame([("Noel", "A", dt.date(2024, 12, 21), dt.date(2025, 1, 5))], "nom_vacances string, zone string, start_date date, end_date date").write.mode(
        "overwrite").parquet(f"{folder}/school_periods.parquet")
    flagged = job.flagged_readings(spark, folder, readings, {0: 2024, 1: 2025})
    assert job.count_by_day(flagged, 2) == [2, 3]
    found = job.each_day(flagged).where("timestamp IS NOT NULL").select("_day", "fr_holiday", "is_public_holiday").collect()
    assert sorted((r[0], r[1], int(r[2])) for r in found) == [(0, "000", 0), (1, "000", 1), (1, "100", 0)]

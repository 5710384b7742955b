"""Many API runs applied in one pass give, after each run, the table that one run at a time gives; pages are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from loadcurve.plans.loads import DATASET_TABLES, api_run_batch, apply_run_to_store, log_api_runs, table_as_changes
from loadcurve.schemas import FETCH_RUNS
from loadcurve.sources.store import TableStore

# Run, full refresh, HTTP status, days of 2025 delivered (None: a record without an instant).
RUNS = [(1, False, 503, [1]), (2, False, 200, [None]), (3, False, 200, [1, 2, None]), (4, False, 200, [2, 15, 16]), (5, False, 200, [3, 8, 9, 16, 20, None]),
        (6, True, 503, [30]), (7, True, 200, [5, 6, None]), (8, False, 200, [4, 6, 7])]


@pytest.mark.parametrize("dataset", ["temperature", "coefficient"])
def test_every_run_leaves_the_table_of_a_single_load(spark, scratch, dataset):
    def body(run_id, days):
        values = {"temperature_realisee_lissee_degc": float(run_id), "sous_profil": "P", "coefficient_ajuste": float(run_id)}
        return json.dumps({"results": [{"horodate": day and f"2025-01-{day:02d}T00:00:00Z", **values} for day in days]})

    at = dt.datetime(2025, 2, 1)
    runs = spark.createDataFrame([(i, dataset, "api", at, 100, 5, refresh, "completed") for i, refresh, _, _ in RUNS], FETCH_RUNS).cache()
    pages = spark.createDataFrame([(i, i, 0, status, body(i, days)) for i, _, status, days in RUNS],
                                  "page_id long, run_id long, page_no int, http_status int, body string").cache()
    table, single, together = DATASET_TABLES[dataset], TableStore(spark, f"{scratch}/single"), TableStore(spark, f"{scratch}/together")
    steps = []
    for part in (RUNS[:4], RUNS[4:]):  # the second half finds the table of the first
        ids = [run[0] for run in part]
        before = table_as_changes(together, dataset, together.current_version(table), ids[0])
        order = [(i, i, refresh) for i, refresh, _, _ in part]
        steps += log_api_runs(together, dataset, pages.where(pages.run_id.isin(ids)), runs.where(runs.run_id.isin(ids)), order, before)
        together.publish_list(table, steps[-1].table)
    for (run_id, refresh, status, _), step in zip(RUNS, steps, strict=True):
        apply_run_to_store(single, dataset, *api_run_batch(pages, runs, run_id, dataset), refresh)
        assert step.failed == (status != 200)
        assert sorted(together.read_changes(step.table).collect(), key=repr) == sorted(single.read(table).collect(), key=repr), run_id


def test_each_page_is_parsed_once(spark, scratch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def body(run_id):
        parsed.add(1)
        return json.dumps({"results": [{"horodate": f"2025-01-{run_id:02d}T00:00:00Z", "sous_profil": "P", "coefficient_ajuste": 1.0}]})

    runs = spark.createDataFrame([(i, "coefficient", "api", dt.datetime(2025, 2, 1), 100, 5, False, "completed") for i in range(1, 7)], FETCH_RUNS)
    pages = runs.select(F.col("run_id").alias("page_id"), "run_id", F.lit(0).alias("page_no"), F.lit(200).alias("http_status"),
                        body.asNondeterministic()("run_id").alias("body"))
    store = TableStore(spark, scratch)
    steps = log_api_runs(store, "coefficient", pages, runs, [(i, i, False) for i in range(1, 7)], table_as_changes(store, "coefficient", None, 1))
    assert store.read_changes(steps[-1].table).count() == 6
    assert parsed.value == 6

"""API-run loads into a table store: replays, failures and the daily refresh."""

import os

from pyspark.sql import functions as F

from loadcurve.plans import loads
from loadcurve.schemas import TEMPERATURES
from loadcurve.sources import tables
from loadcurve.sources.store import TableStore
from oracle_compare import diff_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_replaying_a_run_changes_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    store = TableStore(spark, scratch)
    for dataset, stored in (("temperature", tables.temperature_store), ("coefficient", tables.coefficient_store)):
        first = _rows(loads.load_api_run(spark, data_dir, store, dataset, current=stored(spark, data_dir)))
        again = _rows(loads.load_api_run(spark, data_dir, store, dataset))
        assert diff_rows(first, again) == []
    snapshots = os.listdir(os.path.join(scratch, "snapshots"))
    assert sorted(snapshots) == ["coefficients_batch", "temperatures_batch"]


def test_failed_run_leaves_the_table_unchanged(spark, scratch):
    store = TableStore(spark, scratch)
    current = spark.createDataFrame([(None, 1.0, 1.0)], TEMPERATURES)
    # Made-up pages: one good page, then a busy server's HTML error.
    pages = spark.createDataFrame(
        [(1, 5, 0, 200, '{"results": [{"horodate": "2024-01-01T00:00:00Z"}]}'), (2, 5, 1, 503, "<html>busy</html>")],
        "page_id long, run_id long, page_no int, http_status int, body string",
    )
    runs = spark.createDataFrame([(5, "temperature", "api", 15)], "run_id long, dataset string, source string, max_pages int")
    batch, failed = loads.api_run_batch(pages, runs, 5, "temperature")
    out = loads.apply_batch(current, batch, "temperature", failed)
    assert _rows(out) == _rows(current)
    assert spark.range(1).select(failed).head()[0] is True
    assert batch.where(F.col("timestamp").isNotNull()).count() == 1

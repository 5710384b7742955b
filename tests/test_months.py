"""Tables cut into months: loads write the months that change and leave the others alone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadcurve.operators import incremental as inc
from loadcurve.plans.loads import apply_run_to_store
from loadcurve.schemas import COEFFICIENTS, TEMPERATURES
from loadcurve.sources.store import TableStore


def rows(spark, schema, days, value):
    return spark.createDataFrame([(dt.datetime.fromisoformat(d) if d else None, *(("P", value) if schema is COEFFICIENTS else (value, value)))
                                  for d in days], schema)


def files(folder):
    return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


OLD = ["2024-01-05", "2024-01-05", "2024-02-10", "2024-03-02", "2024-03-04", None]


def test_upsert_leaves_older_months_alone(spark, scratch):
    store = TableStore(spark, scratch)
    stored = rows(spark, COEFFICIENTS, OLD, 1.0)
    store.publish("coefficients", stored)  # stored whole, as by an earlier load
    batch = rows(spark, COEFFICIENTS, ["2024-01-05", "2024-02-26", "2024-03-04", "2024-04-01", None], 2.0)
    want = content(inc.upsert_lookback(stored, batch))
    apply_run_to_store(store, "coefficient", batch, F.lit(False))
    assert content(store.read("coefficients")) == want
    january = dict(store.months("coefficients").parts)["2024-01"]
    before = files(scratch)
    later = rows(spark, COEFFICIENTS, ["2024-03-30", "2024-05-01"], 3.0)
    want = content(inc.upsert_lookback(store.read("coefficients"), later))
    apply_run_to_store(store, "coefficient", later, F.lit(False))
    assert content(store.read("coefficients")) == want
    parts = dict(store.months("coefficients").parts)
    assert parts["2024-01"] == january and {k: v for k, v in files(scratch).items() if k in before} == before
    written = {k.split("_month=")[1][:7] for k in files(scratch).keys() - before.keys()}
    assert written == {"2024-03", "2024-04", "2024-05"}


def test_append_finds_the_mark_without_reading_old_rows(spark, scratch):
    store = TableStore(spark, scratch)
    apply_run_to_store(store, "temperature", rows(spark, TEMPERATURES, OLD, 1.0), F.lit(False))
    held = files(scratch)
    for path in held:  # unreadable on purpose: a load that opened them would fail
        with open(path, "r+b") as file:
            file.write(b"damaged")
        checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
        assert os.path.exists(checksum)
    apply_run_to_store(store, "temperature", rows(spark, TEMPERATURES, ["2024-03-04", "2024-03-05", None], 2.0), F.lit(False))
    months = store.months("temperatures")
    new = months._replace(parts=[p for p in months.parts if not any(p[1] in path for path in held)])
    assert content(store.read_months(new)) == [(dt.datetime(2024, 3, 5), 2.0, 2.0)]
    assert months.mark == int(dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc).timestamp() * 1e6)


@pytest.mark.parametrize(("dataset", "schema"), [("temperature", TEMPERATURES), ("coefficient", COEFFICIENTS)])
def test_refresh_failure_and_stop(spark, scratch, dataset, schema):
    store, table = TableStore(spark, scratch), f"{dataset}s"
    first, second = rows(spark, schema, OLD, 1.0), rows(spark, schema, ["2023-05-05"], 2.0)
    apply_run_to_store(store, dataset, first, F.lit(True))
    assert store.read(table).count() == 0 and store.read(table).schema == schema
    apply_run_to_store(store, dataset, first, F.lit(False))
    apply_run_to_store(store, dataset, second, F.lit(True), full_refresh=True)
    assert content(store.read(table)) == content(first)
    # A stop between the month folders and the list of months.
    touch, store._touch = store._touch, lambda path: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        apply_run_to_store(store, dataset, second, F.lit(False), full_refresh=True)
    assert content(store.read(table)) == content(first)
    store._touch = touch
    apply_run_to_store(store, dataset, second, F.lit(False), full_refresh=True)
    assert content(store.read(table)) == content(second)

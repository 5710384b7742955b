"""Versioned table store and CSV snapshots."""

import datetime as dt
import os

from loadcurve.schemas import COEFFICIENTS
from loadcurve.sources.store import TableStore, read_csv_snapshot, write_csv_snapshot


def test_publish_read_drop(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("t") is None
    empty = spark.createDataFrame([], COEFFICIENTS)
    store.publish("t", empty)
    assert store.exists("t") and store.read("t").count() == 0
    assert store.read("t").schema == COEFFICIENTS
    store.publish("t", spark.createDataFrame([(dt.datetime(2024, 1, 1), "P", 1.0)], COEFFICIENTS))
    assert store.read("t").count() == 1
    store.drop("t")
    assert store.read("t") is None
    store.publish("t", spark.createDataFrame([(None, None, None)], COEFFICIENTS))
    assert store.read("t").count() == 1


def test_uncommitted_version_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("t", spark.createDataFrame([(dt.datetime(2024, 1, 1), "P", 1.0)], COEFFICIENTS))
    # A version folder without its commit marker, as a stopped job leaves it.
    os.makedirs(os.path.join(scratch, "t", "v=0000000009"))
    assert store.read("t").count() == 1


def test_append_is_visible_as_a_whole_or_not_at_all(spark, scratch):
    store = TableStore(spark, scratch)
    row = spark.createDataFrame([(dt.datetime(2024, 1, 1), "P", 1.0)], COEFFICIENTS)
    store.publish("t", row)
    store.append("t", row)
    assert store.read("t").count() == 2
    # Files without a commit marker, as a stopped append leaves them.
    row.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        os.path.join(scratch, "t", "v=0000000001.added", "stopped"))
    assert store.read("t").count() == 2
    store.publish("t", row)
    assert store.read("t").count() == 1


def test_csv_round_trip_is_exact(spark, scratch):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 30), "R1_BASE", 1.234567890123),
        (None, None, None),
        (dt.datetime(2023, 12, 31, 23, 59, 59), " r1_base ", -0.000001),
        (dt.datetime(2024, 1, 2), "", 0.5),
        (dt.datetime(2024, 1, 3), 'a "b"\nc,d', 0.5),
        (dt.datetime(2024, 1, 1, 0, 30), "R1_BASE", 1.234567890123),
    ]
    df = spark.createDataFrame(rows, COEFFICIENTS)
    path = os.path.join(scratch, "snap")
    write_csv_snapshot(df, path)
    write_csv_snapshot(df, path)
    back = read_csv_snapshot(spark, path, COEFFICIENTS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "2024-01-01 00:30:00+00:00" in text

"""Stored tables through JDBC, with an embedded in-memory Derby database (no server)."""

import datetime as dt

from loadcurve.schemas import TEMPERATURES
from loadcurve.sources.tables import read_jdbc, write_jdbc

URL = "jdbc:derby:memory:loadcurve;create=true"
DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_replace_append_and_parallel_read(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 30), 1.5, None), (None, 2.0, 3.0), (dt.datetime(2024, 1, 2), -0.25, 1.0)]
    df = spark.createDataFrame(rows, TEMPERATURES)
    write_jdbc(df, URL, "TEMPERATURES", "overwrite", driver=DRIVER)
    write_jdbc(df.limit(1), URL, "TEMPERATURES", "append", driver=DRIVER)
    back = read_jdbc(spark, URL, "TEMPERATURES", driver=DRIVER)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows + rows[:1], key=repr)
    write_jdbc(df, URL, "TEMPERATURES", "overwrite", driver=DRIVER, truncate="true")
    ranged = read_jdbc(
        spark, URL, "TEMPERATURES", driver=DRIVER, partitionColumn="TRL", lowerBound="-1", upperBound="3", numPartitions="3"
    )
    assert ranged.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, ranged.collect()), key=repr) == sorted(rows, key=repr)

"""Session helpers."""

import time
from concurrent.futures import ThreadPoolExecutor

from loadcurve import session


def test_threads_ship_the_package_once(spark, monkeypatch):
    added = []

    def add(path):
        time.sleep(0.2)  # the other threads arrive meanwhile
        added.append(path)

    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", add)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(session.ship_package, [spark] * 4))
    assert len(added) == 1

"""Exact medians, neighbour lookups and trailing windows against brute force."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from loadcurve.operators.quantiles import exact_median
from loadcurve.operators.timeseries import neighbours, trailing_day_window
from loadcurve.operators.dedup import first_arrival


def test_exact_median_on_skewed_groups_with_ties(spark):
    rng = random.Random(3)
    rows = []
    # One group holds most rows and many ties; small groups of odd and even size.
    rows += [("hot", float(rng.choice([1, 2, 2, 3, 9999]))) for _ in range(20000)]
    rows += [("hot", rng.uniform(0, 5)) for _ in range(3001)]
    rows += [("odd", v) for v in (5.0, 1.0, 3.0)]
    rows += [("even", v) for v in (4.0, 1.0, 3.0, 2.0)]
    rows += [("one", 7.5), ("nulls", None), ("nulls", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v", accuracy=1000).collect()}
    for g in ("hot", "odd", "even", "one", "nulls"):
        values = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (len(values), statistics.median(values)), g


def test_first_arrival_ignores_partitioning(spark):
    rows = [(k % 7 if k % 5 else None, k, float(k)) for k in range(500)]
    df = spark.createDataFrame(rows, "key long, arrival long, v double")
    want = {}
    for key, arrival, v in sorted(rows, key=lambda r: r[1]):
        want.setdefault(key, v)
    for parts in (1, 3, 16):
        got = {r.key: r.v for r in first_arrival(df.repartition(parts), ["key"], ["arrival"], ["v"]).collect()}
        assert got == want


def test_neighbours_cross_day_edges(spark):
    base = dt.datetime(2024, 1, 1)
    known = {0: 1.0, 5: 2.0, 200: 3.0}
    rows = [(base + dt.timedelta(minutes=30 * i), known.get(i)) for i in range(0, 240, 1)]
    df = spark.createDataFrame(rows, "ts timestamp, v double")
    out = {r.ts: r for r in neighbours(df, "ts", F.col("v"), F.col("v").isNotNull()).collect()}
    points = sorted((base + dt.timedelta(minutes=30 * i), v) for i, v in known.items())
    for ts, _ in rows:
        prev = max((p for p in points if p[0] <= ts), default=None)
        nxt = min((p for p in points if p[0] >= ts), default=None)
        r = out[ts]
        assert (None if r._prev is None else (r._prev.t, r._prev.v)) == prev
        assert (None if r._next is None else (r._next.t, r._next.v)) == nxt


def test_trailing_day_window(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 1)
    stamps = sorted({base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5)) for _ in range(300)})
    rows = [(ts, None if rng.random() < 0.1 else rng.uniform(-5, 20)) for ts in stamps]
    df = spark.createDataFrame(rows, "ts timestamp, v double")
    got = {r.ts: (r.v_24h, r.n_24h) for r in trailing_day_window(df, "ts", "v").collect()}
    for ts, _ in rows:
        window = [v for t, v in rows if ts - dt.timedelta(hours=24) < t <= ts]
        values = [v for v in window if v is not None]
        mean = sum(values) / len(values) if values else None
        g_mean, g_n = got[ts]
        assert g_n == len(window)
        assert (g_mean is None and mean is None) or abs(g_mean - mean) < 1e-9

"""Append, look-back upsert, bootstrap and run replay against a run-by-run simulation."""

import datetime as dt
import random

from pyspark.sql import functions as F

from loadcurve.operators import incremental as inc

T = dt.datetime
TEMP = "timestamp timestamp, trl double, tnl double"
COEF = "timestamp timestamp, sous_profil string, cp double"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_append_past_the_mark(spark):
    stored = spark.createDataFrame([(T(2024, 1, 10, 12), 1.0, 0.0), (T(2024, 1, 10, 12, 30), 2.0, 0.0)], TEMP)
    batch = spark.createDataFrame(
        [(T(2024, 1, 10, 11, 30), 9.0, 0.0), (T(2024, 1, 10, 12, 30), 9.0, 0.0), (T(2024, 1, 10, 13), 3.0, 0.0), (None, 9.0, 0.0)],
        TEMP,
    )
    out = inc.append_after_high_water(stored, batch)
    assert _rows(out) == _rows(spark.createDataFrame(
        [(T(2024, 1, 10, 12), 1.0, 0.0), (T(2024, 1, 10, 12, 30), 2.0, 0.0), (T(2024, 1, 10, 13), 3.0, 0.0)], TEMP))
    assert _rows(inc.append_after_high_water(out, batch)) == _rows(out)


def _as_coefficients(df):
    return df.select("timestamp", F.lit("P").alias("sous_profil"), F.col("trl").alias("cp"))


def test_bootstrap_replaces_a_table_without_marks(spark):
    batch = spark.createDataFrame([(T(2024, 1, 1), 1.0, 1.0), (None, 2.0, 2.0)], TEMP)
    for stored in (spark.createDataFrame([], TEMP), spark.createDataFrame([(None, 5.0, 5.0)], TEMP)):
        assert _rows(inc.append_after_high_water(stored, batch)) == _rows(batch)
        merged = inc.upsert_lookback(_as_coefficients(stored), _as_coefficients(batch))
        assert _rows(merged) == _rows(_as_coefficients(batch))


def test_lookback_upsert(spark):
    stored = spark.createDataFrame(
        [(T(2024, 1, 2, 23, 30), "P1", 1.0), (T(2024, 1, 3), "P1", 1.0), (T(2024, 1, 5), "P1", 1.0), (T(2024, 1, 10, 12, 30), "P1", 1.0)],
        COEF,
    )
    batch = spark.createDataFrame(
        [(T(2024, 1, 2, 23, 30), "P1", 2.0), (T(2024, 1, 3), "P2", 2.0), (T(2024, 1, 4), "P1", 2.0),
         (T(2024, 1, 10, 12, 30), "P1", None), (T(2024, 1, 11), "P1", 2.0), (None, "P1", 9.0)],
        COEF,
    )
    cutoff = spark.range(1).select(inc.lookback_cutoff(F.lit(T(2024, 1, 10, 12, 30)))).head()[0]
    assert cutoff == T(2024, 1, 3)
    out = inc.upsert_lookback(stored, batch)
    expected = [(T(2024, 1, 2, 23, 30), "P1", 1.0), (T(2024, 1, 3), "P2", 2.0), (T(2024, 1, 4), "P1", 2.0),
                (T(2024, 1, 5), "P1", 1.0), (T(2024, 1, 10, 12, 30), "P1", None), (T(2024, 1, 11), "P1", 2.0)]
    assert _rows(out) == sorted(expected, key=repr)
    assert _rows(inc.upsert_lookback(out, batch)) == _rows(out)


# -- run replay against a straightforward simulation ------------------------------
def _simulate(runs, batches, initial, upsert):
    """Apply each run's batch to a Python list, one run after the other."""
    table = list(initial)
    for run_id, refresh in runs:
        batch = batches.get(run_id, [])
        marks = [r[0] for r in table if r[0] is not None]
        mark = max(marks) if marks else None
        if refresh or mark is None:
            table = list(batch)
        elif not upsert:
            table += [r for r in batch if r[0] is not None and r[0] > mark]
        else:
            cutoff = dt.datetime.combine(mark.date() - dt.timedelta(days=7), dt.time())
            kept = {r[0]: r for r in batch if r[0] is not None and r[0] >= cutoff}
            table = [r for r in table if r[0] is None or r[0] not in kept] + list(kept.values())
    return sorted(table, key=repr)


def _random_case(rng, n_runs):
    runs = [(100 + 10 * i, rng.random() < 0.15) for i in range(n_runs)]
    base = T(2024, 1, 1)
    batches = {}
    for run_id, _ in runs:
        if rng.random() < 0.1:
            continue  # a run without records
        slots = rng.sample(range(0, 24 * 40), rng.randint(1, 12))
        rows = [(base + dt.timedelta(hours=s), float(run_id), float(s)) for s in slots]
        if rng.random() < 0.3:
            rows.append((None, float(run_id), -1.0))
        batches[run_id] = rows
    initial = [(base + dt.timedelta(hours=rng.randint(0, 500)), 0.0, 0.0) for _ in range(rng.randint(0, 4))]
    if rng.random() < 0.3:
        initial.append((None, 0.0, 0.0))
    return runs, batches, initial


def test_replay_matches_run_by_run_simulation(spark):
    rng = random.Random(7)
    for case in range(6):
        runs, batches, initial = _random_case(rng, rng.randint(1, 7))
        runs_df = spark.createDataFrame(runs, "run_id long, full_refresh boolean")
        flat = [(run_id, *r) for run_id, rows in batches.items() for r in rows]
        batches_df = spark.createDataFrame(flat, "run_id long, timestamp timestamp, trl double, tnl double")
        for start in (None, initial):
            init_df = None if start is None else spark.createDataFrame(start, TEMP)
            got = _rows(inc.replay_appends(runs_df, batches_df, init_df))
            assert got == _simulate(runs, batches, start or [], upsert=False), (case, "append", start is None)
            coef = batches_df.select("run_id", "timestamp", F.col("trl").cast("string").alias("sous_profil"), F.col("tnl").alias("cp"))
            init_coef = None if init_df is None else init_df.select("timestamp", F.col("trl").cast("string").alias("sous_profil"), F.col("tnl").alias("cp"))
            got = _rows(inc.replay_upserts(runs_df, coef, init_coef))
            sim_batches = {k: [(r[0], str(r[1]), r[2]) for r in v] for k, v in batches.items()}
            sim_init = [(r[0], str(r[1]), r[2]) for r in (start or [])]
            assert got == _simulate(runs, sim_batches, sim_init, upsert=True), (case, "upsert", start is None)


def test_late_rows_are_the_ones_an_append_drops(spark):
    runs = spark.createDataFrame([(1, False), (2, False), (3, True), (4, False)], "run_id long, full_refresh boolean")
    b = [(1, T(2024, 1, 5), 1.0, 1.0), (2, T(2024, 1, 4), 2.0, 2.0), (2, T(2024, 1, 6), 2.0, 2.0),
         (3, T(2024, 1, 1), 3.0, 3.0), (4, T(2024, 1, 1), 4.0, 4.0), (4, None, 4.0, 4.0)]
    batches = spark.createDataFrame(b, "run_id long, timestamp timestamp, trl double, tnl double")
    late = sorted((r.run_id, r.timestamp, r.mark) for r in inc.dropped_late_rows(runs, batches).collect())
    assert late == [(2, T(2024, 1, 4), T(2024, 1, 5)), (4, T(2024, 1, 1), T(2024, 1, 1))]

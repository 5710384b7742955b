"""Weekly forecasts: what a fit may see, its weights, and its errors on weeks taken from the exports."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcurve.operators import seasonal
from loadcurve.plans import weekly_forecast as wf
from loadcurve.plans.common import job_store

START = dt.datetime(2023, 11, 6, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def series(spark):
    """Ten weeks of two invented sub-profiles; B starts in the last week."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    draw = np.random.default_rng(2)
    rows = []
    for i in range(10 * 7 * 8):
        at = START + dt.timedelta(hours=3 * i)
        value = 2 + np.sin(4 * np.pi * at.hour / 24) + 0.1 * draw.normal()
        rows.append(("A", at, float(value), 0.0, 0.0))
        if i >= 9 * 7 * 8:
            rows.append(("B", at, float(value) / 2, 0.0, 0.0))
    return spark.createDataFrame(rows, "sous_profil string, timestamp timestamp, cp double, school_holiday double, public_holiday double").cache()


def forecasts(series):
    return {(r.sous_profil, r.timestamp): r for r in wf.backtest_forecasts(series, 2024).collect()}


def test_no_fit_sees_its_own_week_or_later_ones(spark, series):
    before = forecasts(series)
    assert {r.cutoff.date() for r in before.values()} == {dt.date(2024, 1, 1), dt.date(2024, 1, 8)}
    changed = forecasts(series.withColumn("cp", F.when(F.col("timestamp") >= "2024-01-08", 1000.0).otherwise(F.col("cp"))))
    assert {k: r.forecast for k, r in changed.items()} == pytest.approx({k: r.forecast for k, r in before.items()})
    changed = forecasts(series.withColumn("cp", F.when(F.col("timestamp") < "2024-01-08", 3.0).otherwise(F.col("cp"))))
    late = [k for k, r in before.items() if r.cutoff.date() == dt.date(2024, 1, 8)]
    assert all(abs(changed[k].forecast - 3.0) < 0.1 for k in late)


def test_fit_equals_least_squares_over_the_readings_before(spark, series):
    rows = series.where("sous_profil = 'A' and timestamp < '2024-01-08'").select("cp", F.array(*seasonal.seasonal_terms()).alias("x")).collect()
    x, y = np.array([r.x for r in rows]), np.array([r.cp for r in rows])
    penalty = np.diag([1e-6, *[seasonal.PENALTY] * (x.shape[1] - 1)])
    asked = spark.createDataFrame([("A", dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc))], "sous_profil string, week timestamp")
    got = seasonal.fits_before(seasonal.weekly_sums(series), asked).first()
    assert got.n_train == len(rows)
    assert np.allclose(got.weights, np.linalg.solve(x.T @ x + penalty, x.T @ y), atol=1e-6)


def test_new_profiles_use_the_common_model_and_errors_are_small(series):
    rows = forecasts(series).values()
    own = [r for r in rows if r.sous_profil == "A"]
    assert np.mean([abs(r.forecast - r.cp) for r in own]) < np.mean([abs(r.naive - r.cp) for r in own])
    new = [r for r in rows if r.sous_profil == "B"]
    assert new and all(r.n_train == 0 and r.naive is None and r.forecast > 0 for r in new)


def test_forecast_beats_the_week_before_on_removed_weeks(spark, data_root):
    folder = f"{data_root}/sf0.1"
    readings = wf.usable_readings(spark, folder).cache()
    errors = []
    for cut in ("2024-03-06", "2024-09-18"):
        store = job_store(spark, "removed_week")
        known = readings.where(F.col("timestamp") < cut)
        wf.train_week_ahead(spark, folder, store, known)
        found = wf.forecast_week(spark, folder, store, known)
        again = wf.forecast_week(spark, folder, store, known)  # from the saved models
        assert found.exceptAll(again).count() == 0 and found.where("cp_forecast is null or cp_forecast < 0").count() == 0
        assert found.groupBy("sous_profil").count().select("count").distinct().first()[0] == 336
        both = found.join(readings, ["sous_profil", "timestamp"]).where("cp_week_before is not null")
        errors.append(both.agg(F.avg(F.abs(F.col("cp_forecast") - F.col("cp"))), F.avg(F.abs(F.col("cp_week_before") - F.col("cp")))).first())
    assert all(model < naive for model, naive in errors)


def test_without_readings(spark, tmp_path):
    none = spark.createDataFrame([], "sous_profil string, timestamp timestamp, cp double")
    store = job_store(spark, "no_readings")
    wf.train_week_ahead(spark, str(tmp_path), store, none)
    assert wf.forecast_week(spark, str(tmp_path), store, none).count() == 0

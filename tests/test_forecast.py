"""Per-group least squares against numpy, and held-out accuracy on a known process."""

import numpy as np

from loadcurve.operators.forecast import fit_per_group


def test_fit_matches_numpy_and_predicts_held_out_rows(spark):
    rng = np.random.default_rng(11)
    rows = []
    truth = {"A": (2.0, 0.5, -1.0), "B": (-1.0, 0.0, 3.0)}
    for g, (b0, b1, b2) in truth.items():
        # Made-up observations of a known linear process with small noise.
        x1 = rng.uniform(-5, 25, 400)
        x2 = rng.integers(0, 2, 400).astype(float)
        y = b0 + b1 * x1 + b2 * x2 + rng.normal(0, 0.01, 400)
        rows += [(g, float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double")
    model = {r.g: r for r in fit_per_group(df, "g", ["x1", "x2"], "y").collect()}
    for g, (b0, b1, b2) in truth.items():
        data = np.array([(a, b, c) for k, a, b, c in rows if k == g])
        design = np.column_stack([np.ones(len(data)), data[:, 0], data[:, 1]])
        exact, *_ = np.linalg.lstsq(design, data[:, 2], rcond=None)
        got = np.array([model[g].b_intercept, model[g].b_x1, model[g].b_x2])
        assert np.allclose(got, exact, atol=1e-6)
        assert np.allclose(got, [b0, b1, b2], atol=0.01)
        assert model[g].n_train == 400


def test_held_out_days_are_predicted_better_than_last_week(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from loadcurve.plans.forecast import train_and_score

    rng = np.random.default_rng(5)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for profile in ("A", "B"):
        for i in range(60 * 4):
            ts = start + dt.timedelta(hours=6 * i)
            trl = float(rng.uniform(-2, 20))
            lag1, lag7 = float(rng.uniform(1, 3)), float(rng.uniform(1, 3))
            school, public = float(rng.integers(0, 2)), 0.0
            # Made-up load that depends on temperature and the previous day.
            cp = 0.5 + 0.05 * trl + 0.6 * lag1 + 0.1 * school + float(rng.normal(0, 0.01))
            rows.append((profile, ts, ts.date(), cp, trl, lag1, lag7, school, public))
    df = spark.createDataFrame(
        rows,
        "sous_profil string, timestamp timestamp, day date, cp double, trl double, cp_lag_1d double, "
        "cp_lag_7d double, school_holiday double, public_holiday double",
    )
    scores = {r.sous_profil: r for r in train_and_score(df, holdout_share=1 / 6).collect()}
    for profile in ("A", "B"):
        r = scores[profile]
        assert r.n_test == 40 and r.n_train == 200
        assert r.rmse < 0.02 and r.skill > 0.9
        assert abs(r.b_trl - 0.05) < 0.005 and abs(r.b_lag_1d - 0.6) < 0.01
    # Without any week-old readings the model still trains on what is there.
    sparse = df.withColumn("cp_lag_7d", F.lit(None).cast("double"))
    scores = {r.sous_profil: r for r in train_and_score(sparse, holdout_share=1 / 6).collect()}
    assert all(scores[p].n_test == 40 and scores[p].rmse < 0.02 for p in ("A", "B"))
    # Held-out values, sentinels included, change the scores but never the fit.
    last = F.date_sub(df.select(F.max("day")).scalar(), 9)
    spoiled = df.withColumn("cp", F.when(F.col("day") >= last, 9999.0).otherwise(F.col("cp")))
    before = {r.sous_profil: r for r in train_and_score(df, holdout_share=1 / 6).collect()}
    after = {r.sous_profil: r for r in train_and_score(spoiled, holdout_share=1 / 6).collect()}
    for profile in ("A", "B"):
        assert after[profile].n_test == 40 and after[profile].mae > 9000
        assert np.isclose(after[profile].b_trl, before[profile].b_trl) and np.isclose(after[profile].b_intercept, before[profile].b_intercept)

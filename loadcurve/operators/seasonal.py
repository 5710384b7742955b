"""Seasonal load models: every forecast date gets a fit of its own, from one pass over the readings.

A sub-profile's coefficient is modelled by daily and yearly waves, weekends and holidays.
A least-squares fit needs only sums of products of these terms, and sums add up: the
readings are summed once per sub-profile and week, and running totals over the weeks give
the fit before each week. A week's own readings and later ones never enter it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.session import ship_package

TERMS = (
    "mean", "half_day_sin", "half_day_cos", "day_sin", "day_cos", "year_sin", "year_cos",
    "half_day_sin_year_sin", "half_day_sin_year_cos", "half_day_cos_year_sin", "half_day_cos_year_cos",
    "weekend", "school_holiday", "public_holiday",
)
#: Weight of the wish for small terms, counted in readings; it decides where there are few readings.
PENALTY = 1.0
#: The model of all sub-profiles together, for those without readings of their own.
EVERYONE = ""


def seasonal_terms(timestamp: str = "timestamp", school: str = "school_holiday", public: str = "public_holiday") -> list[Column]:
    """The model's inputs at an instant, in the order of ``TERMS``."""
    seconds = F.col(timestamp).cast("double")
    day, year = (seconds * (2 * math.pi / (86_400 * days)) for days in (1, 365.25))
    half_day = [F.sin(day * 2), F.cos(day * 2)]
    season = [F.sin(year), F.cos(year)]
    return [F.lit(1.0), *half_day, F.sin(day), F.cos(day), *season, *(a * b for a in half_day for b in season),
            F.dayofweek(timestamp).isin(1, 7).cast("double"), F.col(school).cast("double"), F.col(public).cast("double")]


def week_start(timestamp: str = "timestamp") -> Column:
    """00:00 of the Monday of an instant's week."""
    return F.date_trunc("week", timestamp)


def weekly_sums(readings: DataFrame) -> DataFrame:
    """The sums that a fit needs, per sub-profile and week, and for all sub-profiles together.

    ``readings`` hold sous_profil, timestamp, cp and the two holiday flags. A sub-profile
    with a third of all rows costs one row per week and task in the shuffle.
    """
    pairs = [(i, j) for i in range(len(TERMS)) for j in range(i, len(TERMS))]
    terms = readings.where(~F.isnan("cp")).select("sous_profil", week_start().alias("week"), "cp", F.array(*seasonal_terms()).alias("x"))
    terms = terms.select("sous_profil", "week", "cp", *(F.col("x")[i].alias(f"x{i}") for i in range(len(TERMS))))
    names = [f"s{i}_{j}" for i, j in pairs] + [f"y{i}" for i in range(len(TERMS))]
    sums = terms.groupBy("sous_profil", "week").agg(
        F.count("*").alias("n"), *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in pairs),
        *(F.sum(F.col(f"x{i}") * F.col("cp")).alias(f"y{i}") for i in range(len(TERMS))))
    sums = sums.select("sous_profil", "week", "n", F.array(*names).alias("sums"))
    together = F.array(*(F.sum(F.col("sums")[i]) for i in range(len(names))))
    everyone = sums.groupBy("week").agg(F.sum("n").alias("n"), together.alias("sums"))
    return sums.unionByName(everyone.select(F.lit(EVERYONE).alias("sous_profil"), "week", "n", "sums"))


def solve(sums: np.ndarray) -> np.ndarray:
    """Weights of the terms for each row of sums."""
    k = len(TERMS)
    upper = np.triu_indices(k)
    squares = np.zeros((len(sums), k, k))
    squares[:, upper[0], upper[1]] = sums[:, : len(upper[0])]
    squares[:, upper[1], upper[0]] = sums[:, : len(upper[0])]
    penalty = np.diag([1e-6, *[PENALTY] * (k - 1)])
    return np.linalg.solve(squares + penalty, sums[:, len(upper[0]) :, None])[:, :, 0]


def fits_before(sums: DataFrame, weeks: DataFrame) -> DataFrame:
    """The model of each sub-profile just before each of ``weeks`` (sous_profil, week): ``n_train`` and ``weights``.

    A sub-profile without earlier readings gets the model of all together, with n_train 0,
    and weights of 0 if there are no earlier readings at all.
    """
    ship_package(sums.sparkSession)
    asked = weeks.select("sous_profil", "week").distinct()
    asked = asked.unionByName(asked.select(F.lit(EVERYONE).alias("sous_profil"), "week").distinct())
    size = len(TERMS) * (len(TERMS) + 3) // 2
    rows = sums.join(asked.select("sous_profil").distinct(), "sous_profil", "left_semi").withColumn("asked", F.lit(False))
    rows = rows.unionByName(asked.select(
        "sous_profil", "week", F.lit(0).cast("bigint").alias("n"), F.array_repeat(F.lit(0.0), size).alias("sums"), F.lit(True).alias("asked")))

    def fit(profile: pd.DataFrame) -> pd.DataFrame:
        # One row per week: this week's sums come after the question for it.
        profile = profile.sort_values(["week", "asked"], ascending=[True, False])
        totals = np.cumsum(np.stack(profile["sums"].to_numpy()), axis=0)
        here = profile["asked"].to_numpy()
        return pd.DataFrame({"sous_profil": profile["sous_profil"][here], "week": profile["week"][here],
                             "n_train": profile["n"].cumsum()[here], "weights": solve(totals[here]).tolist()})

    fits = rows.groupBy("sous_profil").applyInPandas(fit, "sous_profil string, week timestamp, n_train bigint, weights array<double>")
    common = fits.where(F.col("sous_profil") == EVERYONE).select("week", F.col("weights").alias("common"))
    return fits.where(F.col("sous_profil") != EVERYONE).join(common, "week").select(
        "sous_profil", "week", "n_train", F.when(F.col("n_train") > 0, F.col("weights")).otherwise(F.col("common")).alias("weights"))


def forecast(weights: str = "weights") -> Column:
    """The model's coefficient at a row's instant, never negative."""
    total = F.lit(0.0)
    for i, term in enumerate(seasonal_terms()):
        total = total + F.col(weights)[i] * term
    return F.greatest(total, F.lit(0.0))

"""Load forecasting: per-profile linear models on temperature, calendar and lag features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions import half_hour
from loadcurve.operators.calendar import calendar_by_day
from loadcurve.operators.forecast import fit_per_group, predict
from loadcurve.operators.quantiles import exact_median
from loadcurve.plans.analytics import lagged_load_features
from loadcurve.plans.calendars import build_calendar
from loadcurve.plans.common import DATA_YEARS, deduped_temperatures
from loadcurve.session import checkpoint_dir

# Model inputs: temperature, the same slot a day and a week earlier (the
# profile's training mean where that reading is missing or implausible, with an
# indicator), the two holiday flags, the time of day as a point on a circle, and weekends.
FEATURES = (
    "trl", "lag_1d", "has_lag_1d", "lag_7d", "has_lag_7d", "school_holiday", "public_holiday", "day_sin", "day_cos", "weekend",
)
# Share of the days, the last ones, that are held out to score the model.
HOLDOUT_SHARE = 0.2
OUTLIER_FACTOR = 10.0


def forecast_rows(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """One row per sub-profile reading with its target ``cp`` and the model's features."""
    lagged = lagged_load_features(spark, data_dir)
    temps = deduped_temperatures(spark, data_dir).where(F.col("timestamp").isNotNull()).select("timestamp", "trl")
    days = calendar_by_day(build_calendar(spark, data_dir, years)).select(
        F.col("date").alias("day"),
        (F.col("fr_holiday") != "000").cast("double").alias("_school"),
        F.col("is_public_holiday").cast("double").alias("_public"),
    )
    rows = lagged.join(temps, "timestamp").withColumn("day", F.to_date("timestamp"))
    return rows.join(days, "day", "left").select(
        "sous_profil",
        "timestamp",
        "day",
        "cp",
        "trl",
        "cp_lag_1d",
        "cp_lag_7d",
        F.coalesce("_school", F.lit(0.0)).alias("school_holiday"),
        F.coalesce("_public", F.lit(0.0)).alias("public_holiday"),
    )


def plausible(value: str, factor: float = OUTLIER_FACTOR) -> F.Column:
    """Whether a coefficient is non-negative and at most ``factor`` times the profile's training median.

    Sentinel values (such as 9999.0) would otherwise dominate a least-squares fit.
    """
    return (F.col(value) >= 0) & (F.col(value) <= F.lit(factor) * F.col("_median"))


def with_model_inputs(rows: DataFrame, learned: DataFrame) -> DataFrame:
    """Rows with every model feature; ``learned`` holds each profile's training median and mean."""
    out = rows.join(learned, "sous_profil")
    for lag, raw in (("lag_1d", "cp_lag_1d"), ("lag_7d", "cp_lag_7d")):
        known = F.coalesce(plausible(raw), F.lit(False))
        out = out.withColumn(lag, F.when(known, F.col(raw)).otherwise(F.col("_mean"))).withColumn(f"has_{lag}", known.cast("double"))
    angle = half_hour("timestamp") * (2 * math.pi / 48)
    return out.withColumns({
        "day_sin": F.sin(angle), "day_cos": F.cos(angle), "weekend": F.dayofweek("timestamp").isin(1, 7).cast("double")
    })


def train_and_score(rows: DataFrame, holdout_share: float = HOLDOUT_SHARE) -> DataFrame:
    """Fit on all days but the last ones, score those held-out days per profile.

    The held-out days are the last ``holdout_share`` of the span (one day at least); a profile without earlier
    readings has no row. Medians, means and coefficients come from the training
    days alone, which leave out implausible readings; every held-out reading
    with a temperature is scored, whatever its value. Reports the held-out RMSE and MAE, the RMSE of a naive forecast (the same
    slot a week earlier, else a day earlier, else the profile mean) and the
    skill against it.
    """
    last_day = rows.select(F.max("day")).scalar()
    span = F.datediff(last_day, rows.select(F.min("day")).scalar()) + 1
    first_test = F.date_sub(last_day, F.greatest(F.lit(1), F.round(span * holdout_share).cast("int")) - 1)
    train = rows.where(F.col("day") < first_test)
    test = rows.where(F.col("day") >= first_test)
    medians = exact_median(train, ["sous_profil"], "cp").select("sous_profil", F.col("median").alias("_median"))
    train = train.join(medians, "sous_profil").where(plausible("cp"))
    learned = train.groupBy("sous_profil").agg(F.first("_median").alias("_median"), F.avg("cp").alias("_mean"))
    train = train.drop("_median")
    model = fit_per_group(with_model_inputs(train, learned), "sous_profil", FEATURES, "cp")
    prepared = with_model_inputs(test, learned)
    scored = prepared.join(model, "sous_profil").select(
        "sous_profil",
        "cp",
        F.coalesce("cp_lag_7d", "cp_lag_1d", "_mean").alias("_naive"),
        predict(prepared, model, "sous_profil", FEATURES).alias("pred"),
    ).where(F.col("pred").isNotNull() & F.col("cp").isNotNull())
    err = F.col("pred") - F.col("cp")
    naive = F.col("_naive") - F.col("cp")
    metrics = scored.groupBy("sous_profil").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("baseline_rmse"),
    )
    skill = F.when(F.col("baseline_rmse") > 0, 1 - F.col("rmse") / F.col("baseline_rmse"))
    return model.join(metrics, "sous_profil", "left").select(
        "sous_profil",
        "n_train",
        F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "rmse",
        "mae",
        "baseline_rmse",
        skill.alias("skill"),
        *[F.col(f"b_{n}") for n in ("intercept", *FEATURES)],
    )


def load_forecast_model(spark: SparkSession, data_dir: str, holdout_share: float = HOLDOUT_SHARE) -> DataFrame:
    """Per sub-profile: a linear model of the coefficient and its accuracy on the held-out last days."""
    checkpoint_dir(spark)
    # The rows feed the median passes, the fit and the scoring; a reliable
    # checkpoint in the shared folder computes them once.
    rows = forecast_rows(spark, data_dir).checkpoint(eager=True)
    return train_and_score(rows, holdout_share)

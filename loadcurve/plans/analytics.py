"""Analytical jobs over the de-duplicated temperature and coefficient series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.functions import day_of_week, half_hour, is_on_grid, public_holiday_flag
from loadcurve.functions.dates import SLOT_SECONDS
from loadcurve.operators.calendar import calendar_by_day
from loadcurve.operators.timeseries import neighbours, same_key_lags, trailing_day_window
from loadcurve.plans.calendars import build_calendar
from loadcurve.plans.common import DATA_YEARS, deduped_temperatures, profile_series
from loadcurve.plans.features import all_profile_features
from loadcurve.session import checkpoint_dir

HEATING_BASE = 18.0
COOLING_BASE = 22.0
QUANTILE_ACCURACY = 10_000
# Values that stand for a missing measurement in the exports.
NO_COEFFICIENT = 9999.0
NO_TEMPERATURE = -99.9


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduped_temperatures(spark, data_dir).where(F.col("timestamp").isNotNull())


def _profiles(spark: SparkSession, data_dir: str, nulls: bool = False) -> DataFrame:
    """The series of every sub-profile; ``nulls`` keeps the rows without an instant or a sub-profile."""
    series = profile_series(spark, data_dir)
    return series if nulls else series.where(F.col("timestamp").isNotNull() & F.col("sous_profil").isNotNull())


# -- temperatures ------------------------------------------------------------------
def daily_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, maximum and mean of the actual temperature, mean normal, and their gap."""
    daily = _readings(spark, data_dir).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.min("trl").alias("trl_min"),
        F.max("trl").alias("trl_max"),
        F.avg("trl").alias("trl_mean"),
        F.avg("tnl").alias("tnl_mean"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return daily.select(
        "day", "trl_min", "trl_max", "trl_mean", "tnl_mean",
        (F.col("trl_mean") - F.col("tnl_mean")).alias("anomaly"), "n_readings",
    )


def monthly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of actual minus normal temperature, the pair count and the warmest gap."""
    gap = F.col("trl") - F.col("tnl")
    return _readings(spark, data_dir).groupBy(F.trunc("timestamp", "month").alias("month")).agg(
        F.avg(gap).alias("anomaly_mean"),
        F.count(gap).alias("n_pairs"),
        F.max(gap).alias("warmest_delta"),
    )


def heating_degree_days(
    spark: SparkSession, data_dir: str, heating_base: float = HEATING_BASE, cooling_base: float = COOLING_BASE
) -> DataFrame:
    """Daily heating and cooling degree values from the daily mean actual temperature."""
    daily = _readings(spark, data_dir).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.avg("trl").alias("trl_mean")
    )
    return daily.where(F.col("trl_mean").isNotNull()).select(
        "day",
        "trl_mean",
        F.greatest(F.lit(0.0), F.lit(heating_base) - F.col("trl_mean")).alias("hdd"),
        F.greatest(F.lit(0.0), F.col("trl_mean") - F.lit(cooling_base)).alias("cdd"),
    )


def hourly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of the de-duplicated readings."""
    return _readings(spark, data_dir).groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.avg("trl").alias("trl_mean"),
        F.avg("tnl").alias("tnl_mean"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def rolling_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean and count of actual temperature at each reading."""
    readings = _readings(spark, data_dir).select("timestamp", "trl")
    return trailing_day_window(readings, "timestamp", "trl").select("timestamp", "trl", "trl_24h", "n_24h")


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Monthly approximate 5th, 25th, 50th, 75th and 95th percentiles of actual temperature."""
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    monthly = (
        _readings(spark, data_dir)
        .where(F.col("trl").isNotNull())
        .groupBy(F.trunc("timestamp", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("trl", qs, accuracy).alias("_q"))
    )
    names = ["p05", "p25", "p50", "p75", "p95"]
    return monthly.select("month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _on_grid_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).where(is_on_grid("timestamp"))


def half_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing half-hour slots between the first and the last present slot."""
    step = SLOT_SECONDS * 1_000_000
    present = _on_grid_slots(spark, data_dir).select("timestamp")
    # A gap starts right after a present slot whose successor is absent and
    # ends right before the next present slot.
    successors = present.select(F.timestamp_micros(F.unix_micros("timestamp") + step).alias("timestamp"))
    starts = successors.join(present, "timestamp", "left_anti").withColumn("_known", F.lit(False))
    rows = present.withColumn("_known", F.lit(True)).unionByName(starts)
    linked = neighbours(rows, "timestamp", F.col("timestamp"), F.col("_known"))
    gaps = linked.where(~F.col("_known") & F.col("_next").isNotNull())
    missing = ((F.unix_micros("_next.t") - F.unix_micros("timestamp")) / step).cast("bigint")
    return gaps.select(
        F.col("timestamp").alias("gap_start"),
        F.timestamp_micros(F.unix_micros("_next.t") - step).alias("gap_end"),
        missing.alias("missing_slots"),
    )


def interpolate_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every half-hour slot between the first and last known reading, gaps filled linearly in time."""
    step = SLOT_SECONDS * 1_000_000
    known = _on_grid_slots(spark, data_dir).where(F.col("trl").isNotNull()).select("timestamp", "trl")
    lo, hi = known.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).head()
    if lo is None:
        return known.select(F.col("timestamp").alias("slot"), "trl", F.lit(False).alias("filled"))
    grid = spark.range((hi - lo) // step + 1).select(
        F.timestamp_micros(F.lit(lo) + F.col("id") * step).alias("timestamp")
    )
    slots = grid.join(known, "timestamp", "left")
    linked = neighbours(slots, "timestamp", F.col("trl"), F.col("trl").isNotNull())
    t, t0, t1 = (F.unix_micros(c) for c in ("timestamp", "_prev.t", "_next.t"))
    weight = _safe_div((t - t0).cast("double"), (t1 - t0).cast("double"))
    filled = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * F.coalesce(weight, F.lit(0.0))
    return linked.select(
        F.col("timestamp").alias("slot"),
        F.when(F.col("trl").isNotNull(), F.col("trl")).otherwise(filled).alias("trl"),
        F.col("trl").isNull().alias("filled"),
    )


# -- coefficients --------------------------------------------------------------------
def profile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sum, row count and NULL count of coefficients per sub-profile."""
    return _profiles(spark, data_dir).groupBy("sous_profil", F.to_date("timestamp").alias("day")).agg(
        F.sum("cp").alias("cp_sum"),
        F.count(F.lit(1)).alias("n_slots"),
        F.count_if(F.col("cp").isNull()).alias("n_null"),
    )


def profile_stats_frame(series: DataFrame) -> DataFrame:
    return series.groupBy("sous_profil").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("cp").isNull()).alias("n_null_cp"),
        F.min("cp").alias("cp_min"),
        F.max("cp").alias("cp_max"),
        F.avg("cp").alias("cp_mean"),
        F.stddev_samp("cp").alias("cp_stddev"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, NULLs, range, mean, sample standard deviation and time span per sub-profile."""
    return profile_stats_frame(profile_series(spark, data_dir))


def profile_daily_energy_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each half-hour's share of its sub-profile's daily coefficient total: the normalised daily shape.

    Input: the per-profile series with instant, profile and coefficient set.
    ``share`` is the coefficient over the day's total for that profile; it is
    NULL when the total is zero. The day total is a partial + final
    aggregate joined back on (profile, day), so a large profile spreads over
    all tasks instead of forming one window partition.
    """
    series = _profiles(spark, data_dir).where(F.col("cp").isNotNull()).withColumn("day", F.to_date("timestamp"))
    totals = series.groupBy("sous_profil", "day").agg(
        F.sum("cp").alias("day_total"), F.count(F.lit(1)).alias("n_slots")
    )
    return series.join(totals, ["sous_profil", "day"]).select(
        "sous_profil",
        "day",
        "timestamp",
        half_hour("timestamp").alias("half_hour"),
        "cp",
        "day_total",
        "n_slots",
        _safe_div(F.col("cp"), F.col("day_total")).alias("share"),
    )


def typical_load_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coefficient per sub-profile, day of week and half-hour: the typical week."""
    series = _profiles(spark, data_dir).where(F.col("cp").isNotNull())
    return series.groupBy(
        "sous_profil", day_of_week("timestamp").alias("day_of_week"), half_hour("timestamp").alias("half_hour")
    ).agg(F.avg("cp").alias("cp_mean"), F.count(F.lit(1)).alias("n"))


def holiday_load_effect(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """Mean coefficient per sub-profile on school-holiday, public-holiday and ordinary days."""
    series = _profiles(spark, data_dir).where(F.col("cp").isNotNull())
    merged = calendar_by_day(build_calendar(spark, data_dir, years)).select(
        F.col("date").alias("_date"), F.col("fr_holiday").alias("_code"), F.col("is_public_holiday").alias("_pub")
    )
    flagged = series.join(merged, F.to_date(series["timestamp"]) == merged["_date"], "left")
    return flagged.groupBy(
        "sous_profil",
        F.coalesce("_code", F.lit("000")).alias("fr_holiday"),
        public_holiday_flag("_pub").alias("is_public_holiday"),
    ).agg(F.avg("cp").alias("cp_mean"), F.count(F.lit(1)).alias("n"))


def daily_peak_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-profile and day, the half-hour of the highest coefficient (earliest on ties)."""
    series = _profiles(spark, data_dir).where(F.col("cp").isNotNull())
    # Greatest cp first, then earliest instant: max over (cp, -micros).
    peak = F.max(F.struct(F.col("cp"), (-F.unix_micros("timestamp")).alias("_neg"), F.col("timestamp")))
    daily = series.groupBy("sous_profil", F.to_date("timestamp").alias("day")).agg(
        peak.alias("_p"), F.avg("cp").alias("day_cp_mean")
    )
    return daily.select(
        "sous_profil", "day", F.col("_p.timestamp").alias("peak_ts"), F.col("_p.cp").alias("peak_cp"), "day_cp_mean"
    )


def top_variable_profiles(spark: SparkSession, data_dir: str, k: int = 10, min_values: int = 48) -> DataFrame:
    """The ``k`` sub-profiles with the greatest coefficient of variation (stddev over mean)."""
    stats = profile_stats_frame(profile_series(spark, data_dir)).where(F.col("sous_profil").isNotNull())
    n = F.col("n_rows") - F.col("n_null_cp")
    qualified = stats.where((n >= min_values) & (F.col("cp_mean") > 0)).select(
        "sous_profil", (F.col("cp_stddev") / F.col("cp_mean")).alias("cv"), n.alias("n")
    )
    top = qualified.orderBy(F.col("cv").desc(), F.col("sous_profil").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cv").desc(), F.col("sous_profil").asc()))
    return top.select(rank.cast("int").alias("rank"), "sous_profil", "cv", "n")


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-profile and month, present half-hour slots versus the month's 48 x days."""
    # Conditions on the instant or sub-profile are checked while counting: Spark would run a filter on
    # them at the scan, and parse each record's text again for every condition.
    slot = is_on_grid("timestamp") & F.col("sous_profil").isNotNull()
    monthly = _profiles(spark, data_dir, nulls=True).groupBy("sous_profil", F.trunc("timestamp", "month").alias("month")).agg(
        F.count_if(slot).alias("present")  # the series has each instant once
    ).where(F.col("present") > 0)
    expected = (F.dayofmonth(F.last_day("month")) * 48).cast("bigint")
    return monthly.select(
        "sous_profil", "month", "present", expected.alias("expected"), (F.col("present") / expected).alias("coverage")
    )


def approx_distinct_profiles_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cleaned sub-profiles per day (HyperLogLog++, relative error ``rsd``)."""
    from loadcurve.functions import clean_profile
    from loadcurve.plans.common import parsed_coefficients

    parsed = parsed_coefficients(spark, data_dir).select("timestamp", clean_profile("sous_profil").alias("p"))
    parsed = parsed.where(F.col("timestamp").isNotNull() & F.col("p").isNotNull())
    return parsed.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("p", rsd).alias("n_profiles")
    )


def approx_profile_quantiles(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of each sub-profile's coefficients."""
    series = profile_series(spark, data_dir).where(F.col("sous_profil").isNotNull() & F.col("cp").isNotNull())
    return series.groupBy("sous_profil").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("cp", [0.5, 0.99], accuracy).alias("_q")
    ).select("sous_profil", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def lagged_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sub-profile reading with the same profile's coefficient 24 hours and 168 hours earlier.

    One aggregate keyed by (profile, instant) collects a reading and the
    readings it serves as lags for (see :func:`same_key_lags`), so a large
    profile spreads over all tasks and there is a single shuffle.
    """
    series = _profiles(spark, data_dir).select("timestamp", "sous_profil", "cp")
    return same_key_lags(series, ["sous_profil"], "timestamp", "cp", {"cp_lag_1d": 24, "cp_lag_7d": 168}).select(
        "timestamp", "sous_profil", "cp", "cp_lag_1d", "cp_lag_7d"
    )


def temperature_sensitivity(spark: SparkSession, data_dir: str, years: Sequence[int] = DATA_YEARS) -> DataFrame:
    """Per sub-profile least-squares line of coefficient on actual temperature, with Pearson r."""
    pairs = all_profile_features(spark, data_dir, years).where(
        F.col("sous_profil").isNotNull() & F.col("cp").isNotNull() & F.col("trl").isNotNull()
    )
    moments = pairs.groupBy("sous_profil").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("trl").alias("_mx"),
        F.avg("cp").alias("_my"),
        F.var_pop("trl").alias("_vx"),
        F.var_pop("cp").alias("_vy"),
        F.covar_pop("trl", "cp").alias("_cxy"),
    )
    slope = _safe_div(F.col("_cxy"), F.col("_vx"))
    r = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return moments.select(
        "sous_profil", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r.alias("r")
    )


def weather_corrected_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coefficient moved to the normal temperature of its instant, along its sub-profile's own slope.

    The slope is the least-squares slope of the coefficient against the actual
    temperature (0 where the temperature never varies). Sentinel values count as missing;
    readings without both temperatures are left out.
    """
    temperatures = _readings(spark, data_dir).where(
        F.col("trl").isNotNull() & F.col("tnl").isNotNull() & (F.col("trl") != NO_TEMPERATURE) & (F.col("tnl") != NO_TEMPERATURE)
    )
    profiles = _profiles(spark, data_dir).where(F.col("cp").isNotNull() & (F.col("cp") != NO_COEFFICIENT))
    # The joined rows give the slopes and are corrected by them: stored once, not built twice.
    checkpoint_dir(spark)
    rows = profiles.join(temperatures, "timestamp").select("timestamp", "sous_profil", "cp", "trl", "tnl").checkpoint()
    varies = F.max("trl") > F.min("trl")
    slopes = rows.groupBy("sous_profil").agg(F.when(varies, F.regr_slope("cp", "trl")).otherwise(0.0).alias("_slope"))
    corrected = F.col("cp") + F.col("_slope") * (F.col("tnl") - F.col("trl"))
    return rows.join(slopes, "sous_profil").select(
        "timestamp", "sous_profil", "cp", "trl", "tnl", corrected.alias("cp_corrected")
    )

"""Time-series helpers for the half-hourly series.

Neighbour lookups (previous or next known point) and trailing windows are
computed inside day buckets, with a second, small pass over one row per
bucket to carry values across bucket edges. No step puts the whole series
into one task, so the cost stays per-day however long the series gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400 * 1_000_000


def _bucket(ts: str) -> Column:
    return F.to_date(F.col(ts))


def neighbours(df: DataFrame, ts: str, value: Column, known: Column) -> DataFrame:
    """Add ``_prev`` and ``_next``: the nearest known ``struct(ts, value)`` at or before / at or after each row.

    ``known`` marks the rows whose value can be used. Within a day the
    lookup is a window over that day; across days it uses a running max/min
    over one row per day.
    """
    point = F.when(known, F.struct(F.col(ts).alias("t"), value.alias("v")))
    day = Window.partitionBy("_day").orderBy(ts)
    rows = df.withColumn("_day", _bucket(ts)).withColumn("_pt", point)
    rows = rows.withColumn("_prev_in", F.max("_pt").over(day.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_next_in", F.min("_pt").over(day.rowsBetween(0, Window.unboundedFollowing))
    )
    per_day = rows.groupBy("_day").agg(F.max("_pt").alias("_last"), F.min("_pt").alias("_first"))
    days = Window.orderBy("_day")
    carry = per_day.select(
        "_day",
        F.max("_last").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_out"),
        F.min("_first").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("_next_out"),
    )
    return (
        rows.join(carry, "_day", "left")
        .withColumn("_prev", F.coalesce("_prev_in", "_prev_out"))
        .withColumn("_next", F.coalesce("_next_in", "_next_out"))
        .drop("_pt", "_prev_in", "_next_in", "_prev_out", "_next_out", "_day")
    )


def trailing_day_window(df: DataFrame, ts: str, value: str) -> DataFrame:
    """Add ``{value}_24h`` (mean of non-NULL values) and ``n_24h`` over ``(ts - 24 h, ts]``.

    Each row is also copied into the next day's bucket, so a bucket holds
    its own day plus the day before, which covers every 24-hour window that
    ends inside the day.
    """
    rows = df.withColumn("_own", _bucket(ts)).withColumn("_us", F.unix_micros(F.col(ts)))
    copies = rows.withColumn("_bucket", F.explode(F.array(F.col("_own"), F.date_add("_own", 1))))
    frame = Window.partitionBy("_bucket").orderBy("_us").rangeBetween(-DAY_MICROS + 1, 0)
    windowed = copies.select(
        "*",
        F.avg(value).over(frame).alias(f"{value}_24h"),
        F.count(F.lit(1)).over(frame).alias("n_24h"),
    )
    return windowed.where(F.col("_bucket") == F.col("_own")).drop("_own", "_us", "_bucket")


def same_key_lags(df: DataFrame, keys: list[str], ts: str, value: str, lags: dict[str, int]) -> DataFrame:
    """Add, per row, ``value`` of the row with the same ``keys`` exactly ``hours`` earlier, for each lag.

    ``df`` must be unique on ``keys + [ts]``. Instead of one self-join per
    lag, every row is emitted once at its own instant and once at each
    instant it serves as a lag for; a single aggregate per (keys, instant)
    then collects the row's own value and its lags. One shuffle in total, and
    no key can be skewed because every group holds at most ``1 + len(lags)``
    rows.
    """
    targets = [F.struct(F.lit(0).alias("k"), F.col(ts).alias("at"))]
    for i, hours in enumerate(lags.values(), start=1):
        later = F.col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))
        targets.append(F.struct(F.lit(i).alias("k"), later.alias("at")))
    emitted = df.select(*keys, value, F.explode(F.array(*targets)).alias("_x"))
    own = F.col("_x.k") == 0
    aggs = [F.max(own.cast("int")).alias("_own"), F.max(F.when(own, F.col(value))).alias(value)]
    aggs += [F.max(F.when(F.col("_x.k") == i, F.col(value))).alias(name) for i, name in enumerate(lags, start=1)]
    grouped = emitted.groupBy(*keys, F.col("_x.at").alias(ts)).agg(*aggs)
    return grouped.where(F.col("_own") == 1).select(ts, *keys, value, *lags)

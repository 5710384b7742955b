"""A running maximum with resets over ordered rows, without one task holding all rows.

The rows are cut into contiguous ranges of the order column (boundaries from
``percentile_approx``, so each range holds about ``rows_per_bucket`` rows).
Each range is summarised by one row; a window over those few summary rows
gives the state entering each range; a window inside each range finishes the
scan. Every step is a partitioned window or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def _bucket_column(df: DataFrame, order: str, rows_per_bucket: int) -> Column:
    """Contiguous ranges of ``order`` holding about ``rows_per_bucket`` rows each."""
    n = df.count()
    k = max(1, -(-n // rows_per_bucket))
    if k == 1:
        return F.lit(0)
    probs = [i / k for i in range(1, k)]
    bounds = sorted(set(df.select(F.percentile_approx(order, probs, 10_000)).head()[0] or []))
    bucket = F.lit(0)
    for i, b in enumerate(bounds, start=1):
        bucket = F.when(F.col(order) >= F.lit(b), F.lit(i)).otherwise(bucket)
    return bucket


def running_max_before(
    df: DataFrame,
    order: str,
    value: str,
    reset: str,
    initial: Column | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``max_before``: the greatest ``value`` of earlier rows since the last reset row.

    A row with ``reset`` true starts a new segment that includes itself, so
    rows after it see its ``value``; rows before the first reset also see
    ``initial``. NULL values are ignored. ``order`` must be unique.
    """
    start = initial if initial is not None else F.lit(None)
    rows = df.withColumn("_bucket", _bucket_column(df, order, rows_per_bucket))
    # Segment number inside the bucket: resets so far, this row included.
    in_bucket = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_seg", F.sum(F.col(reset).cast("int")).over(in_bucket))
    # One summary row per bucket: its resets, the max before its first reset,
    # and the max of its last segment.
    per_seg = rows.groupBy("_bucket", "_seg").agg(F.max(value).alias("_m"))
    summary = per_seg.groupBy("_bucket").agg(
        F.max("_seg").alias("_resets"),
        F.max(F.when(F.col("_seg") == 0, F.col("_m"))).alias("_head_max"),
        F.max(F.struct("_seg", "_m")).alias("_last"),
    )
    # State entering each bucket, from the few summary rows. A bucket adds
    # its head to the running state, or replaces the state by its last
    # segment when it holds a reset.
    buckets = Window.orderBy("_bucket")
    has_reset = (F.col("_resets") > 0).cast("int")
    summary = summary.withColumn(
        "_key", F.sum(has_reset).over(buckets.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_contrib", F.when(F.col("_resets") > 0, F.col("_last._m")).otherwise(F.col("_head_max")))
    same_state = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("_state", F.max("_contrib").over(same_state))
    carry = F.lag("_state").over(buckets)
    resets_before = F.coalesce(F.lag("_key").over(buckets), F.lit(0))
    summary = summary.select(
        "_bucket", F.when(resets_before == 0, F.greatest(carry, start)).otherwise(carry).alias("_carry")
    )
    # Finish inside each bucket.
    seg_before = Window.partitionBy("_bucket", "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.max(value).over(seg_before)
    out = rows.join(summary, "_bucket").withColumn(
        "max_before", F.when(F.col("_seg") == 0, F.greatest(local, F.col("_carry"))).otherwise(local)
    )
    return out.drop("_bucket", "_seg", "_carry")

"""Exact order statistics per group without sorting a group in one task.

``percentile_approx`` (a mergeable sketch with partial aggregation) brackets
the wanted rank between two values; only the rows inside that narrow band are
counted per distinct value and ranked. With accuracy ``a`` the band holds
about ``8 n / a`` rows of a group of ``n``, so even a group that holds a third
of all rows is ranked from a few distinct values rather than sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
MARGIN = 4


def _bounds(p: float, accuracy: int) -> tuple[float, float]:
    spread = MARGIN / accuracy
    return max(0.0, p - spread), min(1.0, p + spread)


def exact_median(df: DataFrame, groups: Sequence[str], value: str, accuracy: int = ACCURACY) -> DataFrame:
    """``groups..., n, median``: the middle non-NULL value, or the mean of the two middle values.

    Groups without a non-NULL value get no row.
    """
    lo_p, hi_p = _bounds(0.5, accuracy)
    present = df.where(F.col(value).isNotNull()).select(*groups, value)
    stats = present.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [lo_p, hi_p], accuracy).alias("_b"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    stats = stats.select(
        *groups,
        "_n",
        (F.when(F.lit(lo_p) == 0.0, F.col("_min")).otherwise(F.col("_b")[0])).alias("_lo"),
        (F.when(F.lit(hi_p) == 1.0, F.col("_max")).otherwise(F.col("_b")[1])).alias("_hi"),
        ((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
        (F.col("_n") / 2).cast("long").__add__(1).alias("_k2"),
    )
    tagged = present.join(stats, list(groups))
    below = tagged.groupBy(*groups).agg(F.count_if(F.col(value) < F.col("_lo")).alias("_below"))
    band = (
        tagged.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = band.join(below, list(groups)).join(stats, list(groups))
    cum = F.sum("_c").over(
        Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ) + F.col("_below")
    ranked = ranked.withColumn("_cum", cum).withColumn("_prev", F.col("_cum") - F.col("_c"))

    def at(rank: str) -> F.Column:
        return F.min(F.when((F.col("_prev") < F.col(rank)) & (F.col("_cum") >= F.col(rank)), F.col(value)))

    picked = ranked.groupBy(*groups).agg(F.first("_n").alias("n"), at("_k1").alias("_v1"), at("_k2").alias("_v2"))
    return picked.select(*groups, "n", ((F.col("_v1") + F.col("_v2")) / 2).alias("median"))

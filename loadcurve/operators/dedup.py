"""Keep the first-arrived row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values whose aggregation buffer has a fixed width, which Spark can keep in
# a hash aggregate instead of sorting.
FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def first_arrival(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per distinct key, holding the values of the row that arrived first.

    Arrival is the ascending order of the ``order`` columns (for instance
    ``record_id``, or ``page_id, pos``). NULL keys form one group, like any
    other value. The result does not depend on file order or partitioning.

    Planned as a partial + final aggregate: each map task first reduces
    every key to its earliest row, so a key that holds a large share of all
    rows (for instance the NULL instant) costs one row per map task in the
    shuffle, not all of its rows. With one order column and fixed-width
    values the aggregate is ``min_by`` per value, kept in a hash table; rows
    that tie on the order column must then be identical copies (as repeated
    deliveries of one record are). Otherwise it is ``min(struct(order,
    values))``, which keeps the whole earliest row together.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if len(order) == 1 and all(isinstance(types[v], FIXED_WIDTH) for v in values):
        by = F.col(order[0])
        return df.groupBy(*keys).agg(*[F.min_by(F.col(v), by).alias(v) for v in values])
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])

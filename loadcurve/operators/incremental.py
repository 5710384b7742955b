"""Incremental loads: high-water mark, append, look-back upsert, bootstrap and run replay.

The stored table's only state is its greatest timestamp (the high-water mark).
Every operator here is lazy: the mark is a scalar subquery that Spark runs
once on the executors (partial + final ``max``); nothing is collected to the
driver, and the result is one plan that can be published in one atomic write.

Applying a sequence of runs does not loop over the runs. The mark after each
run is a running maximum over per-run maxima (reset by a full refresh), so the
rows every run contributes follow from one pass over all batches: a run's rows
depend only on the mark just before it. This gives the same table as applying
the runs one by one, with one scan of the batches instead of one table
rewrite per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.operators.prefix import running_max_before

LOOKBACK_DAYS = 7


def high_water_mark(table: DataFrame, col: str = "timestamp") -> Column:
    """Greatest non-NULL value of ``col``, as a scalar subquery; NULL when there is none."""
    return table.select(F.max(col)).scalar()


def lookback_cutoff(mark: Column, days: int = LOOKBACK_DAYS) -> Column:
    """00:00 of the mark's date minus ``days`` days: 2024-01-10 12:30 gives 2024-01-03 00:00."""
    return F.date_sub(F.to_date(mark), days).cast("timestamp")


def append_after_high_water(table: DataFrame, batch: DataFrame, col: str = "timestamp") -> DataFrame:
    """Append batch rows strictly newer than the table's mark.

    A table without a non-NULL timestamp (empty, or NULL timestamps only) is
    replaced by the whole batch. Rows at the mark, late rows and NULL
    timestamps are not appended. Appending the same batch again adds nothing.
    """
    mark = high_water_mark(table, col)
    kept = table.where(mark.isNotNull())
    added = batch.where(mark.isNull() | (F.col(col) > mark))
    return kept.unionByName(added)


def upsert_lookback(
    table: DataFrame, batch: DataFrame, col: str = "timestamp", days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Merge a batch that is unique on ``col`` into the table over a look-back window.

    Batch rows with ``col`` at or after :func:`lookback_cutoff` replace every
    table row with the same value (every column, NULLs included) or are
    inserted; earlier and NULL-keyed batch rows are dropped; nothing is
    deleted. A table without a non-NULL key is replaced by the whole batch.
    """
    mark = high_water_mark(table, col)
    cutoff = lookback_cutoff(mark, days)
    kept_batch = batch.where(mark.isNotNull() & (F.col(col) >= cutoff))
    survivors = anti_join_on_key(table.where(mark.isNotNull()), kept_batch.select(col), col)
    replaced = batch.where(mark.isNull())
    return survivors.unionByName(kept_batch).unionByName(replaced)


def anti_join_on_key(table: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows of ``table`` whose ``col`` is NULL or absent from ``keys``.

    NULL-keyed rows bypass the shuffle: they can never match.
    """
    keyed = table.where(F.col(col).isNotNull()).join(keys.where(F.col(col).isNotNull()), col, "left_anti")
    return keyed.unionByName(table.where(F.col(col).isNull()))


def run_marks(
    runs: DataFrame,
    batches: DataFrame,
    initial_mark: Column | None = None,
    col: str = "timestamp",
) -> DataFrame:
    """The mark just before each run, and whether the run replaces the table.

    ``runs`` holds ``run_id`` and ``full_refresh``; ``batches`` holds
    ``run_id`` and ``col``. The mark after a run is the running maximum of
    the per-run maxima since the last full refresh (starting from
    ``initial_mark``, the stored table's mark). A run replaces the table when
    it is a full refresh or the mark before it is NULL.

    Returns ``run_id, mark_before, replaces``. Per-run maxima are a partial +
    final aggregate; the running maximum is a two-level scan over one row per
    run (see :func:`loadcurve.operators.prefix.running_max_before`).
    """
    maxima = batches.groupBy("run_id").agg(F.max(col).alias("_run_max"))
    flagged = runs.select("run_id", F.coalesce("full_refresh", F.lit(False)).alias("_refresh")).join(
        maxima, "run_id", "left"
    )
    marked = running_max_before(flagged, "run_id", "_run_max", "_refresh", initial_mark)
    return marked.select(
        "run_id",
        F.col("max_before").alias("mark_before"),
        (F.col("_refresh") | F.col("max_before").isNull()).alias("replaces"),
    )


def last_replacing_run(marks: DataFrame) -> Column:
    """Greatest ``run_id`` of a replacing run (scalar subquery; NULL if none)."""
    return marks.where("replaces").select(F.max("run_id")).scalar()


def replay_appends(
    runs: DataFrame,
    batches: DataFrame,
    initial: DataFrame | None = None,
    col: str = "timestamp",
) -> DataFrame:
    """The table after applying each run's batch in ``run_id`` order by append past the mark.

    ``batches`` holds ``run_id`` and the table's columns, unique on
    ``(run_id, col)``. The result is the last replacing run's whole batch
    plus, from each later run, the rows past the mark before it; without a
    replacing run, the initial table plus those rows.
    """
    table_cols = [c for c in batches.columns if c != "run_id"]
    start = high_water_mark(initial, col) if initial is not None else None
    marks = run_marks(runs, batches, start, col)
    last = last_replacing_run(marks)
    tagged = batches.join(marks, "run_id")
    rows = tagged.where(
        (F.col("run_id") == last)
        | ((last.isNull() | (F.col("run_id") > last)) & (F.col(col) > F.col("mark_before")))
    ).select(*table_cols)
    if initial is None:
        return rows
    return initial.where(last.isNull()).select(*table_cols).unionByName(rows)


def dropped_late_rows(runs: DataFrame, batches: DataFrame, initial: DataFrame | None = None, col: str = "timestamp"):
    """Rows an append-only replay drops: non-NULL, at or before the mark, in a run that does not replace."""
    start = high_water_mark(initial, col) if initial is not None else None
    marks = run_marks(runs, batches, start, col)
    return (
        batches.join(marks.where(~F.col("replaces")), "run_id")
        .where(F.col(col).isNotNull() & (F.col(col) <= F.col("mark_before")))
        .withColumnRenamed("mark_before", "mark")
        .drop("replaces")
    )


def replay_upserts(
    runs: DataFrame,
    batches: DataFrame,
    initial: DataFrame | None = None,
    col: str = "timestamp",
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """The table after applying each run's batch in ``run_id`` order by look-back upsert.

    A run's batch row is accepted when the run replaces the table, or when
    its key is at or after the run's cutoff (the mark before it, floored to
    the date, minus ``days``). For each key the accepted row of the latest
    run wins; rows of the base table (the initial table when no run
    replaces it, else nothing) survive unless an accepted row has their key.
    The replacing run's NULL-keyed row is kept, later NULL-keyed rows are
    dropped. The winner per key is a partial + final aggregate, so a key
    delivered by many runs costs one row per map task in the shuffle.
    """
    table_cols = [c for c in batches.columns if c != "run_id"]
    start = high_water_mark(initial, col) if initial is not None else None
    marks = run_marks(runs, batches, start, col)
    last = last_replacing_run(marks)
    tagged = batches.join(marks, "run_id").where(last.isNull() | (F.col("run_id") >= last))
    accepted = tagged.where(
        F.col(col).isNotNull()
        & ((F.col("run_id") == last) | (F.col(col) >= lookback_cutoff(F.col("mark_before"), days)))
    )
    values = [c for c in table_cols if c != col]
    winners = (
        accepted.groupBy(col)
        .agg(F.max(F.struct("run_id", *values)).alias("_w"))
        .select(col, *[F.col(f"_w.{v}").alias(v) for v in values])
    )
    null_keyed = tagged.where((F.col("run_id") == last) & F.col(col).isNull()).select(*table_cols)
    result = winners.select(*table_cols).unionByName(null_keyed)
    if initial is None:
        return result
    base = initial.where(last.isNull()).select(*table_cols)
    return anti_join_on_key(base, winners.select(col), col).unionByName(result)

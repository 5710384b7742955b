"""Compare the stored tables with everything the exports delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions import clean_profile
from loadcurve.plans.common import job_store, parsed_coefficients, parsed_temperatures
from loadcurve.sources import tables

MISSING, EXTRA, SAME, CHANGED = "missing", "extra", "same", "changed"


def compare_items(stored: DataFrame, delivered: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per item (distinct ``keys``, first of them an instant) with its state and delivered values.

    An item's delivered values are those of its record with the greatest
    ``record_id``. ``state`` is 'missing' (not stored), 'extra' (never
    delivered), 'same' (a stored row holds exactly the delivered values, NULL
    equalling NULL) or 'changed'; ``n_stored`` counts its stored rows. Items
    without an instant are left out.

    Two aggregates and no join: rows are first counted per item and values,
    then per item, so an item stored very often costs one row per task.
    """
    instant = F.col(keys[0]).isNotNull()
    newest = (
        delivered.where(instant)
        .groupBy(*keys)
        .agg(F.max(F.struct("record_id", *values)).alias("_newest"))
        .select(*keys, *[F.col(f"_newest.{v}").alias(v) for v in values])
    )
    both = stored.where(instant).select(*keys, *values, F.lit(1).alias("_stored"), F.lit(0).alias("_delivered"))
    both = both.unionByName(newest.withColumns({"_stored": F.lit(0), "_delivered": F.lit(1)}))
    counted = both.groupBy(*keys, *values).agg(F.sum("_stored").alias("_stored"), F.max("_delivered").alias("_delivered"))
    is_delivered = F.col("_delivered") == 1
    items = counted.groupBy(*keys).agg(
        F.sum("_stored").alias("n_stored"),
        F.max(is_delivered).alias("_delivered"),
        F.max(is_delivered & (F.col("_stored") > 0)).alias("_same"),
        F.max(F.when(is_delivered, F.struct(*values))).alias("_values"),
    )
    state = (
        F.when(F.col("n_stored") == 0, MISSING)
        .when(~F.col("_delivered"), EXTRA)
        .when(F.col("_same"), SAME)
        .otherwise(CHANGED)
    )
    return items.select(*keys, *[F.col(f"_values.{v}").alias(v) for v in values], "n_stored", state.alias("state"))


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored table and month, how many items loads missed, left outdated, repeated or made up.

    The missing and changed items are written with their delivered values, in
    the stored table's columns, as ``<table>_to_load`` of the job's store.
    """
    store = job_store(spark, "reconcile_stored_tables")

    def cleaned(rows: DataFrame) -> DataFrame:
        return rows.withColumn("sous_profil", clean_profile("sous_profil"))

    sides = {
        "temperatures": (tables.temperature_store(spark, data_dir), parsed_temperatures(spark, data_dir),
                         ["timestamp"], ["trl", "tnl"]),
        "coefficients": (cleaned(tables.coefficient_store(spark, data_dir)), cleaned(parsed_coefficients(spark, data_dir)),
                         ["timestamp", "sous_profil"], ["cp"]),
    }
    reports = []
    for table, (stored, delivered, keys, values) in sides.items():
        compared = compare_items(stored, delivered, keys, values)
        items = spark.read.schema(compared.schema).parquet(store.publish(f"{table}_compared", compared))
        store.publish(f"{table}_to_load", items.where(F.col("state").isin(MISSING, CHANGED)).select(*keys, *values))
        reports.append(
            items.groupBy(F.lit(table).alias("table_name"), F.to_date(F.date_trunc("month", "timestamp")).alias("month")).agg(
                *[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in (MISSING, EXTRA, SAME, CHANGED)],
                F.count_if(F.col("n_stored") > 1).alias("n_repeated"),
            )
        )
    return reduce(DataFrame.unionByName, reports)

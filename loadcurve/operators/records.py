"""Project exported or paged records onto the stored schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import clean_profile, parse_instant
from loadcurve.operators.dedup import first_arrival


def parse_temperature_records(records: DataFrame) -> DataFrame:
    """``record_id, timestamp, trl, tnl`` from exported temperature records.

    Every record keeps its row; an unparseable ``horodate`` gives a NULL
    timestamp.
    """
    return records.select(
        "record_id",
        parse_instant("horodate").alias("timestamp"),
        F.col("temperature_realisee_lissee_degc").alias("trl"),
        F.col("temperature_normale_lissee_degc").alias("tnl"),
    )


def parse_coefficient_records(records: DataFrame) -> DataFrame:
    """``record_id, timestamp, sous_profil, cp`` from exported coefficient records.

    The sub-profile code is kept exactly as delivered.
    """
    return records.select(
        "record_id",
        parse_instant("horodate").alias("timestamp"),
        F.col("sous_profil"),
        F.col("coefficient_ajuste").alias("cp"),
    )


def dedup_temperatures(parsed: DataFrame, order: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """First-arrived reading per instant; the NULL instant is one group."""
    return first_arrival(parsed, ["timestamp"], list(order), ["trl", "tnl"])


def dedup_coefficients(parsed: DataFrame, order: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """First-arrived coefficient per instant, whatever its sub-profile.

    One sub-profile survives per instant, as in the original load job.
    """
    return first_arrival(parsed, ["timestamp"], list(order), ["sous_profil", "cp"])


def dedup_coefficients_by_profile(parsed: DataFrame, order: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """First-arrived coefficient per instant and cleaned sub-profile.

    The sub-profile key is trimmed and upper-cased; NULL is its own key, and
    NULL instants form one group per key. Every profile keeps its series.
    """
    keyed = parsed.withColumn("sous_profil", clean_profile("sous_profil"))
    return first_arrival(keyed, ["timestamp", "sous_profil"], list(order), ["cp"])

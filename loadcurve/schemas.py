"""Declared schemas of the stored tables and of landed API pages."""

from pyspark.sql import types as T

TEMPERATURES = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("trl", T.DoubleType()),
        T.StructField("tnl", T.DoubleType()),
    ]
)

COEFFICIENTS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("sous_profil", T.StringType()),
        T.StructField("cp", T.DoubleType()),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("nom_vacances", T.StringType()),
        T.StructField("vacances_zone_a", T.BooleanType()),
        T.StructField("vacances_zone_b", T.BooleanType()),
        T.StructField("vacances_zone_c", T.BooleanType()),
        T.StructField("is_public_holiday", T.BooleanType()),
    ]
)

MODEL_INPUTS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("trl", T.DoubleType()),
        T.StructField("tnl", T.DoubleType()),
        T.StructField("sous_profil", T.StringType()),
        T.StructField("cp", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_of_year", T.IntegerType()),
        T.StructField("half_hour", T.DoubleType()),
        T.StructField("fr_holiday", T.StringType()),
        T.StructField("is_public_holiday", T.BooleanType()),
    ]
)

# The entry of one fetch run.
FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("max_pages", T.IntegerType()),
        T.StructField("full_refresh", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ]
)

# Records inside an API page, one schema per dataset. Only the fields the
# loads use are declared; extra fields in a record are ignored by the parser.
TEMPERATURE_RECORD = T.StructType(
    [
        T.StructField("horodate", T.StringType()),
        T.StructField("temperature_realisee_lissee_degc", T.DoubleType()),
        T.StructField("temperature_normale_lissee_degc", T.DoubleType()),
    ]
)

COEFFICIENT_RECORD = T.StructType(
    [
        T.StructField("horodate", T.StringType()),
        T.StructField("sous_profil", T.StringType()),
        T.StructField("coefficient_ajuste", T.DoubleType()),
    ]
)

CORRUPT_FIELD = "_corrupt_body"


def page_envelope(record: T.StructType) -> T.StructType:
    """JSON envelope of a page: a ``results`` array of records.

    The extra string field receives the raw body when it does not parse.
    """
    return T.StructType(
        [
            T.StructField("results", T.ArrayType(record)),
            T.StructField(CORRUPT_FIELD, T.StringType()),
        ]
    )


RECORD_SCHEMAS = {"temperature": TEMPERATURE_RECORD, "coefficient": COEFFICIENT_RECORD}

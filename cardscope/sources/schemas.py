"""Declared schemas of the raw inputs."""

from pyspark.sql import types as T

ACCEPTANCE_COLUMNS = [
    "external_ref", "status", "source", "ref", "date_time", "state",
    "cvv_provided", "amount", "country", "currency", "rates",
]

ACCEPTANCE_SCHEMA = T.StructType([
    T.StructField("external_ref", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
    T.StructField("cvv_provided", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rates", T.StringType()),
])

CHARGEBACK_COLUMNS = ["external_ref", "status", "source", "chargeback"]

CHARGEBACK_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in CHARGEBACK_COLUMNS
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_year", T.IntegerType()),
    T.StructField("month_number", T.IntegerType()),
    T.StructField("week_number", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter_number", T.IntegerType()),
    T.StructField("quarter_name", T.StringType()),
    T.StructField("weekend", T.BooleanType()),
    T.StructField("first_date_of_month", T.DateType()),
    T.StructField("last_date_of_month", T.DateType()),
])


def all_text(columns) -> T.StructType:
    """A schema that reads every listed column as nullable text (CSV delivery)."""
    return T.StructType([T.StructField(name, T.StringType()) for name in columns])

"""Scans of the stored report tables.

Each table lives in ``<tables_dir>/<name>.parquet``.  Scans select the
declared columns with their declared types, so a wider or reordered file
still yields the documented schema, and Catalyst prunes unused columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscope.sources.schemas import ACCEPTANCE_SCHEMA, CALENDAR_SCHEMA, CHARGEBACK_SCHEMA


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table by logical name, as a plain scan.

    Every use reads the files as they are then, with only the columns and
    row groups it needs.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_acceptance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(scan_table(spark, tables_dir, "acceptance_report"), ACCEPTANCE_SCHEMA)


def read_chargeback_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(scan_table(spark, tables_dir, "chargeback_report"), CHARGEBACK_SCHEMA)


def read_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(scan_table(spark, tables_dir, "calendar"), CALENDAR_SCHEMA)


@dataclass(frozen=True)
class Reports:
    """The three inputs of every job."""

    acceptance: DataFrame
    chargebacks: DataFrame
    calendar: DataFrame


def load_reports(spark: SparkSession, tables_dir: str) -> Reports:
    return Reports(
        acceptance=read_acceptance_report(spark, tables_dir),
        chargebacks=read_chargeback_report(spark, tables_dir),
        calendar=read_calendar(spark, tables_dir),
    )

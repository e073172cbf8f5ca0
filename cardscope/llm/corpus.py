"""Helpers shared by the corpus operators: stored tables and materialised steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardscope.session import shared_dir, stored


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a plain scan, so that filters and columns reach Parquet."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Later steps read the copy, also after executors have been lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""Published tables: each write is a new immutable version.

A table is a folder ``<root>/<layer>/<name>/`` holding one sub-folder per
version.  Writing never deletes or overwrites: a new version is written and,
once Spark's job commit has marked it complete (``_SUCCESS``), readers pick it
up as the current table.  A job stopped part way leaves an incomplete version
that readers ignore, so a rerun simply publishes a complete one; this gives
"replace the table whole" semantics that survive lost executors and restarts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardscope.session import shared_dir

LAYERS = ("seed", "staging", "intermediate", "curated", "analysis", "test_failures", "stream")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def new_version_id() -> str:
    """A version name that sorts by creation time."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/cardscope/tables").rstrip("/")

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def publish(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version and return it read back."""
        path = f"{self.table_path(layer, name)}/{new_version_id()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # The written schema is given explicitly: an empty partitioned table
        # has no data file to infer it from.
        return self.spark.read.schema(df.schema).parquet(path)

    def current_path(self, layer: str, name: str) -> str | None:
        base = self.table_path(layer, name)
        for version in reversed(list_dir(self.spark, base)):
            if path_exists(self.spark, f"{base}/{version}/_SUCCESS"):
                return f"{base}/{version}"
        return None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no complete version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a result under a name for SQL users of the same session."""
    df.createOrReplaceTempView(name)
    return df

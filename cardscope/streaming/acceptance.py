"""Streaming jobs over a folder that receives acceptance report files.

* :func:`start_staging_stream` stages each arriving row exactly as the batch
  staging model does and appends it to a Parquet table.  The file sink and
  the checkpoint together give exactly-once output: after a stop, a restart
  resumes from the last committed micro-batch, and readers of the table see
  only committed files.
* :func:`start_daily_stream` keeps per-day totals.  A stateful streaming
  aggregation (state: one row per day) emits the days changed by each
  micro-batch; ``foreachBatch`` merges them into the previous version of the
  daily table and writes a new version named after the batch.  A batch
  replayed after a failure rebuilds the same version from the same inputs,
  so nothing is counted twice.  No watermark is set, because a row counts
  however late it arrives; the state holds one row per calendar day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardscope.plans.staging import stage_acceptance
from cardscope.session import configure
from cardscope.sources.schemas import ACCEPTANCE_SCHEMA
from cardscope.sources.store import list_dir, path_exists, remove_dir


def read_acceptance_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None):
    """Arriving acceptance report Parquet files as a stream, oldest first."""
    reader = spark.readStream.schema(ACCEPTANCE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_staging_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Append staged rows of every arriving file to ``table_dir``."""
    configure(spark)
    staged = stage_acceptance(read_acceptance_stream(spark, source_dir, files_per_batch))
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def read_staged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the staging table written by the stream."""
    return spark.read.parquet(table_dir)


DAILY_COLUMNS = ["txn_date", "total_transactions", "accepted_transactions", "declined_transactions",
                 "accepted_volume_usd", "declined_volume_usd"]


def daily_totals(staged: DataFrame) -> DataFrame:
    """Per-day counts and USD volumes of staged rows (batch or streaming)."""
    state, usd = F.col("transaction_state"), F.col("transaction_amount_usd")

    def usd_sum(cond):
        return F.coalesce(F.sum(F.when(cond, usd)), F.lit(0)).cast("decimal(20,2)")

    return staged.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(state == "ACCEPTED").cast("bigint").alias("accepted_transactions"),
        F.count_if(state == "DECLINED").cast("bigint").alias("declined_transactions"),
        usd_sum(state == "ACCEPTED").alias("accepted_volume_usd"),
        usd_sum(state == "DECLINED").alias("declined_volume_usd"),
    )


KEPT_VERSIONS = 5        # versions of the daily table that a running stream leaves for readers


def _latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """The newest committed version, or the newest from a batch before ``before``."""
    for name in reversed(list_dir(spark, table_dir)):
        if (name.startswith("batch=") and (before is None or int(name[len("batch="):].split("-")[0]) < before)
                and path_exists(spark, f"{table_dir}/{name}/_SUCCESS")):
            return f"{table_dir}/{name}"
    return None


def read_daily_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed version of the daily table, or None before the first batch."""
    latest = _latest_version(spark, table_dir)
    return spark.read.parquet(latest) if latest else None


def write_version(days: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write a batch's table, of one row per day, as one file; returns its folder.

    The rows move to one task after they are computed.  Coalescing instead would
    compute all partitions, with their state, one after another in that task.
    """
    target = f"{table_dir}/batch={batch_id:020d}-{uuid.uuid4().hex[:8]}"
    days.repartition(1).write.mode("errorifexists").parquet(target)
    return target


def upsert_daily(table_dir: str):
    """A ``foreachBatch`` function merging changed days into a new table version.

    Of the versions it has written itself, it keeps the last ``KEPT_VERSIONS``.
    """
    written: list[str] = []

    def merge(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = _latest_version(spark, table_dir, before=batch_id)
        # Used twice below; kept so that the stateful aggregation runs once.
        changed = changed.select(*DAILY_COLUMNS).persist()
        merged = changed
        if previous:
            current = spark.read.parquet(previous)
            keys = changed.select(F.col("txn_date").alias("__d"))
            merged = current.join(keys, current["txn_date"].eqNullSafe(keys["__d"]), "left_anti").unionByName(changed)
        written.append(write_version(merged, table_dir, batch_id))
        changed.unpersist()
        while len(written) > KEPT_VERSIONS:
            remove_dir(spark, written.pop(0))

    return merge


def start_daily_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       interval: str = "1 minute") -> StreamingQuery:
    """Keep ``table_dir`` holding per-day totals of every row that has arrived."""
    configure(spark)
    staged = stage_acceptance(read_acceptance_stream(spark, source_dir, files_per_batch))
    writer = (daily_totals(staged).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert_daily(table_dir)))
    return _trigger(writer, available_now, interval).start()

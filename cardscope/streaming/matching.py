"""Chargeback figures per payment day, kept up to date while both reports arrive.

Payments and chargeback records come in any order and at any distance, so
neither side of the match may expire.  Records are first reduced to what can
still change a payment: that its key has a record, and that it has a record of
a true chargeback.  Each of the two facts passes once per key, so the stream
join pairs a payment with each at most once, however many records repeat it.
The state grows with the payments and keys, not with repeated records, and
lies in RocksDB on the executors' disks instead of in their memory.

Every micro-batch thus yields only additions to the days' figures.
``foreachBatch`` adds them to the version of the table before that batch and
writes a new version; a batch replayed after a failure starts from the same
version again, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardscope.plans.staging import stage_acceptance, stage_chargebacks
from cardscope.session import configure
from cardscope.sources.schemas import CHARGEBACK_SCHEMA
from cardscope.sources.store import remove_dir
from cardscope.streaming.acceptance import KEPT_VERSIONS, _latest_version, _trigger, read_acceptance_stream, write_version

FIGURES = ["accepted_transactions", "matched_transactions", "chargeback_transactions", "chargeback_volume_usd"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BLANK_KEY_PARTS = 64     # payments with a blank key all share it; they are matched in so many parts


def day_additions(payments: DataFrame, records: DataFrame) -> DataFrame:
    """Staged payments and records (batch or streaming) to rows of ``txn_date``, ``fact`` and ``usd``.

    ``fact`` is ``accepted`` or ``other`` for the payment itself, ``matched`` for
    an accepted payment with a record and ``charged`` for one with a true chargeback.
    """
    accepted = F.coalesce(F.col("transaction_state") == "ACCEPTED", F.lit(False))
    blank = F.col("transaction_ref") == ""
    own = payments.select("txn_date", F.when(accepted, "accepted").otherwise("other").alias("fact"),
                          F.col("transaction_amount_usd").alias("usd"))
    part = F.when(blank, F.pmod(F.xxhash64("processor_ref", "transaction_datetime"), F.lit(BLANK_KEY_PARTS))).otherwise(0)
    waiting = payments.where(accepted).select(
        "transaction_ref", part.cast("int").alias("part"), "txn_date", F.col("transaction_amount_usd").alias("usd"))
    parts = F.when(blank, F.sequence(F.lit(0), F.lit(BLANK_KEY_PARTS - 1))).otherwise(F.array(F.lit(0)))
    facts = F.when(F.col("chargeback"), F.array(F.lit("matched"), F.lit("charged"))).otherwise(F.array(F.lit("matched")))
    known = (records.select("transaction_ref", F.explode(facts).alias("fact"))
             .dropDuplicates(["transaction_ref", "fact"])
             .select("transaction_ref", "fact", F.explode(parts).alias("part")))
    return own.unionByName(waiting.join(known, ["transaction_ref", "part"]).select("txn_date", "fact", "usd"))


def day_figures(additions: DataFrame) -> DataFrame:
    """Rows of :func:`day_additions` summed up per day."""
    def rows(fact: str) -> Column:
        return F.count_if(F.col("fact") == fact).cast("bigint")
    usd = F.coalesce(F.sum(F.when(F.col("fact") == "charged", F.col("usd"))), F.lit(0)).cast("decimal(20,2)")
    return additions.groupBy("txn_date").agg(
        *[f.alias(name) for f, name in zip((rows("accepted"), rows("matched"), rows("charged"), usd), FIGURES)])


def add_to_days(table_dir: str):
    """A ``foreachBatch`` function that adds a batch's figures to the table.

    Of the versions it has written itself, it keeps the last ``KEPT_VERSIONS``.
    """
    written: list[str] = []

    def merge(additions: DataFrame, batch_id: int) -> None:
        spark = additions.sparkSession
        days = day_figures(additions)
        previous = _latest_version(spark, table_dir, before=batch_id)
        if previous:
            days = (spark.read.schema(days.schema).parquet(previous).unionByName(days).groupBy("txn_date")
                    .agg(*[F.sum(c).cast(days.schema[c].dataType).alias(c) for c in FIGURES]))
        written.append(write_version(days, table_dir, batch_id))
        while len(written) > KEPT_VERSIONS:
            remove_dir(spark, written.pop(0))

    return merge


def start_matching_stream(spark: SparkSession, payments_dir: str, records_dir: str, table_dir: str,
                          checkpoint_dir: str, files_per_batch: int | None = None, available_now: bool = True,
                          interval: str = "1 minute") -> StreamingQuery:
    """Keep ``table_dir`` holding each day's chargeback figures of everything that has arrived."""
    configure(spark)
    reader = spark.readStream.schema(CHARGEBACK_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    additions = day_additions(stage_acceptance(read_acceptance_stream(spark, payments_dir, files_per_batch)),
                              stage_chargebacks(reader.parquet(records_dir)))
    writer = (additions.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(add_to_days(table_dir)))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)        # a stream keeps the settings it starts with
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_matching_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed figures per day, or None before the first batch."""
    latest = _latest_version(spark, table_dir)
    if latest is None:
        return None
    return spark.read.parquet(latest).select(
        "txn_date", "accepted_transactions",
        (F.col("accepted_transactions") - F.col("matched_transactions")).alias("unmatched_transactions"),
        "chargeback_transactions", "chargeback_volume_usd")

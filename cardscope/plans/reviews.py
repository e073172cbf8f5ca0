"""Reviews of the staged tables: validated payments, report reconciliation, completed USD amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.functions.money import JSON_NUMBER, to_usd
from cardscope.operators.ranks import stored_percentiles
from cardscope.session import computed_once

REQUIRED = ["transaction_datetime", "transaction_state", "transaction_amount", "transaction_currency", "card_country"]
OUTCOMES = ["no_payment", "no_record", "contradictory", "charged_back", "not_charged_back", "unknown"]


def judged_payments(staged: DataFrame) -> DataFrame:
    """Distinct staged payments with ``reasons``, the column tests that each one breaks.

    Repeated deliveries count as one row.  Different rows under one key are all
    in conflict, as nothing tells which of them is right.
    """
    rows = staged.drop("fx_rates").distinct()
    conflicts = (rows.groupBy("transaction_ref").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                 .select("transaction_ref", F.lit(True).alias("conflicting")))
    reasons = [F.when(F.col(c).isNull(), f"null_{c}") for c in REQUIRED]
    reasons += [F.when(~F.col("transaction_state").isin("ACCEPTED", "DECLINED"), "invalid_state"),
                F.when(F.col("conflicting"), "conflicting_key")]
    return (rows.join(conflicts, "transaction_ref", "left")
            .withColumn("reasons", F.array_compact(F.array(*reasons))).drop("conflicting"))


def report_reconciliation(payments: DataFrame, records: DataFrame) -> DataFrame:
    """Keys, rows and USD volume of both staged reports by what the two say together about a key.

    Both reports are stacked and summed per key in one shuffle, so a key with
    many payments and many records never multiplies them.
    """
    stacked = payments.select("transaction_ref", F.lit(1).alias("payment"), F.lit(0).alias("record"),
                              "transaction_amount_usd", F.lit(None).cast("boolean").alias("chargeback"))
    stacked = stacked.unionByName(records.select("transaction_ref", F.lit(0).alias("payment"), F.lit(1).alias("record"),
                                                 F.lit(None).cast("decimal(10,2)").alias("transaction_amount_usd"), "chargeback"))
    keys = stacked.groupBy("transaction_ref").agg(
        F.sum("payment").alias("payments"), F.sum("record").alias("records"), F.sum("transaction_amount_usd").alias("usd"),
        F.max("chargeback").alias("any_true"), F.min("chargeback").alias("all_true"))
    outcome = (F.when(F.col("payments") == 0, "no_payment").when(F.col("records") == 0, "no_record")
               .when(F.col("any_true") & ~F.col("all_true"), "contradictory").when(F.col("any_true"), "charged_back")
               .when(~F.col("any_true"), "not_charged_back").otherwise("unknown"))
    found = keys.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("key_count"), F.sum("payments").alias("payment_rows"),
        F.sum("records").alias("record_rows"), F.sum("usd").alias("volume_usd"))
    names = payments.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return names.join(found, "outcome", "left").select(
        "outcome", count("key_count"), count("payment_rows"), count("record_rows"),
        F.coalesce("volume_usd", F.lit(0)).cast("decimal(20,2)").alias("volume_usd"))


def daily_rates(snapshots: DataFrame) -> DataFrame:
    """Median exchange rate per date and currency over the rates that all payments of the date carry.

    ``snapshots`` are the rates as :func:`cardscope.plans.staging.rate_snapshots` counts them.
    """
    quoted = (snapshots.where("txn_date IS NOT NULL")
              .select("txn_date", "payments", F.explode("fx_rates").alias("currency", "text")))
    rate = F.when(F.col("text").rlike(rf"^\s*{JSON_NUMBER}\s*$"), F.col("text").try_cast("double"))
    rates = quoted.select("txn_date", "currency", "payments", rate.alias("rate")).where("rate > 0 AND rate < double('Infinity')")
    counted = computed_once(rates.groupBy("txn_date", "currency", "rate").agg(F.sum("payments").alias("payments")))
    return stored_percentiles(counted, "rate", {"daily_rate": 0.5}, by=["txn_date", "currency"], weight="payments").drop("n")


def complete_usd_amounts(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Staged payments with missing USD amounts filled in by the rate of their day and currency."""
    rates = rates.withColumnsRenamed({"txn_date": "rate_date", "currency": "rate_currency"})
    same = (staged["txn_date"] == rates["rate_date"]) & (staged["transaction_currency"] == rates["rate_currency"])
    own, daily = F.col("transaction_amount_usd"), to_usd("transaction_amount", "daily_rate")
    return staged.join(rates, same, "left").select(
        "transaction_ref", "txn_date", "transaction_currency", "transaction_amount", "transaction_amount_usd",
        F.coalesce(own, daily).alias("completed_amount_usd"),
        F.when(own.isNotNull(), "own").when(daily.isNotNull(), "daily").alias("rate_origin"))

"""The data tests: column tests on every layer and consistency tests on the marts.

A test is a DataFrame of failing rows.  Running a test stores those rows as
their own table and reports the failure count (rows stored) and pass/fail.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.operators import quality
from cardscope.sources.store import TableStore

STATES = ["ACCEPTED", "DECLINED"]


@dataclass(frozen=True)
class DataTest:
    name: str
    layer: str
    table: str
    failing_rows: DataFrame


@dataclass(frozen=True)
class NotNullTests:
    """The not-null tests of one table, run together in a single scan."""

    layer: str
    table: str
    df: DataFrame
    columns: tuple[str, ...]

    def names(self) -> list[str]:
        return [f"not_null_{self.table}_{c}" for c in self.columns]

    def failing_rows(self) -> DataFrame:
        """Every row with a NULL in a tested column, once per failed test (``test_name``)."""
        failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(n))
                                    for c, n in zip(self.columns, self.names())]),
                          lambda x: x.isNotNull())
        return (self.df.withColumn("__failed", failed).where(F.size("__failed") > 0)
                .select(*self.df.columns, F.explode("__failed").alias("test_name")))


def column_tests(df: DataFrame, table: str, layer: str, not_null: list[str],
                 unique: list[str] = (), accepted_states: list[str] = ()) -> list:
    """not_null, unique and accepted-values tests on one table, named check_table_column."""
    tests: list = [NotNullTests(layer, table, df, tuple(not_null))] if not_null else []
    tests += [DataTest(f"unique_{table}_{c}", layer, table, quality.check_unique(df, c)) for c in unique]
    tests += [DataTest(f"accepted_values_{table}_{c}", layer, table,
                       quality.check_accepted_values(df, c, STATES)) for c in accepted_states]
    return tests


def source_tests(acceptance: DataFrame, chargebacks: DataFrame) -> list:
    """The column tests of the two raw reports."""
    return (column_tests(acceptance, "acceptance_report", "source",
                         ["external_ref", "date_time", "state", "amount", "country", "currency"],
                         ["external_ref"], ["state"])
            + column_tests(chargebacks, "chargeback_report", "source", ["external_ref", "chargeback"]))


def model_column_tests(staged: DataFrame, staged_cb: DataFrame, enriched: DataFrame) -> list:
    """The column tests of the staging and intermediate models."""
    return (column_tests(staged, "stg_acceptance_report", "staging",
                         ["transaction_ref", "transaction_datetime", "transaction_state",
                          "transaction_amount", "transaction_currency", "card_country"],
                         ["transaction_ref"], ["transaction_state"])
            + column_tests(staged_cb, "stg_chargeback_report", "staging", ["transaction_ref", "chargeback"])
            + column_tests(enriched, "int_transactions_with_chargeback", "intermediate",
                           ["transaction_ref"], ["transaction_ref"]))


def performance_tests(perf: DataFrame) -> list[DataTest]:
    """Rate bounds, rates summing to 100, and counts and volumes adding up."""
    keys = ["aggregation_level", "period"]
    return [
        DataTest("rate_bounds", "curated", "fct_acceptance_performance",
                 quality.rate_bounds(perf).select(*keys)),
        DataTest("rates_sum_to_100", "curated", "fct_acceptance_performance",
                 quality.rates_sum_to_100(perf).select(*keys)),
        DataTest("count_consistency", "curated", "fct_acceptance_performance",
                 quality.count_consistency(perf).select(*keys)),
        DataTest("volume_consistency", "curated", "fct_acceptance_performance",
                 quality.volume_consistency(perf).select(*keys)),
    ]


def dashboard_tests(dash: DataFrame, calendar: DataFrame) -> list[DataTest]:
    calc = F.col("accepted_transactions") + F.col("declined_transactions")
    return [
        DataTest("transaction_count_consistency", "curated", "fct_tableau_dashboard_master",
                 dash.where(F.col("total_transactions") != calc).select(
                     "transaction_date", "card_country", "total_transactions",
                     calc.alias("calculated_total"))),
        DataTest("chargeback_rate_reasonableness", "curated", "fct_tableau_dashboard_master",
                 quality.chargeback_rate_reasonable(dash)),
        DataTest("weekend_calendar_consistency", "curated", "fct_tableau_dashboard_master",
                 quality.weekend_calendar_consistency(dash, calendar)),
    ]


def freshness_test(perf: DataFrame, dash: DataFrame, as_of: dt.date, max_days: int = 3650) -> DataTest:
    latest = {
        "fct_acceptance_performance": perf.where(F.col("aggregation_level") == "daily").select("period"),
        "fct_tableau_dashboard_master": dash.select("transaction_date"),
    }
    return DataTest("data_freshness", "curated", "marts", quality.freshness(latest, as_of, max_days))


def run_tests(spark: SparkSession, tests: list, store: TableStore,
              detail: bool = False) -> DataFrame:
    """Store each test's failing rows as its own table and report the failure counts.

    The not-null tests of a table share one scan: their failing rows are
    written once, partitioned by test name, and each test's table is made from
    its own partition.
    """
    results = []
    for test in tests:
        if isinstance(test, NotNullTests):
            stored = store.publish(test.failing_rows(), "test_failures", f"not_null_{test.table}",
                                   partition_by=["test_name"])
            counts = {r["test_name"]: r["n"] for r in
                      stored.groupBy("test_name").agg(F.count(F.lit(1)).alias("n")).collect()}
            for name in test.names():
                store.publish(stored.where(F.col("test_name") == name).drop("test_name"), "test_failures", name)
                failures = counts.get(name, 0)
                results.append((name, test.layer, test.table, failures, "pass" if failures == 0 else "fail"))
            continue
        stored = store.publish(test.failing_rows, "test_failures", test.name)
        failures = stored.count()
        results.append((test.name, test.layer, test.table, failures, "pass" if failures == 0 else "fail"))
    out = spark.createDataFrame(
        results, "test_name string, layer string, table_name string, failures bigint, status string")
    return out if detail else out.select("test_name", "failures", "status")


def violations(tests: list[DataTest]) -> DataFrame:
    """All failing rows of several tests with the same row shape, tagged with the test name."""
    parts = [t.failing_rows.select(F.lit(t.name).alias("test_name"), "*") for t in tests]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Checks find planted faults and pass on clean rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardscope import jobs
from cardscope.operators import quality
from cardscope.plans import data_tests
from cardscope.sources.calendar import CalendarError, generate_calendar, validate_calendar
from cardscope.sources.schemas import ACCEPTANCE_SCHEMA

# Made-up acceptance rows with planted faults.
BASE = ("k1", "TRUE", "gw", "evt_1", dt.datetime(2024, 1, 6, 10), "ACCEPTED", "TRUE", 10.0, "FR", "EUR",
        '{"EUR":0.9}')


def acceptance(spark, rows):
    return spark.createDataFrame(rows, ACCEPTANCE_SCHEMA)


def test_duplicates_and_conflicts(spark):
    copy = BASE
    new_key = ("k2",) + BASE[1:]
    other_state = BASE[:5] + ("DECLINED",) + BASE[6:]
    df = acceptance(spark, [BASE, copy, new_key, other_state])
    assert quality.duplicate_rows(df).first()[0] == 1
    assert quality.duplicate_rows(df, ignore=["external_ref"]).first()[0] == 2
    conflicts = quality.conflicting_values(df, "external_ref", "state").collect()
    assert [(r.external_ref, r.distinct_states) for r in conflicts] == [("k1", 2)]


def test_duplicates_compare_short_digests(spark, capsys):
    rows = [("ab", "c", 0.0), ("a", "bc", 0.0), ("ab", "c", -0.0), (None, "", 1.0), ("", None, 1.0), (None, "", 1.0)]
    df = spark.createDataFrame(rows, "x string, y string, amount double")
    assert quality.duplicate_rows(df).first()[0] == 2
    quality.duplicate_rows(df).explain()
    assert "hashpartitioning(x" not in capsys.readouterr().out      # long texts would be shuffled whole


def test_duplicates_but_for_a_key_compare_short_digests(spark, capsys):
    df = spark.createDataFrame([("k1", "a", "b"), ("k2", "a", "b"), ("k3", "ab", "")], "key string, x string, y string")
    found = quality.duplicate_rows(df, ignore=["key"])
    assert found.first()[0] == 1
    found.explain()
    assert "hashpartitioning(x" not in capsys.readouterr().out


def test_value_anomalies_and_invalid_codes(spark):
    rows = [BASE[:7] + (-1.0,) + BASE[8:], BASE[:7] + (0.0,) + BASE[8:],
            BASE[:4] + (dt.datetime(2024, 11, 2),) + BASE[5:], BASE[:9] + ("EURO",) + BASE[10:]]
    df = acceptance(spark, rows)
    from cardscope.plans.frames import notebook_frame
    r = quality.value_anomalies(notebook_frame(df)).first()
    assert (r.negative_amounts, r.zero_amounts, r.future_timestamps, r.failed_conversions) == (1, 1, 1, 1)
    assert [tuple(x) for x in quality.invalid_codes(df, "currency").collect()] == [("EURO", 1)]


def test_column_tests_find_planted_nulls_duplicates_and_states(spark, store):
    rows = [BASE, BASE, (None,) + BASE[1:], BASE[:5] + ("PENDING",) + BASE[6:], BASE[:5] + (None,) + BASE[6:]]
    df = acceptance(spark, rows)
    cb = spark.createDataFrame([("k1", "TRUE", "gw", None)], "external_ref string, status string, source string, chargeback string")
    result = {r.test_name: r.failures for r in
              data_tests.run_tests(spark, data_tests.source_tests(df, cb), store).collect()}
    assert result["not_null_acceptance_report_external_ref"] == 1
    assert result["unique_acceptance_report_external_ref"] == 1
    assert result["accepted_values_acceptance_report_state"] == 1
    assert result["not_null_acceptance_report_state"] == 1
    assert result["not_null_chargeback_report_chargeback"] == 1
    assert result["not_null_acceptance_report_amount"] == 0
    stored = store.read("test_failures", "accepted_values_acceptance_report_state").collect()
    assert stored[0]["state"] == "PENDING"


def perf_row(level="daily", total=10, acc=6, dec=4, usd=(Decimal("10.00"), Decimal("6.00"), Decimal("4.00")),
             rate=60.0):
    return (level, dt.date(2024, 1, 1), total, acc, dec, *usd, rate)


def test_performance_checks(spark):
    schema = ("aggregation_level string, period date, total_transactions long, accepted_transactions long, "
              "declined_transactions long, total_volume_usd decimal(20,2), accepted_volume_usd decimal(20,2), "
              "declined_volume_usd decimal(20,2), acceptance_rate_pct double")
    clean = spark.createDataFrame([perf_row()], schema)
    for check in (quality.rate_bounds, quality.rates_sum_to_100, quality.count_consistency,
                  quality.volume_consistency):
        assert check(clean).count() == 0
    pending = spark.createDataFrame([perf_row(total=11, usd=(Decimal("10.50"), Decimal("6.00"), Decimal("4.00")))],
                                    schema)
    assert quality.count_consistency(pending).count() == 1
    assert quality.volume_consistency(pending).count() == 1
    assert quality.rates_sum_to_100(pending).count() == 1
    assert quality.rate_bounds(spark.createDataFrame([perf_row(rate=101.0)], schema)).count() == 1


def test_chargeback_rate_check_boundary(spark):
    dash = spark.createDataFrame([(11.0, 11), (10.0, 10), (4.0, 50)],
                                 "chargeback_rate_pct double, chargeback_transactions long")
    assert quality.chargeback_rate_reasonable(dash).count() == 1


def test_freshness_boundary(spark):
    dates = spark.createDataFrame([(dt.date(2020, 1, 1),)], "d date")
    latest = {"m": dates}
    assert quality.freshness(latest, dt.date(2020, 1, 1) + dt.timedelta(days=3650)).count() == 0
    assert quality.freshness(latest, dt.date(2020, 1, 1) + dt.timedelta(days=3651)).count() == 1


def test_weekend_calendar_check_finds_flipped_flag(spark):
    cal = generate_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 14))
    dash = spark.createDataFrame([(dt.date(2024, 1, 6), 5, 5), (dt.date(2024, 1, 8), 3, 0)],
                                 "transaction_date date, total_transactions long, weekend_transactions long")
    assert quality.weekend_calendar_consistency(dash, cal).count() == 0
    flipped = cal.withColumn("weekend", F.when(F.col("date") == dt.date(2024, 1, 6), False)
                             .otherwise(F.col("weekend")))
    assert quality.weekend_calendar_consistency(dash, flipped).count() == 1


def test_calendar_validation(spark, small_dir):
    cal = jobs.reports(spark, small_dir).calendar
    validate_calendar(cal)
    generated = generate_calendar(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    assert generated.exceptAll(cal).count() == 0 and cal.exceptAll(generated).count() == 0
    with pytest.raises(CalendarError):
        validate_calendar(cal.where(F.col("date") != dt.date(2024, 2, 29)))
    with pytest.raises(CalendarError):
        validate_calendar(cal.withColumn("weekend", ~F.col("weekend")))
    with pytest.raises(CalendarError):
        validate_calendar(cal.unionByName(cal.limit(1)))


def test_run_data_tests_reports_thirty(spark, small_dir, store):
    out = jobs.run_data_tests(spark, small_dir, store, as_of=dt.date(2025, 1, 1)).collect()
    assert len(out) == 30
    by_name = {r.test_name: r for r in out}
    assert by_name["data_freshness"].status == "pass"
    assert by_name["unique_int_transactions_with_chargeback_transaction_ref"].status == "fail"


def test_duplicate_search_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("cast(id % 900 as string) as name", "cast(id % 900 as double) as amount")
    found = quality.duplicate_rows(rows)
    assert found.first()[0] == 100
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(__texts" in plan and ", 11)" in plan

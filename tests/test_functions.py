"""Column expressions on hand-made rows, including edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardscope.functions import buckets, dates, money, numeric, text


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_flag(spark):
    rows = [("TRUE",), (" true ",), ("t",), ("1",), ("yes",), ("FALSE",), (None,), ("\ttrue",)]
    got = one(spark, text.parse_flag("v"), rows, "v string")
    assert got == [True, True, False, False, False, False, None, False]


def test_normalize_trims_spaces_only(spark):
    rows = [("  ab ",), ("\tab",), ("   ",), (None,)]
    assert one(spark, text.normalize_text("v", "upper"), rows, "v string") == ["AB", "\tAB", "", None]


def test_parse_rates_keeps_last_duplicate_and_text(spark):
    # Made-up rate objects covering the delivered variants.
    rows = [('{"USD":1,"EUR":"0.9","EUR":0.8}',), ("{bad",), ("{}",), (None,), ("[1]",)]
    got = one(spark, money.parse_rates("r"), rows, "r string")
    assert got[0] == {"USD": "1", "EUR": "0.8"}
    assert got[1] is None and got[2] == {} and got[3] is None and got[4] is None


def test_plain_rate_objects_parse_like_all_others(spark, monkeypatch):
    # Made-up objects, plain and nearly plain.
    texts = ['{"USD":1,"EUR":0.80,"EUR":0.90}', '{"A":0}', '{"A":10.5000,"B":007}', '{"A":1,}', '{"A":1}x', '{"A":1}\n',
             '{"A":1.}', '{"A":1,"B":"2,3"}', '{"A:B":1}', '{"A":-1e3,"B":2}', '{"A":1,"B":2', '{"":1}', '{"A":1"B":2}']
    rows = [(t,) for t in texts]
    got = one(spark, money.parse_rates("r"), rows, "r string")
    monkeypatch.setattr(money, "PLAIN_OBJECT", "(?!)")
    assert got == one(spark, money.parse_rates("r"), rows, "r string")
    assert got[0] == {"USD": "1", "EUR": "0.90"} and got[2] is None


def test_lookup_and_usd(spark):
    rows = [
        (1000.0, "USD", '{"USD":1}'),
        (800.01, "EUR", '{"EUR":0.8,"USD":1}'),
        (9.99, "USD", '{"USD":"1"}'),
        (50.0, "GBP", '{"USD":1}'),
        (50.0, "MXN", '{"MXN":0}'),
        (50.0, "CAD", '{"CAD":-2}'),
        (1234567.89, "USD", '{"USD":1}'),
        (5e9, "USD", '{"USD":1}'),
        (10.0, "EUR", '{"EUR":"abc"}'),
    ]
    df = spark.createDataFrame(rows, "amount double, currency string, rates string")
    out = df.select(
        money.lookup_rate(money.parse_rates("rates"), "currency").alias("rate"),
        F.col("amount").cast("float").alias("f"),
    ).select("rate", money.to_usd("f", "rate").alias("usd")).collect()
    assert [r.usd for r in out] == [
        Decimal("1000.00"), Decimal("1000.01"), Decimal("9.99"), None, None, None,
        Decimal("1234567.88"), None, None]
    assert out[5].rate == Decimal("-2") and out[8].rate is None


def test_unrounded_usd(spark):
    rows = [(50.0, "CAD", '{"CAD":-2}'), (50.0, "MXN", '{"MXN":0}'), (10.0, "eur", '{"EUR":2}'),
            (10.0, "EUR", '{"EUR":" 4 "}'), (None, "EUR", '{"EUR":2}'), (3.0, "EUR", "{bad")]
    got = one(spark, money.to_usd_unrounded("amount", "rates", "currency"), rows,
              "amount double, currency string, rates string")
    assert got[0] == -25.0 and got[1] is None and got[2] is None
    assert got[3] == 2.5 and got[4] is None and got[5] is None


def test_rate_pct_rounds_half_away_and_nulls_zero_denominator(spark):
    rows = [(1, 8), (1, 3), (5, 0), (1, 800)]
    got = one(spark, money.rate_pct("a", "b"), rows, "a long, b long")
    assert got == [12.5, 33.33, None, 0.13]
    assert one(spark, money.rate_pct("a", "b", 4), [(1, 3)], "a long, b long") == [33.3333]


def test_format_millions(spark):
    rows = [(Decimal("25.10"),), (Decimal("0.00"),), (None,)]
    assert one(spark, money.format_millions("m"), rows, "m decimal(20,2)") == ["$25.10M", "$0.00M", None]


def test_buckets_and_boundaries(spark):
    rows = [(Decimal("9.99"),), (Decimal("10.00"),), (Decimal("999.99"),), (Decimal("1000.00"),),
            (Decimal("4999.99"),), (Decimal("5000.00"),), (None,), (Decimal("-5.00"),)]
    got = one(spark, buckets.amount_bucket("u"), rows, "u decimal(10,2)")
    assert got == ["1. <10", "2. 10-99", "4. 500-999", "5. 1000-4999", "5. 1000-4999", "6. 5000+",
                   "6. 5000+", "1. <10"]
    ages = [(0,), (6,), (7,), (29,), (30,), (89,), (90,), (179,), (180,), (None,)]
    assert one(spark, buckets.age_bucket("a"), ages, "a int") == [
        "1. 0-6 days", "1. 0-6 days", "2. 7-29 days", "2. 7-29 days", "3. 30-89 days",
        "3. 30-89 days", "4. 90-179 days", "4. 90-179 days", "5. 180+ days", "5. 180+ days"]


def test_cut_bins_right_closed(spark):
    rows = [(0,), (1,), (30,), (31,), (120,), (210,), (211,), (999,), (1000,), (None,)]
    got = one(spark, buckets.cut_bins(F.col("a"), buckets.COHORT_EDGES, buckets.COHORT_LABELS), rows, "a int")
    assert got == [None, "0-30d", "0-30d", "30-60d", "90-120d", "180-210d", "210d+", "210d+", None, None]


def test_age_and_elapsed_days_differ(spark):
    rows = [(dt.datetime(2019, 6, 24, 23, 30), dt.datetime(2019, 6, 30, 23, 0))]
    df = spark.createDataFrame(rows, "t timestamp_ntz, a timestamp_ntz")
    r = df.select(dates.age_days(F.to_date("t"), F.to_date("a")).alias("d"),
                  dates.elapsed_days("t", "a").alias("e")).first()
    assert (r.d, r.e) == (6, 5)


def test_period_start_week_is_monday(spark):
    rows = [(dt.datetime(2019, 1, 1, 5, 59, 59),), (dt.datetime(2019, 6, 23, 6),)]
    got = one(spark, dates.period_start("t", "week"), rows, "t timestamp_ntz")
    assert got == [dt.date(2018, 12, 31), dt.date(2019, 6, 17)]


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    values = [0.5015, 0.0625, 2.675, 1.0005, -0.125, 0.12345]
    got = one(spark, numeric.round_half_even("x", 3), [(v,) for v in values], "x double")
    assert got == [float(np.round(v, 3)) for v in values]


def test_special_functions(spark):
    import math
    row = spark.range(1).select(
        numeric.erfc(F.lit(0.5)).alias("erfc"),
        numeric.norm_ppf(F.lit(0.975)).alias("ppf"),
        numeric.chi2_sf(F.lit(3.841458820694124), F.lit(1)).alias("p"),
    ).first()
    assert abs(row.erfc - math.erfc(0.5)) < 1e-12
    assert abs(row.ppf - 1.959963984540054) < 1e-9
    assert abs(row.p - 0.05) < 1e-9

"""Cases in which strict reading matters, with results written out by hand."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from cardscope import jobs
from cardscope.functions import money
from cardscope.operators import quality


def test_rates_keep_their_text_and_reject_what_is_no_number(spark):
    # Rates objects made up for the test; some are deliberately broken.
    expected = {
        '{"EUR":1.0000}': ({"EUR": "1.0000"}, 1.0),
        '{"EUR":1e2, "USD" : 1}': ({"EUR": "1e2", "USD": "1"}, 0.01),
        '{"EUR":0.5,"EUR":0.25}': ({"EUR": "0.25"}, 4.0),
        '{"EUR":"0.5"}': ({"EUR": "0.5"}, 2.0),
        '{"EUR":"NaN"}': ({"EUR": "NaN"}, None),
        '{"EUR":"Infinity"}': ({"EUR": "Infinity"}, None),
        '{"EUR":"0.5d"}': ({"EUR": "0.5d"}, None),
        "{'EUR':0.5}": (None, None),
        '{"EUR":0.5}garbage': (None, None),
        '{"EUR":NaN}': (None, None),
        '{"EUR":0.5': (None, None),
        "{}": ({}, None),
        '{"EUR":0.5,"meta":{"v":1}}': ({"EUR": "0.5", "meta": '{"v":1}'}, 2.0),
        '{"EUR":0.5,"note":"a}b"}': ({"EUR": "0.5", "note": "a}b"}, 2.0),
        '{"EUR":"0.5","n":"at: 5,x"}': ({"EUR": "0.5", "n": "at: 5,x"}, 2.0),
        '{"a":"x","b":" : 5.0,","EUR" : 12345678.50}': ({"a": "x", "b": " : 5.0,", "EUR": "12345678.50"}, 1 / 12345678.5),
        r'{"a\"b":1.0,"EUR":0.00005}': ({'a"b': "1.0", "EUR": "0.00005"}, 20000.0),
        '{"EUR":null,"USD":-0}': ({"EUR": None, "USD": "-0"}, None),
        '{"EUR":0.5}}': (None, None),
        '{"EUR":0.5},{"EUR":0.5}': (None, None),
        '[{"EUR":0.5}]': (None, None),
        '{"EUR":0.5,}': (None, None),
        "0.5": (None, None),
        "": (None, None),
    }
    df = spark.createDataFrame([(r,) for r in expected], "r string").select(
        "r", money.parse_rates("r").alias("m"), money.to_usd_unrounded(F.lit(1.0), "r", F.lit("EUR")).alias("usd"))
    assert {r.r: (r.m, r.usd) for r in df.collect()} == expected


def test_new_files_are_seen_in_the_same_session(spark, small_dir, tmp_path):
    table = tmp_path / "acceptance_report.parquet"
    table.mkdir()
    for other in ("chargeback_report", "calendar"):
        shutil.copy(f"{small_dir}/{other}.parquet", tmp_path)
    shutil.copy(f"{small_dir}/acceptance_report.parquet", table / "a.parquet")
    count = lambda: jobs.completeness_summary(spark, str(tmp_path)).first().row_count
    before = count()
    shutil.copy(f"{small_dir}/acceptance_report.parquet", table / "b.parquet")
    assert count() == 2 * before


def test_rates_that_miss_100_by_the_limit_pass(spark):
    rows = [(10_000, 9_988, 2), (10_000, 9_987, 2)]      # 99.88 + 0.02 and 99.87 + 0.02
    perf = spark.createDataFrame(
        rows, "total_transactions long, accepted_transactions long, declined_transactions long")
    assert [r.accepted_transactions for r in quality.rates_sum_to_100(perf).collect()] == [9_987]


def test_rankings_shares_and_completeness(spark, small_dir):
    metrics = {r.country: r for r in jobs.country_metrics(spark, small_dir).collect()}
    ranked = jobs.country_rankings(spark, small_dir).collect()
    assert {r.country for r in ranked} == set(metrics)
    for rank, measure in (("volume_rank", "usd_sum"), ("decline_rank", "decline_rate"), ("amount_rank", "usd_mean")):
        order = sorted(metrics.values(), key=lambda m: (-m[measure], -m.usd_sum, m.country))
        assert [r.country for r in sorted(ranked, key=lambda r: r[rank])] == [m.country for m in order]
    raw = jobs.reports(spark, small_dir).acceptance.toPandas()
    shares = jobs.currency_cumulative_share(spark, small_dir).orderBy("rank").collect()
    assert [r.row_count for r in shares] == sorted(raw.currency.value_counts(), reverse=True)
    assert abs(shares[-1].cumulative_share_pct - 100 * raw.currency.notna().mean()) < 1e-9
    whole = jobs.completeness_summary(spark, small_dir).first()
    missing = raw.isna()
    assert (whole.row_count, whole.missing_cells) == (len(raw), missing.sum().sum())
    assert whole.complete_rows == (~missing.any(axis=1)).sum()

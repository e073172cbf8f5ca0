"""Acceptance changes, alerts, misconverted payments and risk scores against plain calculations over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardscope import jobs
from cardscope.plans import monitoring

close = lambda a, b: a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


@pytest.fixture(scope="module")
def staged(spark, odd_dir):
    return jobs.stage_acceptance_report(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def enriched(spark, odd_dir):
    return jobs.enrich_transactions(spark, odd_dir).collect()


def test_effects_explain_each_change(spark, odd_dir, enriched):
    n, accepted = Counter(), Counter()
    for r in enriched:
        if r.transaction_date:
            month = r.transaction_date.replace(day=1)
            for key in [(month,), *((month, d, r[d]) for d in monitoring.SEGMENTS)]:
                n[key] += 1
                accepted[key] += bool(r.is_accepted)
    before = lambda m: (m - dt.timedelta(days=1)).replace(day=1)
    months = [m for m, *rest in n if not rest and n[before(m),]]
    expected = {(m, *k[1:]) for m in months for k in n if len(k) > 1 and k[0] in (m, before(m))}
    found = jobs.acceptance_change_drivers(spark, odd_dir).collect()
    assert {(r.month, r.dimension, r.segment) for r in found} == expected and len(found) == len(expected) > 50
    effects = defaultdict(float)
    for r in found:
        now, then = (r.month, r.dimension, r.segment), (before(r.month), r.dimension, r.segment)
        assert close(r.share, n[now] / n[r.month,]) and close(r.previous_share, n[then] / n[then[0],])
        assert close(r.acceptance_rate, accepted[now] / n[now] if n[now] else None)
        assert close(r.previous_rate, accepted[then] / n[then] if n[then] else None)
        effects[r.month, r.dimension] += r.mix_effect + r.rate_effect
    for (month, _), change in effects.items():
        then = before(month)
        assert close(change, accepted[month,] / n[month,] - accepted[then,] / n[then,])


def test_alerts_compare_with_the_week_before(spark, odd_dir, staged):
    n, accepted = Counter(), Counter()
    for r in staged:
        if r.txn_date and r.card_country is not None:
            n[r.card_country, r.txn_date] += 1
            accepted[r.card_country, r.txn_date] += r.transaction_state == "ACCEPTED"
    found = jobs.acceptance_drop_alerts(spark, odd_dir).collect()
    assert len(found) == len(n)
    for r in found:
        week = [(r.card_country, r.txn_date - dt.timedelta(days=k)) for k in range(1, 8)]
        base = sum(n[d] for d in week)
        b = sum(accepted[d] for d in week) / base if base else None
        rate = accepted[r.card_country, r.txn_date] / r.transactions
        z = (rate - b) / math.sqrt(b * (1 - b) / r.transactions) if b and b < 1 else None
        assert (r.transactions, r.baseline_transactions) == (n[r.card_country, r.txn_date], base)
        assert close(r.acceptance_rate, rate) and close(r.baseline_rate, b) and close(r.z_score, z)
        assert r.is_alert == (z is not None and round(z, 6) < -3 and base >= 100)


def test_a_sharp_drop_is_an_alert(spark):
    day = dt.date(2024, 3, 1)
    rows = [("US", day, "ACCEPTED" if k % 10 else "DECLINED") for k in range(200)]
    rows += [("US", day + dt.timedelta(days=1), "DECLINED")] * 20 + [("US", day + dt.timedelta(days=9), "DECLINED")] * 20
    staged = spark.createDataFrame(rows, "card_country string, txn_date date, transaction_state string")
    assert [r.is_alert for r in monitoring.acceptance_drop_alerts(staged).orderBy("txn_date").collect()] == [False, True, False]


def test_misconverted_payments_stray_from_the_daily_rate(spark, odd_dir, staged):
    quoted = defaultdict(list)
    for r in staged:
        for currency, text in (r.fx_rates or {}).items() if r.txn_date else ():
            try:
                rate = float(text)
            except (TypeError, ValueError):
                continue
            if 0 < rate < math.inf:
                quoted[r.txn_date, currency].append(rate)
    expected = Counter()
    for r in staged:
        rates = quoted.get((r.txn_date, r.transaction_currency))
        if r.transaction_amount_usd is not None and rates:
            deviation = float(r.transaction_fx_rate) / np.median(rates) - 1
            expected[r.transaction_ref, round(deviation, 9)] += abs(deviation) > 0.1
    found = jobs.misconverted_payments(spark, odd_dir).collect()
    assert Counter((r.transaction_ref, round(r.deviation, 9)) for r in found) == +expected
    assert all(abs(float(r.corrected_amount_usd) - r.transaction_amount / r.daily_rate) < 0.0051 for r in found if r.corrected_amount_usd is not None)


def test_risk_model_is_the_minimum(spark, odd_dir, enriched, store):
    found = jobs.chargeback_risk_scores(spark, odd_dir, store).collect()
    model = {r.factor: r.coefficient for r in store.read("analysis", "chargeback_risk_model").collect()}
    flags = lambda r: [1, r.cvv_missing, r.is_high_value_txn, r.is_weekend_transaction, r.is_high_risk_time_txn,
                       None if r.transaction_currency is None else r.transaction_currency != "USD"]
    mature = [r for r in enriched if r.is_accepted and r.transaction_age_days is not None and 120 < r.transaction_age_days <= 999]
    x = np.array([[float(bool(f)) for f in flags(r)] for r in mature])
    w = np.array([model[f] for f in ("intercept", "cvv_missing", "high_value", "weekend", "high_risk_time", "foreign_currency")])
    p = 1 / (1 + np.exp(-x @ w))
    assert np.abs(x.T @ (p - [bool(r.is_chargeback) for r in mature]) + w).max() < 1e-6        # the gradient vanishes
    young = [r for r in enriched if r.is_accepted and r.transaction_age_days is not None and r.transaction_age_days < 120]
    score = lambda r: round(1 / (1 + math.exp(-np.dot([float(bool(f)) for f in flags(r)], w))), 9)
    assert Counter((r.transaction_ref, round(r.chargeback_probability, 9)) for r in found) == Counter((r.transaction_ref, score(r)) for r in young)

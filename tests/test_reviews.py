"""Reviews of the staged tables against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from cardscope import jobs
from cardscope.operators.profiling import describe_timestamp
from cardscope.plans import reviews, staging


def _sum(values):
    return sum((v for v in values if v is not None), Decimal(0))


def _pct(a, b, places):
    return float((Decimal(100 * a) / b).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)) if b else None


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def staged(spark, tables):
    return jobs.stage_acceptance_report(spark, tables).collect()


@pytest.fixture(scope="module")
def enriched(spark, tables):
    return jobs.enrich_transactions(spark, tables).collect()


def test_every_distinct_payment_is_validated_or_rejected(spark, tables, staged, store):
    valid = {tuple(r) for r in jobs.validated_payments(spark, tables, store).collect()}
    rejected = {tuple(r)[:-1]: set(r.reasons) for r in store.read("quarantine", "rejected_payments").collect()}
    columns = [c for c in staged[0].__fields__ if c != "fx_rates"]
    rows = {tuple(r[c] for c in columns) for r in staged}
    keys = Counter(r[0] for r in rows)
    expected = {}
    for row in rows:
        r = dict(zip(columns, row))
        why = {f"null_{c}" for c in reviews.REQUIRED if r[c] is None}
        why |= {"invalid_state"} if r["transaction_state"] not in ("ACCEPTED", "DECLINED", None) else set()
        why |= {"conflicting_key"} if keys[row[0]] > 1 else set()
        expected[row] = why
    assert rejected == {r: why for r, why in expected.items() if why}
    assert valid == {r for r, why in expected.items() if not why}


def test_reports_are_reconciled_by_key(spark, tables, staged):
    payments, records = defaultdict(list), defaultdict(list)
    for r in staged:
        payments[r.transaction_ref].append(r.transaction_amount_usd)
    for r in jobs.stage_chargeback_report(spark, tables).collect():
        records[r.transaction_ref].append(r.chargeback)
    expected = {o: [0, 0, 0, Decimal(0)] for o in reviews.OUTCOMES}
    for key in payments.keys() | records.keys():
        said = set(records.get(key, [])) - {None}
        outcome = ("no_payment" if key not in payments else "no_record" if key not in records else
                   "contradictory" if len(said) == 2 else "charged_back" if True in said else
                   "not_charged_back" if said else "unknown")
        for k, v in enumerate((1, len(payments.get(key, [])), len(records.get(key, [])), _sum(payments.get(key, [])))):
            expected[outcome][k] += v
    assert {r[0]: list(r[1:]) for r in jobs.report_reconciliation(spark, tables).collect()} == expected


def test_missing_usd_amounts_take_the_rate_of_the_day(spark, tables, staged):
    quoted = defaultdict(list)
    for r in staged:
        for currency, text in (r.fx_rates or {}).items():
            try:
                rate = float(text)
            except (TypeError, ValueError):
                continue
            if 0 < rate < float("inf"):
                quoted[r.txn_date, currency].append(rate)
    expected = []
    for r in staged:
        done, origin = r.transaction_amount_usd, "own"
        if done is None:
            rates, origin = quoted.get((r.txn_date, r.transaction_currency)) if r.txn_date else None, None
            if rates and r.transaction_amount is not None:
                amount = r.transaction_amount / float(np.median(rates))
                if abs(amount) < 99_999_999.995:
                    done, origin = amount, "daily"
        expected.append((r.transaction_ref, r.txn_date, r.transaction_currency, r.transaction_amount, origin, done))
    found = [(r.transaction_ref, r.txn_date, r.transaction_currency, r.transaction_amount, r.rate_origin, r.completed_amount_usd)
             for r in jobs.complete_usd_amounts(spark, tables).collect()]
    by_text = lambda r: (str(r[:5]), float(r[5] or 0))
    for a, b in zip(sorted(found, key=by_text), sorted(expected, key=by_text), strict=True):
        assert a[:5] == b[:5]
        assert a[5] == b[5] or abs(float(a[5]) - float(b[5])) <= 0.0051
    assert any(r[4] == "daily" for r in expected)


def test_risk_factors_and_exposure(spark, tables, enriched):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for r in enriched:
        foreign = None if r.transaction_currency is None else r.transaction_currency != "USD"
        for factor, flag in (("cvv_missing", r.cvv_missing), ("high_value", r.is_high_value_txn), ("foreign_currency", foreign),
                             ("weekend", r.is_weekend_transaction), ("high_risk_time", r.is_high_risk_time_txn)):
            for k, hit in enumerate((True, r.is_accepted, r.is_declined, r.is_chargeback)):
                counts[factor, flag][k] += bool(hit)
    expected = {k: (*v, _pct(v[2], v[0], 2), _pct(v[3], v[1], 4)) for k, v in counts.items()}
    assert {(r.factor, r.present): tuple(r)[2:] for r in jobs.risk_factor_rates(spark, tables).collect()} == expected

    paid = [r for r in enriched if r.is_accepted and r.transaction_amount_usd is not None and r.transaction_age_days is not None]
    mature = [r for r in paid if 121 <= r.transaction_age_days <= 999]
    volume = _sum(r.transaction_amount_usd for r in mature)
    rate = float(_sum(r.transaction_amount_usd for r in mature if r.is_chargeback)) / float(volume) if volume else None
    young = defaultdict(list)
    for r in paid:
        if r.transaction_age_days < 120:
            young[r.card_country].append((r.transaction_amount_usd, r.is_chargeback))
    found = {r.country: r for r in jobs.unrealized_chargeback_exposure(spark, tables).collect()}
    assert set(found) == set(young)
    for country, rows in young.items():
        r, total, back = found[country], _sum(u for u, _ in rows), _sum(u for u, b in rows if b)
        assert (r.young_volume_usd, r.young_chargeback_usd) == (total, back)
        assert r.mature_rate == (rate if rate is None else pytest.approx(rate))
        if rate is not None:
            assert r.unrealized_usd == pytest.approx(float(total) * rate - float(back), abs=1e-6)


def test_amount_distributions(spark, tables):
    frame = jobs.notebook_frame(spark, tables).select("state", "amount_usd").collect()
    backed = jobs.chargeback_frame(spark, tables).select("has_chargeback", "amount_usd").collect()
    groups = defaultdict(list)
    for r in frame:
        if r.state is not None and r.amount_usd is not None:
            groups["state", r.state].append(r.amount_usd)
    for r in backed:
        if r.amount_usd is not None:
            groups["has_chargeback", str(r.has_chargeback).lower()].append(r.amount_usd)
    found = defaultdict(dict)
    for r in jobs.amount_distributions(spark, tables).collect():
        found[r.grouping, r.group_value][r.bin] = r
    assert set(found) == set(groups)
    for key, values in groups.items():
        rows = [found[key][b] for b in range(30 if key[0] == "state" else 50)]
        assert len(rows) == len(found[key]) and sum(r.row_count for r in rows) == len(values)
        assert all(r.row_count == sum(r.lower <= v < r.upper for v in values) for r in rows[:-1] if r.lower < r.upper)
        if min(values) < max(values):
            assert sum(r.density * (r.upper - r.lower) for r in rows) == pytest.approx(1)
        else:
            assert rows[0].row_count == len(values) and all(r.density is None for r in rows)


def test_event_times_are_summarised(spark, tables):
    times = sorted(r[0] for r in spark.read.parquet(f"{tables}/acceptance_report.parquet").select("date_time").collect() if r[0])
    micros = np.array([(t - dt.datetime(2023, 1, 1)) // dt.timedelta(microseconds=1) for t in times], dtype=float)
    (r,) = jobs.describe_timestamp_column(spark, tables).collect()
    assert (r.column_name, r["count"], r.min, r.max) == ("date_time", len(times), times[0], times[-1])
    for found, exact in zip((r.mean, r.p25, r.p50, r.p75), (micros.mean(), *np.percentile(micros, [25, 50, 75]))):
        assert abs((found - dt.datetime(2023, 1, 1)) / dt.timedelta(microseconds=1) - exact) < 1000


def test_event_times_of_an_empty_report(spark):
    (r,) = describe_timestamp(spark.createDataFrame([], "date_time timestamp_ntz"), "date_time").collect()
    assert tuple(r) == ("date_time", 0, None, None, None, None, None, None)


def test_equal_rates_are_counted_before_they_are_parsed(spark):
    day, other = dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 2)
    low, high = '{"EUR":0.5,"CAD":1.5}', '{"EUR": "2.5"}'
    rows = [("a", day, low), ("b", day, low), ("b", day, low), ("c", day, high), (None, day, high), ("d", None, low),
            ("e", day, None), ("f", day, "no rates"), ("g", other, high)]
    raw = spark.createDataFrame(rows, "external_ref string, date_time timestamp_ntz, rates string")
    snapshots = staging.rate_snapshots(raw)
    assert sorted((str(r.txn_date), str(r.fx_rates), r.payments) for r in snapshots.collect()) == sorted([
        ("2024-05-01", "{'EUR': '0.5', 'CAD': '1.5'}", 3), ("2024-05-01", "{'EUR': '2.5'}", 1), ("2024-05-01", "None", 1),
        ("None", "{'EUR': '0.5', 'CAD': '1.5'}", 1), ("2024-05-02", "{'EUR': '2.5'}", 1)])
    assert sorted((str(r.txn_date), r.currency, r.daily_rate) for r in reviews.daily_rates(snapshots).collect()) == [
        ("2024-05-01", "CAD", 1.5), ("2024-05-01", "EUR", 0.5), ("2024-05-02", "EUR", 2.5)]

"""The conversion comparison against a plain-Python reading of the same rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np

from cardscope import jobs


def _rate(rates, key):
    try:
        obj = json.loads(rates)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict) or key not in obj:
        return None
    v = obj[key]
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        x = float(str(v).strip())
    except ValueError:
        return None
    return x if math.isfinite(x) else None


def _staged(amount, currency, rates):
    if amount is None or currency is None:
        return None
    key = currency.strip(" ").upper()
    try:
        obj = json.loads(rates) if rates is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict) or key not in obj or obj[key] is None or isinstance(obj[key], (bool, dict, list)):
        return None
    try:
        rate = Decimal(str(obj[key]).strip())
    except InvalidOperation:
        return None
    if not rate.is_finite() or rate <= 0 or abs(rate) >= Decimal("1e10"):
        return None
    usd = Decimal(repr(float(np.float32(amount)) / float(rate))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return float(usd) if abs(usd) < Decimal("1e8") else None


def test_conversion_differences_match_python(spark, odd_dir):
    raw = jobs.reports(spark, odd_dir).acceptance.toPandas()
    expected = Counter()
    for r in raw.itertuples():
        if r.external_ref is None:
            continue
        cur = None if r.currency is None else r.currency.strip(" ").upper()
        s = _staged(None if np.isnan(r.amount) else r.amount, r.currency, r.rates)
        rate = _rate(r.rates, r.currency) if r.currency is not None else None
        a = None if (rate in (None, 0.0) or np.isnan(r.amount)) else r.amount / rate
        expected[(cur, "rows")] += 1
        if s is not None and a is not None:
            expected[(cur, "both")] += 1
            expected[(cur, "differ")] += abs(s - a) > 0.005
        expected[(cur, "staged_only")] += s is not None and a is None
        expected[(cur, "analysis_only")] += s is None and a is not None
    got = jobs.conversion_differences(spark, odd_dir).collect()
    for row in got:
        for field in ("rows", "both", "differ", "staged_only", "analysis_only"):
            assert row[field] == expected[(row.currency, field)], (row.currency, field)
    assert sum(r.rows for r in got) == sum(v for (c, f), v in expected.items() if f == "rows")

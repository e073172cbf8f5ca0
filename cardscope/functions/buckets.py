"""Bucketing of amounts and ages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _upper_bound_buckets(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """First label whose exclusive upper bound exceeds the value; the last label otherwise.

    A NULL value falls through to the last label.
    """
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return expr.otherwise(labels[-1])


# USD amount buckets: exclusive upper bounds and their labels.
AMOUNT_BUCKET_BOUNDS = [10, 100, 500, 1000, 5000]
AMOUNT_BUCKET_LABELS = ["1. <10", "2. 10-99", "3. 100-499", "4. 500-999", "5. 1000-4999", "6. 5000+"]

# Transaction age buckets in days: exclusive upper bounds and their labels.
AGE_BUCKET_BOUNDS = [7, 30, 90, 180]
AGE_BUCKET_LABELS = ["1. 0-6 days", "2. 7-29 days", "3. 30-89 days", "4. 90-179 days", "5. 180+ days"]


def amount_bucket(usd) -> Column:
    """USD amount bucket; a NULL amount lands in ``6. 5000+``."""
    return _upper_bound_buckets(_c(usd), AMOUNT_BUCKET_BOUNDS, AMOUNT_BUCKET_LABELS)


def age_bucket(days) -> Column:
    """Age bucket from whole days; a NULL age lands in ``5. 180+ days``."""
    return _upper_bound_buckets(_c(days), AGE_BUCKET_BOUNDS, AGE_BUCKET_LABELS)


# Chargeback age cohorts: right-closed bins (lo, hi] and their labels.
COHORT_EDGES = [0, 30, 60, 90, 120, 150, 180, 210, 999]
COHORT_LABELS = ["0-30d", "30-60d", "60-90d", "90-120d", "120-150d", "150-180d", "180-210d", "210d+"]


def cut_bins(col, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(lo, hi]``; NULL outside all of them."""
    value = _c(col)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (value > lo) & (value <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr

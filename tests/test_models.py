"""Staging, enrichment and curated models against DuckDB statements of them."""

from __future__ import annotations

import pytest

from cardscope import jobs
from cardscope.plans import  staging
from oracle import assert_matches_sql

STAGED_SCALARS = [c for c in staging.STAGED_ACCEPTANCE_COLUMNS if c != "fx_rates"]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_stage_acceptance_matches_sql(spark, tables, store):
    df = jobs.stage_acceptance_report(spark, tables, store)
    assert df.columns == staging.STAGED_ACCEPTANCE_COLUMNS
    assert_matches_sql(df, tables, staging.STAGED_ACCEPTANCE_SQL, STAGED_SCALARS)


def test_stage_chargebacks_matches_sql(spark, tables, store):
    df = jobs.stage_chargeback_report(spark, tables, store)
    assert_matches_sql(df, tables, staging.STAGED_CHARGEBACKS_SQL)

"""Each analysis against an independent DuckDB statement of it, on clean and odd tables."""

from __future__ import annotations

import pytest

from cardscope import jobs
from cardscope.plans import analyses, chargebacks, frames, notebook, staging
from oracle import assert_matches_sql

STATEMENTS = {
    "conversion_failure_reasons": staging.CONVERSION_FAILURE_REASONS_SQL,
    "conversion_differences": staging.CONVERSION_DIFFERENCES_SQL,
    "payments_without_chargeback_record": frames.PAYMENTS_WITHOUT_RECORD_SQL,
    "hourly_pattern": analyses.HOURLY_PATTERN_SQL,
    "weekday_pattern": analyses.WEEKDAY_PATTERN_SQL,
    "acceptance_trend": analyses.ACCEPTANCE_TREND_SQL,
    "acceptance_trend_stats": analyses.ACCEPTANCE_TREND_STATS_SQL,
    "weekend_split": analyses.WEEKEND_SPLIT_SQL,
    "hour_state_crosstab": analyses.HOUR_STATE_CROSSTAB_SQL,
    "monthly_pattern": analyses.MONTHLY_PATTERN_SQL,
    "daily_moving_average": analyses.DAILY_MOVING_AVERAGE_SQL,
    "daily_volume_correlation": analyses.DAILY_VOLUME_CORRELATION_SQL,
    "peak_hours": analyses.PEAK_HOURS_SQL,
    "country_metrics": analyses.COUNTRY_METRICS_SQL,
    "high_risk_countries": analyses.HIGH_RISK_COUNTRIES_SQL,
    "multi_currency_countries": analyses.MULTI_CURRENCY_COUNTRIES_SQL,
    "revenue_loss": analyses.REVENUE_LOSS_SQL,
    "country_summary": analyses.COUNTRY_SUMMARY_SQL,
    "declined_ranking": analyses.DECLINED_RANKING_SQL,
    "country_state_pivot": analyses.COUNTRY_STATE_PIVOT_SQL,
    "currency_performance": analyses.CURRENCY_PERFORMANCE_SQL,
    "currency_concentration": analyses.CURRENCY_CONCENTRATION_SQL,
    "currency_share_top8": analyses.CURRENCY_SHARE_TOP8_SQL,
    "fx_rate_stability": analyses.FX_RATE_STABILITY_SQL,
    "chargeback_overview": chargebacks.CHARGEBACK_OVERVIEW_SQL,
    "chargeback_age_cohorts": chargebacks.CHARGEBACK_AGE_COHORTS_SQL,
    "chargeback_age_profile": chargebacks.CHARGEBACK_AGE_PROFILE_SQL,
    "chargeback_projection": chargebacks.CHARGEBACK_PROJECTION_SQL,
    "chargeback_by_country": chargebacks.CHARGEBACK_BY_COUNTRY_SQL,
    "chargeback_by_currency": chargebacks.CHARGEBACK_BY_CURRENCY_SQL,
    "chargeback_amounts": chargebacks.CHARGEBACK_AMOUNTS_SQL,
    "daily_chargeback_trend": chargebacks.DAILY_CHARGEBACK_TREND_SQL,
    "monthly_chargeback_trend": chargebacks.MONTHLY_CHARGEBACK_TREND_SQL,
    "acceptance_chargeback_correlation": chargebacks.ACCEPTANCE_CHARGEBACK_CORRELATION_SQL,
    "chargeback_key_duplicates": chargebacks.CHARGEBACK_KEY_DUPLICATES_SQL,
    "missing_values": notebook.MISSING_VALUES_SQL,
    "missing_patterns": notebook.MISSING_PATTERNS_SQL,
    "missing_by_country": notebook.MISSING_BY_COUNTRY_SQL,
    "exact_duplicates": notebook.EXACT_DUPLICATES_SQL,
    "business_duplicates": notebook.BUSINESS_DUPLICATES_SQL,
    "conflicting_states": notebook.CONFLICTING_STATES_SQL,
    "invalid_currency_codes": notebook.INVALID_CURRENCY_CODES_SQL,
    "column_cardinality": notebook.COLUMN_CARDINALITY_SQL,
    "describe_text_columns": notebook.DESCRIBE_TEXT_COLUMNS_SQL,
    "categorical_frequencies": notebook.CATEGORICAL_FREQUENCIES_SQL,
    "value_anomalies": notebook.VALUE_ANOMALIES_SQL,
    "describe_numeric_columns": notebook.DESCRIBE_NUMERIC_COLUMNS_SQL,
    "distribution_summary": notebook.DISTRIBUTION_SUMMARY_SQL,
    "iqr_outliers": notebook.IQR_OUTLIERS_SQL,
    "outliers_by_country": notebook.OUTLIERS_BY_COUNTRY_SQL,
    "zscore_outliers": notebook.ZSCORE_OUTLIERS_SQL,
    "outlier_impact": notebook.OUTLIER_IMPACT_SQL,
    "box_stats": notebook.BOX_STATS_SQL,
    "correlation_matrix": notebook.CORRELATION_MATRIX_SQL,
    "amount_histogram": notebook.AMOUNT_HISTOGRAM_SQL,
}

FRAMES = {
    "notebook_frame": frames.NOTEBOOK_FRAME_SQL,
    "chargeback_frame": frames.CHARGEBACK_FRAME_SQL,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_analysis_matches_sql(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    assert_matches_sql(df, tables, STATEMENTS[name], rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("name", sorted(FRAMES))
def test_frame_matches_sql(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    assert_matches_sql(df, tables, FRAMES[name])


def test_wide_payments_are_joined_without_sorting(spark):
    """Sorted payment rows would spill, as they carry their exchange rates."""
    payments = spark.range(2000).selectExpr("cast(id as string) as external_ref", "repeat('x', 100) as rates")
    records = spark.range(0, 4000, 2).selectExpr("cast(id as string) as external_ref", "'true' as chargeback")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = frames.chargeback_frame(payments, records)
        assert sum(r.has_chargeback for r in joined.collect()) == 1000
        final = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final
